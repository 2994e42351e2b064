"""Rule-based URL filtering with a boosted-tree fallback, using only DataFrame operations."""

import re
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterism.arguments import require_one_of
from asterism.frames import SizedFrame, materialize_with_size
from asterism.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from asterism.llm.columns import clean_text, unique_column_name

ALLOW, BLOCK = "allow", "block"
DEFAULT_SETTINGS = BoostingSettings()
# Hostname terms that indicate advertising, adult, gambling, pharma and spam sites.
UNWANTED_HOST_TERMS = tuple(
    "ads adserver adult bet bets betting casino pills poker porn slots spam track tracker viagra "
    "warez xxx".split()
)
# Training uses out-of-fold suffix statistics to prevent target leakage.
N_FOLDS = 5
# Pseudo-count that smooths each suffix's block rate towards the global rate.
PRIOR_URLS = 10

# Host suffix lengths, in domain labels.
_SUFFIX_LEVELS = (1, 2)


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlClassifier(NamedTuple):
    """Fitted trees, the global block rate, and a table of host suffix counts for each level."""

    trees: BoostedTrees
    block_rate: float
    suffixes: Sequence[SizedFrame]


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def has_host_term(
    url_col: str = "url", terms: Iterable[str] = UNWANTED_HOST_TERMS
) -> Column:
    """Check the host for a whole-word match of any term, as a weak label for unlabelled URLs."""
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, terms))})(?![a-z])"
    return url_host(clean_text(url_col)).rlike(pattern)


def train_url_classifier(
    labelled: DataFrame,
    is_blocked: Column,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    url_col: str = "url",
) -> UrlClassifier:
    """Fit boosted trees on the lexical features and suffix statistics of all labelled URLs.

    Rows where ``is_blocked`` or the URL is null are dropped. Rows are not deduplicated.
    A classifier trained on empty input blocks nothing.
    """
    train_df = labelled.filter(
        F.col(url_col).isNotNull() & is_blocked.isNotNull()
    ).select(clean_text(url_col).alias("url"), is_blocked.alias("label"))
    train_df = train_df.withColumns(
        {
            "host": url_host(F.col("url")),
            "fold": F.pmod(F.xxhash64("url"), F.lit(N_FOLDS)),
        }
    )
    block_rate = train_df.selectExpr("nvl(avg(int(label)), 0D)").first()[0]

    totals, out_of_fold_stats = [], []
    for level in _SUFFIX_LEVELS:
        fold_counts = train_df.groupBy(
            _host_suffix_hash(level).alias("suffix"), "fold"
        ).agg(F.count("*").alias("n"), F.count_if("label").alias("blocked"))
        sums = [F.sum(name).alias(name) for name in ("n", "blocked")]
        totals.append(materialize_with_size(fold_counts.groupBy("suffix").agg(*sums)))
        window = Window.partitionBy("suffix")
        out_of_fold = {
            name: F.sum(name).over(window) - F.col(name) for name in ("n", "blocked")
        }
        out_of_fold_stats.append(
            materialize_with_size(fold_counts.withColumns(out_of_fold))
        )

    features_df = _with_features(
        train_df, "url", "features", block_rate, out_of_fold_stats
    )
    return UrlClassifier(fit_boosted_trees(features_df, settings), block_rate, totals)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` to every row.

    The longest matching rule applies, with ties going to the first. If no rule matches, ``rule``
    is null and the URL is blocked if its probability exceeds ``threshold``.

    A null URL, or one without ``://``, has an empty host and path and falls back to the classifier.
    Existing columns with these names are overwritten; all others are preserved.
    """
    for rule in rules:
        require_one_of((ALLOW, BLOCK), verdict=rule.verdict)
    url = unique_column_name(pages, "url")
    features = unique_column_name(pages, "features")
    parsed = pages.withColumn(url, clean_text(url_col)).withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    )
    features_df = _with_features(
        parsed, url, features, classifier.block_rate, classifier.suffixes
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = (
        F.when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    )
    rule_verdicts = (F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules)
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        features_df.withColumn(
            "rule", F.coalesce(*rule_names, F.lit(None).cast("string"))
        )
        .withColumn("block_probability", classifier.trees.probability(features))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
        .drop(url, features)
    )


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string's characters in bits, or 0 for an empty string."""
    length = F.length(text)
    probabilities = F.transform(
        F.array_distinct(F.split(text, "")),
        lambda character: 1 - F.length(F.replace(text, character)) / length,
    )
    entropy = F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
    return F.when(length > 0, entropy).otherwise(0.0)


def _matches_rule(rule: UrlRule) -> Column:
    host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
    return host_matches & F.col("path").startswith(rule.path)


def _host_suffix_hash(level: int) -> Column:
    return F.xxhash64(F.substring_index("host", ".", -level))


def _with_features(
    df: DataFrame,
    url_col: str,
    output_col: str,
    block_rate: float,
    suffixes: Sequence[SizedFrame],
) -> DataFrame:
    features = _lexical_features(F.col(url_col), F.col("host"))
    temp_cols = []
    for level, table in zip(_SUFFIX_LEVELS, suffixes, strict=True):
        temp_cols.append(unique_column_name(df, f"suffix_{level}"))
        stats = F.col(temp_cols[-1])
        join_cond = stats["suffix"] == _host_suffix_hash(level)
        if "fold" in table.frame.columns:
            join_cond &= stats["fold"] == F.col("fold")
        df = df.join(
            table.joinable.select(F.struct("*").alias(temp_cols[-1])), join_cond, "left"
        )
        n, blocked = (F.coalesce(stats[field], F.lit(0)) for field in ("n", "blocked"))
        features.append(
            _bin_fraction((blocked + PRIOR_URLS * block_rate) / (n + PRIOR_URLS))
        )
    return df.withColumn(output_col, F.array(*features)).drop(*temp_cols)


def _lexical_features(url: Column, host: Column) -> list[Column]:
    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    path, query = url_path(url), F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return [
        _log_bin_count(F.length(url)),
        _log_bin_count(F.length(host)),
        _log_bin_count(count_matches(path, "[^/]+")),
        _log_bin_count(count_matches(host, "[^.]+")),
        _log_bin_count(count_matches(host, "-")),
        _log_bin_count(count_matches(query, "[^&]+")),
        _log_bin_count(F.length(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1))),
        _bin_fraction(digit_ratio(url)),
        _bin_fraction(digit_ratio(host)),
        _bin_fraction(character_entropy(url) / 8),
        _bin_fraction(character_entropy(host) / 8),
    ]


def _log_bin_count(count: Column) -> Column:
    """Bin a count on a log scale with eight bins per doubling, so small counts stay distinct."""
    return F.rint(8 * F.log2(count + 1)).cast("int")


def _bin_fraction(fraction: Column) -> Column:
    """Bin a fraction in steps of 1/64."""
    return F.rint(64 * fraction).cast("int")
