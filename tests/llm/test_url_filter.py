"""Test URL rules on known cases and boosted trees on held-out URLs. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from asterism.frames import create_local_frame
from asterism.llm.boosting import BoostingSettings, fit_boosted_trees
from asterism.llm.queries import URL_RULES
from asterism.llm.url_filter import (
    character_entropy,
    has_host_term,
    classify_urls,
    train_url_classifier,
)
from tests.llm.corpora import with_conflicting_columns

# Maps each URL to its expected (host, path, rule, verdict), derived by hand.
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://Example.COM/en/1?q=/x#y": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
    "http://É.example.net/es": ("É.example.net", "/es", None, "allow"),
    "http://a.example?to=http://b.example.net/es/": ("a.example", "", None, "allow"),
    "http://a.example/"
    + "p/" * 100_000: ("a.example", "/" + "p/" * 100_000, None, "allow"),
}


def make_labelled_urls(spark, seed):
    """Generate URLs, labelled unwanted for a random host, many parameters or a known bad domain."""
    rng, rows = random.Random(seed), []
    for _ in range(1500):
        category, benign_site = rng.randrange(6), rng.choice(["news", "wiki", "shop"])
        site = {0: f"{rng.getrandbits(60):x}", 1: "mews"}.get(category, benign_site)
        query = "&".join(
            f"p{n}=a"
            for n in range(rng.randint(4, 7) if category == 2 else category % 2)
        )
        path = f"{'a/' * rng.randrange(4)}{rng.randrange(99)}"
        rows.append((f"https://{site}.example/{path}?{query}", category < 3))
    return create_local_frame(spark, rows, "url string, unwanted boolean")


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = create_local_frame(spark, [(url,) for url in [*CASES, ""]], "url string")
    pages_df = with_conflicting_columns(
        pages_df, "host", "fold", "_url", "_features", "_suffix_1", "suffix"
    )
    untrained_classifier = train_url_classifier(pages_df, F.lit(None).cast("boolean"))
    actual = classify_urls(pages_df, untrained_classifier, URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == CASES
    assert [row.fold for row in actual] == ["fold"] * (len(CASES) + 1)


def test_classifier_is_accurate_on_held_out_urls_without_python_udfs(spark):
    settings = BoostingSettings(n_trees=4)
    classifier = train_url_classifier(
        make_labelled_urls(spark, 17), F.col("unwanted"), settings
    )
    classified_df = classify_urls(make_labelled_urls(spark, 18), classifier)
    assert (
        sum((row.verdict == "block") == row.unwanted for row in classified_df.collect())
        > 0.98 * 1500
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_stump_splits_on_first_tied_feature_and_takes_newton_step(spark):
    rows = [([0, 0], False)] * 8 + [([1, 1], True)] * 8
    train_df = create_local_frame(spark, rows, "features array<int>, label boolean")
    (tree,) = fit_boosted_trees(
        train_df, BoostingSettings(n_trees=1, learning_rate=1)
    ).trees
    assert tree.splits == {1: (0, 0)}
    assert (tree.values[2], tree.values[3]) == pytest.approx((-4 / 3, 4 / 3))


def test_entropy_and_host_terms(spark):
    texts_df = create_local_frame(
        spark, [("",), ("aaa",), ("ab🙂🙂",), ("abc",)], "url string"
    )
    entropies = [
        bits for (bits,) in texts_df.select(character_entropy(F.col("url"))).collect()
    ]
    assert entropies == pytest.approx([0, 0, 1.5, math.log2(3)])
    urls = [
        "http://best-CASINO.example/",
        "http://roads.example/",
        "http://a.example/ads",
        None,
    ]
    flags_df = create_local_frame(spark, [(url,) for url in urls], "url string").select(
        has_host_term()
    )
    assert [flag for (flag,) in flags_df.collect()] == [True, False, False, False]
