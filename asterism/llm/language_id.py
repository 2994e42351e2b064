"""Language identification by minimum cross-entropy under per-language character models."""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import collect_at_most, create_local_frame, materialize
from asterism.llm.character_model import (
    CharacterModel,
    extract_char_ngrams,
    cross_entropies,
    build_case_folding_table,
)
from asterism.llm.columns import clean_text
from asterism.llm.texts import Fields, cache_per_worker, with_text_fields

UNDETERMINED = "und"
PASSAGE_CHARS = 256
# One in this many passages is held out from training for calibration.
CALIBRATION_SHARE = 8

_MODEL_SCHEMA = (
    "lang string, gram_hashes array<long>, probabilities array<double>, "
    "context_hashes array<long>, backoffs array<double>"
)
_PREDICTION_SCHEMA = "best_lang string, confidence double, cross_entropy double, rejected boolean, lang_pred string"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    ``sharpness`` is the inverse temperature applied to log likelihoods when computing confidences.
    A text is rejected if its cross-entropy exceeds its language's baseline in ``usual_entropies``
    by more than ``max_excess``, after a length normalization that gives short texts more tolerance.
    """

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual_entropies: np.ndarray
    max_excess: float = math.inf
    sharpness: float = 1.0


def train_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_passages: int = 16_384,
    rejection_rate: float = 0.005,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Fit on a seeded sample of at most ``max_passages`` passages of ``PASSAGE_CHARS`` characters.

    Passages are sampled from all parts of all labelled texts, with an equal quota per language. The
    sample size bounds the size of the models, which are broadcast. The rejection threshold is
    calibrated to reject about ``rejection_rate`` of unseen passages in the trained languages.

    Rows with a null language or no letters are ignored. If no rows remain, every prediction is
    ``und``. Duplicate texts count once. A language with too few passages for calibration is never
    rejected.
    """
    require_at_least(1, order=order, max_passages=max_passages)
    if not 0 <= rejection_rate < 1:
        raise ValueError("rejection_rate must be at least 0 and below 1")
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"), clean_text(text_col).alias("text")
    ).filter("lang IS NOT NULL")
    passages = materialize(_sample_passages(labelled, max_passages, seed))
    is_holdout = F.col("number") % CALIBRATION_SHARE == 0

    train = passages.filter(~is_holdout).groupBy("lang")
    table = (
        train.applyInArrow(lambda rows: _fit_language_model(order, rows), _MODEL_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    models = [
        CharacterModel(
            *(table[name][row].values.to_numpy() for name in CharacterModel._fields)
        )
        for row in range(len(table))
    ]
    uncalibrated = LanguageIdentifier(
        order, table["lang"].to_pylist(), models, np.full(len(table), np.inf)
    )
    holdout = passages.filter(
        is_holdout & F.col("lang").isin(uncalibrated.languages)
    ).toArrow()
    holdout = holdout.sort_by([("lang", "ascending"), ("number", "ascending")])
    return (
        _calibrate(uncalibrated, holdout, rejection_rate)
        if len(holdout)
        else uncalibrated
    )


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Score each full text against every language model, without a shuffle.

    Adds ``best_lang`` (the language with the lowest cross-entropy), its ``cross_entropy`` in bits
    per character, its ``confidence`` from 0 to 1 relative to the other languages, ``rejected``
    (true if even that language is a poor fit) and ``lang_pred`` (``und`` if rejected, otherwise
    ``best_lang``).

    Only letters are scored. A text that is null or has no letters is ``und`` and rejected, with
    confidence 0 and a null cross-entropy. Ties are broken by language name, ascending. Other
    columns pass through, and existing columns with the names above are overwritten.
    """
    model_tuples = [tuple(model) for model in identifier.models]
    build_classifier = partial(_Classifier, replace(identifier, models=[]))
    get_classifier = cache_per_worker(docs.sparkSession, build_classifier, model_tuples)
    return with_text_fields(
        docs,
        text_col,
        lambda texts: get_classifier().predict(texts),
        _PREDICTION_SCHEMA,
    )


class _Classifier:
    def __init__(self, settings: LanguageIdentifier, models: list[tuple]) -> None:
        self.settings = settings
        self.folding = build_case_folding_table()
        self.models = [CharacterModel(*model) for model in models]

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language cross-entropies and its number of scored characters."""
        if not self.models:
            return np.zeros((len(texts), 1)), np.zeros(len(texts), np.int64)
        ngrams = extract_char_ngrams(texts, self.settings.order, self.folding)
        return cross_entropies(self.models, ngrams), np.diff(ngrams.offsets)

    def predict(self, texts: pa.Array) -> Fields:
        entropies, lengths = self.measure(texts)
        labels = pa.array([*self.settings.languages, UNDETERMINED])
        is_blank, und_idx = lengths == 0, len(labels) - 1
        best = np.where(is_blank, und_idx, entropies.argmin(axis=1))
        lowest = entropies.min(axis=1)
        baseline = np.append(self.settings.usual_entropies, 0)[best]
        rejected = is_blank | (
            _excess_entropy(lowest, baseline, lengths) > self.settings.max_excess
        )
        confidence = _posteriors(entropies, lengths, self.settings.sharpness).max(
            axis=1
        )
        return {
            "best_lang": labels.take(best),
            "confidence": np.where(is_blank, 0.0, confidence),
            "cross_entropy": pa.array(lowest, mask=is_blank),
            "rejected": rejected,
            "lang_pred": labels.take(np.where(rejected, und_idx, best)),
        }


def _sample_passages(labelled: DataFrame, max_passages: int, seed: int) -> DataFrame:
    with_counts = labelled.withColumn("n", F.ceil(F.length("text") / PASSAGE_CHARS))
    totals = with_counts.groupBy("lang").agg(F.sum("n").alias("n")).filter("n > 0")
    counts = collect_at_most(totals, max_passages, "languages").to_pylist()
    quota = max_passages // max(len(counts), 1)
    # Oversample only slightly, so the window that enforces the quota processes few rows.
    rates = [
        (row["lang"], (quota + 6 * math.sqrt(quota) + 20) / row["n"]) for row in counts
    ]
    rates = create_local_frame(
        with_counts.sparkSession, rates, "lang string, rate double"
    )
    passage_sql = (
        f"substring(text, int(passage * {PASSAGE_CHARS} + 1), {PASSAGE_CHARS})"
    )
    return (
        with_counts.join(F.broadcast(rates), "lang")
        .withColumn("text_hash", F.xxhash64(F.lit(seed), "text"))
        .selectExpr("*", "explode(sequence(0, greatest(n - 1, 0))) AS passage")
        .withColumn("draw", F.xxhash64("text_hash", "passage") / 2.0**64 + 0.5)
        .filter("draw < rate")
        .selectExpr("lang", "draw", f"{passage_sql} AS text")
        .distinct()
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("number") <= quota)
    )


def _fit_language_model(order: int, passages: pa.Table) -> pa.Table:
    ngrams = extract_char_ngrams(
        passages["text"].combine_chunks(), order, build_case_folding_table()
    )
    model = CharacterModel.estimate(ngrams.distinct, np.bincount(ngrams.codes))
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in model._asdict().items()
    }
    return pa.table({"lang": passages["lang"][:1], **columns})[
        : min(1, len(ngrams.codes))
    ]


def _calibrate(
    identifier: LanguageIdentifier, holdout: pa.Table, rejection_rate: float
) -> LanguageIdentifier:
    # Include truncated passages: confidence saturates on long texts, so they cannot fit sharpness.
    sizes = [PASSAGE_CHARS, PASSAGE_CHARS // 8, PASSAGE_CHARS // 32]
    texts = pa.array(
        [text[:size] for size in sizes for text in holdout["text"].to_pylist()]
    )
    entropies, lengths = _Classifier(identifier, identifier.models).measure(texts)
    labels = np.tile(
        [identifier.languages.index(lang) for lang in holdout["lang"].to_pylist()],
        len(sizes),
    )
    entropies, labels, lengths = (
        entropies[lengths > 0],
        labels[lengths > 0],
        lengths[lengths > 0],
    )
    if not len(labels):
        return identifier
    label_idx = np.arange(len(labels)), labels

    baseline = identifier.usual_entropies.copy()
    for label in np.unique(labels):
        baseline[label] = np.average(
            entropies[label_idx], weights=lengths * (labels == label)
        )
    max_excess = np.quantile(
        _excess_entropy(entropies[label_idx], baseline[labels], lengths),
        1 - rejection_rate,
    )

    def log_loss(sharpness: float) -> float:
        return -np.log(
            _posteriors(entropies, lengths, sharpness)[label_idx] + 1e-6
        ).sum()

    sharpness = min(2 ** -np.arange(0, 8, 0.25), key=log_loss)
    return replace(
        identifier, usual_entropies=baseline, max_excess=max_excess, sharpness=sharpness
    )


def _excess_entropy(
    entropies: np.ndarray, baseline: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the entropy above the baseline, normalized by its expected noise.

    Noise decreases with text length, down to a floor that accounts for variation between topics.
    """
    return (entropies - baseline) / np.sqrt(
        1 / np.maximum(lengths, 1) + 1 / PASSAGE_CHARS
    )


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    deltas = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-sharpness * lengths[:, None] * deltas)
    return odds / odds.sum(axis=1, keepdims=True)
