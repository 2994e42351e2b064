"""Tests for character models against reference Kneser-Ney, and for language ID on held-out text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from asterism.llm import character_model, queries
from asterism.llm.character_model import (
    CharacterModel,
    extract_char_ngrams,
    cross_entropies,
)
from asterism.llm.language_id import (
    PASSAGE_CHARS,
    identify_language,
    train_language_identifier,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, with_conflicting_columns

# Synthetic languages. The first two share an alphabet.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "nu", "sa"],
    "ak": ["akk", "ott", "im", "uns", "as"],
    "greek": ["λα", "μο", "πε"],
}


def random_syllable_text(rng, syllables, n_words):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_labelled_rows(rng, n_per_lang):
    texts = [
        (random_syllable_text(rng, SYLLABLES[lang], 60), lang)
        for lang in SYLLABLES
        for _ in range(n_per_lang)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = make_labelled_rows(random.Random(12), 150)
    rows += [(None, "zzz", None), (1, None, "blank"), (2, "12 34", "digits"), rows[0]]
    docs = with_conflicting_columns(frame(spark, rows, ", lang string"), "n", "draw")
    return train_language_identifier(docs)


def test_cross_entropy_matches_reference_kneser_ney():
    def extract_trigrams(text):
        padded = "  " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
        return [padded[i : i + 3] for i in range(len(padded) - 2)]

    training = ["The cat sat on the mat.", "a thin hat, that"]
    texts = ["  That: moth é", "", "cat"]
    counts_by_order = {
        3: Counter(gram for text in training for gram in extract_trigrams(text))
    }
    for order in (2, 1):
        counts_by_order[order] = Counter(
            gram[1:] for gram in counts_by_order[order + 1]
        )

    def probability(gram):
        if not gram:
            return character_model.UNSEEN_PROBABILITY
        counts = counts_by_order[len(gram)]
        count_of_counts = Counter(counts.values())
        discount = min(
            max(
                count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2]), 0.1
            ),
            0.9,
        )
        successor_counts = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        smoothed_count = max(counts[gram] - discount, 0) + discount * len(
            successor_counts
        ) * probability(gram[1:])
        return (
            smoothed_count / sum(successor_counts)
            if successor_counts
            else probability(gram[1:])
        )

    folding_table = character_model.build_case_folding_table()
    train_ngrams = extract_char_ngrams(pa.array(training), 3, folding_table)
    model = CharacterModel.estimate(
        train_ngrams.distinct, np.bincount(train_ngrams.codes)
    )
    actual = cross_entropies(
        [model], extract_char_ngrams(pa.array(texts), 3, folding_table)
    )
    surprisals = [
        [-math.log2(probability(gram)) for gram in extract_trigrams(text)]
        for text in texts
    ]
    assert actual[:, 0] == pytest.approx([np.mean(bits or [0]) for bits in surprisals])


def test_held_out_texts_are_classified_correctly_and_rarely_rejected(
    spark, identifier, small_slices
):
    rng = random.Random(13)
    rows = [
        *make_labelled_rows(rng, 100),
        (None, random_syllable_text(rng, SYLLABLES["ak"], 100_000), "ak"),
    ]
    predictions = identify_language(
        frame(spark, rows + rows[:1], ", lang string"), identifier
    ).collect()
    assert [row.best_lang for row in predictions] == [
        lang for _, _, lang in rows + rows[:1]
    ]
    assert min(row.confidence for row in predictions) > 0.99
    assert sum(row.rejected for row in predictions) <= 6


def test_prediction_uses_full_text_and_rejects_unknown_languages(spark, identifier):
    rng = random.Random(14)
    mostly_greek = f"{random_syllable_text(rng, SYLLABLES['ka'], 2000)} {random_syllable_text(rng, SYLLABLES['greek'], 9000)}"
    texts = [mostly_greek, random_syllable_text(rng, ["kit", "son", "mau", "tak"], 60)]
    mixed, unknown = identify_language(
        frame(spark, enumerate(texts)), identifier
    ).collect()
    assert mixed.best_lang == "greek"
    assert (unknown.rejected, unknown.lang_pred) == (
        True,
        "und",
    ) and unknown.best_lang != "und"


def test_best_lang_is_undetermined_only_for_texts_without_letters(spark, identifier):
    assert identifier.languages == sorted(SYLLABLES)
    docs = with_conflicting_columns(
        frame(spark, enumerate(EDGE_CASE_TEXTS)), "confidence", "lang"
    )
    for row in identify_language(docs, identifier).collect():
        assert (row.best_lang == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.confidence <= 1 and row.lang == "lang"


def test_prediction_is_undetermined_without_training_labels(spark):
    docs = frame(spark, [(1, "some words", None)], ", lang string")
    (row,) = identify_language(docs, train_language_identifier(docs)).collect()
    assert (row.lang_pred, row.confidence, row.cross_entropy) == ("und", 0, None)


def test_sampling_bounds_model_size_and_is_independent_of_partitioning(documents):
    models = [
        train_language_identifier(docs, max_passages=8).models
        for docs in (documents, documents.repartition(5))
    ]
    assert sum(len(model.gram_hashes) for model in models[0]) <= 4 * 8 * PASSAGE_CHARS
    for original, repartitioned in zip(*models, strict=True):
        assert all(map(np.array_equal, original, repartitioned))


def test_query_is_accurate_on_held_out_fold(spark, data_dir, documents):
    held_out_df = (
        queries.document_languages(spark, data_dir)
        .join(documents, "doc_id")
        .filter("held_out")
    )
    assert (
        held_out_df.select(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.95
    )
