"""Tests for count-only Viterbi tokenization against Hugging Face Tokenizers and SentencePiece."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from asterism.llm import queries, word_cache
from asterism.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    with_conflicting_columns,
)

# Appending these bytes to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = bytes([0x12, 0x02, 0x18, 0x01])


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        queries.resolve_tokenizer_path(queries.PIECE_VOCABULARY)
    )


def make_reference_counter(vocabulary):
    max_score = max(vocabulary.scores.values())
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((name, max_score) for name in reserved), *vocabulary.scores.items()]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)

    def count(text):
        prefixed = " " * vocabulary.add_prefix + text if text else ""
        return len(model.tokenize(prefixed.replace(" ", "▁")))

    return count


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.booleans(),
    st.booleans(),
    st.lists(st.text("aab é▁", max_size=14), min_size=1, max_size=5),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, add_prefix, texts
):
    scores = {piece: float(score) for piece, score in scores.items()}
    reference_counter = make_reference_counter(
        UnigramVocabulary(scores, byte_fallback, add_prefix)
    )
    actual = PieceCounter(scores, byte_fallback, add_prefix).count(pa.array(texts))[
        "n_tokens"
    ]
    assert actual.tolist() == [reference_counter(text) for text in texts]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0, "c": -9.0}
    assert PieceCounter(scores, False, False).count(pa.array(["abcd"]))["n_tokens"] == [
        3
    ]


def test_short_text_counts_match_sentencepiece(tmp_path):
    # SentencePiece sums scores in float32, where adding the model's -1e9 would round off the rest.
    model = (
        Path(queries.resolve_tokenizer_path(queries.PIECE_VOCABULARY)).read_bytes()
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    model = model.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
    (tmp_path / "unigram.model").write_bytes(model)
    vocabulary = UnigramVocabulary.from_sentencepiece(str(tmp_path / "unigram.model"))
    texts = [
        "the quick brown fox",
        "international cooperation",
        "a day's work\nis done",
        "",
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    actual = PieceCounter(vocabulary.scores, True, True).count(pa.array(texts))[
        "n_tokens"
    ]
    assert actual.tolist() == [len(ids) for ids in expected]


def test_counts_edge_case_long_and_duplicate_rows_with_full_cache(
    spark, vocabulary, small_slices, monkeypatch
):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 2000)
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 50_000,
        random_text(rng, 50_000),
        *(random_text(rng, 300) for _ in range(20)),
    ]
    docs = with_conflicting_columns(
        frame(spark, [*enumerate(texts), (None, "x"), (3, "x")]), "n_tokens"
    )
    actual = count_tokens(docs, vocabulary).collect()
    reference_counter = make_reference_counter(vocabulary)
    assert [row.n_tokens for row in actual] == [
        reference_counter(row.text) for row in docs.collect()
    ]


def test_query_counts_match_reference_tokenizer(spark, data_dir, documents, vocabulary):
    reference_counter = make_reference_counter(vocabulary)
    expected = {row.doc_id: reference_counter(row.text) for row in documents.collect()}
    assert dict(queries.unigram_token_counts(spark, data_dir).collect()) == expected
