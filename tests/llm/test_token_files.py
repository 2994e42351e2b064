"""Exact round-trip tests for bit packing and token files."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from asterism.llm import bit_packing, queries, token_format
from asterism.llm.encoding import UNICODE_WHITESPACE, Encoder
from asterism.llm.token_files import read_token_files, write_token_files
from asterism.llm.token_format import TokenReader, TokenWriter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path(queries.ID_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), False)


@pytest.mark.parametrize("width", [0, 1, 7, 8, 13, 16, 17, 32, 41, 56])
def test_bit_packing_round_trips_with_minimal_size(width):
    for count in (0, 1, 8, 1003):
        values = np.random.default_rng(width).integers(1 << width, size=count)
        packed = bit_packing.pack(values, width)
        assert len(packed) == -(-count * width // 8) + bit_packing.PADDING_BYTES
        assert np.array_equal(
            bit_packing.unpack(packed, width, np.arange(count)), values
        )
    with pytest.raises(ValueError, match="does not fit"):
        bit_packing.pack(np.array([1 << width]), width)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [" ", "  ", "\n", "a", "é", "1", ".", "'s", "'", "<|endoftext|>"]
            )
            | st.sampled_from(UNICODE_WHITESPACE + "᠎​﻿")
            | st.characters(codec="utf-8"),
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_reads_ranges_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(token_format, "BLOCK_IDS", 10)
    ids = np.arange(95, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink, 7)
    writer.add(pa.array([None, 4]), ids[:33], np.array([3, 30]))
    writer.add(pa.array([9]), ids[33:], np.array([62]))
    assert writer.finish() == (3, 95)

    content = sink.getvalue()
    reader = TokenReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert reader.document(1).tolist() == list(range(3, 33))
    for start, stop in [(0, 95), (9, 11), (20, 20), (25, 25), (90, 95)]:
        assert reader.ids(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, tokenizer_path, library_ids, small_slices
):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 100_000),
        *(random_text(rng, 100) for _ in range(30)),
    ]
    rows = [
        *zip(rng.sample(range(-50, 50), len(texts)), texts),
        (None, "b"),
        *[(77, "twice")] * 2,
    ]
    docs_df = with_conflicting_columns(frame(spark, rows), "part", "start")
    output_dir = str(tmp_path / "my ids")
    assert (
        write_token_files(docs_df, output_dir, tokenizer_path, num_partitions=4).count()
        == 4
    )
    (tmp_path / "my ids" / "part-000000-lost-attempt.tokens").write_bytes(b"cut short")

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [(doc_id, [*library_ids(text), 0]) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in expected[:-1]),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, output_dir, tokenizer_path)


def test_small_vocabulary_uses_minimal_bit_width(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({word: n for n, word in enumerate("$?abc")}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    (entry,) = write_token_files(
        frame(spark, [(1, "c a z b")]), str(tmp_path), path
    ).collect()
    with pa.memory_map(str(tmp_path / entry.file)) as source:
        reader = TokenReader(source)
        assert (reader.width, reader.document(0).tolist()) == (3, [4, 2, 1, 3, 0])


def test_query_checksums_match_reference_tokenizer(
    spark, data_dir, documents, library_ids
):
    expected, start = [], 0
    for row in documents.orderBy("doc_id").collect():
        ids = np.array([*library_ids(row.text), 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.packed_token_ids(spark, data_dir).collect()) == expected
