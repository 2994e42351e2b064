"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa

import corpus_pipeline
from asterism.frames import create_local_frame, materialize
from asterism.llm.tables import SCHEMAS
from asterism.llm.texts import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    configure_arrow_batch_size,
)
from asterism.llm.token_files import read_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    words_of,
)


def write_table(spark, directory, name, rows):
    create_local_frame(spark, rows, SCHEMAS[name]).write.parquet(
        f"{directory}/{name}.parquet"
    )


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(19)
    benchmark_text = random_text(rng, 40)
    write_table(spark, tmp_path, "benchmark", [(1, benchmark_text), (None, None)])
    clean = {n: random_text(rng, 200) for n in range(300)} | {
        None: random_text(rng, 30_000)
    }
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, random_text(rng, 20) * 5], start=1000)
    )
    duplicates = {
        2000: clean[1],
        2001: apply_random_edits(rng, clean[2], 2),
        2002: clean[3].upper(),
    }
    contaminated = {3000: f"{random_text(rng, 100)} {benchmark_text}"}
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in [
            *(clean | low_quality | duplicates | contaminated).items(),
            (7, clean[7]),
        ]
    ]
    docs = create_local_frame(spark, rows, SCHEMAS["documents"])
    docs = with_conflicting_columns(
        docs, "kept", "contaminated", "size", "n_words", "_row_key"
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    _, filtered, deduplicated, decontaminated, mixed, tokens = (
        result.collect() for result in results
    )

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean, *duplicates, *contaminated, 7]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*clean, *contaminated]
    )
    assert {row.doc_id: row.text for row in decontaminated} == clean
    for source, weight in {"a": 1, "b": 2, None: 3}.items():
        n_words = sum(len(words_of(row.text)) for row in mixed if row.source == source)
        assert abs(n_words - 90_000 * weight / 6) <= 128
    assert all(row.n_chars == len(row.text) and row.kept == "kept" for row in mixed)
    assert Counter(row.doc_id for row in tokens) == Counter(row.doc_id for row in mixed)
    tokens.sort(key=lambda row: row.start)
    assert [row.start for row in tokens] == [
        0,
        *accumulate(row.n_tokens for row in tokens[:-1]),
    ]


def test_arrow_batch_size_defaults_to_slice_bytes_unless_set_in_session(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes(session):
        configure_arrow_batch_size(session)
        texts_df = session.range(2000, numPartitions=1).selectExpr(
            "rpad(id, 10000) AS text"
        )
        return max(
            row.n_bytes
            for row in texts_df.mapInArrow(
                measure_batch_sizes, "n_bytes long"
            ).collect()
        )

    session = spark.newSession()
    assert get_max_batch_bytes(session) < 1.1 * SLICE_BYTES
    session.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    assert get_max_batch_bytes(session) > 3 * SLICE_BYTES


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    for name in ("documents", "benchmark"):
        write_table(spark, tmp_path, name, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_main_writes_token_files_to_output_directory(spark, data_dir, tmp_path, capsys):
    corpus_pipeline.main([data_dir, str(tmp_path)])
    total_tokens = sum(
        row.n_tokens for row in read_token_files(spark, str(tmp_path)).collect()
    )
    assert total_tokens > 0 and str(total_tokens) in capsys.readouterr().out
