"""Tests for the built-in queries against reference SQL and on empty tables."""

import duckdb
import pytest

from asterism.frames import create_local_frame
from asterism.llm import queries
from asterism.llm.tables import SCHEMAS
from tests.comparison import assert_same_rows

COLUMNS = {
    queries.benchmark_contamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.near_duplicate_groups: "doc_id n_shingles component_id n_links",
    queries.unigram_token_counts: "doc_id n_tokens",
    queries.packed_token_ids: "doc_id start n_tokens ids_crc32",
    queries.repetition_quality: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
    queries.source_mix: "doc_id size source_size target taken",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.deduplicated_lines: "doc_id n_lines n_removed text",
    queries.url_verdicts: "page_id host path rule verdict",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in SCHEMAS.items():
        create_local_frame(spark, [], schema).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_tables_produce_empty_result_with_expected_columns(
    spark, empty_corpus, query
):
    result_df = query(spark, empty_corpus)
    leading_columns = COLUMNS[query].split()
    assert (
        result_df.columns[: len(leading_columns)] == leading_columns
        and result_df.collect() == []
    )
