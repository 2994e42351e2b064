"""Queries that run each text operator on a directory of tables, given ``(spark, data_dir)``."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.llm.decontamination import find_contamination
from asterism.llm.jaccard_join import jaccard_join
from asterism.llm.language_id import identify_language, train_language_identifier
from asterism.llm.line_dedup import deduplicate_lines
from asterism.llm.mixing import Weights, plan_mix
from asterism.llm.ngram_model import train_ngram_model
from asterism.llm.ngram_scoring import score_documents
from asterism.llm.repetition import measure_repetition
from asterism.llm.tables import read_table
from asterism.llm.texts import configure_arrow_batch_size
from asterism.llm.token_counts import UnigramVocabulary, count_tokens
from asterism.llm.token_files import read_token_files, write_token_files
from asterism.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    has_host_term,
    classify_urls,
    train_url_classifier,
)
from asterism.sources.folders import work_folder

ID_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_LOWER_SQL = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    docs = _read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)),
windows AS (
    SELECT id::VARCHAR AS item, w[i : i + 12] AS run
    FROM texts, generate_series(1, greatest(len(w) - 12, 1)) s(i) WHERE is_item AND len(w) > 0),
words AS (
    SELECT id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts WHERE NOT is_item),
runs AS (
    SELECT id, i, ahead[:n] AS run
    FROM (SELECT *, list(word) OVER (
              PARTITION BY id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
          FROM words),
         (SELECT DISTINCT len(run) AS n FROM windows)),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(i, i + len(run))) AS word FROM runs NATURAL JOIN windows)
    GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
          WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
          QUALIFY i = 1 OR count(*) OVER five = 5)),
sets AS (
    SELECT doc_id, count(n) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id)
SELECT doc_id, n_shingles,
       (SELECT min(other) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets"""


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using unigram segmentation with 32,000 scored pieces."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY)
    )
    counts_df = count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts_df.select("doc_id", "n_tokens")


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files and return each document's offset and checksum."""
    return write_and_check_tokens(_read_documents(spark, data_dir))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    metrics_df = measure_repetition(_read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_expr = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    return metrics_df.selectExpr(
        "doc_id", *count_cols, failed_expr, "kept", "repeat_chars", "longest_repeat"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling 1, 2, 3."""
    return plan_mix(_read_documents(spark, data_dir), cycling_weights).documents


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 90% of the corpus and return each document's log10 probability."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 10)
    model = train_ngram_model(docs.filter(~held_out), work_folder(spark, "ngram-model"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the labeled corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    identifier = train_language_identifier(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", "text"), identifier).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduped_df = deduplicate_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "size(removed_lines) AS n_removed", "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by URL rule, falling back to a tree model trained on host keyword labels."""
    pages = read_table(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages, train_url_classifier(pages, has_host_term()), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def write_and_check_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum.

    ``folder`` defaults to a location in the shared work folder.
    """
    folder = folder or work_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, resolve_tokenizer_path(ID_TOKENIZER))
    tokens_df = read_token_files(docs.sparkSession, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def cycling_weights(sources: list[str | None]) -> Weights:
    """Assign the weights 1, 2, 3, 1, ... to the sources in order."""
    return {source: 1 + position % 3 for position, source in enumerate(sources)}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id`` as a string. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
