"""From raw documents to packed training tokens: filter, deduplicate, decontaminate, mix, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All
stages except the last preserve their input columns, regardless of column names. Every stage accepts
an empty DataFrame.

Run as a script to write the token files to a directory of your choice::

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.frames import materialize
from asterism.llm.decontamination import drop_contaminated
from asterism.llm.jaccard_join import drop_near_duplicates
from asterism.llm.mixing import apply_mix, plan_mix
from asterism.llm.queries import cycling_weights, write_and_check_tokens
from asterism.llm.repetition import drop_repetitive
from asterism.llm.tables import read_table
from asterism.llm.texts import configure_arrow_batch_size
from asterism.session import create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is repetitive, shorter than ten words or null."""
    configure_arrow_batch_size(spark)
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row in each near-duplicate group, deduplicating identical rows too."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so source weights cycle through 1, 2, 3, with the null source last.

    A document appears up to three times with its original ID. Documents with no words are dropped.
    Those at the boundary of a source's quota are truncated, so ``n_chars`` is recomputed.
    """
    configure_arrow_batch_size(spark)
    mixed = apply_mix(docs, plan_mix(docs, cycling_weights))
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each row's location and checksum.

    Null text is encoded as just the end token. Rows with the same ID are written consecutively.
    """
    configure_arrow_batch_size(spark)
    return write_and_check_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    return _apply_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args(argv)
    mixed = _apply_stages(STAGES[:-1], create_session("corpus-pipeline"), args.tables)
    manifest = write_and_check_tokens(mixed, args.output)
    manifest.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
