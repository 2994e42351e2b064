"""Backfills that replay an archived table through a streaming job in its original arrival order.

The archived data is moved into an input directory in ``waves`` increments. The job is started for
each increment and stops once it has caught up, so every run after the first resumes from the job's
checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from asterism.arguments import require_at_least
from asterism.sources import folders
from asterism.sources.archive import restore_text_files, split_deliveries
from asterism.sources.text import stream_lines

DEFAULT_STREAM_RUNS = 3

StreamingJob = Callable[[DataFrame], StreamingQuery]


def replay_deliveries(
    df: DataFrame,
    delivery_col: Column,
    job: StreamingJob,
    waves: int = DEFAULT_STREAM_RUNS,
) -> None:
    """Stream ``df`` to ``job`` as complete deliveries, in ascending order of ``delivery_col``."""
    spark = df.sparkSession

    def read_stream(input_dir: str) -> DataFrame:
        return spark.readStream.schema(df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )

    _replay_staged_folders(
        spark,
        list(split_deliveries(df, delivery_col).values()),
        read_stream,
        job,
        waves,
    )


def replay_text_files(
    lines: DataFrame, job: StreamingJob, waves: int = DEFAULT_STREAM_RUNS
) -> None:
    """Stream a table of ``file_name`` and ``raw_line`` to ``job`` as text files."""
    spark = lines.sparkSession
    restored_dir = restore_text_files(lines)
    paths = [
        f"{restored_dir}/{name}" for name in folders.list_names(spark, restored_dir)
    ]
    _replay_staged_folders(
        spark, paths, lambda input_dir: stream_lines(spark, input_dir), job, waves
    )


def _replay_staged_folders(
    spark: SparkSession,
    staged_paths: Sequence[str],
    read_stream: Callable[[str], DataFrame],
    job: StreamingJob,
    waves: int,
) -> None:
    require_at_least(1, waves=waves)
    input_dir = folders.work_folder(spark, "inbox")
    run_boundaries = {len(staged_paths) * run // waves for run in range(1, waves + 1)}
    for index, path in enumerate(staged_paths, start=1):
        folders.move(spark, path, f"{input_dir}/{index:08d}")
        if index in run_boundaries:
            job(read_stream(input_dir)).awaitTermination()
