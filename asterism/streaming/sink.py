"""Helpers for starting streaming queries that update stored tables through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from asterism.frames import with_spark_conf

# Aggregations use one state store per this many cores, with a minimum of two stores.
CORES_PER_STATE_STORE = 4


def start_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch, resuming from ``<output>/checkpoint``.

    With a trigger ``interval`` such as ``"5 minutes"`` the query keeps running; without one it
    processes the available data and stops. After a failure Spark retries the last micro-batch with
    the same ID, so a write labelled with that ID takes effect exactly once.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_aggregation(
    totals: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    output: str,
    interval: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Start a stateful per-day or per-cluster aggregation with :func:`start_stream`.

    ``write_batch`` returns True if it wrote the micro-batch and False if it skipped a duplicate.
    Every state store writes files in every micro-batch, so these small aggregations use far fewer
    shuffle partitions than the session default. The query runs in a cloned session to apply that
    setting, so it does not appear in the caller's ``spark.streams``.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not write_batch(batch, batch_id):
            # Force evaluation: Spark only updates its state when the micro-batch is computed.
            batch.write.format("noop").mode("append").save()

    n_stores = max(
        2, totals.sparkSession.sparkContext.defaultParallelism // CORES_PER_STATE_STORE
    )
    configured_stream = with_spark_conf(
        totals, {"spark.sql.shuffle.partitions": n_stores}
    )
    return start_stream(configured_stream, apply_batch, output, interval, output_mode)
