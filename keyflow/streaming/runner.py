"""Start, drain and stop streaming queries; idempotent per-batch sinks.

Jobs run with ``trigger(availableNow=True)``: every run processes what has
arrived since the last checkpointed offset and stops, which is how a
scheduled job or a restart after a failure consumes a stream.  The same
writers run continuously with :func:`start_continuous`.  Sinks are
either Spark's file sink (exactly once through its commit log) or a
``foreachBatch`` writer that overwrites a per-batch folder, so a replayed
micro-batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyflow.session import new_output_dir, remove_folder


def stream_folders(spark: SparkSession, name: str, run_dir: str | None = None) -> tuple[str, str]:
    """Output and checkpoint folders of a streaming job.

    A job called again with the same ``run_dir`` goes on where it stopped;
    without one it starts afresh in a new folder.
    """
    out = run_dir.rstrip("/") if run_dir else new_output_dir(spark, name)
    return f"{out}/data", f"{out}/checkpoint"


def run_until_drained(
    writer: DataStreamWriter,
    checkpoint: str,
    timeout_seconds: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Run a query over everything available, then stop; raise on failure."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    try:
        finished = query.awaitTermination(timeout_seconds)
        if timeout_seconds and not finished:
            raise TimeoutError(f"stream did not drain within {timeout_seconds}s")
        error = query.exception()
        if error is not None:
            raise RuntimeError(str(error))
    finally:
        if query.isActive:
            query.stop()


def start_continuous(writer: DataStreamWriter, checkpoint: str, interval: str = "1 minute") -> StreamingQuery:
    """Start a long-running query with a processing-time trigger.

    The caller owns the returned query (``awaitTermination``, ``stop``); a
    restart with the same checkpoint resumes where it stopped.
    """
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def append_to_parquet(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    timeout_seconds: int | None = None,
) -> None:
    """Append a stream to a Parquet folder through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_until_drained(writer, checkpoint, timeout_seconds)


def per_batch_folders(write: Callable[[DataFrame, str], None], root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler writing batch ``n`` to ``<root>/batch_id=n``.

    ``write(batch_df, folder)`` must overwrite ``folder``; a replayed batch
    then leaves exactly one copy of its rows.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"{root}/batch_id={batch_id}")

    return handler


def write_updates(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    timeout_seconds: int | None = None,
    kept_batches: int = 100,
) -> None:
    """Deliver an updating aggregate: each micro-batch's changed rows land in
    their own batch folder (update output mode).

    Only the latest ``kept_batches`` folders of this process are kept.  The
    aggregate as a whole is read with :func:`current_rows`.
    """
    written: list[str] = []

    def write(df: DataFrame, folder: str) -> None:
        df.write.mode("overwrite").parquet(folder)
        written.append(folder)
        if len(written) > kept_batches:
            remove_folder(df.sparkSession, written.pop(0))

    writer = stream.writeStream.outputMode("update").foreachBatch(per_batch_folders(write, root))
    run_until_drained(writer, checkpoint, timeout_seconds)


def current_rows(spark: SparkSession, checkpoint: str, values: Sequence[str]) -> DataFrame:
    """An updating aggregate as it stands after the last finished micro-batch.

    The rows come from the query's own state, one per key, which Spark keeps
    compact.  So neither files nor reading time grow with the number of
    micro-batches.  ``values`` names the aggregates, in their order; each must
    keep a single value, as counts, sums of integers, minima and maxima do.
    """
    state = spark.read.format("statestore").load(checkpoint)
    found = [F.col("value")[field].alias(name) for field, name in zip(state.schema["value"].dataType.names, values, strict=True)]
    return state.select("key.*", *found)
