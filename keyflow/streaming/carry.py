"""Running values and previous rows over a stream, hot keys included.

A streaming query can't look back with a window.  Here each micro-batch goes
through the batch operator together with one row per key that stands for all
earlier ones, and leaves such rows for the next micro-batch.  As the batch
operator spreads a hot key over many tasks, so does the stream.

Results and carried rows are stored under the number of their micro-batch.  One
that is replayed starts from the same rows and writes the same again, so a
stopped job goes on with nothing lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import aggregates, alerts, running
from keyflow.operators.scan import DEFAULT_BLOCK_ROWS, running_scan
from keyflow.session import remove_folder, store, temporary_tables
from keyflow.streaming import runner

IS_NEW = "_is_new"

# Takes what is carried so far (None at first) and the rows of a micro-batch;
# returns the micro-batch's result and what to carry on.
Step = Callable[[DataFrame | None, DataFrame], tuple[DataFrame, DataFrame]]


class BatchTables:
    """Tables that each micro-batch writes under its number, and the next one reads."""

    def __init__(self, out: str, *kept_for_next: str):
        self.out, self.kept_for_next = out, kept_for_next
        self.written: set[int] = set()

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.out}/{name}/batch_id={batch_id}"

    def save(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name, batch_id))

    def finish(self, session: SparkSession, batch_id: int) -> None:
        """Remove what only earlier micro-batches of this process needed.  A
        replay of this one needs the tables before it, and none older."""
        self.written.add(batch_id)
        for old in [n for n in self.written if n < batch_id - 1]:
            self.written.remove(old)
            for name in self.kept_for_next:
                remove_folder(session, self.path(name, old))


def run(stream: DataFrame, out: str, step: Step, deliver: Callable[[DataFrame, int], None] | None = None) -> None:
    """Take all micro-batches of ``stream`` through ``step``.

    Results are stored in ``<out>/data`` and handed to ``deliver``, if given,
    with the number of their micro-batch.
    """
    tables = BatchTables(out, "carried")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with temporary_tables(session):
            before = session.read.parquet(tables.path("carried", batch_id - 1)) if batch_id else None
            result, after = step(before, store(batch, "micro-batch"))
            found = tables.save(result, "data", batch_id)
            tables.save(after, "carried", batch_id)
        if deliver:
            deliver(found, batch_id)
        tables.finish(session, batch_id)

    runner.run_until_drained(stream.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def results(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The results of all micro-batches of :func:`run`."""
    rows = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(f"{out}/data")
    return rows.drop("batch_id")


def _together(before: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Carried and new rows; those carried come first by ``IS_NEW``."""
    rows = batch.withColumn(IS_NEW, F.lit(True))
    return rows if before is None else rows.unionByName(before.withColumn(IS_NEW, F.lit(False)), allowMissingColumns=True)


def _blocks(batch: DataFrame, block_rows: int) -> int | None:
    """No key is hot in a micro-batch that fits into one block."""
    return block_rows if batch.count() > block_rows else None


def _latest(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The last row of each key."""
    last = F.max_by(F.struct(*[c for c in rows.columns if c not in (key, IS_NEW)]), F.struct(IS_NEW, *order))
    return rows.groupBy(key).agg(last.alias("last")).select(key, "last.*")


def jump_flags(key: str = "sensor_id", order: Sequence[str] = ("line_no",), value: str = "temperature", block_rows: int = DEFAULT_BLOCK_ROWS, **rule) -> Step:
    """Every row with its previous value and the alert flag, as
    :func:`keyflow.operators.alerts.jump_flags`."""

    def step(before: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = _together(before, batch)
        flagged = alerts.jump_flags(rows, key, [IS_NEW, *order], value, block_rows=_blocks(batch, block_rows), **rule)
        return flagged.where(IS_NEW).drop(IS_NEW), _latest(rows, key, order)

    return step


def jump_alerts(value: str = "temperature", **rule) -> Step:
    """Only the alerting rows, with ``previous`` and ``current``."""
    flags = jump_flags(value=value, **rule)

    def step(before: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        flagged, after = flags(before, batch)
        return flagged.where("is_alert").withColumnRenamed(value, "current").drop("is_alert"), after

    return step


def running_min(
    key: str = "sensor_id",
    order: Sequence[str] = ("line_no",),
    value: str = "temperature",
    output: str = "min_temperature",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Step:
    """Every row with the smallest value of its key so far."""

    def step(before: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = _together(before, batch)
        found = running.running_min(rows, key, [IS_NEW, *order], value, output, _blocks(batch, block_rows))
        return found.where(IS_NEW).drop(IS_NEW), rows.groupBy(key).agg(F.min(value).alias(value))

    return step


def running_count(
    key: str = "word", order: Sequence[str] = ("line_id", "position"), output: str = "cnt", block_rows: int = DEFAULT_BLOCK_ROWS
) -> Step:
    """Every row with the number of rows of its key so far."""

    def step(before: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = _together(before, batch.withColumn("_count", F.lit(1).cast("long")))
        counts = {output: ("sum", F.col("_count"))}
        found = running_scan(rows, [key], [IS_NEW, *order], counts, block_rows=_blocks(batch, block_rows))
        return found.where(IS_NEW).drop(IS_NEW, "_count"), rows.groupBy(key).agg(F.sum("_count").alias("_count"))

    return step


def without_copies(before: DataFrame | None, batch: DataFrame, key: str, id_col: str) -> DataFrame:
    """Rows above the last ``id_col`` of their key; others came before."""
    if before is None:
        return batch
    last = before.select(F.col(key).alias("_key"), F.col(id_col).alias("_last"))
    known = batch.join(last, batch[key] == last["_key"], "left")
    return known.where(f"_last is null or {id_col} > _last").drop("_key", "_last")


def fraud_alerts(key: str = "account_id", id_col: str = "txn_id", block_rows: int = DEFAULT_BLOCK_ROWS, **rule) -> Step:
    """Small-then-large alerts over payments that come in the order of ``id_col``.

    A payment that isn't above the account's last one is a redelivered copy and
    is passed over.  No watermark takes part, so none is too late to count.
    """

    def step(before: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows, blocks = _together(before, without_copies(before, batch, key, id_col)), _blocks(batch, block_rows)
        return alerts.fraud_alerts(rows, key, [IS_NEW, id_col], id_col=id_col, block_rows=blocks, **rule), _latest(rows, key, [id_col])

    return step


def payment_flags(clock: str = "ts", block_rows: int = DEFAULT_BLOCK_ROWS, **rule) -> Step:
    """What became of the flags that small payments set on their accounts, as
    :func:`keyflow.operators.alerts.payment_flags`.

    A flag without a successor so far is ``open``; another row with the same
    ``txn_id`` follows when it ends.  ``clock`` is the time that limits a flag.
    """

    def step(before: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        fresh = without_copies(before, batch, "account_id", "txn_id").dropDuplicates(["txn_id"])
        rows = _together(before, fresh)
        ended = alerts.payment_flags(rows, [IS_NEW, "txn_id"], clock, block_rows=_blocks(batch, block_rows), **rule)
        after = _latest(rows, "account_id", ["txn_id"])
        still_open = alerts.open_flags(_latest(fresh.withColumn(IS_NEW, F.lit(True)), "account_id", ["txn_id"]), ended.schema, **rule)
        return ended.unionByName(still_open), after

    return step


def count_changelog(
    key: str = "id",
    value: str = "temperature",
    order: Sequence[str] = ("broker_ts", "kafka_partition", "kafka_offset"),
    source_cols: Sequence[str] = ("kafka_partition", "kafka_offset"),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Step:
    """Retractions and additions of a count per key, as
    :func:`keyflow.operators.aggregates.count_changelog`."""

    def step(before: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        counted = F.col(value).isNotNull().cast("long")
        rows = _together(before, batch.where(F.col(key).isNotNull()).select(key, *order, counted.alias("_count")))
        found = aggregates.count_changes(rows, key, "_count", [IS_NEW, *order], [IS_NEW, *source_cols], _blocks(batch, block_rows))
        return found.where(IS_NEW).drop(IS_NEW), rows.groupBy(key).agg(F.sum("_count").alias("_count"))

    return step
