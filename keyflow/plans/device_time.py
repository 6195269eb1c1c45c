"""Jump alerts in device-time order over a stream.

Devices buffer readings, so lines arrive out of order.  A reading is held back
until no earlier one can still arrive: until the clock, the greatest arrival
time so far, is ``lateness_seconds`` past it.  What a micro-batch leaves behind
(held readings, the last released reading of each sensor, the clock) is stored
under its number and read by the next one, and a batch that is replayed writes
the same again.  Each batch runs the batch alert rule, hot sensors included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import alerts, ingest
from keyflow.operators.scan import running_scan
from keyflow.session import new_output_dir, temporary_tables
from keyflow.sources.tables import stream_table
from keyflow.streaming import runner
from keyflow.streaming.carry import BatchTables

READING = "sensor_id STRING, line_no BIGINT, epoch BIGINT, temperature DOUBLE"
ALERT = "sensor_id STRING, line_no BIGINT, epoch BIGINT, previous DOUBLE, current DOUBLE"
ALERT_COLUMNS = ["sensor_id", "line_no", "epoch", "previous", "current"]
CLOCK = "clock BIGINT"
FIRST_BATCH = -1
# Line numbers in a block; the clock is carried from block to block.
BLOCK_LINES = 100_000


def _state(spark: SparkSession, out: str, name: str, batch: int, schema: str) -> DataFrame:
    if batch == FIRST_BATCH:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/{name}/batch_id={batch}")


def _blocks(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_block", F.expr(f"line_no div {BLOCK_LINES}"))


def _block_clocks(lines: DataFrame) -> DataFrame:
    """The clock before the first line of each block, and after its last
    (``_after``)."""
    reached = _blocks(lines).groupBy("_block").agg(F.max(F.unix_micros("received_at")).alias("_at"))
    side = lambda after, at: F.struct(F.lit(after).alias("_after"), at.alias("_at"))
    sides = F.array(side(False, F.lit(None).cast("long")), side(True, F.col("_at")))
    marks = reached.select(F.lit(0).alias("_all"), "_block", F.inline(sides))
    return running_scan(marks, ["_all"], ["_block", "_after"], {"clock": ("max", F.col("_at"))})


def _timed(lines: DataFrame, clocks: DataFrame) -> DataFrame:
    """Parsed lines with the clock at each.  As a block has few lines, no task
    gets many, and the lines are sorted without a stored copy."""
    before = clocks.where("not _after").select(F.col("_block").alias("_of"), F.col("clock").alias("_before"))
    parsed = _blocks(ingest.parse_positional(lines))
    rows = parsed.join(before, parsed["_block"].eqNullSafe(before["_of"]), "left")
    arrival = F.greatest("_before", F.unix_micros("received_at"))
    return running_scan(rows, ["_block"], ["line_no"], {"clock": ("max", arrival)}, block_rows=None)


def _alerts(last: DataFrame, released: DataFrame) -> DataFrame:
    """Alerts among ``released`` readings, each sensor going on from ``last``."""
    rows = last.withColumn("_old", F.lit(True)).union(released.withColumn("_old", F.lit(False)))
    return alerts.jump_alerts(rows, order=("epoch", "line_no"), is_stored=True).where("not _old").select(*ALERT_COLUMNS)


def jump_alerts_device_time_stream(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
    end_of_input: bool = True,
    lateness_seconds: int = 12 * 3600,
) -> DataFrame:
    """Jump alerts over the line stream, each sensor's readings in the order of
    ``(epoch, line_no)``.

    Readings more than ``lateness_seconds`` behind the clock at their line go
    to the ``late`` folder of the run and are otherwise ignored.  With
    ``end_of_input`` the result also has the alerts among the readings still
    held; without it they stay held for the next call with this ``run_dir``.
    """
    out = run_dir or new_output_dir(spark, "device-time-alerts")
    tables = BatchTables(out, "arrived", "clock", "held", "last")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        session, before = batch.sparkSession, batch_id - 1
        save = lambda df, name: tables.save(df, name, batch_id)
        # Times are numbers throughout, so no time zone takes part.
        clock = F.lit(_state(session, out, "clock", before, CLOCK).agg(F.max("clock")).first()[0]).cast("long")
        with temporary_tables(session):
            clocks = _block_clocks(batch)
            # Whole seconds at or after the earliest time that still counts.
            oldest = lambda clock: clock / 1_000_000 - lateness_seconds
            columns = ["sensor_id", "line_no", "epoch", "temperature"]
            late = F.col("epoch") < F.ceil(oldest(F.greatest("clock", clock)))
            arrived = save(ingest.rows_where(_timed(batch, clocks), True, [*columns, late.alias("late")]), "arrived")
            now = save(clocks.agg(F.greatest(F.max("clock"), clock).alias("clock")), "clock").first()[0]

            save(arrived.where("late").select(*columns), "late")
            final = F.col("epoch") <= F.floor(oldest(F.lit(now)))
            pool = _state(session, out, "held", before, READING).union(arrived.where("not late").select(*columns))
            last = _state(session, out, "last", before, READING)
            save(_alerts(last, pool.where(final)), "alerts")
            save(pool.where(~final), "held")
            newest = F.max_by(F.struct(*columns), F.struct("epoch", "line_no")).alias("r")
            save(last.union(pool.where(final)).groupBy("sensor_id").agg(newest).select("r.*"), "last")
        tables.finish(session, batch_id)

    stream = stream_table(spark, data_dir, "reading_lines", max_files_per_trigger)
    runner.run_until_drained(stream.writeStream.foreachBatch(deliver), f"{out}/checkpoint")
    found = spark.read.schema(f"{ALERT}, batch_id BIGINT").parquet(f"{out}/alerts")
    if not end_of_input:
        return found.select(*ALERT_COLUMNS)
    latest = spark.read.schema(f"{CLOCK}, batch_id BIGINT").parquet(f"{out}/clock").agg(F.max("batch_id")).first()[0]
    still_held = _alerts(_state(spark, out, "last", latest, READING), _state(spark, out, "held", latest, READING))
    return found.select(*ALERT_COLUMNS).union(still_held)
