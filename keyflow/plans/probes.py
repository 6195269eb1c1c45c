"""Sensor readings next to what the sensor's probe last said.

Both feeds are read as one stream, and either may run ahead.  A reading is held
back until the probe feed has passed its time, as an earlier probe line could
still arrive until then.  Of the probe lines, those are kept that a reading
may still need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import ingest
from keyflow.operators.asof import latest_before
from keyflow.session import new_output_dir, store, temporary_tables
from keyflow.sources.tables import read_table, stream_table
from keyflow.streaming import runner
from keyflow.streaming.carry import BatchTables

ROW = "feed STRING, sensor_id STRING, at BIGINT, id BIGINT, temperature DOUBLE"
CLOCK = "reading BIGINT, probe BIGINT"
MATCHED = "line_no BIGINT, sensor_id STRING, temperature DOUBLE, probe_seq BIGINT, probe_temperature DOUBLE"


def _feeds(lines: DataFrame, probe_lines: DataFrame) -> DataFrame:
    """Valid rows of both feeds in the columns of ``ROW``; ``at`` is in
    microseconds."""
    readings = ingest.rows_where(
        ingest.parse_positional(lines), True,
        [F.lit("reading").alias("feed"), "sensor_id", F.unix_micros("received_at").alias("at"), F.col("line_no").alias("id"), "temperature"],
    )
    cut = ingest.rows_where(ingest.parse_prefixed(probe_lines), True, ["sensor_id", "emitted_at", "seq", "temperature"])
    probes = ingest.numeric_probe_readings(cut).select(
        F.lit("probe").alias("feed"), "sensor_id", F.unix_micros("emitted_at").alias("at"), F.col("seq").alias("id"),
        F.col("temperature_value").alias("temperature"),
    )
    return readings.union(probes)


def _matched(readings: DataFrame, probes: DataFrame) -> DataFrame:
    """Each of the stored ``readings`` with the latest of the stored ``probes``."""
    said = probes.select("sensor_id", "at", "id", "temperature")
    found = latest_before(readings.drop("feed"), said, "sensor_id", ("at", "id"), ("at", "id"), "probe", is_stored=True)
    return found.select(
        F.col("id").alias("line_no"), "sensor_id", "temperature",
        F.col("probe.id").alias("probe_seq"), F.col("probe.temperature").alias("probe_temperature"),
    )


def readings_with_probe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows as :func:`readings_with_probe`, from both tables at once."""
    rows = store(_feeds(read_table(spark, data_dir, "reading_lines"), read_table(spark, data_dir, "probe_lines")), "feeds")
    return _matched(rows.where("feed = 'reading'"), rows.where("feed = 'probe'"))


def readings_with_probe(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
    end_of_input: bool = True,
) -> DataFrame:
    """Every valid reading with the latest probe reading of the same sensor up to
    its arrival, null without one.

    With ``end_of_input`` the result also has the readings still held back;
    without it they wait for the next call with this ``run_dir``.
    """
    out = run_dir or new_output_dir(spark, "readings-with-probe")
    tables = BatchTables(out, "held", "probes", "clock")

    def state(session: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        return session.read.schema(schema).parquet(tables.path(name, batch_id)) if batch_id >= 0 else session.createDataFrame([], schema)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with temporary_tables(session):
            rows = store(batch, "feeds")
            passed = lambda feed: F.max(F.when(F.col("feed") == feed, F.col("at"))).alias(feed)
            now = rows.agg(passed("reading"), passed("probe")).union(state(session, "clock", batch_id - 1, CLOCK))
            clock = tables.save(now.agg(F.max("reading").alias("reading"), F.max("probe").alias("probe")), "clock", batch_id).first()

            readings = state(session, "held", batch_id - 1, ROW).union(rows.where("feed = 'reading'"))
            probes = state(session, "probes", batch_id - 1, ROW).union(rows.where("feed = 'probe'"))
            final = F.coalesce(F.col("at") < F.lit(clock["probe"]).cast("long"), F.lit(False))
            tables.save(_matched(readings.where(final), probes), "data", batch_id)
            held = tables.save(readings.where(~final), "held", batch_id)

            # No later reading is older than this; of the probe lines up to then
            # only each sensor's last one can still be asked for.
            oldest = held.agg(F.least(F.min("at"), F.lit(clock["reading"]).cast("long"))).first()[0]
            before = F.coalesce(F.col("at") <= F.lit(oldest).cast("long"), F.lit(False))
            last = F.max_by(F.struct(*probes.columns), F.struct("at", "id")).alias("last")
            needed = probes.where(before).groupBy("sensor_id").agg(last).select("last.*").union(probes.where(~before))
            tables.save(needed, "probes", batch_id)
        tables.finish(session, batch_id)

    stream = lambda name: stream_table(spark, data_dir, name, max_files_per_trigger)
    feeds = _feeds(stream("reading_lines"), stream("probe_lines"))
    runner.run_until_drained(feeds.writeStream.foreachBatch(deliver), f"{out}/checkpoint")
    found = spark.read.schema(f"{MATCHED}, batch_id BIGINT").parquet(f"{out}/data").drop("batch_id")
    if not end_of_input:
        return found
    latest = spark.read.schema(f"{CLOCK}, batch_id BIGINT").parquet(f"{out}/clock").agg(F.max("batch_id")).first()[0]
    return found.union(_matched(state(spark, "held", latest, ROW), state(spark, "probes", latest, ROW)))
