"""Readings, rejected lines and jump alerts of the line feed, published together.

Each micro-batch writes its part of every dataset, and last of all its entry in
``published``.  Readers only look at micro-batches that have one, so a failure
between two writes shows them nothing of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import ingest
from keyflow.session import new_output_dir, temporary_tables
from keyflow.sources.tables import stream_table
from keyflow.streaming import carry, runner

LINE = "line_no BIGINT, sensor_id STRING, temperature DOUBLE, reason STRING"
ALERT = "line_no BIGINT, sensor_id STRING, current DOUBLE"


def released(spark: SparkSession, run_dir: str) -> DataFrame:
    """All published rows: ``dataset`` (``readings``, ``rejects`` or ``alerts``),
    ``line_no, sensor_id, temperature, reason``."""
    read = lambda name, schema: spark.read.schema(f"{schema}, batch_id BIGINT").parquet(f"{run_dir}/{name}")
    last = read("published", "lines BIGINT").agg(F.max("batch_id")).first()[0]
    seen = F.col("batch_id") <= F.lit(last).cast("long")
    dataset = F.when(F.col("reason").isNull(), "readings").otherwise("rejects")
    lines = read("lines", LINE).where(seen).select(dataset.alias("dataset"), "line_no", "sensor_id", "temperature", "reason")
    alerts = read("alerts", ALERT).where(seen)
    return lines.union(alerts.select(F.lit("alerts"), "line_no", "sensor_id", "current", F.lit(None).cast("string")))


def sensor_release(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Publish what has arrived of the line feed, and return what readers see."""
    out = run_dir or new_output_dir(spark, "sensor-release")
    tables = carry.BatchTables(out, "carried")
    step = carry.jump_alerts()

    def deliver(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid = F.col(ingest.REASON).isNull()
        columns = [F.when(valid, F.col(c)).alias(c) for c in ("sensor_id", "temperature")]
        lines = tables.save(ingest.parse_positional(batch).select("line_no", *columns, F.col(ingest.REASON).alias("reason")), "lines", batch_id)
        with temporary_tables(session):
            before = session.read.parquet(tables.path("carried", batch_id - 1)) if batch_id else None
            alerts, after = step(before, lines.where("reason is null").drop("reason"))
            tables.save(alerts.select("line_no", "sensor_id", "current"), "alerts", batch_id)
            tables.save(after, "carried", batch_id)
        tables.save(lines.agg(F.count("*").alias("lines")), "published", batch_id)
        tables.finish(session, batch_id)

    stream = stream_table(spark, data_dir, "reading_lines", max_files_per_trigger)
    runner.run_until_drained(stream.writeStream.foreachBatch(deliver), f"{out}/checkpoint")
    return released(spark, out)
