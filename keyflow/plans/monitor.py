"""A long-lived watch over the sensor line feed.

Each micro-batch adds to four tables of the run folder, in a folder named after
its number: ``lines`` (typed readings, and the quarantine of invalid lines),
``alerts`` (temperature jumps) and ``status`` (one row per sensor so far).  It
starts from the status that the batch before left, and a batch that is replayed
writes the same again, so a stopped job goes on with nothing lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import alerts, ingest
from keyflow.session import new_output_dir, temporary_tables
from keyflow.sinks import files
from keyflow.sources.tables import stream_table
from keyflow.streaming import runner
from keyflow.streaming.carry import BatchTables

STATUS = (
    "sensor_id STRING, readings BIGINT, last_line_no BIGINT, last_temperature DOUBLE, "
    "min_temperature DOUBLE, max_temperature DOUBLE, jumps BIGINT"
)
STATUS_COLUMNS = [column.split()[0] for column in STATUS.split(", ")]
LINES = "line_no BIGINT, sensor_id STRING, temperature DOUBLE, value STRING, reason STRING, outcome STRING"
ALERTS = "sensor_id STRING, line_no BIGINT, previous DOUBLE, current DOUBLE"


def new_alerts(status: DataFrame, readings: DataFrame) -> DataFrame:
    """Jumps among ``readings``, each sensor going on from its last reading."""
    last = status.select("sensor_id", F.col("last_line_no").alias("line_no"), F.col("last_temperature").alias("temperature"))
    rows = last.withColumn("_old", F.lit(True)).union(
        readings.select("sensor_id", "line_no", "temperature", F.lit(False).alias("_old"))
    )
    return alerts.jump_alerts(rows).where("not _old").select("sensor_id", "line_no", "previous", "current")


def new_status(status: DataFrame, readings: DataFrame, jumps: DataFrame) -> DataFrame:
    """``status`` brought up to date with later readings and their alerts."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    value, nothing = F.col("temperature"), F.lit(None)
    rows = (
        status.union(readings.select("sensor_id", one, "line_no", value, value, value, none))
        .union(jumps.select("sensor_id", none, nothing, nothing, nothing, nothing, one))
    )
    return rows.groupBy("sensor_id").agg(
        F.sum("readings").alias("readings"),
        F.max("last_line_no").alias("last_line_no"),
        F.max_by("last_temperature", "last_line_no").alias("last_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("jumps").alias("jumps"),
    )


def sensor_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Current status of every sensor with a valid reading: readings so far,
    the last one, the smallest and largest temperature and the number of jumps.

    The job takes in what has arrived and ends; called again with the same
    ``run_dir`` it goes on from there.  With ``every``, such as "1 minute", it
    looks for new lines at that interval until its query is stopped.
    """
    out = run_dir.rstrip("/") if run_dir else new_output_dir(spark, "sensor-monitor")
    tables = BatchTables(out, "status")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = lambda name, number=batch_id: tables.path(name, number)
        before = session.read.schema(STATUS).parquet(folder("status", batch_id - 1)) if batch_id else session.createDataFrame([], STATUS)
        files.write_with_quarantine(
            ingest.parse_positional(batch), folder("lines"), ["line_no", "sensor_id", "temperature"], ["value"], "overwrite"
        )
        readings = session.read.schema(LINES).parquet(folder("lines")).where("outcome = 'valid'")
        with temporary_tables(session):
            new_alerts(before, readings).write.mode("overwrite").parquet(folder("alerts"))
        jumps = session.read.schema(ALERTS).parquet(folder("alerts"))
        new_status(before, readings, jumps).write.mode("overwrite").parquet(folder("status"))
        tables.finish(session, batch_id)

    writer = stream_table(spark, data_dir, "reading_lines", max_files_per_trigger).writeStream.foreachBatch(deliver)
    if every:
        runner.start_continuous(writer, f"{out}/checkpoint", every).awaitTermination()
    else:
        runner.run_until_drained(writer, f"{out}/checkpoint")
    status = spark.read.schema(f"{STATUS}, batch_id BIGINT").parquet(f"{out}/status")
    latest = status.agg(F.max("batch_id")).first()[0]
    return status.where(F.col("batch_id") == latest).select(*STATUS_COLUMNS)
