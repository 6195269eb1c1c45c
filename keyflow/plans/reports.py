"""Reports over whole feeds: quality, hourly summaries, silences, retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import ingest
from keyflow.operators.scan import running_scan
from keyflow.sources.tables import read_table


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per feed, day of arrival (UTC) and outcome: ``valid``, or the
    reason why the feed's ingestion rejects them."""
    feeds = [
        ("reading_lines", ingest.parse_positional, "received_at"),
        ("sensor_topic", ingest.parse_labelled, "broker_ts"),
        ("probe_lines", ingest.parse_prefixed, "emitted_at"),
        ("activity_lines", ingest.parse_activity, "received_at"),
    ]

    def counts(feed: str, parse, arrived: str) -> DataFrame:
        # Days since 1970 by UTC, whatever the session's time zone.
        day = F.date_from_unix_date(F.floor(F.unix_micros(arrived) / F.lit(86_400_000_000)).cast("int"))
        outcome = F.coalesce(ingest.REASON, F.lit("valid"))
        parsed = parse(read_table(spark, data_dir, feed))
        return parsed.groupBy(F.lit(feed).alias("feed"), day.alias("day"), outcome.alias("outcome")).agg(F.count("*").alias("lines"))

    return reduce(DataFrame.union, (counts(*feed) for feed in feeds))


def sensor_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite temperatures per sensor and hour of device time, from the line
    feed and the Kafka topic; a reading sent again counts once."""
    columns = ["sensor_id", "epoch", "temperature"]
    lines = ingest.ingest_positional(read_table(spark, data_dir, "reading_lines")).select(*columns)
    topic = ingest.ingest_labelled(read_table(spark, data_dir, "sensor_topic")).select(*columns)
    finite = F.abs("temperature") < float("inf")
    readings = lines.union(topic).where(finite).distinct()
    hour = F.expr("epoch div 3600 - if(epoch % 3600 < 0, 1, 0)")
    return readings.groupBy("sensor_id", hour.alias("hour")).agg(
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    )


def sensor_silence_alerts(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Periods of ``limit_seconds`` and more in which a sensor sent no valid
    reading; ``silent_until`` is null for a sensor that is still silent when
    the last line of the feed arrives."""
    lines = read_table(spark, data_dir, "reading_lines")
    parsed = ingest.parse_positional(lines)
    readings = ingest.rows_where(parsed, True, ["sensor_id", "line_no", "received_at"])
    silent = lambda since, until: until - F.unix_micros(since) >= limit_seconds * 1_000_000
    gaps = (
        running_scan(readings, ["sensor_id"], ["received_at", "line_no"], previous=["line_no", "received_at"])
        .where(F.col("has_previous") & silent("previous_received_at", F.unix_micros("received_at")))
        .select("sensor_id", F.col("previous_line_no").alias("line_no"), F.col("previous_received_at").alias("silent_from"), F.col("received_at").alias("silent_until"))
    )
    end = lines.agg(F.max(F.unix_micros("received_at"))).first()[0]
    last = readings.groupBy("sensor_id").agg(F.max(F.struct("received_at", "line_no")).alias("last"))
    still = last.where(silent("last.received_at", F.lit(end).cast("long"))).select(
        "sensor_id", "last.line_no", F.col("last.received_at").alias("silent_from"), F.lit(None).cast("timestamp").alias("silent_until")
    )
    return gaps.union(still)


def sensor_high_episodes(spark: SparkSession, data_dir: str, threshold: float = 20.0) -> DataFrame:
    """Unbroken runs of readings above ``threshold`` per sensor, with their length
    and peak; ``ended_at`` is null for a run that the sensor's last reading is in."""
    parsed = ingest.parse_positional(read_table(spark, data_dir, "reading_lines"))
    value = F.col("temperature")
    high = ((value > threshold) & ~F.isnan(value)).alias("high")
    readings = ingest.rows_where(parsed, True, ["sensor_id", "line_no", "received_at", "temperature", high])
    marked = running_scan(readings, ["sensor_id"], ["line_no"], previous=["high"])
    starts = (F.col("high") & ~F.coalesce("previous_high", F.lit(False))).cast("long")
    numbered = running_scan(marked, ["sensor_id"], ["line_no"], {"episode": ("sum", starts)})
    # Readings after a run and before the next one have the run's number too.
    in_run = lambda column: F.when(F.col("high"), column)
    peak = F.max(in_run(F.struct(value, -F.col("line_no"))))
    next_reading = F.min(F.when(~F.col("high"), F.struct("line_no", "received_at")))
    return (
        numbered.where("episode > 0")
        .groupBy("sensor_id", "episode")
        .agg(
            F.min(F.struct("line_no", "received_at")).alias("first"), F.max(in_run(F.col("line_no"))).alias("last_line_no"),
            next_reading.alias("next"), F.count_if("high").alias("readings"), peak.alias("peak"),
        )
        .select(
            "sensor_id", F.col("first.line_no").alias("first_line_no"), "last_line_no", F.col("first.received_at").alias("started_at"),
            F.col("next.received_at").alias("ended_at"), "readings", F.col("peak.temperature").alias("peak_temperature"),
            (-F.col("peak.col2")).alias("peak_line_no"),
        )
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first day were active a number of days later.

    Users are told apart by uid without surrounding blanks; lines whose day
    isn't a calendar date are left out."""
    rows = ingest.ingest_activity(read_table(spark, data_dir, "activity_lines"))
    # Parsed as a number of days, so no time zone takes part.
    date = F.when(F.col("dt").rlike(r"\A[0-9]{8}\z"), F.concat_ws("-", F.substring("dt", 1, 4), F.substring("dt", 5, 2), F.substring("dt", 7, 2)))
    days = rows.select(F.trim("uid").alias("uid"), date.try_cast("date").alias("day")).where("uid <> '' and day >= date'0001-01-01'").distinct()
    first = days.groupBy("uid").agg(F.min("day").alias("first_day"))
    after = F.date_diff("day", "first_day").alias("days_after")
    return days.join(first, "uid").groupBy("first_day", after).agg(F.count("*").alias("users"))


USER_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT trim(split_part(value, ',', 2), ' ') AS uid,
         try_strptime(split_part(value, ',', 3), '%Y%m%d')::DATE AS day
  FROM activity_lines
  WHERE regexp_full_match(split_part(value, ',', 3), '[0-9]{8}')
), named AS (
  SELECT uid, day, min(day) OVER (PARTITION BY uid) AS first_day
  FROM days WHERE uid <> '' AND day IS NOT NULL
)
SELECT first_day, (day - first_day)::INT AS days_after, count(*) AS users FROM named GROUP BY ALL
"""
