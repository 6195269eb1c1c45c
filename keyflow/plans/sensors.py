"""Jobs over positional sensor lines (``reading_lines``) and probe lines
(``probe_lines``): ingestion with quarantine, alerts, running aggregates,
routing, documents, file sinks and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import aggregates, alerts, ingest, routing, running
from keyflow.session import new_output_dir
from keyflow.sinks import documents, files
from keyflow.sources.kafka import kafka_values
from keyflow.sources.tables import read_table, stream_table
from keyflow.streaming import carry, runner

READING_SCHEMA = "line_no BIGINT, sensor_id STRING, epoch BIGINT, temperature DOUBLE"
READING_COLUMNS = ["line_no", "sensor_id", "epoch", "temperature"]
LINE_REJECT_COLUMNS = ["line_no", "value", "reason"]


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the positional lines (invalid lines skipped)."""
    return ingest.ingest_positional(read_table(spark, data_dir, "reading_lines"))


def _ingest_positional_tables(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    lines = read_table(spark, data_dir, "reading_lines")
    out = new_output_dir(spark, "readings")
    return files.write_with_quarantine(
        ingest.parse_positional(lines), out, READING_COLUMNS, ["line_no", "value"]
    )


def ingest_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse positional lines, write the typed table and its quarantine in one
    pass, and return the typed table."""
    valid, _ = _ingest_positional_tables(spark, data_dir)
    return files.read_outcome(spark, valid, READING_COLUMNS, READING_SCHEMA)


def ingest_positional_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the same job: lines that do not parse, with a reason."""
    _, rejected = _ingest_positional_tables(spark, data_dir)
    return files.read_outcome(
        spark, rejected, LINE_REJECT_COLUMNS, "line_no BIGINT, value STRING, reason STRING"
    )


def jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that differ by 10 degrees or more from the sensor's previous
    reading in line order; a first reading is compared with 0.0."""
    out = alerts.jump_alerts(valid_readings(spark, data_dir))
    return out.select("sensor_id", "line_no", "previous", "current")


def jump_alerts_no_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts where a sensor's first reading never alerts."""
    out = alerts.jump_alerts(valid_readings(spark, data_dir), initial=None)
    return out.select("sensor_id", "line_no", "previous", "current")


def jump_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading with its previous temperature and the alert flag."""
    out = alerts.jump_flags(valid_readings(spark, data_dir))
    return out.select("sensor_id", "line_no", "temperature", "previous", "is_alert")


def jump_alerts_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts with each sensor's readings in device-time order
    ``(epoch, line_no)``, so buffered lines fall into place."""
    out = alerts.jump_alerts(valid_readings(spark, data_dir), order=("epoch", "line_no"))
    return out.select("sensor_id", "line_no", "epoch", "previous", "current")


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the running minimum temperature in line order."""
    out = running.running_min(valid_readings(spark, data_dir))
    return out.select("sensor_id", "line_no", "temperature", "min_temperature")


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the running maximum temperature in line order."""
    out = running.running_max(valid_readings(spark, data_dir))
    return out.select("sensor_id", "line_no", "temperature", "max_temperature")


def running_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum and maximum and the earliest reading holding each."""
    out = running.running_extremes(valid_readings(spark, data_dir))
    return out.select(
        "sensor_id", "line_no", "temperature", "min_temperature", "min_line_no",
        "max_temperature", "max_line_no",
    )


def route_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading labelled 'high' above 20 degrees, else 'low'."""
    out = routing.label_routes(valid_readings(spark, data_dir))
    return out.select("line_no", "sensor_id", "temperature", "route")


def route_select_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the 'high' branch of the routed readings."""
    routed = routing.label_routes(valid_readings(spark, data_dir))
    return routing.select_route(routed, "high").select("line_no", "sensor_id", "temperature")


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and route."""
    return routing.route_counts(routing.label_routes(valid_readings(spark, data_dir)))


def route_branches_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each route to its own folder in one pass and read all back."""
    routed = routing.label_routes(valid_readings(spark, data_dir))
    out = new_output_dir(spark, "routes")
    files.write_branches(routed.select("route", "line_no", "sensor_id", "temperature"), out)
    back = spark.read.schema(
        "line_no BIGINT, sensor_id STRING, temperature DOUBLE, route STRING"
    ).parquet(out)
    return back.select("route", "line_no", "sensor_id", "temperature")


def keyed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw sensor id, the lines that carry a temperature field."""
    return aggregates.keyed_count(read_table(spark, data_dir, "reading_lines"))


LATEST_DOCUMENTS_TABLE = "LATEST_READING_DOCS"


def latest_reading_documents(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    table: str = LATEST_DOCUMENTS_TABLE,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Keep one JSON document per sensor with its latest reading (greatest
    line_no) in a keyed store, replaced after every micro-batch.

    The store is a folder of the run, or ``table`` of the database at ``url``,
    made by :func:`keyflow.sinks.documents.create_store`.  It keeps the
    temperature as its exact text as well, since not every database can hold
    NaN and infinities in a floating-point column.
    """
    readings = ingest.ingest_positional(stream_table(spark, data_dir, "reading_lines", max_files_per_trigger))
    docs = aggregates.latest_reading_documents(readings).withColumn(
        "temperature", F.col("temperature").cast("string")
    )
    out = run_dir or new_output_dir(spark, "latest-documents")
    stored = documents.keep_documents(docs, out, "sensor_id", url, table, properties)
    return stored.select(
        "sensor_id", "line_no", "epoch", F.col("temperature").cast("double").alias("temperature"), "doc"
    )


def sensor_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median temperature per sensor (rank error about 0.2% of its readings)."""
    return aggregates.median_approx(valid_readings(spark, data_dir))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed readings as headerless CSV and read them back with the
    declared schema, failing on malformed rows."""
    out = new_output_dir(spark, "readings-csv")
    files.write_csv(valid_readings(spark, data_dir), out)
    return files.read_csv_exact(spark, out, READING_SCHEMA)


def fan_out_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed readings to a Parquet folder and a CSV folder from one
    read of the input, then read both back tagged with the sink.

    The lines are parsed once into the Parquet folder; the CSV folder is
    written from that columnar copy.
    """
    out = new_output_dir(spark, "fan-out")
    csv_dir, parquet_dir = f"{out}/csv", f"{out}/parquet"
    parquet_back = files.parquet_then(
        spark,
        valid_readings(spark, data_dir),
        parquet_dir,
        READING_SCHEMA,
        {"csv": lambda df: files.write_csv(df, csv_dir)},
    )
    csv_back = files.read_csv_exact(spark, csv_dir, READING_SCHEMA)
    return csv_back.select(F.lit("csv").alias("sink"), *READING_COLUMNS).unionByName(
        parquet_back.select(F.lit("parquet").alias("sink"), *READING_COLUMNS)
    )


# ------------------------------------------------------------------ probes


def _ingest_prefixed_tables(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    lines = read_table(spark, data_dir, "probe_lines")
    out = new_output_dir(spark, "probe-readings")
    return files.write_with_quarantine(
        ingest.parse_prefixed(lines), out, ["seq", "sensor_id", "temperature"], ["seq", "value"]
    )


def ingest_prefixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe lines cut into sensor id and temperature text."""
    return ingest.ingest_prefixed(read_table(spark, data_dir, "probe_lines"))


def ingest_prefixed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the probe lines, writing the pairs and the quarantine in one pass,
    and return the quarantine: lines that cannot be cut, with a reason."""
    _, rejected = _ingest_prefixed_tables(spark, data_dir)
    return files.read_outcome(spark, rejected, ["seq", "value", "reason"], "seq BIGINT, value STRING, reason STRING")


def _numeric_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.numeric_probe_readings(ingest_prefixed(spark, data_dir))


def running_min_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe sensor, the running minimum of the temperature compared as text."""
    out = running.running_min(ingest_prefixed(spark, data_dir), order=("seq",))
    return out.select("sensor_id", "seq", "temperature", "min_temperature")


def running_min_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe sensor, the running numeric minimum of the temperature."""
    numeric = _numeric_probes(spark, data_dir).select(
        "sensor_id", "seq", F.col("temperature_value").alias("temperature")
    )
    out = running.running_min(numeric, order=("seq",))
    return out.select("sensor_id", "seq", "temperature", "min_temperature")


def route_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both routes of the numeric probe readings, each row tagged."""
    routed = routing.label_routes(_numeric_probes(spark, data_dir), value="temperature_value")
    return routed.select("route", "sensor_id", "seq", "temperature")


# ------------------------------------------------------------------ merges


def union_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional lines and decoded Kafka payloads merged into one line stream."""
    lines = read_table(spark, data_dir, "reading_lines").select("value")
    payloads = kafka_values(read_table(spark, data_dir, "sensor_topic")).select("value")
    return routing.union_lines({"reading_lines": lines, "sensor_topic": payloads})


def co_map_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional and probe readings mapped to one reading type and merged."""
    return routing.co_map(
        valid_readings(spark, data_dir),
        _numeric_probes(spark, data_dir),
        [F.lit("positional").alias("source"), F.col("line_no").alias("position"), "sensor_id", "temperature"],
        [F.lit("probe").alias("source"), F.col("seq").alias("position"), "sensor_id",
         F.col("temperature_value").alias("temperature")],
    )


def readings_union_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor from each feed and in total."""
    return routing.merged_counts(co_map_readings(spark, data_dir))


# ----------------------------------------------------------------- streams


def keyed_count_stream(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Per-sensor count of lines with a temperature, updated per micro-batch."""
    lines = stream_table(spark, data_dir, "reading_lines", max_files_per_trigger)
    counts = aggregates.keyed_count(lines)
    data, checkpoint = runner.stream_folders(spark, "keyed-count-stream", run_dir)
    runner.write_updates(counts, data, checkpoint)
    return runner.current_rows(spark, checkpoint, ["cnt"])


def running_min_stream(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Running per-sensor minimum over the line stream, one row per reading."""
    readings = ingest.ingest_positional(stream_table(spark, data_dir, "reading_lines", max_files_per_trigger))
    out = run_dir or new_output_dir(spark, "running-min-stream")
    carry.run(readings.drop("epoch"), out, carry.running_min())
    return carry.results(spark, out, "sensor_id STRING, line_no BIGINT, temperature DOUBLE, min_temperature DOUBLE")


def jump_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Jump alerts over the line stream, each sensor's last reading carried on."""
    readings = ingest.ingest_positional(stream_table(spark, data_dir, "reading_lines", max_files_per_trigger))
    out = run_dir or new_output_dir(spark, "jump-alerts-stream")
    carry.run(readings.drop("epoch"), out, carry.jump_alerts())
    return carry.results(spark, out, "sensor_id STRING, line_no BIGINT, previous DOUBLE, current DOUBLE")


def _readings_csv_stream_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None, run_dir: str | None = None) -> str:
    parsed = ingest.parse_positional(stream_table(spark, data_dir, "reading_lines", max_files_per_trigger))
    out = run_dir or new_output_dir(spark, "readings-csv-stream")
    csv_dir, quarantine = f"{out}/readings", f"{out}/quarantine"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        files.fan_out(
            batch,
            {
                "csv": lambda df: files.write_csv(
                    df.where(F.col(ingest.REASON).isNull()).select(*READING_COLUMNS),
                    f"{csv_dir}/batch_id={batch_id}",
                    mode="overwrite",
                ),
                "quarantine": lambda df: df.where(F.col(ingest.REASON).isNotNull())
                .select("line_no", "value", F.col(ingest.REASON).alias("reason"))
                .write.mode("overwrite")
                .parquet(f"{quarantine}/batch_id={batch_id}"),
            },
        )

    runner.run_until_drained(parsed.writeStream.foreachBatch(deliver), f"{out}/checkpoint")
    return out


def readings_csv_stream(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Parse the line stream; append readings to a CSV folder and rejects to a
    quarantine folder, each micro-batch exactly once."""
    out = _readings_csv_stream_job(spark, data_dir, max_files_per_trigger, run_dir)
    return files.read_csv_exact(spark, f"{out}/readings", READING_SCHEMA).select(*READING_COLUMNS)


def readings_csv_stream_rejects(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """The quarantine written by the streaming CSV job."""
    out = _readings_csv_stream_job(spark, data_dir, max_files_per_trigger, run_dir)
    return spark.read.schema("line_no BIGINT, value STRING, reason STRING").parquet(
        f"{out}/quarantine"
    ).select(*LINE_REJECT_COLUMNS)


def probe_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts over the numeric probe readings, per sensor in seq order,
    a first reading compared with 0.0."""
    numeric = _numeric_probes(spark, data_dir).select(
        "sensor_id", "seq", F.col("temperature_value").alias("temperature")
    )
    out = alerts.jump_alerts(numeric, order=("seq",))
    return out.select("sensor_id", "seq", "previous", "current")


def jump_flags_stream(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Every reading of the line stream with its previous temperature and the
    alert flag, for auditing the streaming rule against the batch one."""
    readings = ingest.ingest_positional(stream_table(spark, data_dir, "reading_lines", max_files_per_trigger))
    out = run_dir or new_output_dir(spark, "jump-flags-stream")
    carry.run(readings.drop("epoch"), out, carry.jump_flags())
    return carry.results(spark, out, "sensor_id STRING, line_no BIGINT, temperature DOUBLE, previous DOUBLE, is_alert BOOLEAN")


def route_counts_stream(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Readings per sensor and route kept current over the line stream: each
    micro-batch delivers the counts of the (sensor, route) pairs it touched."""
    readings = ingest.ingest_positional(stream_table(spark, data_dir, "reading_lines", max_files_per_trigger))
    counts = routing.route_counts(routing.label_routes(readings))
    data, checkpoint = runner.stream_folders(spark, "route-counts-stream", run_dir)
    runner.write_updates(counts, data, checkpoint)
    return runner.current_rows(spark, checkpoint, ["readings"])
