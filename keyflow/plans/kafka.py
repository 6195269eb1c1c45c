"""Jobs over the Kafka sensor topic.

The plans read the topic's archive table; :func:`keyflow.sources.kafka.
read_kafka_stream` yields the same columns from a live subscription, and
every operator used here accepts either.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import aggregates, ingest
from keyflow.session import new_output_dir
from keyflow.sinks import documents, files, jdbc
from keyflow.sinks.kafka import csv_payloads, csv_value, each_once, identified_payloads, write_kafka, write_topic_folder
from keyflow.sources.files import read_csv_table
from keyflow.sources.kafka import KafkaSettings, kafka_values
from keyflow.sources.tables import read_table, stream_table
from keyflow.streaming import carry, runner

SENSOR_TABLE = "sensor_csv"
SENSOR_FILTER_SQL = f"SELECT kafka_partition, kafka_offset, id, temperature FROM {SENSOR_TABLE} WHERE id = :sensor"
CHANGELOG = "kafka_partition INT, kafka_offset BIGINT, id STRING, cnt BIGINT, is_add BOOLEAN"
DEFAULT_SENSOR = "sensor_id:500500"


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_topic")


def topic_stream(
    spark: SparkSession,
    data_dir: str,
    source: KafkaSettings | None = None,
) -> DataFrame:
    """The sensor topic as a stream: a live subscription when ``source`` is
    given, otherwise the topic archive kept in ``data_dir``."""
    if source is not None:
        return source.read_stream(spark)
    return stream_table(spark, data_dir, "sensor_topic")


def ingest_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from labelled payloads (labels ignored)."""
    return ingest.ingest_labelled(_topic(spark, data_dir))


def ingest_labelled_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic, writing typed readings and the quarantine in one pass,
    and return the quarantine: records that are not labelled readings."""
    out = new_output_dir(spark, "labelled-readings")
    _, rejected = files.write_with_quarantine(
        ingest.parse_labelled(_topic(spark, data_dir)),
        out,
        ["kafka_partition", "kafka_offset", "sensor_id", "epoch", "temperature"],
        ["kafka_partition", "kafka_offset", "payload"],
    )
    return files.read_outcome(
        spark, rejected, ["kafka_partition", "kafka_offset", "payload", "reason"],
        "kafka_partition INT, kafka_offset BIGINT, payload STRING, reason STRING",
    )


def register_sensor_table(
    spark: SparkSession,
    data_dir: str,
    name: str = SENSOR_TABLE,
) -> DataFrame:
    """Register the topic as a CSV table of three text columns under ``name``."""
    table = aggregates.kafka_csv_table(_topic(spark, data_dir))
    table.createOrReplaceTempView(name)
    return spark.table(name)


def kafka_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as a table ``id, timestamp, temperature`` with labels kept."""
    table = register_sensor_table(spark, data_dir)
    return table.select("kafka_partition", "kafka_offset", "id", "timestamp", "temperature")


def kafka_sensor_filter(
    spark: SparkSession,
    data_dir: str,
    sensor: str = DEFAULT_SENSOR,
    source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """One sensor's records by an equality filter, appended as they arrive."""
    table = aggregates.kafka_csv_table(topic_stream(spark, data_dir, source))
    selected = table.where(F.col("id") == F.lit(sensor)).select(
        "kafka_partition", "kafka_offset", "id", "temperature"
    )
    data, checkpoint = runner.stream_folders(spark, "sensor-filter", run_dir)
    runner.append_to_parquet(selected, data, checkpoint)
    return spark.read.schema(
        "kafka_partition INT, kafka_offset BIGINT, id STRING, temperature STRING"
    ).parquet(data)


def kafka_sensor_filter_sql(
    spark: SparkSession,
    data_dir: str,
    sensor: str = DEFAULT_SENSOR,
    stream: bool = False,
    source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """The same selection as SQL over the registered table; the literal is a
    named query parameter.

    With ``stream`` the registered table is the streamed topic, the query
    result is a stream, and it is appended to an output as records arrive.
    """
    if not stream:
        register_sensor_table(spark, data_dir)
        return spark.sql(SENSOR_FILTER_SQL, args={"sensor": sensor})
    aggregates.kafka_csv_table(topic_stream(spark, data_dir, source)).createOrReplaceTempView(SENSOR_TABLE)
    selected = spark.sql(SENSOR_FILTER_SQL, args={"sensor": sensor})
    data, checkpoint = runner.stream_folders(spark, "sensor-filter-sql", run_dir)
    runner.append_to_parquet(selected, data, checkpoint)
    return spark.read.schema(
        "kafka_partition INT, kafka_offset BIGINT, id STRING, temperature STRING"
    ).parquet(data)


def kafka_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing records: source key bytes and the CSV text of id, temperature."""
    table = aggregates.kafka_csv_table(_topic(spark, data_dir))
    return table.select(
        "kafka_partition",
        "kafka_offset",
        F.col("msg_key").alias("out_key"),
        csv_value(["id", "temperature"]).alias("out_value"),
    )


def send_payloads(
    spark: SparkSession, data_dir: str, write: Callable[[DataFrame], None], source: KafkaSettings | None = None,
    run_dir: str | None = None, max_files_per_trigger: int | None = None,
) -> None:
    """Stream the payloads of :func:`kafka_payloads` to ``write``, which appends
    ``key, value, headers`` records to a topic, for example with
    :func:`keyflow.sinks.kafka.write_kafka`.  A micro-batch that fails is written
    again in full by the next call with the same ``run_dir``."""
    stream = source.read_stream(spark) if source else stream_table(spark, data_dir, "sensor_topic", max_files_per_trigger)
    records = identified_payloads(aggregates.kafka_csv_table(stream), ["id", "temperature"])
    _, checkpoint = runner.stream_folders(spark, "send-payloads", run_dir)
    runner.run_until_drained(records.writeStream.foreachBatch(lambda batch, _: write(batch)), checkpoint)


def receive_payloads(spark: SparkSession, outgoing: DataFrame, run_dir: str | None = None, delay: str = "1 day") -> DataFrame:
    """What :func:`send_payloads` has written, each record once however often it
    was repeated.  ``outgoing`` is a stream of the topic, headers included."""
    data, checkpoint = runner.stream_folders(spark, "receive-payloads", run_dir)
    runner.append_to_parquet(each_once(outgoing, delay), data, checkpoint)
    return spark.read.schema(
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, out_key BINARY, out_value BINARY"
    ).parquet(data)


def kafka_typed_projection(
    spark: SparkSession,
    data_dir: str,
    source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Stream the topic, parse payloads and append ``sensor_id, temperature``."""
    typed = ingest.ingest_labelled(topic_stream(spark, data_dir, source))
    projected = typed.select("kafka_partition", "kafka_offset", "sensor_id", "temperature")
    data, checkpoint = runner.stream_folders(spark, "typed-projection", run_dir)
    runner.append_to_parquet(projected, data, checkpoint)
    return spark.read.schema(
        "kafka_partition INT, kafka_offset BIGINT, sensor_id STRING, temperature DOUBLE"
    ).parquet(data)


def kafka_sensor_values(
    spark: SparkSession,
    data_dir: str,
    source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Every record's value as a text line, delivered from the earliest offset."""
    values = kafka_values(topic_stream(spark, data_dir, source))
    data, checkpoint = runner.stream_folders(spark, "sensor-values", run_dir)
    runner.append_to_parquet(values, data, checkpoint)
    return spark.read.schema("kafka_partition INT, kafka_offset BIGINT, value STRING").parquet(data)


def sensor_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retractions and additions of the per-id count of non-null temperatures,
    in broker order."""
    table = aggregates.kafka_csv_table(_topic(spark, data_dir))
    return aggregates.count_changelog(table)


def sensor_count_changelog_stream(
    spark: SparkSession, data_dir: str, source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """The same changelog over the topic stream: each id's count is carried
    on between micro-batches, and retractions and additions are appended as
    they happen."""
    table = aggregates.kafka_csv_table(topic_stream(spark, data_dir, source))
    out = run_dir or new_output_dir(spark, "count-changelog-stream")
    carry.run(table, out, carry.count_changelog())
    return carry.results(spark, out, CHANGELOG)


def sensors_per_count(
    spark: SparkSession, data_dir: str, source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """How many sensors have sent how many temperatures, kept current from the
    changelog of the counts: a sensor leaves the group of its old count and
    enters that of the new one.  Groups that are now empty are delivered once
    more, with 0 sensors."""
    out = run_dir or new_output_dir(spark, "sensors-per-count")
    sensor_count_changelog_stream(spark, data_dir, source, f"{out}/changelog")
    changes = spark.readStream.schema(f"{CHANGELOG}, batch_id BIGINT").parquet(f"{out}/changelog/data")
    groups = aggregates.changelog_totals(changes, ["cnt"], {"sensors": F.lit(1)})
    data, checkpoint = runner.stream_folders(spark, "sensors-per-count", out)
    runner.write_updates(groups, data, checkpoint)
    return runner.current_rows(spark, checkpoint, ["sensors"]).where("sensors > 0")


def sensor_topic_mirror(
    spark: SparkSession, data_dir: str, source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """The latest message of every key, as a compacted topic keeps it.

    Per partition, the greatest offset decides.  A message without payload
    deletes its key until a later payload brings it back; messages without a
    key are passed over.  Deleted keys stay in the stream's state, as a reader
    may still have to learn of the deletion.
    """
    keyed = topic_stream(spark, data_dir, source).where("msg_key is not null")
    latest = F.max(F.struct("kafka_offset", "broker_ts", "msg_value"))
    table = keyed.groupBy("topic", "kafka_partition", "msg_key").agg(latest.alias("latest"))
    data, checkpoint = runner.stream_folders(spark, "topic-mirror", run_dir)
    runner.write_updates(table, data, checkpoint)
    rows = runner.current_rows(spark, checkpoint, ["latest"]).where("latest.msg_value is not null")
    return rows.select("topic", "kafka_partition", "latest.kafka_offset", "latest.broker_ts", "msg_key", "latest.msg_value")


def sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null id, the rows whose temperature field is not null."""
    return aggregates.non_null_counts(aggregates.kafka_csv_table(_topic(spark, data_dir)))


COUNT_DOCUMENTS_TABLE = "SENSOR_COUNT_DOCS"


def sensor_count_documents(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    table: str = COUNT_DOCUMENTS_TABLE,
    source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Keep one ``{"id":..,"cnt":..}`` document per sensor id in a keyed store,
    replaced after every micro-batch of the topic stream.

    The store is a folder of the run, or ``table`` of the database at ``url``,
    made by :func:`keyflow.sinks.documents.create_store`.
    """
    counts = aggregates.non_null_counts(
        aggregates.kafka_csv_table(topic_stream(spark, data_dir, source))
    )
    docs = aggregates.count_documents(counts)
    out = run_dir or new_output_dir(spark, "count-documents")
    return documents.keep_documents(docs, out, "id", url, table, properties)


def _kafka_jump_alerts_job(spark: SparkSession, data_dir: str, source: KafkaSettings | None, run_dir: str | None = None) -> str:
    parsed = ingest.parse_labelled(topic_stream(spark, data_dir, source))
    out = run_dir or new_output_dir(spark, "kafka-jump-alerts")
    quarantine = ingest.rows_where(
        parsed, False, ["kafka_partition", "kafka_offset", "payload", F.col(ingest.REASON).alias("reason")]
    )
    readings = ingest.rows_where(
        parsed, True, ["sensor_id", "broker_ts", "kafka_partition", "kafka_offset", "temperature"]
    )
    runner.append_to_parquet(quarantine, f"{out}/quarantine", f"{out}/quarantine-checkpoint")
    carry.run(readings, f"{out}/alerts", carry.jump_alerts(order=("broker_ts", "kafka_partition", "kafka_offset")))
    return out


def kafka_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Jump alerts straight from the topic, per sensor in broker order; bad
    payloads are quarantined by a second query on the same stream."""
    out = _kafka_jump_alerts_job(spark, data_dir, source, run_dir)
    return carry.results(
        spark, f"{out}/alerts", "sensor_id STRING, kafka_partition INT, kafka_offset BIGINT, previous DOUBLE, current DOUBLE"
    )


def kafka_jump_alerts_rejects(
    spark: SparkSession,
    data_dir: str,
    source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """The quarantine written by the Kafka jump-alert job: records that are
    not labelled readings, with the reason."""
    out = _kafka_jump_alerts_job(spark, data_dir, source, run_dir)
    return spark.read.schema(
        "kafka_partition INT, kafka_offset BIGINT, payload STRING, reason STRING"
    ).parquet(f"{out}/quarantine")


def kafka_projection_fanout(
    spark: SparkSession,
    data_dir: str,
    source: KafkaSettings | None = None,
    sink: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Project ``id, temperature`` from the streamed topic table and deliver each
    micro-batch to a CSV folder and to an outgoing topic; read both back.

    With no ``sink`` settings the outgoing records are kept in a folder laid
    out like the topic.  A replayed batch overwrites its own CSV folder, so
    the folder never holds a row twice; Kafka delivery is at-least-once.
    """
    table = aggregates.kafka_csv_table(topic_stream(spark, data_dir, source))
    projected = table.select("msg_key", "id", "temperature")
    out = run_dir or new_output_dir(spark, "projection-fanout")
    csv_dir, topic_dir = f"{out}/csv", f"{out}/topic"

    def to_topic(df: DataFrame, batch_id: int) -> None:
        records = csv_payloads(df, ["id", "temperature"])
        if sink is None:
            write_topic_folder(records, f"{topic_dir}/batch_id={batch_id}")
        else:
            write_kafka(records, sink.bootstrap_servers, sink.topic, sink.options)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        files.fan_out(
            batch,
            {
                "csv": lambda df: files.write_csv(
                    df.select("id", "temperature"), f"{csv_dir}/batch_id={batch_id}", mode="overwrite"
                ),
                "kafka": lambda df: to_topic(df, batch_id),
            },
        )

    runner.run_until_drained(projected.writeStream.foreachBatch(deliver), f"{out}/checkpoint")
    csv_back = files.read_csv_exact(spark, csv_dir, "id STRING, temperature STRING")
    if sink is None:
        topic_back = spark.read.schema("key BINARY, value BINARY").parquet(topic_dir)
    else:
        topic_back = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("subscribe", sink.topic)
            .option("startingOffsets", "earliest")
            .load()
        )
    from_topic = topic_back.select(
        F.from_csv(F.col("value").cast("string"), "id STRING, temperature STRING",
                   aggregates.PAYLOAD_CSV_OPTIONS).alias("r")
    ).select("r.*")
    return csv_back.select(F.lit("csv").alias("sink"), "id", "temperature").unionByName(
        from_topic.select(F.lit("kafka").alias("sink"), "id", "temperature")
    )


SENSOR_COUNT_TABLE = "SENSOR_COUNT"
SENSOR_COUNT_VIEW = "sensor_count_target"
MAX_ID_LENGTH = 20


def sensor_count_jdbc_upsert(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    table: str = SENSOR_COUNT_TABLE,
    source: KafkaSettings | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Keep the per-id count of non-null temperatures in a relational table.

    The target is declared to Spark in DDL over the existing database table;
    every micro-batch's updated counts are merged by id.  Ids longer than
    the column allows are written to a report folder instead.
    """
    if url is None:
        url, properties = jdbc.embedded_database(f"sensors_{uuid.uuid4().hex[:12]}")
        columns = f'"id" VARCHAR({MAX_ID_LENGTH}) NOT NULL, "cnt" BIGINT NOT NULL'
        jdbc.execute(spark, url, [f"CREATE TABLE {table} ({columns})"], properties)
    target = jdbc.declare_table(spark, SENSOR_COUNT_VIEW, url, table, properties)
    counts = aggregates.non_null_counts(
        aggregates.kafka_csv_table(topic_stream(spark, data_dir, source))
    )
    out = run_dir or new_output_dir(spark, "sensor-count-jdbc")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fits = F.length("id") <= MAX_ID_LENGTH
            jdbc.upsert(batch.where(fits), url, table, ["id"], properties,
                        column_types=f"id VARCHAR({MAX_ID_LENGTH})", exact_text_keys=["id"])
            batch.where(~fits).write.mode("overwrite").parquet(f"{out}/too_long/batch_id={batch_id}")
        finally:
            batch.unpersist()

    runner.run_until_drained(
        counts.writeStream.outputMode("update").foreachBatch(deliver), f"{out}/checkpoint"
    )
    return target.select("id", "cnt")


def csv_sensor_table(
    spark: SparkSession,
    csv_path: str,
    name: str = "sensor_csv_file",
    run_dir: str | None = None,
) -> DataFrame:
    """Read a headerless CSV file of labelled sensor lines as a table of three
    text columns (declared schema), register it, and emit it as an append
    stream; returns what the stream delivered."""
    read_csv_table(spark, csv_path).createOrReplaceTempView(name)
    stream = read_csv_table(spark, csv_path, stream=True)
    data, checkpoint = runner.stream_folders(spark, "csv-sensor-table", run_dir)
    runner.append_to_parquet(stream, data, checkpoint)
    return spark.read.schema("id STRING, timestamp STRING, temperature STRING").parquet(data)
