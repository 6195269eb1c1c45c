"""Kafka records as DataFrames.

Spark's Kafka source yields ``key, value, topic, partition, offset,
timestamp, timestampType``.  Topic archives kept as tables use the column
names ``msg_key, msg_value, topic, kafka_partition, kafka_offset,
broker_ts, ts_type``; :func:`kafka_records` maps either shape to the latter so
every job accepts a live subscription and an archive alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codec import decode_utf8

_FROM_SPARK_KAFKA = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "broker_ts",
    "timestampType": "ts_type",
}


# What one micro-batch takes from the topic unless the options say otherwise.
BATCH_RECORDS = "5000000"


def kafka_records(df: DataFrame) -> DataFrame:
    """Normalise Kafka columns to ``msg_key, msg_value, ... , ts_type``."""
    if "msg_value" in df.columns:
        return df
    return df.select(*[F.col(src).alias(dst) for src, dst in _FROM_SPARK_KAFKA.items()])


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; offsets are tracked in the query checkpoint."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in {"maxOffsetsPerTrigger": BATCH_RECORDS, **(options or {})}.items():
        reader = reader.option(key, value)
    return kafka_records(reader.load())


@dataclass(frozen=True)
class KafkaSettings:
    """Where a job subscribes or publishes: brokers, topic, start offsets and
    any further ``kafka.*`` options of Spark's Kafka connector."""

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "earliest"
    options: dict[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return read_kafka_stream(spark, self.bootstrap_servers, self.topic, self.starting_offsets, self.options)


def kafka_values(records: DataFrame) -> DataFrame:
    """Each record's value as text: ``kafka_partition, kafka_offset, value``.

    Invalid UTF-8 bytes become U+FFFD; tombstones give a ``null`` value.
    """
    records = kafka_records(records)
    return records.select(
        "kafka_partition",
        "kafka_offset",
        decode_utf8(F.col("msg_value")).alias("value"),
    )
