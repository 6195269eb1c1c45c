"""Raw input tables, always read with a declared schema (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The wire-level tables the jobs consume, as they arrive.
TABLE_SCHEMAS: dict[str, str] = {
    "reading_lines": "line_no BIGINT, received_at TIMESTAMP, value STRING",
    "sensor_topic": (
        "msg_key BINARY, msg_value BINARY, topic STRING, kafka_partition INT, "
        "kafka_offset BIGINT, broker_ts TIMESTAMP, ts_type INT"
    ),
    "probe_lines": "seq BIGINT, emitted_at TIMESTAMP, value STRING",
    "card_payments": "txn_id BIGINT, account_id BIGINT, ts TIMESTAMP, amount DOUBLE",
    "activity_lines": "seq BIGINT, received_at TIMESTAMP, value STRING",
    "text_lines": "line_id BIGINT, value STRING",
}


# What one micro-batch of a file stream reads unless the caller says otherwise.
BATCH_BYTES = 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a table's Parquet files in ``data_dir``.

    The table may be a file or a folder of part files.  Files that arrive
    later, in the folder or as ``<name>-*.parquet`` beside it, are picked up as
    later micro-batches.  A micro-batch takes files up to ``BATCH_BYTES``, or
    ``max_files_per_trigger`` of them, oldest first, and one file at least.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}")
