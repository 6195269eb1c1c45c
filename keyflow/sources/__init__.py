"""Readers for the raw inputs: Parquet tables, text and CSV files, Kafka."""

from keyflow.sources.files import read_csv_table, read_text_lines
from keyflow.sources.kafka import kafka_records, kafka_values, read_kafka_stream
from keyflow.sources.tables import TABLE_SCHEMAS, read_table, stream_table

__all__ = [
    "TABLE_SCHEMAS",
    "kafka_records",
    "kafka_values",
    "read_csv_table",
    "read_kafka_stream",
    "read_table",
    "read_text_lines",
    "stream_table",
]
