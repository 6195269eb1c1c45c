"""Streaming jobs over tables kept as folders, stopped and called again."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from keyflow.sources.files import read_csv_table
from keyflow.plans.files import copy_text


def _latest_messages(spark, data_dir):
    last = {}
    for r in pq.read_table(f"{data_dir}/sensor_topic.parquet").to_pylist():
        place = r["topic"], r["kafka_partition"], r["msg_key"]
        if r["msg_key"] is not None and (place not in last or r["kafka_offset"] > last[place]["kafka_offset"]):
            last[place] = r
    columns = ["topic", "kafka_partition", "kafka_offset", "broker_ts", "msg_key", "msg_value"]
    rows = [tuple(r[c] for c in columns) for r in last.values() if r["msg_value"] is not None]
    return spark.createDataFrame(rows, "topic STRING, kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, msg_key BINARY, msg_value BINARY")


def _parts(source: str, folder, table: str) -> list:
    """Three part files of a table, not yet written."""
    rows = pq.read_table(f"{source}/{table}.parquet")
    (folder / f"{table}.parquet").mkdir(parents=True)
    size = rows.num_rows // 3 + 1
    return [(folder / f"{table}.parquet" / f"part-{k}.parquet", rows.slice(k * size, size)) for k in range(3)]


def test_file_readers_keep_blank_lines_and_inner_carriage_returns(spark, tmp_path):
    (tmp_path / "in.txt").write_bytes(b"a\rb,5,1.0\n\n  \nend\r\n")
    lines = copy_text(spark, str(tmp_path / "in.txt"), str(tmp_path / "out"))
    assert sorted(r["line"] for r in lines.collect()) == ["", "  ", "a\rb,5,1.0", "end"]
    rows = {tuple(r) for r in read_csv_table(spark, str(tmp_path / "in.txt")).collect()}
    assert rows == {("a\rb", "5", "1.0"), (None, None, None), ("  ", None, None), ("end\r", None, None)}
