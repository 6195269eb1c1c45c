"""Whole-feed reports against SQL and plain-Python versions."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflow.operators import ingest
from keyflow.plans import kafka, reports, sensors
from keyflow.sources.tables import read_table
from tests.compare import assert_same, duck_rows, rows_of, spark_rows
from tests.conftest import duckdb_for


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_user_retention(spark, data_dir):
    assert_same(spark_rows(reports.user_retention(spark, data_dir)), duck_rows(duckdb_for(data_dir), reports.USER_RETENTION_SQL))


def test_feed_quality_covers_every_line(spark, data_dir):
    report = reports.feed_quality_report(spark, data_dir).collect()
    per_feed, reasons = Counter(), Counter()
    for r in report:
        per_feed[r["feed"]] += r["lines"]
        reasons[r["feed"], r["outcome"]] += r["lines"]
    for feed, n in per_feed.items():
        assert read_table(spark, data_dir, feed).count() == n
    for r in sensors.ingest_positional_rejects(spark, data_dir).groupBy("reason").count().collect():
        assert reasons["reading_lines", r["reason"]] == r["count"]
    assert reasons["sensor_topic", "valid"] == kafka.ingest_labelled(spark, data_dir).count()


def test_hourly_summary(spark, data_dir):
    groups = defaultdict(set)
    for rows in (sensors.ingest_positional(spark, data_dir), kafka.ingest_labelled(spark, data_dir)):
        for r in rows.select("sensor_id", "epoch", "temperature").collect():
            if abs(r["temperature"]) < float("inf"):
                groups[r["sensor_id"], r["epoch"] // 3600].add((r["epoch"], r["temperature"]))
    found = {(r["sensor_id"], r["hour"]): r for r in reports.sensor_hourly_summary(spark, data_dir).collect()}
    assert found.keys() == groups.keys()
    for key, readings in groups.items():
        values, r = [t for _, t in readings], found[key]
        assert (r["readings"], r["min_temperature"], r["max_temperature"]) == (len(values), min(values), max(values))
        assert r["mean_temperature"] == pytest.approx(sum(values) / len(values), abs=1e-9 * max(map(abs, values)) + 1e-300)


def test_silences(spark, data_dir):
    lines = read_table(spark, data_dir, "reading_lines")
    times = defaultdict(list)
    for r in ingest.rows_where(ingest.parse_positional(lines), True, ["sensor_id", "line_no", "received_at"]).collect():
        times[r["sensor_id"]].append((r["received_at"], r["line_no"]))
    end, expected = max(r["received_at"] for r in lines.collect()), []
    for sensor, readings in times.items():
        readings.sort()
        for (since, line), (until, _) in zip(readings, readings[1:] + [(None, None)]):
            if ((until or end) - since).total_seconds() >= 3600:
                expected.append((sensor, line, since, until))
    assert_same(spark_rows(reports.sensor_silence_alerts(spark, data_dir)), rows_of(expected))


def test_silence_through_the_repeated_hour(spark, tmp_path, monkeypatch):
    """A silence of 75 minutes across the end of summer time, with this process
    in New York."""
    at = lambda hour, minute: dt.datetime(2026, 11, 1, hour, minute, tzinfo=dt.timezone.utc)
    lines = {"line_no": [1, 2], "received_at": pa.array([at(5, 30), at(6, 45)], pa.timestamp("us", "UTC")), "value": ["a,1,1.0", "b,1,1.0"]}
    pq.write_table(pa.table(lines), tmp_path / "reading_lines.parquet")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        found = reports.sensor_silence_alerts(spark, str(tmp_path)).select("sensor_id", "line_no").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [tuple(r) for r in found] == [("a", 1)]
