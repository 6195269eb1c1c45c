"""Device-time alerts over a stream that is stopped and resumed."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from keyflow.operators import ingest, scan
from keyflow.plans import device_time
from keyflow.plans.device_time import jump_alerts_device_time_stream
from keyflow.sources.tables import read_table
from tests.compare import assert_same, rows_of, spark_rows


def _expected(spark, data_dir: str) -> tuple[list, int]:
    """Alerts and number of late readings, line by line."""
    clock, late, kept = None, 0, {}
    parsed = ingest.parse_positional(read_table(spark, data_dir, "reading_lines")).orderBy("line_no")
    for r in parsed.collect():
        clock = max(clock or r["received_at"], r["received_at"])
        if r[ingest.REASON] is None:
            if r["epoch"] < (clock.replace(tzinfo=dt.timezone.utc) - dt.timedelta(hours=12)).timestamp():
                late += 1
            else:
                kept.setdefault(r["sensor_id"], []).append((r["epoch"], r["line_no"], r["temperature"]))
    found = []
    for sensor, readings in kept.items():
        previous = 0.0
        for epoch, line, value in sorted(readings):
            if abs(value - previous) >= 10:
                found.append((sensor, line, epoch, previous, value))
            previous = value
    return found, late


@pytest.mark.parametrize("runs", [1, 3])
def test_device_time_alerts(spark, sf0001, tmp_path, runs):
    rows = pq.read_table(f"{sf0001}/reading_lines.parquet").sort_by("line_no")
    folder, run = tmp_path / "reading_lines.parquet", str(tmp_path / "run")
    folder.mkdir()
    size = rows.num_rows // runs + 1
    for k in range(runs):
        pq.write_table(rows.slice(k * size, size), folder / f"{k}.parquet")
        found = jump_alerts_device_time_stream(spark, str(tmp_path), run_dir=run, end_of_input=k == runs - 1)
    expected, late = _expected(spark, sf0001)
    assert_same(spark_rows(found), rows_of(expected))
    assert spark.read.parquet(f"{run}/late").count() == late


def test_lines_are_timed_in_blocks_without_a_copy(spark, sf0001, tmp_path, monkeypatch):
    """The clock passes from block to block, and neither the lines nor the
    readings are stored once more to be scanned."""
    monkeypatch.setattr(device_time, "BLOCK_LINES", 100)
    copied, store = [], scan.store

    def counted(df, name):
        kept = store(df, name)
        copied.append(kept.count())
        return kept

    monkeypatch.setattr(scan, "store", counted)
    run = str(tmp_path / "run")
    found = spark_rows(jump_alerts_device_time_stream(spark, sf0001, run_dir=run))
    expected, late = _expected(spark, sf0001)
    assert_same(found, rows_of(expected))
    assert spark.read.parquet(f"{run}/late").count() == late
    lines = read_table(spark, sf0001, "reading_lines").count()
    assert sum(copied) < lines / 10


def test_odd_arrivals_and_repeated_lines(spark, tmp_path, monkeypatch):
    """Made-up lines: without an arrival time nothing is known of the clock, and
    a repeated line counts twice."""
    monkeypatch.setattr(device_time, "BLOCK_LINES", 2)
    day, at = 86_400, lambda seconds: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)
    start = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = [
        (1, None, f"a,{start},50"),
        (2, at(0), f"a,{start},20"),
        (3, None, f"a,{start + 1},40"),
        (4, at(day), None),
        (5, at(1), f"a,{start + 2},60"),
        (6, None, f"b,{start + day},30"),
        (6, None, f"b,{start + day},30"),
    ]
    spark.createDataFrame(rows, "line_no BIGINT, received_at TIMESTAMP, value STRING").coalesce(1).write.parquet(f"{tmp_path}/reading_lines.parquet")
    run = str(tmp_path / "run")
    found = jump_alerts_device_time_stream(spark, str(tmp_path), run_dir=run)
    assert_same(spark_rows(found), rows_of([("a", 2, start, 0.0, 20.0), ("a", 3, start + 1, 20.0, 40.0), ("b", 6, start + day, 0.0, 30.0)]))
    assert [r["line_no"] for r in spark.read.parquet(f"{run}/late").collect()] == [5]
