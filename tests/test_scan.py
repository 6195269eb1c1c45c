"""Hot-key splitting must give exactly the single-window answer."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from keyflow.operators import alerts, running
from keyflow.operators.scan import BLOCK, hot_keys, range_blocks, running_scan
from keyflow.plans.sensors import valid_readings
from keyflow.sources.tables import read_table
from tests.compare import assert_same, spark_rows


def _hot_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.02 else f"k{rng.randrange(30)}")
        value = rng.choice([float("nan"), None, 5.0, 5.0]) if rng.random() < 0.05 else round(rng.uniform(-5, 40), 1)
        rows.append((key, i * 3 + rng.randrange(3), value))
    return rows


def test_blocks_equal_single_window_on_built_rows(spark):
    df = spark.createDataFrame(_hot_rows(), "k string, o long, v double")
    aggs = {
        "mn": ("min", F.col("v")),
        "mx": ("max", F.col("v")),
        "n": ("count", F.col("v")),
        "s": ("sum", F.col("o")),
        "arg": ("min", F.struct(F.col("v"), F.col("o"))),
    }
    plain = running_scan(df, ["k"], ["o"], aggs, previous=["v", "o"], block_rows=None)
    split = running_scan(df, ["k"], ["o"], aggs, previous=["v", "o"], block_rows=37)
    cols = ["k", "o", "mn", "mx", "n", "s", "arg", "has_previous", "previous_v", "previous_o"]
    assert_same(spark_rows(split.select(*cols)), spark_rows(plain.select(*cols)))


def test_blocks_equal_single_window_on_readings(spark, sf001):
    readings = valid_readings(spark, sf001)
    a = alerts.jump_flags(readings, block_rows=None)
    b = alerts.jump_flags(readings, block_rows=500)
    assert_same(spark_rows(b), spark_rows(a))
    a = running.running_extremes(readings, block_rows=None)
    b = running.running_extremes(readings, block_rows=300)
    assert_same(spark_rows(b), spark_rows(a))
    a = alerts.jump_alerts(readings, order=("epoch", "line_no"), block_rows=None)
    b = alerts.jump_alerts(readings, order=("epoch", "line_no"), block_rows=400)
    assert_same(spark_rows(b), spark_rows(a))


def test_jump_alert_rule_matches_row_by_row_model(spark):
    rows = _hot_rows(800, seed=3)
    rows = [(k if k is not None else "n", o, v if v is not None else float("nan")) for k, o, v in rows]
    df = spark.createDataFrame(rows, "sensor_id string, line_no long, temperature double")
    got = {(r.sensor_id, r.line_no): (r.previous, r.current) for r in alerts.jump_alerts(df, block_rows=25).collect()}
    expected, last = {}, {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        prev = last.get(k, 0.0)
        diff = abs(v - prev)
        if diff == diff and diff >= 10.0:
            expected[(k, o)] = (prev, v)
        last[k] = v
    norm = lambda d: {k: tuple("NaN" if x != x else x for x in v) for k, v in d.items()}
    assert norm(got) == norm(expected)


def test_blocks_on_local_timestamps(spark):
    """Order by a zone-less timestamp through a repeated wall-clock hour."""
    import datetime as dt

    base = dt.datetime(2026, 11, 1, 0, 30)
    rows = [("hot" if i % 3 else "cold", base + dt.timedelta(minutes=7 * i), float(i % 17)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    previous_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        aggs = {"mn": ("min", F.col("v")), "n": ("count", F.col("v"))}
        plain = running_scan(df, ["k"], ["t"], aggs, previous=["v"], block_rows=None)
        split = running_scan(df, ["k"], ["t"], aggs, previous=["v"], block_rows=5)
        cols = ["k", "t", "mn", "n", "has_previous", "previous_v"]
        assert_same(spark_rows(split.select(*cols)), spark_rows(plain.select(*cols)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous_zone)


def test_hot_key_is_spread_however_its_rows_lie(spark):
    """One epoch in milliseconds among epochs in seconds, and a first order
    column that never changes."""
    for at in (lambda i: 1_770_000_000 + 10 * i if i else 1_770_000_000_000, lambda i: 5):
        df = spark.createDataFrame([("hot", at(i), i) for i in range(1000)] + [("cold", 5, 0)], "k string, o long, i long")
        hot, blocks = hot_keys(df, ["k"], 100)
        assert blocks == 10 and [r[0] for r in hot.collect()] == ["hot"]
        sizes = range_blocks(df.where("k = 'hot'"), ["k", "o", "i"], blocks).groupBy(BLOCK).count().collect()
        assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 150
        split = running_scan(df, ["k"], ["o", "i"], {"n": ("count", F.lit(1))}, block_rows=100)
        assert_same(spark_rows(split), spark_rows(running_scan(df, ["k"], ["o", "i"], {"n": ("count", F.lit(1))}, block_rows=None)))


def test_source_is_parsed_once(spark):
    """A hot key neither repeats the parse nor loses columns named like helpers."""
    parsed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    df = spark.range(1000).selectExpr("'hot' as k", "id", "id % 7 as _in_v").mapInArrow(count, "k string, id long, _in_v long")
    found = running_scan(df, ["k"], ["id"], {"top": ("max", F.col("_in_v"))}, previous=["id"], block_rows=100)
    assert found.count() == 1000 and found.columns == ["k", "id", "_in_v", "top", "has_previous", "previous_id"]
    assert parsed.value == 1000
