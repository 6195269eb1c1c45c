"""Hand-built cases for the edge semantics of each operator."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from keyflow.functions.text import tokens
from keyflow.operators import alerts, ingest, routing, running


def test_token_edge_cases(spark):
    cases = {
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        " ": [],
        "a\tb": ["a\tb"],
        "x y z\n": ["x y", "z\n"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "value string")
    got = {r.value: r.t for r in df.select("value", tokens(F.col("value")).alias("t")).collect()}
    for line, expected in cases.items():
        assert got[line] == expected, line
    assert got[None] is None


def test_positional_parse_and_reasons(spark):
    # Made-up sensor lines, several deliberately malformed.
    lines = spark.createDataFrame(
        [
            (1, "s1,1700000000,22.5"),
            (2, " s2 ,+5,  -1.5e2\r"),
            (3, "s3,12,NaN"),
            (4, "s4,12,-Infinity"),
            (5, None),
            (6, "s6,12"),
            (7, "s7, 12,1.0"),
            (8, "s8,99999999999999999999,1.0"),
            (9, "s9,1,warm"),
            (10, "s10,1,2O.5"),
            (11, ""),
            (12, "s12,1,2.5,extra,,"),
            (13, ",1,3.0"),
            (14, "s14,1,3.0,,"),
            (15, ",,,"),
        ],
        "line_no long, value string",
    )
    valid = {r.line_no: (r.sensor_id, r.epoch, r.temperature) for r in ingest.ingest_positional(lines).collect()}
    assert valid[1] == ("s1", 1700000000, 22.5)
    assert valid[2] == (" s2 ", 5, -150.0)
    assert math.isnan(valid[3][2])
    assert valid[4][2] == float("-inf")
    assert valid[12] == ("s12", 1, 2.5)
    assert valid[13] == ("", 1, 3.0)
    assert valid[14] == ("s14", 1, 3.0)
    rejects = {r.line_no: r.reason for r in ingest.positional_rejects(lines).collect()}
    assert rejects == {5: "null", 6: "short", 7: "bad_epoch", 8: "bad_epoch", 9: "bad_temperature",
                       10: "bad_temperature", 11: "short", 15: "short"}


def test_labelled_positional_fields(spark):
    # Made-up Kafka payloads: labels are ignored, 'a:b:c' gives 'b'.
    payloads = [
        b"x:1,y:2,z:3.5",
        b"a:b:c,t:2,v:3.5,extra",
        b"sensor_id:1,timestamp:2",
        b"sensor_id:1,timestamp:2,temperature:warm",
        b"sensor_id:1,timestamp:,temperature:1.0",
        b"sensor_id:\xff1,timestamp:2,temperature: 4.0 ",
        None,
    ]
    rows = [(p, "sensor", 0, i, dt.datetime(2026, 3, 2), 0) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(
        rows, "msg_value binary, topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, ts_type int"
    ).withColumn("msg_key", F.lit(None).cast("binary"))
    typed = {r.kafka_offset: (r.sensor_id, r.epoch, r.temperature) for r in ingest.ingest_labelled(records).collect()}
    assert typed == {0: ("1", 2, 3.5), 1: ("b", 2, 3.5), 5: ("�1", 2, 4.0)}
    reasons = {r.kafka_offset: r.reason for r in ingest.labelled_rejects(records).collect()}
    assert reasons == {2: "short", 3: "bad_temperature", 4: "short", 6: "tombstone"}


def test_prefixed_running_minima_and_routes(spark):
    temps = ["9.5", "20.0", "10.2", "3.0", "20.1"]
    lines = spark.createDataFrame(
        [(i, f"sensor_id:7\ttemperature:{t}") for i, t in enumerate(temps)], "seq long, value string"
    )
    pre = ingest.ingest_prefixed(lines)
    as_text = [r.min_temperature for r in running.running_min(pre, order=("seq",)).orderBy("seq").collect()]
    assert as_text == ["9.5", "20.0", "10.2", "10.2", "10.2"]
    numeric = ingest.numeric_probe_readings(pre).select("sensor_id", "seq", F.col("temperature_value").alias("t"))
    as_num = [r.m for r in running.running_min(numeric, order=("seq",), value="t", output="m").orderBy("seq").collect()]
    assert as_num == [9.5, 9.5, 9.5, 3.0, 3.0]
    routed = [r.route for r in routing.label_routes(numeric, value="t").orderBy("seq").collect()]
    assert routed == ["low", "low", "low", "low", "high"]


def _readings(spark, cases):
    rows, line = [], 0
    for sensor, temps in cases.items():
        for t in temps:
            rows.append((sensor, line, t))
            line += 1
    return spark.createDataFrame(rows, "sensor_id string, line_no long, temperature double")


def test_jump_alert_cases(spark):
    cases = {
        "first": [22.5, 23.0],
        "exact": [5.0, 15.0, 5.0],
        "drift": [1.0, 8.0, 15.0, 22.0],
        "rounding": [6.4, 16.4],
        "nan": [1.0, float("nan"), 30.0, 50.0],
    }
    readings = _readings(spark, cases)
    with_initial = sorted((r.sensor_id, r.previous, r.current) for r in alerts.jump_alerts(readings).collect())
    assert with_initial == sorted(
        [("first", 0.0, 22.5), ("exact", 5.0, 15.0), ("exact", 15.0, 5.0), ("nan", 30.0, 50.0)]
    )
    no_initial = sorted((r.sensor_id, r.previous, r.current) for r in alerts.jump_alerts(readings, initial=None).collect())
    assert no_initial == sorted([("exact", 5.0, 15.0), ("exact", 15.0, 5.0), ("nan", 30.0, 50.0)])


FRAUD_CASES = {
    "match": [(0, 0.5), (10, 600)],
    "interrupted": [(0, 0.5), (5, 50), (10, 600)],
    "small_strict": [(0, 1.0), (10, 600)],
    "large_strict": [(0, 0.5), (10, 500)],
    "just_in_time": [(0, 0.5), (59, 600)],
    "expires": [(0, 0.5), (60, 600)],
    "restart": [(0, 0.5), (50, 0.2), (100, 600)],
    "used_once": [(0, 0.5), (5, 600), (10, 700)],
    "negative_zero": [(0, -3), (5, 600), (10, 0), (15, 700)],
    "no_history": [(0, 600)],
    "nan_small": [(0, float("nan")), (5, 600)],
    "null_between": [(0, 0.5), (5, None), (10, 600)],
}
FRAUD_EXPECTED = {
    "match": [10], "just_in_time": [59], "restart": [100], "used_once": [5], "negative_zero": [5, 15],
}


def fraud_rows(cases=FRAUD_CASES):
    """Accounts interleaved by time; txn ids follow arrival order."""
    base = dt.datetime(2026, 3, 2)
    events = []
    for account, (name, seq) in enumerate(sorted(cases.items())):
        for second, amount in seq:
            events.append((second, account, name, amount))
    events.sort(key=lambda e: (e[0], e[1]))
    rows = [(txn, account, base + dt.timedelta(seconds=second), None if amount is None else float(amount))
            for txn, (second, account, name, amount) in enumerate(events)]
    names = {account: name for account, (name, _) in enumerate(sorted(cases.items()))}
    return rows, names


def test_fraud_cases(spark):
    rows, names = fraud_rows()
    # A redelivered copy of the first transaction must count once.
    rows = rows + [rows[0]]
    df = spark.createDataFrame(rows, "txn_id long, account_id long, ts timestamp, amount double")
    got = {}
    for r in alerts.fraud_alerts(df, block_rows=None).collect():
        got.setdefault(names[r.account_id], []).append(int((r.ts - dt.datetime(2026, 3, 2)).total_seconds()))
    assert {k: sorted(v) for k, v in got.items()} == FRAUD_EXPECTED


def test_prefixes_cut_by_code_points(spark):
    # Made-up probe lines: an emoji before the label, a leading blank, a short id.
    values = ["😀sensor_id:1\ttemperature:2.5", " sensor_id:22\ttemperature:3", "sensor_id:\ttemperature:",
              "sensor_id:7\ttemp:1.0", "sensor_id:8\ttemperature:1.5\textra\t\t"]
    lines = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    got = {r.seq: (r.sensor_id, r.temperature) for r in ingest.ingest_prefixed(lines).collect()}
    expected = {}
    for i, v in enumerate(values):
        f1, f2 = v.split("\t")[:2]
        if len(f1) >= 10 and len(f2) >= 12:
            expected[i] = (f1[10:], f2[12:])
    assert got == expected
    reasons = {r.seq: r.reason for r in ingest.prefixed_rejects(lines).collect()}
    assert reasons == {3: "short_temperature"}
