"""Property tests: the batch alert operators against row-by-row models."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyflow.operators import alerts

BASE = dt.datetime(2026, 3, 2)

amounts = st.one_of(
    st.sampled_from([0.0, -3.0, 0.5, 0.999, 1.0, 499.99, 500.0, 500.01, 750.0, float("nan"), None]),
    st.floats(min_value=-10, max_value=1000, allow_nan=False),
)
payment = st.tuples(st.integers(0, 3), st.integers(0, 120_000), amounts)


def fraud_model(rows, small=1.0, large=500.0, ttl_ms=60_000):
    """Per account in txn order, keep the previous row; alert on small-then-large."""
    alerts_out, previous = set(), {}
    for txn, account, ms, amount in sorted(rows, key=lambda r: r[0]):
        prev = previous.get(account)
        if prev is not None:
            p_amount, p_ms, p_txn = prev
            gap = ms - p_ms
            large_now = amount is not None and not math.isnan(amount) and amount > large
            small_before = p_amount is not None and not math.isnan(p_amount) and p_amount < small
            if large_now and small_before and 0 <= gap < ttl_ms:
                alerts_out.add((account, txn, p_txn))
        previous[account] = (amount, ms, txn)
    return alerts_out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payment, min_size=1, max_size=40), st.integers(0, 3))
def test_fraud_operator_matches_model(spark, events, copies):
    rows = [(txn, account, ms, amount) for txn, (account, ms, amount) in enumerate(events)]
    # Redelivered copies: the same txn id and values again.
    rows += rows[:copies]
    df = spark.createDataFrame(
        [(t, a, BASE + dt.timedelta(milliseconds=ms), v) for t, a, ms, v in rows],
        "txn_id long, account_id long, ts timestamp, amount double",
    )
    expected = fraud_model({r[0]: r for r in rows}.values())
    for block_rows in (None, 3):
        got = {(r.account_id, r.txn_id, r.small_txn_id) for r in alerts.fraud_alerts(df, block_rows=block_rows).collect()}
        assert got == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=12), min_size=20, max_size=60))
def test_utf8_repair_matches_python(spark, payloads):
    from pyspark.sql import functions as F

    from keyflow.functions.codec import decode_utf8

    # Made-up byte strings, mixing valid text with broken sequences.
    extra = [b"\xe2\x82", b"\xed\xa0\x80", b"\xc0\x80", b"\xf4\x90\x80\x80", "ok é €".encode(), b"\xff\xfe"]
    rows = [(i, p) for i, p in enumerate(payloads + extra)]
    df = spark.createDataFrame(rows, "i int, b binary")
    got = {r.i: r.s for r in df.select("i", decode_utf8(F.col("b")).alias("s")).collect()}
    assert got == {i: p.decode("utf-8", "replace") for i, p in rows}


def test_csv_field_quoting(spark):
    from pyspark.sql import functions as F

    from keyflow.functions.codec import csv_join

    rows = [(None, "1"), ("", " 2 "), ("a,b", 'q"q'), ("x\ny", "r\r"), ("plain", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r.v for r in df.select(csv_join(F.col("a"), F.col("b")).alias("v")).collect()]
    assert got == [",1", ", 2 ", '"a,b","q""q"', '"x\ny","r\r"', "plain,"]


temperatures = st.one_of(
    st.sampled_from([0.0, 10.0, -10.0, 6.4, 16.4, 20.0, float("nan"), float("inf"), float("-inf")]),
    st.floats(min_value=-40, max_value=60, allow_nan=False),
)


def jump_model(rows, initial):
    """Per sensor in line order: compare with the previous reading (or initial)."""
    out, last = set(), {}
    for line_no, sensor, temp in sorted(rows, key=lambda r: r[0]):
        prev = last.get(sensor, initial)
        if prev is not None:
            diff = abs(temp - prev)
            if not math.isnan(diff) and diff >= 10.0:
                out.add((sensor, line_no))
        last[sensor] = temp
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", " a", ""]), temperatures), min_size=1, max_size=40))
def test_jump_operator_matches_model(spark, readings):
    rows = [(i, s, t) for i, (s, t) in enumerate(readings)]
    df = spark.createDataFrame(rows, "line_no long, sensor_id string, temperature double")
    for initial in (0.0, None):
        expected = jump_model(rows, initial)
        for block_rows in (None, 4):
            got = {(r.sensor_id, r.line_no) for r in alerts.jump_alerts(df, initial=initial, block_rows=block_rows).collect()}
            assert got == expected
