"""Jobs checked against plain-Python models of their rules, on the test
tables and on the odd copy."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from keyflow.plans import kafka, sensors
from tests.compare import assert_same, rows_of, spark_rows


def jsplit(text: str, sep: str) -> list[str]:
    """java.lang.String.split for a one-character literal separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


NUMBER = re.compile(r"[+-]?(NaN|Infinity|[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?)")


def parse_double(text: str):
    t = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", text)
    if not NUMBER.fullmatch(t):
        return None
    return float(t.replace("Infinity", "inf"))


def parse_long(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def topic_rows(data_dir):
    return pq.read_table(f"{data_dir}/sensor_topic.parquet").to_pylist()


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def csv_fields(payload: str) -> list:
    row = next(csv.reader(io.StringIO(payload, newline=""), quotechar='"', doublequote=True), [])
    fields = [(f if f != "" else None) for f in row[:3]]
    return fields + [None] * (3 - len(fields))


DATA = ["sf0.01", "odd"]


@pytest.fixture(params=DATA)
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_ingest_labelled(spark, data_dir):
    valid, rejects = [], []
    for r in topic_rows(data_dir):
        p, o = r["kafka_partition"], r["kafka_offset"]
        payload = decode(r["msg_value"])
        if payload is None:
            rejects.append((p, o, None, "tombstone"))
            continue
        f = jsplit(payload, ",")
        seconds = [jsplit(x, ":") for x in f[:3]]
        if len(f) < 3 or any(len(s) < 2 for s in seconds):
            rejects.append((p, o, payload, "short"))
            continue
        epoch, temp = parse_long(seconds[1][1]), parse_double(seconds[2][1])
        if epoch is None:
            rejects.append((p, o, payload, "bad_epoch"))
        elif temp is None:
            rejects.append((p, o, payload, "bad_temperature"))
        else:
            valid.append((p, o, seconds[0][1], epoch, temp))
    assert_same(spark_rows(kafka.ingest_labelled(spark, data_dir)), rows_of(valid))
    assert_same(spark_rows(kafka.ingest_labelled_rejects(spark, data_dir)), rows_of(rejects))
    assert_same(spark_rows(kafka.kafka_jump_alerts_rejects(spark, data_dir)), rows_of(rejects))


def test_kafka_values_and_union(spark, data_dir):
    topic = topic_rows(data_dir)
    expected = [(r["kafka_partition"], r["kafka_offset"], decode(r["msg_value"])) for r in topic]
    assert_same(spark_rows(kafka.kafka_sensor_values(spark, data_dir)), rows_of(expected))
    lines = pq.read_table(f"{data_dir}/reading_lines.parquet").column("value").to_pylist()
    union = [("reading_lines", v) for v in lines] + [("sensor_topic", decode(r["msg_value"])) for r in topic]
    assert_same(spark_rows(sensors.union_all_lines(spark, data_dir)), rows_of(union))


def _csv_table(data_dir):
    out = []
    for r in topic_rows(data_dir):
        payload = decode(r["msg_value"])
        if payload is None:
            continue
        out.append((r["kafka_partition"], r["kafka_offset"], r["broker_ts"], r["msg_key"], *csv_fields(payload)))
    return out


def _csv_quote(v):
    if v is None:
        return ""
    if any(c in v for c in ',"\r\n'):
        return '"' + v.replace('"', '""') + '"'
    return v


def test_kafka_csv_table_filters_and_payloads(spark, data_dir):
    table = _csv_table(data_dir)
    assert_same(spark_rows(kafka.kafka_csv_table(spark, data_dir)), rows_of([(p, o, i, t, x) for p, o, _, _, i, t, x in table]))
    chosen = [(p, o, i, x) for p, o, _, _, i, t, x in table if i == "sensor_id:500500"]
    assert_same(spark_rows(kafka.kafka_sensor_filter(spark, data_dir)), rows_of(chosen))
    assert_same(spark_rows(kafka.kafka_sensor_filter_sql(spark, data_dir)), rows_of(chosen))
    assert_same(spark_rows(kafka.kafka_sensor_filter_sql(spark, data_dir, stream=True)), rows_of(chosen))
    payloads = [(p, o, k, (_csv_quote(i) + "," + _csv_quote(x)).encode()) for p, o, _, k, i, t, x in table]
    assert_same(spark_rows(kafka.kafka_payloads(spark, data_dir)), rows_of(payloads))
    fanout = [("csv", i, x) for *_, i, t, x in table] + [("kafka", i, x) for *_, i, t, x in table]
    assert_same(spark_rows(kafka.kafka_projection_fanout(spark, data_dir)), rows_of(fanout))


def test_counts_changelog_and_documents(spark, data_dir):
    table = sorted(_csv_table(data_dir), key=lambda r: (r[2], r[0], r[1]))
    counts, log = {}, []
    for p, o, _, _, ident, _, temp in table:
        if ident is None:
            continue
        before = counts.get(ident)
        after = (before or 0) + (temp is not None)
        if before is None:
            log.append((p, o, ident, after, True))
        elif after != before:
            log += [(p, o, ident, before, False), (p, o, ident, after, True)]
        counts[ident] = after
    assert_same(spark_rows(kafka.sensor_count_changelog(spark, data_dir)), rows_of(log))
    assert_same(spark_rows(kafka.sensor_count_changelog_stream(spark, data_dir)), rows_of(log))
    docs = spark_rows(kafka.sensor_count_documents(spark, data_dir))
    expected = [(k, v, json.dumps({"id": k, "cnt": v}, separators=(",", ":"), ensure_ascii=False)) for k, v in counts.items()]
    assert_same(docs, rows_of(expected))
    stored = [(k, v) for k, v in counts.items() if len(k) <= 20]
    assert_same(spark_rows(kafka.sensor_count_jdbc_upsert(spark, data_dir)), rows_of(stored))


def test_latest_documents_and_median(spark, data_dir):
    readings = [tuple(r) for r in sensors.valid_readings(spark, data_dir).collect()]
    latest = {}
    for line_no, sensor, epoch, temp in readings:
        if sensor not in latest or line_no > latest[sensor][0]:
            latest[sensor] = (line_no, epoch, temp)
    for r in sensors.latest_reading_documents(spark, data_dir).collect():
        line_no, epoch, temp = latest.pop(r.sensor_id)
        assert (r.line_no, r.epoch) == (line_no, epoch)
        doc = json.loads(r.doc)
        assert doc["sensor_id"] == r.sensor_id and doc["epoch"] == epoch
        if math.isfinite(temp):
            assert doc["temperature"] == temp == r.temperature
        else:
            assert doc["temperature"] is None
    assert not latest
    by_sensor = {}
    for _, sensor, _, temp in readings:
        if not math.isnan(temp):
            by_sensor.setdefault(sensor, []).append(temp)
    result = {r.sensor_id: (r.readings, r.median_temperature) for r in sensors.sensor_median_approx(spark, data_dir).collect()}
    assert set(result) == set(by_sensor)
    for sensor, values in by_sensor.items():
        n, median = result[sensor]
        values.sort()
        assert n == len(values)
        target = math.ceil(n / 2)
        allowed = math.ceil(0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert any(abs(rank - target) <= allowed for rank in ranks)


def _lower_tokens(data_dir):
    out = []
    for v in pq.read_table(f"{data_dir}/text_lines.parquet").column("value").to_pylist():
        if v is not None:
            out += jsplit(v.lower(), " ")
    return Counter(out)


def _nan_last(v):
    """Sort key giving NaN the place above every number."""
    return (1, 0.0) if math.isnan(v) else (0, v)


def test_running_extremes(spark, data_dir):
    readings = sorted((tuple(r) for r in sensors.valid_readings(spark, data_dir).collect()), key=lambda r: r[0])
    best = {}
    expected = []
    for line_no, sensor, _, temp in readings:
        lo, hi = best.get(sensor, ((temp, line_no), (temp, line_no)))
        if _nan_last(temp) < _nan_last(lo[0]):
            lo = (temp, line_no)
        if _nan_last(temp) > _nan_last(hi[0]):
            hi = (temp, line_no)
        best[sensor] = (lo, hi)
        expected.append((sensor, line_no, temp, lo[0], lo[1], hi[0], hi[1]))
    assert_same(spark_rows(sensors.running_extremes(spark, data_dir)), rows_of(expected))


def test_kafka_jump_alerts(spark, data_dir):
    typed = []
    for r in topic_rows(data_dir):
        payload = decode(r["msg_value"])
        if payload is None:
            continue
        f = jsplit(payload, ",")
        seconds = [jsplit(x, ":") for x in f[:3]]
        if len(f) < 3 or any(len(s) < 2 for s in seconds):
            continue
        epoch, temp = parse_long(seconds[1][1]), parse_double(seconds[2][1])
        if epoch is not None and temp is not None:
            typed.append((r["broker_ts"], r["kafka_partition"], r["kafka_offset"], seconds[0][1], temp))
    previous, expected = {}, []
    for ts, p, o, sensor, temp in sorted(typed, key=lambda t: (t[0], t[1], t[2])):
        prev = previous.get(sensor, 0.0)
        diff = abs(temp - prev)
        if diff == diff and diff >= 10.0:
            expected.append((sensor, p, o, prev, temp))
        previous[sensor] = temp
    assert_same(spark_rows(kafka.kafka_jump_alerts(spark, data_dir)), rows_of(expected))
