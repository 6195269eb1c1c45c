"""Streams read in order over several micro-batches, stopped and resumed
from their checkpoint, must equal the batch jobs with nothing lost or
repeated."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from keyflow.operators import alerts, ingest, running
from keyflow.session import shared_dir
from keyflow.sources.tables import read_table, stream_table
from keyflow.streaming import carry, runner
from tests.compare import assert_same, rows_of, spark_rows


def _split_table(src_dir: str, name: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Write the table as ``parts`` in-order files into a new folder; only the
    first file is placed now, the rest are returned for later."""
    keys = [(order, "ascending")] if isinstance(order, str) else [(c, "ascending") for c in order]
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(keys)
    folder = tempfile.mkdtemp(prefix="keyflow-stream-in-")
    staged = tempfile.mkdtemp(prefix="keyflow-stream-staged-")
    size = -(-table.num_rows // parts)
    later = []
    for i in range(parts):
        piece = table.slice(i * size, size)
        target = os.path.join(folder if i == 0 else staged, f"{name}-{i:03d}.parquet")
        pq.write_table(piece, target)
        if i:
            later.append(target)
    return folder, later


def _release(folder: str, files: list[str]) -> None:
    for path in files:
        os.replace(path, os.path.join(folder, os.path.basename(path)))


def _run_twice(build, step, folder, later, out):
    """Run to the end of what is there, add the rest, resume."""
    carry.run(build(), out, step)
    _release(folder, later)
    carry.run(build(), out, step)


def test_jump_and_min_streams_resume(spark, sf001):
    batch = ingest.ingest_positional(read_table(spark, sf001, "reading_lines"))
    for step, expected in (
        (carry.jump_alerts(), alerts.jump_alerts(batch).select("sensor_id", "line_no", "previous", "current")),
        (carry.jump_alerts(initial=None), alerts.jump_alerts(batch, initial=None).select("sensor_id", "line_no", "previous", "current")),
        (carry.running_min(), running.running_min(batch).select("sensor_id", "line_no", "temperature", "min_temperature")),
    ):
        folder, later = _split_table(sf001, "reading_lines", "line_no", 4)
        out = tempfile.mkdtemp(prefix="keyflow-stream-out-")
        build = lambda: ingest.ingest_positional(stream_table(spark, folder, "reading_lines", max_files_per_trigger=1))
        _run_twice(build, step, folder, later, out)
        assert_same(spark_rows(spark.read.parquet(f"{out}/data").select(*expected.columns)), spark_rows(expected))


def test_fraud_stream_resumes_and_drops_redeliveries(spark, sf001):
    folder, later = _split_table(sf001, "card_payments", "txn_id", 3)
    out = tempfile.mkdtemp(prefix="keyflow-stream-out-")
    params = dict(small=10.0, large=100.0, ttl_seconds=6 * 3600)
    _run_twice(lambda: stream_table(spark, folder, "card_payments", max_files_per_trigger=1), carry.fraud_alerts(**params), folder, later, out)
    # A whole file again brings no alert again.
    first = os.path.join(folder, "card_payments-000.parquet")
    pq.write_table(pq.read_table(first), os.path.join(folder, "card_payments-999.parquet"))
    carry.run(stream_table(spark, folder, "card_payments"), out, carry.fraud_alerts(**params))
    cols = ["account_id", "txn_id", "ts", "amount", "small_txn_id", "small_amount"]
    expected = alerts.fraud_alerts(read_table(spark, sf001, "card_payments"), **params).select(*cols)
    got = spark.read.parquet(f"{out}/data").select(*cols)
    assert_same(spark_rows(got), spark_rows(expected))


def test_a_dominant_sensor_is_spread_within_a_micro_batch(spark, tmp_path, monkeypatch):
    """Blocks of 100 rows instead of two million, and what the stream leaves behind."""
    from keyflow.operators import scan

    blocks, source = [], tmp_path / "in"
    source.mkdir()
    spread = scan.range_blocks
    monkeypatch.setattr(scan, "range_blocks", lambda rows, columns, n: blocks.append(n) or spread(rows, columns, n))
    table = lambda k: {"line_no": list(range(k * 500, k * 500 + 500)), "sensor_id": ["hot"] * 499 + ["cold"], "temperature": [float((7 * i + k) % 31) for i in range(500)]}
    schema = "line_no BIGINT, sensor_id STRING, temperature DOUBLE"
    for k in range(4):
        pq.write_table(pa.table(table(k)), source / f"{k}.parquet")
        readings = spark.readStream.schema(schema).parquet(str(source))
        carry.run(readings, str(tmp_path / "run"), carry.jump_flags(block_rows=100))
    assert blocks == [5, 5, 5, 5]
    columns = ["line_no", "sensor_id", "temperature", "previous", "is_alert"]
    expected = alerts.jump_flags(spark.read.schema(schema).parquet(str(source)), block_rows=None).select(*columns)
    assert_same(spark_rows(spark.read.parquet(str(tmp_path / "run" / "data")).select(*columns)), spark_rows(expected))


def test_carried_rows_of_old_micro_batches_are_removed(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    for k in range(6):
        pq.write_table(pa.table({"word": ["a", "b"], "line_id": [k, k], "position": [0, 1]}), source / f"{k}.parquet")
    stream = spark.readStream.schema("word STRING, line_id BIGINT, position BIGINT").option("maxFilesPerTrigger", 1).parquet(str(source))
    carry.run(stream, str(tmp_path / "run"), carry.running_count())
    assert sorted(os.listdir(tmp_path / "run" / "carried")) == ["batch_id=4", "batch_id=5"]
    assert os.listdir(f"{shared_dir(spark)}/keyflow/micro-batch") == []
    assert spark.read.parquet(str(tmp_path / "run" / "data")).agg({"cnt": "max"}).first()[0] == 6


def test_updates_of_many_micro_batches_stay_bounded(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    for k in range(12):
        pq.write_table(pa.table({"word": ["a", f"w{k % 3}"]}), source / f"{k:02d}.parquet")
    stream = spark.readStream.schema("word STRING").option("maxFilesPerTrigger", 1).parquet(str(source))
    runner.write_updates(stream.groupBy("word").count(), str(tmp_path / "out"), str(tmp_path / "checkpoint"), kept_batches=3)
    assert sorted(os.listdir(tmp_path / "out")) == ["batch_id=10", "batch_id=11", "batch_id=9"]
    current = runner.current_rows(spark, str(tmp_path / "checkpoint"), ["cnt"])
    assert_same(spark_rows(current), rows_of([("a", 12), ("w0", 4), ("w1", 4), ("w2", 4)]))


def test_fraud_gap_uses_epoch_time_across_clock_change(spark):
    """A pair 50 s apart across the end of daylight saving time in New York
    alerts in batch and stream alike, whatever the session time zone."""
    import datetime as dt

    from keyflow.operators import alerts as alert_ops

    folder = tempfile.mkdtemp(prefix="keyflow-dst-")
    utc = dt.timezone.utc
    rows = [
        (1, 7, dt.datetime(2026, 11, 1, 5, 59, 40, tzinfo=utc), 0.5),
        (2, 7, dt.datetime(2026, 11, 1, 6, 0, 30, tzinfo=utc), 600.0),
    ]
    table = pa.table(
        {
            "txn_id": pa.array([r[0] for r in rows], pa.int64()),
            "account_id": pa.array([r[1] for r in rows], pa.int64()),
            "ts": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "amount": pa.array([r[3] for r in rows], pa.float64()),
        }
    )
    pq.write_table(table, os.path.join(folder, "card_payments.parquet"))
    previous_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        batch = alert_ops.fraud_alerts(read_table(spark, folder, "card_payments"))
        assert [r.txn_id for r in batch.collect()] == [2]
        out = tempfile.mkdtemp(prefix="keyflow-dst-out-")
        carry.run(stream_table(spark, folder, "card_payments"), out, carry.fraud_alerts())
        assert [r.txn_id for r in spark.read.parquet(f"{out}/data").collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous_zone)
