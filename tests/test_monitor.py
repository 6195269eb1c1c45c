"""The sensor monitor, stopped and resumed, and left running."""

from __future__ import annotations

import threading
import time

import pyarrow.parquet as pq

from keyflow.plans import sensors
from keyflow.plans.monitor import sensor_monitor_stream
from tests.compare import assert_same, spark_rows


def _parts(source: str, folder) -> list:
    rows = pq.read_table(f"{source}/reading_lines.parquet").sort_by("line_no")
    (folder / "reading_lines.parquet").mkdir()
    size = rows.num_rows // 4 + 1
    return [(folder / "reading_lines.parquet" / f"{k}.parquet", rows.slice(k * size, size)) for k in range(4)]


def test_a_resumed_monitor_equals_one_run(spark, sf0001, tmp_path):
    run = str(tmp_path / "run")
    for path, rows in _parts(sf0001, tmp_path):
        pq.write_table(rows, path)
        for _ in range(2):
            found = sensor_monitor_stream(spark, str(tmp_path), run_dir=run)
    assert_same(spark_rows(found), spark_rows(sensor_monitor_stream(spark, sf0001)))
    alerts = spark.read.parquet(f"{run}/alerts").drop("batch_id")
    assert_same(spark_rows(alerts), spark_rows(sensors.jump_alerts(spark, sf0001)))
    rejected = spark.read.parquet(f"{run}/lines").where("outcome = 'rejected'").select("line_no", "value", "reason")
    assert_same(spark_rows(rejected), spark_rows(sensors.ingest_positional_rejects(spark, sf0001)))


def test_a_monitor_left_running_picks_up_new_lines(spark, sf0001, tmp_path):
    found, failed = [], []

    def watch():
        try:
            found.append(sensor_monitor_stream(spark, str(tmp_path), 1, str(tmp_path / "run"), every="1 second"))
        except Exception as error:
            failed.append(error)

    parts = _parts(sf0001, tmp_path)
    pq.write_table(parts[0][1], parts[0][0])
    before = {q.id for q in spark.streams.active}
    job = threading.Thread(target=watch)
    job.start()
    for number, (path, rows) in enumerate(parts):
        pq.write_table(rows, path) if number else None
        while job.is_alive() and not (tmp_path / "run" / "checkpoint" / "commits" / str(number)).exists():
            time.sleep(0.2)
    for query in spark.streams.active:
        if query.id not in before:
            query.stop()
    job.join()
    assert not failed
    assert_same(spark_rows(found[0]), spark_rows(sensor_monitor_stream(spark, sf0001)))
    # Of the status tables only the two newest are kept.
    assert sorted(p.name for p in (tmp_path / "run" / "status").iterdir()) == ["batch_id=2", "batch_id=3"]
