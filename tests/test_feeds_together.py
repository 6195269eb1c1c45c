"""Feeds joined by time, and datasets that appear together."""

from __future__ import annotations

import bisect

import pyarrow.parquet as pq
import pytest

from keyflow.operators import ingest, scan
from keyflow.plans import probes, release, sensors
from keyflow.sources.tables import read_table
from keyflow.streaming.carry import BatchTables
from tests.compare import assert_same, rows_of, spark_rows


def _in_parts(source: str, folder, table: str, order: list[str], parts: int) -> list:
    rows = pq.read_table(f"{source}/{table}.parquet").sort_by([(c, "ascending") for c in order])
    (folder / f"{table}.parquet").mkdir(parents=True)
    size = rows.num_rows // parts + 1
    return [(rows.slice(k * size, size), folder / f"{table}.parquet" / f"{k}.parquet") for k in range(parts)]


def _expected_pairs(spark, data_dir: str) -> list[tuple]:
    said: dict[str, list] = {}
    cut = ingest.rows_where(ingest.parse_prefixed(read_table(spark, data_dir, "probe_lines")), True, ["sensor_id", "emitted_at", "seq", "temperature"])
    for r in ingest.numeric_probe_readings(cut).orderBy("emitted_at", "seq").collect():
        said.setdefault(r["sensor_id"], []).append((r["emitted_at"], r["seq"], r["temperature_value"]))
    found = []
    lines = ingest.rows_where(ingest.parse_positional(read_table(spark, data_dir, "reading_lines")), True, ["line_no", "sensor_id", "temperature", "received_at"])
    for r in lines.collect():
        known = said.get(r["sensor_id"], [])
        k = bisect.bisect_right(known, r["received_at"], key=lambda entry: entry[0])
        found.append((r["line_no"], r["sensor_id"], r["temperature"], *(known[k - 1][1:] if k else (None, None))))
    return found


@pytest.mark.parametrize("ahead", ["reading_lines", "probe_lines"])
def test_readings_with_probe(spark, sf0001, tmp_path, ahead):
    """Either feed runs ahead by a part; the job is stopped after each part."""
    lines = _in_parts(sf0001, tmp_path, "reading_lines", ["received_at", "line_no"], 2)
    said = _in_parts(sf0001, tmp_path, "probe_lines", ["emitted_at", "seq"], 2)
    first, second = (lines, said) if ahead == "reading_lines" else (said, lines)
    run = str(tmp_path / "run")
    for k, parts in enumerate(([first[0]], [first[1], second[0]], [second[1]])):
        for rows, path in parts:
            pq.write_table(rows, path)
        found = probes.readings_with_probe(spark, str(tmp_path), run_dir=run, end_of_input=k == 2)
    expected = rows_of(_expected_pairs(spark, sf0001))
    assert_same(spark_rows(found), expected)
    assert_same(spark_rows(probes.readings_with_probe_batch(spark, sf0001)), expected)


def test_stored_feeds_are_matched_without_a_copy(spark, sf0001, monkeypatch):
    copied = []
    monkeypatch.setattr(scan, "store", lambda df, name: copied.append(name) or df)
    assert_same(spark_rows(probes.readings_with_probe_batch(spark, sf0001)), rows_of(_expected_pairs(spark, sf0001)))
    assert copied == []


def test_readers_see_a_micro_batch_in_all_datasets_or_none(spark, sf0001, tmp_path, monkeypatch):
    first, second = _in_parts(sf0001, tmp_path, "reading_lines", ["line_no"], 2)
    run = str(tmp_path / "run")
    pq.write_table(*first)
    before = spark_rows(release.sensor_release(spark, str(tmp_path), run_dir=run))
    pq.write_table(*second)
    save = BatchTables.save

    def fail(self, df, name, batch_id):
        if name == "carried":
            raise OSError("the disk is full")
        return save(self, df, name, batch_id)

    with monkeypatch.context() as broken:
        broken.setattr(BatchTables, "save", fail)
        with pytest.raises(Exception, match="the disk is full"):
            release.sensor_release(spark, str(tmp_path), run_dir=run)
    assert_same(spark_rows(release.released(spark, run)), before)
    found = release.sensor_release(spark, str(tmp_path), run_dir=run)
    part = lambda name, *columns: spark_rows(found.where(f"dataset = '{name}'").select(*columns))
    assert_same(part("readings", "line_no", "sensor_id", "temperature"), spark_rows(sensors.valid_readings(spark, sf0001).select("line_no", "sensor_id", "temperature")))
    assert_same(part("rejects", "line_no", "reason"), spark_rows(ingest.positional_rejects(read_table(spark, sf0001, "reading_lines")).select("line_no", "reason")))
    assert_same(part("alerts", "line_no", "sensor_id", "temperature"), spark_rows(sensors.jump_alerts(spark, sf0001).select("line_no", "sensor_id", "current")))
