"""Physical plans: batch jobs stay on the JVM, scans are pruned, and the
per-key jobs shuffle the data once."""

from __future__ import annotations

import contextlib
import io

import pytest

from keyflow.plans import sensors


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(sensors.route_counts(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan or "struct<line_no:bigint,value:string>" in plan
    assert "received_at" not in plan


def test_cold_keys_shuffle_readings_once(spark, sf001):
    plan = plan_text(sensors.jump_alerts(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" not in plan


def test_command_line_knows_every_job():
    from keyflow.cli import JOBS

    assert len(JOBS) >= 60
    assert all(callable(job) for job in JOBS.values())
