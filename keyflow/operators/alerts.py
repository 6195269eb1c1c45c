"""Stateful alert rules written as filters over each key's previous row.

Both rules depend on the previous row of the same key only, so the batch
form reads it with :func:`~keyflow.operators.scan.running_scan` and the
streaming form (``keyflow.streaming.state``) keeps one state row per key.
The rule itself is the same column expression in both modes.

Jump alert: ``|current - previous| >= threshold``; the first reading of a
key is compared with ``initial`` (``None``: the first reading never alerts).
NaN on either side never alerts but still becomes the next previous.

Fraud alert: a transaction over ``large`` directly after one under
``small``, with ``0 <= ts - previous ts < ttl``.  Both tests are strict;
null and NaN amounts pass neither test yet still count as the previous row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.scan import DEFAULT_BLOCK_ROWS, running_scan

JUMP_THRESHOLD = 10.0
FRAUD_SMALL = 1.0
FRAUD_LARGE = 500.0
FRAUD_TTL_SECONDS = 60.0


def jump_rule(current: Column, previous: Column, threshold: float) -> Column:
    """True when the absolute change reaches ``threshold`` (never for NaN or null)."""
    diff = F.abs(current - previous)
    return F.coalesce(~F.isnan(diff) & (diff >= F.lit(threshold)), F.lit(False))


def jump_flags(
    readings: DataFrame,
    key: str = "sensor_id",
    order: Sequence[str] = ("line_no",),
    value: str = "temperature",
    threshold: float = JUMP_THRESHOLD,
    initial: float | None = 0.0,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    is_stored: bool = False,
) -> DataFrame:
    """Every reading with ``previous`` and ``is_alert``."""
    scanned = running_scan(readings, [key], order, previous=[value], block_rows=block_rows, is_stored=is_stored)
    initial_col = F.lit(initial).cast("double")
    previous = F.when(F.col("has_previous"), F.col(f"previous_{value}")).otherwise(initial_col)
    return (
        scanned.withColumn("previous", previous)
        .withColumn("is_alert", jump_rule(F.col(value), F.col("previous"), threshold))
        .drop("has_previous", f"previous_{value}")
    )


def jump_alerts(
    readings: DataFrame,
    key: str = "sensor_id",
    order: Sequence[str] = ("line_no",),
    value: str = "temperature",
    threshold: float = JUMP_THRESHOLD,
    initial: float | None = 0.0,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    is_stored: bool = False,
) -> DataFrame:
    """Only the alerting readings, with ``previous`` and ``current``."""
    flagged = jump_flags(readings, key, order, value, threshold, initial, block_rows, is_stored)
    return flagged.where("is_alert").withColumnRenamed(value, "current").drop("is_alert")


def fraud_rule(
    amount: Column,
    previous_amount: Column,
    gap_micros: Column,
    small: float,
    large: float,
    ttl_seconds: float,
) -> Column:
    """Small-then-large test on one row and its predecessor."""
    large_now = (amount > F.lit(large)) & ~F.isnan(amount)
    small_before = (previous_amount < F.lit(small)) & ~F.isnan(previous_amount)
    in_time = (gap_micros >= 0) & (gap_micros < F.lit(int(round(ttl_seconds * 1_000_000))))
    return F.coalesce(large_now & small_before & in_time, F.lit(False))


def fraud_alerts(
    payments: DataFrame,
    key: str = "account_id",
    order: Sequence[str] = ("txn_id",),
    small: float = FRAUD_SMALL,
    large: float = FRAUD_LARGE,
    ttl_seconds: float = FRAUD_TTL_SECONDS,
    id_col: str = "txn_id",
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    drop_copies: bool = False,
    with_gap: bool = False,
) -> DataFrame:
    """Alerting transactions with the small transaction that armed them.

    Redelivered copies (same ``id_col``, same values) count once.  Copies
    sort next to each other, a copy's previous row is its identical twin
    (which cannot be both small and large), and the row after a copy sees
    the same values as after the original, so the alerts are those of the
    deduplicated input without a shuffle on ``id_col``.  Pass
    ``drop_copies=True`` when copies may differ.  Output columns:
    ``account_id, txn_id, ts, amount, small_txn_id, small_amount``, and with
    ``with_gap`` the time between the two as ``gap_micros``.
    """
    unique = payments.dropDuplicates([id_col]) if drop_copies else payments
    scanned = running_scan(
        unique, [key], order, previous=["amount", "ts", id_col], block_rows=block_rows
    )
    gap = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("previous_ts"))
    alert = F.col("has_previous") & fraud_rule(
        F.col("amount"), F.col("previous_amount"), gap, small, large, ttl_seconds
    )
    return scanned.where(alert).select(
        key,
        id_col,
        "ts",
        "amount",
        F.col(f"previous_{id_col}").alias(f"small_{id_col}"),
        F.col("previous_amount").alias("small_amount"),
        *([gap.alias("gap_micros")] if with_gap else []),
    )


def payment_flags(
    payments: DataFrame,
    order: Sequence[str] = ("txn_id",),
    clock: str = "ts",
    small: float = FRAUD_SMALL,
    large: float = FRAUD_LARGE,
    ttl_seconds: float = FRAUD_TTL_SECONDS,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """How the flag of each payment under ``small`` ended with the account's
    next payment: in an ``alert``, ``expired`` if that came ``ttl_seconds``
    later or more by ``clock``, else ``cleared``.

    Output: the flagging payment's ``account_id, txn_id, ts, amount``, the
    ``outcome``, and ``next_txn_id, next_ts, next_amount``.  Payments without a
    successor have no row.  Each ``txn_id`` may occur only once.
    """
    scanned = running_scan(payments, ["account_id"], order, previous=list(dict.fromkeys(["txn_id", "ts", "amount", clock])), block_rows=block_rows)
    gap = F.unix_micros(clock) - F.unix_micros(f"previous_{clock}")
    alert = fraud_rule(F.col("amount"), F.col("previous_amount"), gap, small, large, ttl_seconds)
    late = gap >= int(round(ttl_seconds * 1_000_000))
    flag = [F.col(f"previous_{c}").alias(c) for c in ("txn_id", "ts", "amount")]
    return scanned.where(F.col("has_previous") & (F.col("previous_amount") < small)).select(
        "account_id", *flag, F.when(alert, "alert").when(late, "expired").otherwise("cleared").alias("outcome"),
        *[F.col(c).alias(f"next_{c}") for c in ("txn_id", "ts", "amount")],
    )


def open_flags(last_payments: DataFrame, schema: T.StructType, small: float = FRAUD_SMALL, **_) -> DataFrame:
    """Flags of the accounts' last payments, in the ``schema`` of
    :func:`payment_flags` and with outcome ``open``."""
    known = {c: F.col(c) for c in ("account_id", "txn_id", "ts", "amount")} | {"outcome": F.lit("open")}
    columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    return last_payments.where(F.col("amount") < small).select(*columns)
