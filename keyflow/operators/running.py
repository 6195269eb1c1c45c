"""Running per-key minimum, maximum and extremes, one row per input row.

The comparison follows the column's type: a ``DOUBLE`` column gives the
numeric minimum (NaN is greater than every number), a ``STRING`` column the
minimum by code points, so ``'10.2'`` sorts below ``'3.0'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import DEFAULT_BLOCK_ROWS, running_scan


def running_min(
    df: DataFrame,
    key: str = "sensor_id",
    order: Sequence[str] = ("line_no",),
    value: str = "temperature",
    output: str = "min_temperature",
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add the smallest ``value`` of the key so far (current row included)."""
    return running_scan(df, [key], order, {output: ("min", F.col(value))}, block_rows=block_rows)


def running_max(
    df: DataFrame,
    key: str = "sensor_id",
    order: Sequence[str] = ("line_no",),
    value: str = "temperature",
    output: str = "max_temperature",
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add the largest ``value`` of the key so far (NaN dominates once seen)."""
    return running_scan(df, [key], order, {output: ("max", F.col(value))}, block_rows=block_rows)


def running_extremes(
    df: DataFrame,
    key: str = "sensor_id",
    order_col: str = "line_no",
    value: str = "temperature",
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add running minimum and maximum and the earliest row holding each.

    Adds ``min_<value>, min_<order_col>, max_<value>, max_<order_col>``.  The
    minimum is the smallest ``(value, order)`` pair; the maximum is the
    largest ``(value, -order)`` pair, so ties go to the earlier row.
    """
    lo = F.struct(F.col(value).alias("v"), F.col(order_col).alias("o"))
    hi = F.struct(F.col(value).alias("v"), (-F.col(order_col)).alias("o"))
    scanned = running_scan(
        df, [key], [order_col], {"_lo": ("min", lo), "_hi": ("max", hi)}, block_rows=block_rows
    )
    return scanned.withColumns(
        {
            f"min_{value}": F.col("_lo.v"),
            f"min_{order_col}": F.col("_lo.o"),
            f"max_{value}": F.col("_hi.v"),
            f"max_{order_col}": -F.col("_hi.o"),
        }
    ).drop("_lo", "_hi")
