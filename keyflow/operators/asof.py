"""As-of join: each row with the latest row of another table up to its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import DEFAULT_BLOCK_ROWS, running_scan


def latest_before(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    order: Sequence[str],
    other_order: Sequence[str],
    output: str = "latest",
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    is_stored: bool = False,
) -> DataFrame:
    """Add to each of ``rows`` the latest of ``others`` with the same ``key``, as
    the struct ``output``; null if there is none.

    ``order`` and ``other_order`` name a time and what tells rows of the same
    time apart.  One at exactly the time of the row counts.  Both tables go
    through one running scan, so there is no join that a hot key could blow up.
    ``is_stored`` tells that both are read from stored tables, which the scan then
    doesn't copy.
    """
    own, other = F.struct(*rows.columns), F.struct(*other_order, *[c for c in others.columns if c not in other_order])
    place = lambda columns, side: [F.col(columns[0]).alias("_time"), F.lit(side).alias("_side"), F.col(columns[1]).alias("_id")]
    both = rows.select(F.col(key).alias("_key"), *place(order, 1), own.alias("_row")).unionByName(
        others.select(F.col(key).alias("_key"), *place(other_order, 0), other.alias("_other")), allowMissingColumns=True
    )
    found = running_scan(both, ["_key"], ["_time", "_side", "_id"], {output: ("max", F.col("_other"))}, block_rows=block_rows, is_stored=is_stored)
    return found.where("_side = 1").select("_row.*", output)
