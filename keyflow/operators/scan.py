"""Per-key running aggregates and previous-row lookups that tolerate hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key in
one task, so a key holding a third of the data would run on a single core.
:func:`running_scan` computes the same values as a prefix scan:

1. The rows are stored once, so their source is read and parsed a single time;
   rows that come from stored tables are read from there.
   Counting the stored keys finds the *hot* ones, with more than ``block_rows``
   rows.  If there are none, the job is a plain window.
2. The rows of hot keys are partitioned by ranges of the key and all order
   columns.  However a key's rows lie, each partition gets about ``block_rows``
   of them, in order.
3. Every partition is summed up per key, and each key's sums are carried
   forward into its later partitions, where they are combined with the running
   values inside.

The rows of all other keys take the plain window.  The result equals that of a
single window exactly (see the tests).

Supported aggregate kinds: ``min``, ``max``, ``count`` and ``sum``.  Sums of
doubles are added in a different order when a key is split, so use integer or
decimal inputs where the last bit matters.  The ``min``/``max`` kinds follow
Spark's ordering: NaN is greater than every number and equal to itself; structs
compare field by field, which gives arg-min and arg-max with chosen tie-breaks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import store

DEFAULT_BLOCK_ROWS = 2_000_000
BROADCAST_ROWS = 500_000
BLOCK = "_scan_block"

_PARTIAL = {"min": F.min, "max": F.max, "count": F.count, "sum": F.sum}
_CARRY = {"min": F.min, "max": F.max, "count": F.sum, "sum": F.sum}


def _combine(kind: str, carried: Column, inside: Column) -> Column:
    if kind == "min":
        return F.least(carried, inside)
    if kind == "max":
        return F.greatest(carried, inside)
    if kind == "count":
        return F.coalesce(carried, F.lit(0)) + inside
    return F.when(carried.isNull(), inside).when(inside.isNull(), carried).otherwise(carried + inside)


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equality in ``columns``, nulls included; ``right`` has them in order,
    as ``_key0`` and so on."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[f"_key{i}"]) for i, c in enumerate(columns)])


def _named(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"_key{i}") for i, c in enumerate(columns)]


def _small(df: DataFrame) -> DataFrame:
    """A stored table, to be broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def hot_keys(rows: DataFrame, key: Sequence[str], block_rows: int) -> tuple[DataFrame | None, int]:
    """Keys with more than ``block_rows`` rows, and how many blocks of that size
    their rows fill; no table if there are none."""
    if rows.count() <= block_rows:
        return None, 0
    counts = rows.groupBy(*_named(key)).agg(F.count("*").alias("_rows"))
    hot = store(counts.where(F.col("_rows") > block_rows), "hot-keys")
    blocks = hot.agg(F.sum(F.ceil(F.col("_rows") / block_rows))).first()[0]
    return (_small(hot.drop("_rows")), blocks) if blocks else (None, 0)


def range_blocks(rows: DataFrame, columns: Sequence[str], blocks: int) -> DataFrame:
    """Store ``rows`` in ``blocks`` parts by ranges of all ``columns``, each row
    with the number of its part."""
    ranges = rows.repartitionByRange(blocks, *columns)
    return store(ranges.withColumn(BLOCK, F.spark_partition_id()), "range-blocks")


def running_scan(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, tuple[str, Column]] | None = None,
    previous: Sequence[str] | None = None,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    is_stored: bool = False,
) -> DataFrame:
    """Add running aggregates and previous-row columns per key.

    ``aggregates`` maps an output name to ``(kind, column)``; the output is
    the aggregate over the key's rows up to and including the current row
    in ``order`` (which must be unique within a key).  ``previous`` names
    columns to read from the key's preceding row; they come back as
    ``previous_<name>`` together with ``has_previous``.  ``block_rows=None``
    uses one window per key, without hot-key splitting.  ``is_stored`` tells
    that ``df`` is read from stored tables without costly steps, so that it needs
    no copy of its own.
    """
    key, order, kinds = list(key), list(order), {n: kind for n, (kind, _) in (aggregates or {}).items()}
    rows = df.withColumns({f"_in_{n}": value for n, (_, value) in (aggregates or {}).items()}) if kinds else df
    if previous:
        rows = rows.withColumn("_in_row", F.struct(*previous))

    def within(rows: DataFrame, part: list[str]) -> DataFrame:
        """Running values inside each ``part``."""
        ordered = Window.partitionBy(*part).orderBy(*order)
        so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        found = {f"_at_{n}": _PARTIAL[kind](f"_in_{n}").over(so_far) for n, kind in kinds.items()}
        if previous:
            found["_at_row"] = F.lag("_in_row").over(ordered)
        return rows.withColumns(found)

    def result(rows: DataFrame) -> DataFrame:
        found = [F.col(f"_at_{n}").alias(n) for n in kinds]
        if previous:
            found.append(F.col("_at_row").isNotNull().alias("has_previous"))
            found += [F.col("_at_row")[c].alias(f"previous_{c}") for c in previous]
        return rows.select(*[c for c in df.columns if c not in kinds], *found)

    if not block_rows:
        return result(within(rows, key))
    if not is_stored:
        rows = store(rows, "scan-rows")
    hot, blocks = hot_keys(rows, key, block_rows)
    if hot is None:
        return result(within(rows, key))
    cold = within(rows.join(hot, _same(rows, hot, key), "left_anti"), key)
    spread = range_blocks(rows.join(hot, _same(rows, hot, key), "left_semi"), [*key, *order], blocks)
    carried = _small(store(_carried(spread, key, order, kinds, bool(previous)), "scan-carry"))
    inside = within(spread, [*key, BLOCK])
    joined = inside.join(carried, _same(inside, carried, [*key, BLOCK]), "left")
    whole = {f"_at_{n}": _combine(kind, F.col(f"_before_{n}"), F.col(f"_at_{n}")) for n, kind in kinds.items()}
    if previous:
        whole["_at_row"] = F.coalesce("_at_row", "_before_row")
    return result(cold).union(result(joined.withColumns(whole)))


def _carried(spread: DataFrame, key: list[str], order: list[str], kinds: Mapping[str, str], with_row: bool) -> DataFrame:
    """What each block of a key takes over from the key's earlier blocks."""
    sums = [_PARTIAL[kind](f"_in_{n}").alias(f"_sum_{n}") for n, kind in kinds.items()]
    if with_row:
        sums.append(F.max_by("_in_row", F.struct(*order)).alias("_last_row"))
    blocks = Window.partitionBy(*key).orderBy(BLOCK)
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    taken = [_CARRY[kind](f"_sum_{n}").over(before).alias(f"_before_{n}") for n, kind in kinds.items()]
    if with_row:
        taken.append(F.lag("_last_row").over(blocks).alias("_before_row"))
    return spread.groupBy(*key, BLOCK).agg(*sums).select(*_named([*key, BLOCK]), *taken)
