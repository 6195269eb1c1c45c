"""Threshold routing and merging of differently shaped streams.

A routed stream is one DataFrame with a ``route`` column: each branch is a
filter on it, and writers partition by it to deliver all branches in one
pass.  Exactly the threshold, NaN and null route ``low``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE_THRESHOLD = 20.0


def route_of(value: Column, threshold: float = ROUTE_THRESHOLD) -> Column:
    high = (value > F.lit(threshold)) & ~F.isnan(value)
    return F.when(F.coalesce(high, F.lit(False)), F.lit("high")).otherwise(F.lit("low"))


def label_routes(
    df: DataFrame, value: str = "temperature", threshold: float = ROUTE_THRESHOLD
) -> DataFrame:
    """Add ``route``: 'high' above the threshold, else 'low'."""
    return df.withColumn("route", route_of(F.col(value).cast("double"), threshold))


def select_route(routed: DataFrame, *routes: str) -> DataFrame:
    """The rows of the named branches."""
    return routed.where(F.col("route").isin(list(routes)))


def route_counts(routed: DataFrame, key: str = "sensor_id") -> DataFrame:
    return routed.groupBy(key, "route").agg(F.count(F.lit(1)).alias("readings"))


def union_lines(named: dict[str, DataFrame]) -> DataFrame:
    """Merge single-column line streams, tagging each row with its source."""
    parts = [df.select(F.lit(name).alias("source"), F.col(df.columns[0]).alias("line")) for name, df in named.items()]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged


def co_map(first: DataFrame, second: DataFrame, first_map: list[Column], second_map: list[Column]) -> DataFrame:
    """Map two inputs to one row type and merge them, keeping duplicates."""
    return first.select(*first_map).unionByName(second.select(*second_map))


def merged_counts(merged: DataFrame, key: str = "sensor_id", sources: tuple[str, ...] = ("positional", "probe")) -> DataFrame:
    """Rows per key and source after a merge, plus the total."""
    aggs = [F.count_if(F.col("source") == s).alias(s) for s in sources]
    total = sum((F.col(s) for s in sources), F.lit(0)).alias("total")
    return merged.groupBy(key).agg(*aggs).select(key, *sources, total)
