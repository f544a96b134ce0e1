"""Grouped aggregates.

Every aggregate here is algebraic or a distinct count, so Spark splits it into a partial
aggregation before the shuffle and a final one after it: a hot key is combined on the map side and
sends one row per partition, not one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.columns import exact_mean


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Row count per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, keys: list[str], value: str, name: str = "sum") -> DataFrame:
    """Sum of ``value`` per key."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def group_mean(df: DataFrame, keys: list[str], value: str, mean_name: str = "mean",
               count_name: str = "n") -> DataFrame:
    """Mean and count of non-null ``value`` per key, in one aggregation."""
    return df.groupBy(*keys).agg(F.avg(value).alias(mean_name), F.count(value).alias(count_name))


def group_min_max(df: DataFrame, keys: list[str], value: str, min_name: str = "min",
                  max_name: str = "max") -> DataFrame:
    """Smallest and largest ``value`` per key."""
    return df.groupBy(*keys).agg(F.min(value).alias(min_name), F.max(value).alias(max_name))


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """Global row count as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, key: str | list[str], name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null keys as a one-row table."""
    cols = [key] if isinstance(key, str) else key
    return df.agg(F.count_distinct(*[F.col(c) for c in cols]).alias(name))


def mean_of_means(df: DataFrame, outer: list[str], inner: list[str], value: str,
                  mean_name: str = "mean", count_name: str = "groups") -> DataFrame:
    """Two-level mean: mean per ``outer + inner`` group, then the plain mean of those per ``outer``.

    Inner groups weigh equally, whatever their size.
    """
    inner_means = df.groupBy(*outer, *inner).agg(F.avg(value).alias("_inner_mean"))
    return inner_means.groupBy(*outer).agg(exact_mean("_inner_mean").alias(mean_name),
                                           F.count(F.lit(1)).alias(count_name))


def share_matching(df: DataFrame, predicate: Column, total_name: str = "total",
                   match_name: str = "matching", pct_name: str = "pct") -> DataFrame:
    """Total rows, rows matching ``predicate`` and their percentage (null for an empty input)."""
    return (df.agg(F.count(F.lit(1)).alias(total_name),
                   F.count_if(F.coalesce(predicate, F.lit(False))).alias(match_name))
            .withColumn(pct_name, F.try_divide(F.lit(100.0) * F.col(match_name),
                                               F.col(total_name).cast("double"))))
