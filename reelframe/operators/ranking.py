"""Per-group selection, sorts and top-k.

Selections use ranking windows filtered to the first ranks.  Spark plans such a filter with a
``WindowGroupLimit`` on both sides of the shuffle, so each input partition forwards only its own
leaders (ties included) of every group: a group that holds a third of all rows costs one task a
handful of rows, never the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.joins import materialize


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], ties: str = "all",
                  id_col: str | None = None, k: int = 1, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group under ``order``.

    ``ties="all"`` keeps every row tied with the k-th (``rank``); ``ties="first"`` keeps exactly
    ``k`` rows, resolving ties by the lowest ``id_col`` (``row_number``).
    """
    if ties == "first":
        if id_col is None:
            raise ValueError("ties='first' needs id_col to resolve ties deterministically")
        w = Window.partitionBy(*keys).orderBy(*order, F.asc(id_col))
        rank = F.row_number().over(w)
    elif ties == "all":
        w = Window.partitionBy(*keys).orderBy(*order)
        rank = F.rank().over(w)
    else:
        raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")
    name = rank_name or "_rank"
    out = df.withColumn(name, rank).where(F.col(name) <= k)
    return out if rank_name else out.drop(name)


def _extreme_rated(df: DataFrame, keys: list[str], rating: Column, ties: str, id_col: str | None,
                   gather: bool) -> DataFrame:
    """The first rows of every group by ``rating``, then highest popularity, for any number of groups.

    Where groups are as many as users, a task that reads a file meets few rows of each, and its leaders are
    nearly all of its rows.  So the rows of a group are brought together first, in parts that adaptive execution
    keeps small, whatever the size of the input or of one group; only the leaders of each part go on.  Without
    ``gather`` every task ranks what it has, which shuffles less but sorts all of it at once.
    """
    # A hash, not the keys themselves, since parts of one group may then stay apart.
    parts = df.withColumn("_near", F.xxhash64(*keys)).hint("rebalance", "_near").drop("_near") if gather else df
    return top_per_group(parts, keys, [rating, F.desc_nulls_last("popularity")], ties, id_col)


def best_rated(df: DataFrame, keys: list[str], ties: str = "all", id_col: str | None = "movie_id",
               gather: bool = True) -> DataFrame:
    """Highest rating per group, then highest popularity (null popularity last)."""
    return _extreme_rated(df, keys, F.desc("rating"), ties, id_col, gather)


def worst_rated(df: DataFrame, keys: list[str], ties: str = "all", id_col: str | None = "movie_id",
                gather: bool = True) -> DataFrame:
    """Lowest rating per group, then highest popularity (null popularity last)."""
    return _extreme_rated(df, keys, F.asc("rating"), ties, id_col, gather)


def outer_rated(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with the lowest or the highest rating of their group: all that can be among its worst or best.

    A group without any rating keeps all its rows.
    """
    group = Window.partitionBy(*keys)
    return (df.withColumn("_low", F.min("rating").over(group)).withColumn("_high", F.max("rating").over(group))
            .where("rating = _low or rating = _high or _low is null").drop("_low", "_high"))


def sort_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Global sort.  Strings sort in binary (code point) order."""
    return df.orderBy(*keys)


def first_n(df: DataFrame, order: list[Column], n: int = 50) -> DataFrame:
    """The first ``n`` rows under ``order``; planned as a single top-k, not a full sort."""
    return df.orderBy(*order).limit(n)


def first_many(df: DataFrame, key: str | Column, then: list[str], n: int | None = None, share: float | None = None,
               accuracy: int = 10_000) -> DataFrame:
    """The ``n`` rows with the highest numeric ``key``, ties in ascending order of ``then``, with their ``rank`` from 1.

    For an ``n`` (or a ``share`` of the rows, rounded down) that is too large for one task.  Quantile summaries of the
    keys give a cut-off that surely leaves ``n`` rows and at most about two thousandths of all rows more, but for
    ties.  Only those are sorted, by many tasks; the sizes of their sorted parts then tell each row's rank.  Rows
    with a null key take no part.
    """
    key = F.col(key) if isinstance(key, str) else key
    value = key.cast("double")
    steps = 1000
    rows, marks = df.where(key.isNotNull()).agg(
        F.count(F.lit(1)), F.percentile_approx(value, [1 - i / steps for i in range(1, steps + 1)], accuracy)).first()
    n = int(rows * share) if n is None else min(n, rows)
    # The summaries may misplace a mark by one part in ``accuracy``.
    step = int((n / rows + 1 / accuracy) * steps) if rows else steps
    rest = df.where((value >= F.lit(marks[step])) if step < steps - 1 else key.isNotNull())
    parts = materialize(rest.orderBy(key.desc(), *then).withColumn("_part", F.spark_partition_id())
                        .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_part", F.coalesce(F.sum("_rows").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return (parts.join(before, "_part").withColumn("rank", F.col("_before") + F.col("_place") + 1)
            .where(F.col("rank") <= n).drop("_part", "_place", "_before"))
