"""Row filters.  All are plain predicates, so Catalyst pushes what it can into the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.columns import release_year


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings rows that count in the analyses: those with a rating.  Repeats are kept."""
    return ratings.where(F.col("rating").isNotNull())


def tagged(genres: DataFrame) -> DataFrame:
    """Genre rows with a genre.  Genre text is kept exactly as stored."""
    return genres.where(F.col("genre").isNotNull())


def with_release_year(movies: DataFrame, name: str = "release_year") -> DataFrame:
    return movies.withColumn(name, release_year("release_date"))


def released_since(movies: DataFrame, year: int, name: str = "release_year") -> DataFrame:
    """Movies whose release year is known and at least ``year``.

    The cheap prefix test ``release_date >= 'YYYY'`` is a plain string comparison that the
    Parquet scan can use for row-group skipping; the exact rule is applied after it.
    """
    prefix = F.col("release_date") >= F.lit(f"{year:04d}")
    return with_release_year(movies.where(prefix), name).where(F.col(name) >= year)


def require_positive(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every named column is greater than zero (null fails)."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def in_genre(genres: DataFrame, genre: str) -> DataFrame:
    """Genre rows equal to ``genre`` exactly: case and spaces matter."""
    return genres.where(F.col("genre") == F.lit(genre))


def groups_above(df: DataFrame, keys: list[str], value: str, threshold: float,
                 mean_name: str = "mean", count_name: str = "n") -> DataFrame:
    """Groups whose mean of ``value`` is strictly above ``threshold`` (a HAVING clause)."""
    from reelframe.operators.aggregates import group_mean
    return group_mean(df, keys, value, mean_name, count_name).where(F.col(mean_name) > threshold)
