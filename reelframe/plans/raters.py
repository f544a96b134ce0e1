"""Exact numbers of distinct raters for any union of movies, genres and months, from one stored table.

Users are kept as bits: user ``u`` is bit ``u mod 64`` of word ``u div 64``.  Sets of users are then merged by
``bit_or`` and counted by ``bit_count``, both in plain hash aggregations.  A busy group takes one row for 64
users, a quiet one a row for each user.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.columns import utc_month
from reelframe.operators.filters import counted_ratings, tagged
from reelframe.operators.joins import materialize


def rater_bits(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movie_id``, ``genres`` (distinct, maybe none), ``month`` (of rating, maybe null), ``word`` and ``bits``
    of everyone who gave the movie a rating in that month."""
    bits = (counted_ratings(ratings).groupBy("movie_id", utc_month("rated_at").alias("month"),
                                             F.shiftright("user_id", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(user_id & 63 as int))")).alias("bits")))
    tags = tagged(genres).groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))
    return bits.join(tags, "movie_id", "left").select("movie_id", "genres", "month", "word", "bits")


def merge_raters(bits: DataFrame, *keys: Column | str) -> DataFrame:
    """The union of raters within each group, still as bits."""
    return bits.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))


def count_raters(bits: DataFrame, *keys: str) -> DataFrame:
    """``raters``: the number of distinct users within each group."""
    return _count_merged(merge_raters(bits, *keys), *keys)


def _count_merged(merged: DataFrame, *keys: str) -> DataFrame:
    """The same for rows that are already one for each group and word."""
    return merged.groupBy(*keys).agg(F.sum(F.bit_count("bits")).cast("bigint").alias("raters"))


def distinct_raters_rollup(bits: DataFrame) -> DataFrame:
    """Distinct raters at seven levels, from the table of :func:`rater_bits`: ``all``, ``movie``, ``genre``,
    ``month``, ``year``, ``genre_month`` and ``genre_year``.

    ``period`` is the first day of the month or year.  Ratings without a time, and movies without a genre,
    count at the levels that need none.  Unions by month and year are formed once and kept, each from the next
    smaller ones, and counted as they are.
    """
    year = F.trunc("month", "year").alias("year")
    monthly = materialize(merge_raters(bits, "month"))
    yearly = materialize(merge_raters(monthly.select("*", year), "year"))
    by_genre = materialize(merge_raters(bits.withColumn("genre", F.explode("genres")), "genre", "month"))
    genre_yearly = materialize(merge_raters(by_genre.select("*", year), "genre", "year"))
    levels = [
        ("all", count_raters(yearly), []), ("movie", count_raters(bits, "movie_id"), ["movie_id"]),
        ("genre", count_raters(genre_yearly, "genre"), ["genre"]),
        ("month", _count_merged(monthly, "month"), ["month"]), ("year", _count_merged(yearly, "year"), ["year"]),
        ("genre_month", _count_merged(by_genre, "genre", "month"), ["genre", "month"]),
        ("genre_year", _count_merged(genre_yearly, "genre", "year"), ["genre", "year"]),
    ]
    found = []
    for level, counted, keys in levels:
        period = next((k for k in keys if k in ("month", "year")), None)
        counted = counted.where(F.col(period).isNotNull()) if period else counted
        found.append(counted.where("raters > 0").select(
            F.lit(level).alias("level"),
            (F.col("movie_id") if "movie_id" in keys else F.lit(None)).cast("bigint").alias("movie_id"),
            (F.col("genre") if "genre" in keys else F.lit(None)).cast("string").alias("genre"),
            (F.col(period) if period else F.lit(None)).cast("date").alias("period"), "raters"))
    return reduce(DataFrame.union, found)


DISTINCT_RATERS_ROLLUP_SQL = """
WITH r AS (SELECT user_id, movie_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month,
                  CAST(date_trunc('year', timezone('UTC', rated_at)) AS DATE) AS year FROM ratings WHERE rating IS NOT NULL),
g AS (SELECT r.*, t.genre FROM r JOIN (SELECT DISTINCT movie_id, genre FROM genres WHERE genre IS NOT NULL) t USING (movie_id)),
u AS (
SELECT 'all' AS level, NULL::BIGINT AS movie_id, NULL::VARCHAR AS genre, NULL::DATE AS period, count(DISTINCT user_id) AS raters FROM r
UNION ALL SELECT 'movie', movie_id, NULL, NULL, count(DISTINCT user_id) FROM r GROUP BY movie_id
UNION ALL SELECT 'genre', NULL, genre, NULL, count(DISTINCT user_id) FROM g GROUP BY genre
UNION ALL SELECT 'month', NULL, NULL, month, count(DISTINCT user_id) FROM r WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT 'year', NULL, NULL, year, count(DISTINCT user_id) FROM r WHERE year IS NOT NULL GROUP BY year
UNION ALL SELECT 'genre_month', NULL, genre, month, count(DISTINCT user_id) FROM g WHERE month IS NOT NULL GROUP BY genre, month
UNION ALL SELECT 'genre_year', NULL, genre, year, count(DISTINCT user_id) FROM g WHERE year IS NOT NULL GROUP BY genre, year)
SELECT * FROM u WHERE raters > 0
"""
