"""Ratings beside the catalogue as it stood when they were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.plans.landing import dedupe_redelivered_lines
from reelframe.sources.landing import parse_feed


def movie_versions(movies: DataFrame, landing: DataFrame) -> DataFrame:
    """``movie_id``, ``title``, ``popularity``, ``line_id``, and the time in which they hold: from ``since`` (null:
    always) to before ``until`` (null: still).

    The catalogue row comes first, then each accepted movie line from its arrival; of lines that arrive together
    the one with the largest id holds.
    """
    lines = parse_feed(dedupe_redelivered_lines(landing), "movies").where("accepted").select(
        "movie_id", "title", "popularity", "line_id", F.col("received_at").alias("since"))
    given = movies.select("movie_id", "title", "popularity").distinct().select(
        "*", F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("timestamp").alias("since"))
    order = Window.partitionBy("movie_id").orderBy(F.asc_nulls_first("since"), F.asc_nulls_first("line_id"))
    return (given.union(lines).withColumn("until", F.lead("since").over(order))
            .where("until is null or since is null or since < until"))


def ratings_with_movie_version(ratings: DataFrame, versions: DataFrame) -> DataFrame:
    """Every rating with a time, with title and popularity of the version in force then and its line.

    Versions of one movie follow each other without gaps, so a rating meets one of them at most, and a rating
    from before a movie's first version meets none.  The versions are kept in memory, in parts, and the ratings pass
    by them unsorted.
    """
    v = versions.withColumnRenamed("movie_id", "versioned")
    in_force = ((F.col("movie_id") == F.col("versioned"))
                & (F.col("since").isNull() | (F.col("since") <= F.col("rated_at")))
                & (F.col("until").isNull() | (F.col("rated_at") < F.col("until"))))
    return (ratings.where("rating is not null and rated_at is not null").join(v.hint("shuffle_hash"), in_force)
            .select("user_id", "movie_id", "rating", "rated_at", "title", "popularity", "line_id"))
