"""Joins between the fact table (ratings), the bridge (genres) and the dimension (movies).

All joins are inner equi-joins on ``movie_id``.  But for :func:`join_dimension` they carry no strategy hint: with adaptive
execution, Spark measures each side after its shuffle stage and turns the join into a broadcast
hash join only when the measured side is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
and it splits the partitions of a hot key (one movie holds about a tenth of all ratings) when the
join stays a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelframe.operators.filters import counted_ratings, tagged
from reelframe.session import work_folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute an intermediate once and continue from a copy in the shared checkpoint folder.

    Used for results that later stages read several times (such as per-genre leaders or the
    distinct rater set): the work behind them is not repeated, the plan's lineage is cut, and a
    lost executor costs a re-read, not a recompute.  Spark knows the size of the copy, a Parquet
    table, and broadcasts it in joins only if it is small.
    """
    path = work_folder(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_dimension(ratings: DataFrame, dimension: DataFrame, how: str = "inner") -> DataFrame:
    """Ratings joined by ``movie_id`` with a table that is much smaller than they are.

    A task keeps its part of the small table in memory and lets the ratings pass by, so they are never sorted
    and its memory does not depend on their number.
    """
    return ratings.join(dimension.hint("shuffle_hash"), "movie_id", how)


def one_row_per_movie(movies: DataFrame) -> DataFrame:
    """Collapse repeated catalogue rows.

    Rows sharing a movie_id are identical copies, so a plain ``distinct`` over the projected
    columns keeps one row per movie; it plans as a hash aggregation, unlike ``dropDuplicates`` on
    a key, which keeps the first value of every other column with a sort-based aggregation.
    """
    return movies.distinct()


def movies_with_genres(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per pair of a movies row and a genres row with equal movie_id."""
    return movies.join(genres, "movie_id", "inner")


def ratings_with_genres(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Counted ratings repeated once per tagged genre row of their movie.

    Movie ids absent from the catalogue still pair; the catalogue is not read.
    """
    return counted_ratings(ratings).join(tagged(genres).select("movie_id", "genre"), "movie_id")


def enrich_ratings(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Every combination of a counted rating, a tagged genre row and a movies row of one movie.

    The catalogue rows are joined as they are (a repeated catalogue row repeats the combination).
    Genres and catalogue are joined first, so the ratings pass through one join.
    """
    described = tagged(genres).select("movie_id", "genre").join(
        movies.select("movie_id", "title", "popularity"), "movie_id")
    return (join_dimension(counted_ratings(ratings), described)
            .select("genre", "user_id", "movie_id", "title", "rating", "popularity"))


def genre_movie_means(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each tagged genre row with the mean counted rating of its movie.

    The fact table is aggregated per movie **before** the join, so the join sees one row per rated
    movie instead of every rating, and the hot movie is combined on the map side.
    """
    from reelframe.operators.aggregates import group_mean
    means = group_mean(counted_ratings(ratings), ["movie_id"], "rating", "movie_mean", "ratings")
    return tagged(genres).select("movie_id", "genre").join(means, "movie_id")


def attach_extremes(leaders: DataFrame, best: DataFrame, worst: DataFrame,
                    keys: list[str]) -> DataFrame:
    """Join per-group winners with their best and worst rows on a composite key."""
    return leaders.join(best, keys).join(worst, keys)
