"""Queries whose cost must stay in proportion to the ratings, on tables built here (made-up values)."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from reelframe import schemas
from reelframe.operators import joins
from reelframe.operators.ranking import best_rated, outer_rated, worst_rated
from reelframe.plans import genres as gplans, versions
from reelframe.streaming import queries as sq


@pytest.fixture(scope="module")
def tables(spark):
    movies = [(i, f"Movie {i}", None, "2001-01-01", "90", 1, 2, float(i % 3)) for i in range(1, 9)]
    genres = [(i, ("Drama", "Comedy")[i % 2]) for i in range(1, 9)]
    ratings = [(u, m, (u * m % 10 + 1) / 2, None) for u in range(1, 7) for m in range(1, 9) if (u + m) % 3]
    return [spark.createDataFrame(rows, schemas.TABLES[name])
            for name, rows in (("movies", movies), ("genres", genres), ("ratings", ratings))]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_worst_movie_per_user_genre_does_not_sort_ratings_by_movie(tables):
    assert "ShuffledHashJoin" in plan(gplans.worst_movie_per_user_genre(*tables))


@pytest.mark.parametrize("pick", [best_rated, worst_rated])
def test_extremes_of_enriched_ratings_do_not_sort_ratings_by_movie(tables, pick):
    movies, genres, ratings = tables
    assert "ShuffledHashJoin" in plan(pick(joins.enrich_ratings(ratings, movies, genres), ["user_id", "genre"]))


def test_versions_meet_ratings_unsorted(spark, tables):
    found = spark.createDataFrame([], "movie_id long, title string, popularity double, line_id long, since timestamp, until timestamp")
    assert "ShuffledHashJoin" in plan(versions.ratings_with_movie_version(tables[2], found))


def test_outer_ratings_of_a_group(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, "a", 3.0), (1, "a", 5.0), (1, "a", 5.0), (1, "b", 3.0)],
                               "user_id long, genre string, rating double")
    assert sorted(map(tuple, outer_rated(df, ["user_id", "genre"]).collect())) == [
        (1, "a", 2.0), (1, "a", 5.0), (1, "a", 5.0), (1, "b", 3.0)]


def published_plans(monkeypatch, start):
    """The plans of everything that a streaming query publishes."""
    plans, publish = [], sq.StateTable.publish

    def record(table, df, version):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString() + plan(df))
        publish(table, df, version)

    monkeypatch.setattr(sq.StateTable, "publish", record)
    start().awaitTermination()
    return plans


def test_genre_summary_stream_sends_no_state_to_every_task(spark, tables, tmp_out, monkeypatch):
    _, genres, ratings = tables
    ratings.write.parquet(f"{tmp_out}/source")
    plans = published_plans(monkeypatch, lambda: sq.genre_rating_summary_stream(
        sq.table_stream(spark, f"{tmp_out}/source", "ratings"), genres, f"{tmp_out}/out", f"{tmp_out}/ck"))
    assert plans and not any("BroadcastHashJoin" in p for p in plans)
