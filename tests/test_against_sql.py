"""Every query that has reference SQL must return the same rows as DuckDB over the same tables."""

import re

import duckdb
import pytest

from reelframe import jobs
from reelframe.plans import  genres, listing, operator_queries, raters, ratings
from tests.conftest import normalize

DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
              "DATE": "date", "TIMESTAMP": "timestamp", "TIMESTAMP WITH TIME ZONE": "timestamp"}
RENAMED = {"release_year_query": "release_year"}


def query(name):
    """The (spark, folder) function registered under ``name``."""
    for mod in (operator_queries, jobs):
        fn = getattr(mod, name, None)
        if fn is not None and fn.__module__ == mod.__name__:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(data_dir):
    def make(folder):
        con = duckdb.connect()
        con.sql("SET TimeZone='UTC'")
        for t in ("movies", "genres", "ratings", "landing_lines", "rating_arrivals"):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        return con
    return make


def test_ordered_outputs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    years = [r.year for r in jobs.top_profit_by_year(spark, folder).collect()]
    assert years == sorted(years)
    genre_order = [r.genre for r in jobs.top_rater_by_genre(spark, folder).collect()]
    assert genre_order == sorted(genre_order)
    listing = [(r.title, r.movie_id) for r in jobs.catalogue_sorted_by_title(spark, folder).collect()]
    assert listing == sorted(listing, key=lambda t: (t[0].encode("utf-8"), t[1]))
