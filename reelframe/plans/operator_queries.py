"""Each reusable operator applied to the tables, as a query of its own.

These functions show every building block working at full size on the real tables, with the
default parameters the analyses use; the SQL beside each states the same result for DuckDB.  Each
takes ``(spark, folder)`` where ``folder`` holds the ``<table>.parquet`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe import operators as ops
from reelframe.functions import columns as fn
from reelframe.plans.analyses import RELEASE_YEAR_SQL, TOP_RATER_BY_GENRE_SQL, top_rater_by_genre
from reelframe.plans.sql import TOP_PROFIT_BY_YEAR_SPARK_SQL, run_sql as _run_sql
from reelframe.sources.tables import read_parquet as _read_parquet
from reelframe.sources.tables import project_positional as _project_positional
from reelframe.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", name, "parquet")


# Sources and projections ---------------------------------------------------------------------

def read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings table read from Parquet by column position with declared types."""
    return _read_parquet(spark, f"{folder.rstrip('/')}/ratings.parquet", "ratings")


READ_PARQUET_SQL = "SELECT user_id, movie_id, rating, timezone('UTC', rated_at) AS rated_at FROM ratings"


def project_positional(spark: SparkSession, folder: str) -> DataFrame:
    """The movies table with names and types assigned by column position."""
    return _project_positional(spark.read.parquet(f"{folder.rstrip('/')}/movies.parquet"), "movies")


PROJECT_POSITIONAL_SQL = "SELECT * FROM movies"


def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The most profitable movie of each year, written as Spark SQL over a named view."""
    return _run_sql(spark, TOP_PROFIT_BY_YEAR_SPARK_SQL, movies=_t(spark, folder, "movies"))


RUN_SQL_SQL = f"""
WITH p AS (
  SELECT DISTINCT movie_id, title, {RELEASE_YEAR_SQL} AS year,
         (revenue - cost) / CAST(cost AS DOUBLE) * 100 AS profit_pct
  FROM movies WHERE cost > 0 AND revenue > 0)
SELECT year, title, profit_pct FROM p WHERE year >= 2000
QUALIFY rank() OVER (PARTITION BY year ORDER BY profit_pct DESC) = 1
ORDER BY year
"""


def register_sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Release year, percentage return and period of every movie through the SQL functions."""
    _t(spark, folder, "movies").createOrReplaceTempView("movies")
    fn.register_sql_functions(spark)
    return spark.sql(
        "SELECT movie_id, release_year(release_date) AS release_year, profit_pct(cost, revenue) AS profit_pct, "
        "year_bucket(release_year(release_date), 2000, 5, 4) AS period FROM movies")


REGISTER_SQL_FUNCTIONS_SQL = f"""
SELECT movie_id, {RELEASE_YEAR_SQL} AS release_year,
       CASE WHEN cost <> 0 THEN (revenue - cost) / CAST(cost AS DOUBLE) * 100 END AS profit_pct,
       CASE WHEN {RELEASE_YEAR_SQL} >= 2000
            THEN CAST(least(floor(({RELEASE_YEAR_SQL} - 2000) / 5) + 1, 4) AS INTEGER) END AS period
FROM movies
"""


# Filters --------------------------------------------------------------------------------------

def released_since(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows of a known release year from 2000 on, with the year."""
    return ops.released_since(_t(spark, folder, "movies"), 2000)


RELEASED_SINCE_SQL = f"SELECT *, {RELEASE_YEAR_SQL} AS release_year FROM movies WHERE {RELEASE_YEAR_SQL} >= 2000"


def require_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with positive cost and revenue."""
    return ops.require_positive(_t(spark, folder, "movies"), "cost", "revenue")


REQUIRE_POSITIVE_SQL = "SELECT * FROM movies WHERE cost > 0 AND revenue > 0"


def in_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Genre rows tagged exactly 'Drama'."""
    return ops.in_genre(_t(spark, folder, "genres"), "Drama")


IN_GENRE_SQL = "SELECT * FROM genres WHERE genre = 'Drama'"


def groups_above(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose mean counted rating is strictly above 3, with mean and count."""
    return ops.groups_above(ops.counted_ratings(_t(spark, folder, "ratings")), ["user_id"], "rating", 3.0)


GROUPS_ABOVE_SQL = """
SELECT user_id, avg(rating) AS mean, count(rating) AS n FROM ratings WHERE rating IS NOT NULL
GROUP BY user_id HAVING avg(rating) > 3.0
"""


# Joins ----------------------------------------------------------------------------------------

def movies_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row paired with every genre row of its movie."""
    return ops.movies_with_genres(_t(spark, folder, "movies"), _t(spark, folder, "genres"))


MOVIES_WITH_GENRES_SQL = """
SELECT m.movie_id, m.title, m.summary, m.release_date, m.runtime, m.cost, m.revenue, m.popularity, g.genre
FROM movies m JOIN genres g ON g.movie_id = m.movie_id
"""


def ratings_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Every counted rating repeated once per tagged genre row of its movie."""
    r = ops.ratings_with_genres(_t(spark, folder, "ratings"), _t(spark, folder, "genres"))
    return r.select("movie_id", "user_id", "rating", "rated_at", "genre")


RATINGS_WITH_GENRES_SQL = """
SELECT r.movie_id, r.user_id, r.rating, timezone('UTC', r.rated_at) AS rated_at, g.genre
FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL
"""


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Counted ratings with their genre, title and popularity."""
    return ops.enrich_ratings(_t(spark, folder, "ratings"), _t(spark, folder, "movies"),
                              _t(spark, folder, "genres"))


ENRICH_RATINGS_SQL = """
SELECT g.genre, r.user_id, r.movie_id, m.title, r.rating, m.popularity
FROM ratings r JOIN genres g ON g.movie_id = r.movie_id JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL
"""


def genre_movie_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each tagged genre row with its movie's mean counted rating and rating count."""
    return ops.genre_movie_means(_t(spark, folder, "genres"), _t(spark, folder, "ratings"))


GENRE_MOVIE_MEANS_SQL = """
WITH mm AS (SELECT movie_id, avg(rating) AS movie_mean, count(rating) AS ratings
            FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT g.movie_id, g.genre, mm.movie_mean, mm.ratings
FROM genres g JOIN mm ON mm.movie_id = g.movie_id WHERE g.genre IS NOT NULL
"""


def attach_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's leading raters joined with their best and worst movies on (genre, user)."""
    return top_rater_by_genre(_t(spark, folder, "movies"), _t(spark, folder, "genres"),
                              _t(spark, folder, "ratings"))


ATTACH_EXTREMES_SQL = TOP_RATER_BY_GENRE_SQL


# Aggregates -----------------------------------------------------------------------------------

def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows per movie id."""
    return ops.group_count(_t(spark, folder, "ratings"), ["movie_id"])


GROUP_COUNT_SQL = "SELECT movie_id, count(*) AS count FROM ratings GROUP BY movie_id"


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of ratings per user (null when a user has only null ratings)."""
    return ops.group_sum(_t(spark, folder, "ratings"), ["user_id"], "rating")


GROUP_SUM_SQL = "SELECT user_id, sum(rating) AS sum FROM ratings GROUP BY user_id"


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of ratings per movie."""
    return ops.group_mean(_t(spark, folder, "ratings"), ["movie_id"], "rating")


GROUP_MEAN_SQL = "SELECT movie_id, avg(rating) AS mean, count(rating) AS n FROM ratings GROUP BY movie_id"


def group_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest rating per movie."""
    return ops.group_min_max(_t(spark, folder, "ratings"), ["movie_id"], "rating")


GROUP_MIN_MAX_SQL = "SELECT movie_id, min(rating) AS min, max(rating) AS max FROM ratings GROUP BY movie_id"


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ratings rows."""
    return ops.row_count(_t(spark, folder, "ratings"))


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM ratings"


def distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct raters."""
    return ops.distinct_count(_t(spark, folder, "ratings"), "user_id")


DISTINCT_COUNT_SQL = 'SELECT count(DISTINCT user_id) AS "distinct" FROM ratings'


def mean_of_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, the mean of its movies' mean ratings (movies weigh equally)."""
    means = ops.genre_movie_means(_t(spark, folder, "genres"), _t(spark, folder, "ratings"))
    return ops.mean_of_means(means, ["genre"], ["movie_id"], "movie_mean")


MEAN_OF_MEANS_SQL = """
WITH i AS (SELECT g.genre, r.movie_id, avg(r.rating) AS m
           FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
           WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL GROUP BY 1, 2)
SELECT genre, CAST(sum(CAST(m AS DECIMAL(38, 18))) AS DOUBLE) / count(m) AS mean, count(*) AS groups
FROM i GROUP BY genre
"""


def share_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Of all counted ratings, how many are 4 or more, and their percentage."""
    return ops.share_matching(ops.counted_ratings(_t(spark, folder, "ratings")), F.col("rating") >= 4.0)


SHARE_MATCHING_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE rating >= 4.0) AS matching,
       100.0 * count(*) FILTER (WHERE rating >= 4.0) / nullif(count(*), 0) AS pct
FROM ratings WHERE rating IS NOT NULL
"""


# Selection and ordering -----------------------------------------------------------------------

def _profits(spark, folder):
    m = ops.require_positive(_t(spark, folder, "movies"), "cost", "revenue")
    return m.select("movie_id", "title", fn.release_year("release_date").alias("year"),
                    fn.profit_pct().alias("profit_pct")).distinct()


def top_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Most profitable movie(s) of every release year, ties kept (unknown year is its own group)."""
    return ops.top_per_group(_profits(spark, folder), ["year"], [F.desc("profit_pct")], "all")


TOP_PER_GROUP_SQL = f"""
SELECT DISTINCT movie_id, title, {RELEASE_YEAR_SQL} AS year, (revenue - cost) / CAST(cost AS DOUBLE) * 100 AS profit_pct
FROM movies WHERE cost > 0 AND revenue > 0
QUALIFY rank() OVER (PARTITION BY {RELEASE_YEAR_SQL} ORDER BY (revenue - cost) / CAST(cost AS DOUBLE) * 100 DESC) = 1
"""


def _candidates(spark, folder):
    return ops.enrich_ratings(_t(spark, folder, "ratings"), ops.one_row_per_movie(
        _t(spark, folder, "movies").select("movie_id", "title", "popularity")), _t(spark, folder, "genres"))


def best_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Per (genre, user): highest rating, then highest popularity, ties kept."""
    return ops.best_rated(_candidates(spark, folder), ["user_id", "genre"]).distinct()


def worst_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Per (genre, user): lowest rating, then highest popularity, ties kept."""
    return ops.worst_rated(_candidates(spark, folder), ["user_id", "genre"]).distinct()


_EXTREME_SQL = """
WITH c AS (SELECT g.genre, r.user_id, r.movie_id, m.title, r.rating, m.popularity
           FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
           JOIN (SELECT DISTINCT movie_id, title, popularity FROM movies) m ON m.movie_id = r.movie_id
           WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL)
SELECT DISTINCT * FROM c
QUALIFY rank() OVER (PARTITION BY genre, user_id ORDER BY rating {dir}, popularity DESC NULLS LAST) = 1
"""
BEST_RATED_SQL = _EXTREME_SQL.format(dir="DESC")
WORST_RATED_SQL = _EXTREME_SQL.format(dir="ASC")


def sort_by(spark: SparkSession, folder: str) -> DataFrame:
    """The genre rows sorted by genre text in binary order, then movie id."""
    return ops.sort_by(_t(spark, folder, "genres"), F.asc_nulls_first("genre"), "movie_id")


SORT_BY_SQL = 'SELECT * FROM genres ORDER BY genre COLLATE "binary" NULLS FIRST, movie_id'


def first_n(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most profitable movies (ties by lowest id)."""
    return ops.first_n(_profits(spark, folder), [F.desc("profit_pct"), F.asc("movie_id")], 50)


FIRST_N_SQL = f"""
SELECT DISTINCT movie_id, title, {RELEASE_YEAR_SQL} AS year, (revenue - cost) / CAST(cost AS DOUBLE) * 100 AS profit_pct
FROM movies WHERE cost > 0 AND revenue > 0 ORDER BY profit_pct DESC, movie_id LIMIT 50
"""


# Column functions -----------------------------------------------------------------------------

def release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row's raw date with its parsed release year."""
    return _t(spark, folder, "movies").select("movie_id", "release_date",
                                              fn.release_year("release_date").alias("release_year"))


RELEASE_YEAR_QUERY_SQL = f"SELECT movie_id, release_date, {RELEASE_YEAR_SQL} AS release_year FROM movies"


def profit_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row's percentage return (null for zero or unknown cost)."""
    return _t(spark, folder, "movies").select("movie_id", "cost", "revenue", fn.profit_pct().alias("profit_pct"))


PROFIT_PCT_SQL = """
SELECT movie_id, cost, revenue, CASE WHEN cost <> 0 THEN (revenue - cost) / CAST(cost AS DOUBLE) * 100 END AS profit_pct
FROM movies
"""


def year_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row's five-year period from 2000 (null before 2000 or unknown)."""
    return _t(spark, folder, "movies").select(
        "movie_id", fn.year_bucket(fn.release_year("release_date")).alias("period"))


YEAR_BUCKET_SQL = f"""
SELECT movie_id, CASE WHEN {RELEASE_YEAR_SQL} >= 2000
                      THEN CAST(least(floor(({RELEASE_YEAR_SQL} - 2000) / 5) + 1, 4) AS INTEGER) END AS period
FROM movies
"""


def text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row's summary length in code points (0 when missing)."""
    return _t(spark, folder, "movies").select("movie_id", fn.text_length("summary").alias("summary_chars"))


TEXT_LENGTH_SQL = "SELECT movie_id, CAST(coalesce(length(summary), 0) AS INTEGER) AS summary_chars FROM movies"


def to_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row's runtime text as an integer (null when not a number)."""
    return _t(spark, folder, "movies").select("movie_id", "runtime",
                                              fn.to_numeric("runtime", "int").alias("runtime_minutes"))


TO_NUMERIC_SQL = "SELECT movie_id, runtime, TRY_CAST(trim(runtime) AS INTEGER) AS runtime_minutes FROM movies"
