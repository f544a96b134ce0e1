"""The five core analyses of the catalogue and its ratings.

Each function is lazy: it takes DataFrames and returns a DataFrame plan, and the caller decides
when and where to run it.  The reference SQL beside each analysis states the same result for
DuckDB over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.columns import exact_mean, profit_pct, text_length, year_bucket
from reelframe.operators.aggregates import share_matching
from reelframe.operators.filters import (
    counted_ratings, in_genre, released_since, require_positive, tagged,
)
from reelframe.operators.joins import (
    attach_extremes, genre_movie_means, materialize, one_row_per_movie, ratings_with_genres,
)
from reelframe.operators.ranking import best_rated, top_per_group, worst_rated

# Release year rule in DuckDB: the year of the first ten characters when they spell a valid
# YYYY-MM-DD date, otherwise null.
RELEASE_YEAR_SQL = (
    "CAST(CASE WHEN regexp_full_match(substr(release_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN year(try_strptime(substr(release_date, 1, 10), '%Y-%m-%d')) END AS INTEGER)")


def profitable_since(movies: DataFrame, min_year: int = 2000) -> DataFrame:
    """Movies of a known year >= ``min_year`` with positive cost and revenue, with profit_pct."""
    m = require_positive(released_since(movies, min_year, "year"), "cost", "revenue")
    return m.select("year", "movie_id", "title", profit_pct().alias("profit_pct"))


def top_profit_by_year(movies: DataFrame, min_year: int = 2000, ties: str = "all") -> DataFrame:
    """Most profitable movie(s) of each release year from ``min_year`` on, ordered by year.

    Profit is the percentage return on cost.  A loss-only year reports its smallest loss.  With
    ``ties="all"`` every movie at the year's maximum is kept.  A repeated movie appears once; different
    movies with one title and profit have a row each.
    """
    winners = top_per_group(profitable_since(movies, min_year), ["year"], [F.desc("profit_pct")],
                            ties, id_col="movie_id")
    return winners.distinct().select("year", "title", "profit_pct").orderBy("year")


TOP_PROFIT_BY_YEAR_SQL = f"""
WITH p AS (
  SELECT DISTINCT movie_id, title, {RELEASE_YEAR_SQL} AS year,
         (revenue - cost) / CAST(cost AS DOUBLE) * 100 AS profit_pct
  FROM movies WHERE cost > 0 AND revenue > 0)
SELECT year, title, profit_pct FROM (
  SELECT * FROM p WHERE year >= 2000
  QUALIFY rank() OVER (PARTITION BY year ORDER BY profit_pct DESC) = 1)
ORDER BY year
"""


def top_profit_by_year_single(movies: DataFrame, min_year: int = 2000) -> DataFrame:
    """One top-return movie per year from ``min_year`` on; ties go to the lowest movie_id."""
    winners = top_per_group(profitable_since(movies, min_year), ["year"], [F.desc("profit_pct")],
                            "first", id_col="movie_id")
    return winners.select("year", "movie_id", "title", "profit_pct").orderBy("year")


TOP_PROFIT_BY_YEAR_SINGLE_SQL = f"""
WITH p AS (
  SELECT DISTINCT movie_id, title, {RELEASE_YEAR_SQL} AS year,
         (revenue - cost) / CAST(cost AS DOUBLE) * 100 AS profit_pct
  FROM movies WHERE cost > 0 AND revenue > 0)
SELECT year, movie_id, title, profit_pct FROM p
WHERE year >= 2000
QUALIFY row_number() OVER (PARTITION BY year ORDER BY profit_pct DESC, movie_id) = 1
ORDER BY year
"""


def users_above_mean_rating(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Distinct raters, those whose mean rating is strictly above ``threshold``, and their share.

    One aggregation per user (combined on the map side, so heavy users cost nothing extra), then
    one global aggregation over the per-user means.  An empty input gives ``(0, 0, NULL)``.
    """
    per_user = counted_ratings(ratings).groupBy("user_id").agg(F.avg("rating").alias("mean"))
    return share_matching(per_user, F.col("mean") > threshold,
                          "total_users", "users_above", "pct_above")


USERS_ABOVE_MEAN_RATING_SQL = """
WITH u AS (SELECT user_id, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY user_id)
SELECT count(*) AS total_users, count(*) FILTER (WHERE m > 3.0) AS users_above,
       100.0 * count(*) FILTER (WHERE m > 3.0) / nullif(count(*), 0) AS pct_above
FROM u
"""


def genre_rating_summary(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean of the mean ratings of each genre's rated movies, with the number of rated movies.

    Ratings are reduced to one row per movie before they meet the genre bridge.
    """
    return (genre_movie_means(genres, ratings).groupBy("genre")
            .agg(exact_mean("movie_mean").alias("avg_rating"),
                 F.count(F.lit(1)).alias("rated_movies")))


GENRE_RATING_SUMMARY_SQL = """
WITH mm AS (SELECT movie_id, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT g.genre, CAST(sum(CAST(mm.m AS DECIMAL(38, 18))) AS DOUBLE) / count(mm.m) AS avg_rating, count(*) AS rated_movies
FROM genres g JOIN mm ON g.movie_id = mm.movie_id
WHERE g.genre IS NOT NULL
GROUP BY g.genre
"""


def summary_length_by_period(movies: DataFrame, genres: DataFrame, genre: str = "Drama",
                             start: int = 2000, width: int = 5, buckets: int = 4) -> DataFrame:
    """Mean summary length (code points, null as 0) of one genre's movies per release period.

    Periods are ``width`` years wide from ``start``; the last one is open-ended.  Every pair of a
    movies row and a matching genres row counts, so repeated rows count again.
    """
    m = released_since(movies, start, "year").select("movie_id", "year", "summary")
    pairs = m.join(in_genre(genres, genre).select("movie_id"), "movie_id")
    return (pairs.groupBy(year_bucket("year", start, width, buckets).alias("period"))
            .agg(F.avg(text_length("summary")).alias("avg_summary_chars")))


SUMMARY_LENGTH_BY_PERIOD_SQL = f"""
WITH m AS (SELECT movie_id, summary, {RELEASE_YEAR_SQL} AS y FROM movies)
SELECT CAST(least(floor((y - 2000) / 5) + 1, 4) AS INTEGER) AS period,
       avg(coalesce(length(summary), 0)) AS avg_summary_chars
FROM m JOIN genres g ON g.movie_id = m.movie_id
WHERE g.genre = 'Drama' AND y >= 2000
GROUP BY 1
"""


def genre_user_activity(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number of (genres row, counted rating) pairs per genre and user; the catalogue is not read."""
    return (ratings_with_genres(ratings, genres).groupBy("genre", "user_id")
            .agg(F.count(F.lit(1)).alias("rating_count")))


def _leader_candidates(movies: DataFrame, genres: DataFrame, ratings: DataFrame,
                       leaders: DataFrame) -> DataFrame:
    """Counted ratings of the leaders within their genre, for movies in the catalogue.

    Ratings are first narrowed to the leaders' user ids (a semi-join against a tiny table), so the
    genre and catalogue joins only see the leaders' rows.
    """
    users = leaders.select("user_id").distinct()
    own = counted_ratings(ratings).join(users, "user_id", "left_semi")
    in_genre_rows = own.join(tagged(genres).select("movie_id", "genre"), "movie_id")
    mine = in_genre_rows.join(leaders.select("genre", "user_id"), ["genre", "user_id"], "left_semi")
    cat = one_row_per_movie(movies.select("movie_id", "title", "popularity"))
    return mine.join(cat, "movie_id").select("genre", "user_id", "movie_id", "title", "rating",
                                             "popularity")


def top_rater_by_genre(movies: DataFrame, genres: DataFrame, ratings: DataFrame,
                       ties: str = "all") -> DataFrame:
    """Each genre's most active rater(s) with their best and worst rated movie in that genre.

    Activity counts genre-rating pairs, unknown movie ids included.  Best is the highest rating,
    then the highest popularity (null last); worst the lowest rating, then the highest popularity.
    With ``ties="all"`` every tied leader, best and worst is kept, one row per combination; a
    leader without a catalogue movie gives no row.  Ordered by genre.
    """
    activity = genre_user_activity(genres, ratings)
    # Leaders are a handful of rows per genre.  Once they are written, Spark knows that and narrows
    # the ratings to them without a shuffle.
    leaders = materialize(
        top_per_group(activity, ["genre"], [F.desc("rating_count")], ties, id_col="user_id"))
    cand = _leader_candidates(movies, genres, ratings, leaders)
    keys = ["genre", "user_id"]
    best = best_rated(cand, keys, ties).select(
        *keys, F.col("movie_id").alias("best_movie_id"), F.col("title").alias("best_title"),
        F.col("rating").alias("best_rating"))
    worst = worst_rated(cand, keys, ties).select(
        *keys, F.col("movie_id").alias("worst_movie_id"), F.col("title").alias("worst_title"),
        F.col("rating").alias("worst_rating"))
    out = attach_extremes(leaders, best, worst, keys)
    if ties == "first":
        cols = ["genre", "user_id", "rating_count", "best_movie_id", "best_title", "best_rating",
                "worst_movie_id", "worst_title", "worst_rating"]
        return out.select(*cols).orderBy("genre")
    cols = ["genre", "user_id", "rating_count", "best_title", "best_rating", "worst_title",
            "worst_rating"]
    return out.select(*cols).distinct().orderBy("genre")


def top_rater_by_genre_single(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """One leader per genre (lowest user_id among ties) with one best and one worst movie."""
    return top_rater_by_genre(movies, genres, ratings, ties="first")


_TOP_RATER_BASE_SQL = """
WITH rg AS MATERIALIZED (
  SELECT g.genre, r.user_id, r.movie_id, r.rating
  FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
  WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL),
act AS MATERIALIZED (SELECT genre, user_id, count(*) AS rating_count FROM rg GROUP BY genre, user_id),
lead AS MATERIALIZED (
  SELECT * FROM act QUALIFY {lead_rank} OVER (PARTITION BY genre ORDER BY rating_count DESC{lead_tie}) = 1),
cat AS (SELECT DISTINCT movie_id, title, popularity FROM movies),
cand AS MATERIALIZED (
  SELECT rg.genre, rg.user_id, rg.movie_id, c.title, rg.rating, c.popularity
  FROM rg JOIN lead USING (genre, user_id) JOIN cat c ON c.movie_id = rg.movie_id),
best AS (SELECT * FROM cand QUALIFY {rank} OVER (PARTITION BY genre, user_id
           ORDER BY rating DESC, popularity DESC NULLS LAST{tie}) = 1),
worst AS (SELECT * FROM cand QUALIFY {rank} OVER (PARTITION BY genre, user_id
           ORDER BY rating ASC, popularity DESC NULLS LAST{tie}) = 1)
"""

TOP_RATER_BY_GENRE_SQL = _TOP_RATER_BASE_SQL.format(
    lead_rank="rank()", lead_tie="", rank="rank()", tie="") + """
SELECT DISTINCT l.genre, l.user_id, l.rating_count, b.title AS best_title, b.rating AS best_rating,
       w.title AS worst_title, w.rating AS worst_rating
FROM lead l JOIN best b USING (genre, user_id) JOIN worst w USING (genre, user_id)
ORDER BY l.genre
"""

TOP_RATER_BY_GENRE_SINGLE_SQL = _TOP_RATER_BASE_SQL.format(
    lead_rank="row_number()", lead_tie=", user_id", rank="row_number()", tie=", movie_id") + """
SELECT l.genre, l.user_id, l.rating_count, b.movie_id AS best_movie_id, b.title AS best_title,
       b.rating AS best_rating, w.movie_id AS worst_movie_id, w.title AS worst_title,
       w.rating AS worst_rating
FROM lead l JOIN best b USING (genre, user_id) JOIN worst w USING (genre, user_id)
ORDER BY l.genre
"""
