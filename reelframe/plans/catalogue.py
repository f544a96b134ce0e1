"""Catalogue-level queries: validation, release years, profit and coverage of the movies table.

The catalogue may hold repeated copies of a row (same movie_id, same values); queries that speak
of movies collapse them, queries that speak of rows keep them, as each docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import profit_pct, release_year, text_length, year_bucket
from reelframe.operators.filters import (
    counted_ratings, in_genre, released_since, require_positive, tagged,
)
from reelframe.operators.joins import one_row_per_movie
from reelframe.operators.ranking import top_per_group
from reelframe.plans.analyses import RELEASE_YEAR_SQL

VALIDATION_RULES = [
    "release_date_unknown", "cost_not_positive", "revenue_not_positive", "popularity_null",
    "summary_missing", "title_padded", "movie_id_repeated",
]


def movies_validation_report(movies: DataFrame) -> DataFrame:
    """Number of catalogue rows (repeats included) failing each validity rule, and the row total.

    One aggregation per movie_id (which also finds repeated ids) and one global aggregation; no
    row is dropped.  Every rule appears, even with zero failures.
    """
    flags = {
        "release_date_unknown": release_year("release_date").isNull(),
        "cost_not_positive": ~F.coalesce(F.col("cost") > 0, F.lit(False)),
        "revenue_not_positive": ~F.coalesce(F.col("revenue") > 0, F.lit(False)),
        "popularity_null": F.col("popularity").isNull(),
        "summary_missing": F.coalesce(F.trim("summary") == "", F.lit(True)),
        "title_padded": F.coalesce(F.col("title") != F.trim("title"), F.lit(False)),
    }
    per_movie = movies.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(r) for r, c in flags.items()])
    totals = per_movie.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in flags],
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("movie_id_repeated"))
    stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in VALIDATION_RULES)
    return totals.select(F.expr(f"stack({len(VALIDATION_RULES)}, {stack}) AS (rule, failing)"),
                         F.col("rows").cast("bigint").alias("rows"))


MOVIES_VALIDATION_REPORT_SQL = f"""
WITH m AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS copies FROM movies),
f AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE {RELEASE_YEAR_SQL} IS NULL) AS release_date_unknown,
    count(*) FILTER (WHERE NOT coalesce(cost > 0, false)) AS cost_not_positive,
    count(*) FILTER (WHERE NOT coalesce(revenue > 0, false)) AS revenue_not_positive,
    count(*) FILTER (WHERE popularity IS NULL) AS popularity_null,
    count(*) FILTER (WHERE summary IS NULL OR trim(summary, ' ') = '') AS summary_missing,
    count(*) FILTER (WHERE title <> trim(title, ' ')) AS title_padded,
    count(*) FILTER (WHERE copies > 1) AS movie_id_repeated
  FROM m)
SELECT rule, CAST(failing AS BIGINT) AS failing, CAST(rows AS BIGINT) AS rows FROM f
UNPIVOT (failing FOR rule IN (release_date_unknown, cost_not_positive, revenue_not_positive,
  popularity_null, summary_missing, title_padded, movie_id_repeated))
"""


def movies_released_since(movies: DataFrame, year: int = 2000) -> DataFrame:
    """Catalogue rows (repeats kept) released in or after ``year``, with the parsed year."""
    return released_since(movies, year).select("movie_id", "title", "release_year")


MOVIES_RELEASED_SINCE_SQL = f"""
SELECT movie_id, title, y AS release_year
FROM (SELECT movie_id, title, {RELEASE_YEAR_SQL} AS y FROM movies) WHERE y >= 2000
"""


def positive_profit(movies: DataFrame) -> DataFrame:
    """One row per movie with positive cost and revenue, with its percentage return."""
    m = require_positive(movies, "cost", "revenue").select(
        "movie_id", "title", "release_date", "cost", "revenue")
    return one_row_per_movie(m).withColumn("profit_pct", profit_pct())


def movie_profit_pct(movies: DataFrame) -> DataFrame:
    """Percentage return of every movie with positive cost and revenue, whatever its date."""
    return positive_profit(movies).select("movie_id", "title", "cost", "revenue", "profit_pct")


MOVIE_PROFIT_PCT_SQL = """
SELECT DISTINCT movie_id, title, cost, revenue, (revenue - cost) / CAST(cost AS DOUBLE) * 100 AS profit_pct
FROM movies WHERE cost > 0 AND revenue > 0
"""


def movies_in_genre(movies: DataFrame, genres: DataFrame, genre: str = "Drama") -> DataFrame:
    """Distinct catalogue movies tagged with ``genre`` exactly (a semi-join: no fan-out)."""
    tagged_ids = in_genre(genres, genre).select("movie_id")
    m = movies.select("movie_id", "title", "summary", "release_date")
    return one_row_per_movie(m.join(tagged_ids, "movie_id", "left_semi"))


MOVIES_IN_GENRE_SQL = """
SELECT DISTINCT movie_id, title, summary, release_date FROM movies
WHERE movie_id IN (SELECT movie_id FROM genres WHERE genre = 'Drama')
"""


def movie_genre_pairs(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Every pair of a movies row and a genres row with equal movie_id (repeats repeat)."""
    return movies.select("movie_id", "title").join(genres.select("movie_id", "genre"), "movie_id")


MOVIE_GENRE_PAIRS_SQL = """
SELECT m.movie_id, m.title, g.genre FROM movies m JOIN genres g ON g.movie_id = m.movie_id
"""


def release_year_counts(movies: DataFrame) -> DataFrame:
    """Distinct movies per release year, with one null-year row for unreadable dates."""
    return (movies.groupBy(release_year("release_date").alias("release_year"))
            .agg(F.count_distinct("movie_id").alias("movies")))


RELEASE_YEAR_COUNTS_SQL = f"""
SELECT {RELEASE_YEAR_SQL} AS release_year, count(DISTINCT movie_id) AS movies FROM movies GROUP BY 1
"""


def movies_per_period(movies: DataFrame, start: int = 2000, width: int = 5,
                      buckets: int = 4) -> DataFrame:
    """Distinct movies per ``width``-year release period from ``start`` (last period open)."""
    m = released_since(movies, start, "year")
    return (m.groupBy(year_bucket("year", start, width, buckets).alias("period"))
            .agg(F.count_distinct("movie_id").alias("movies")))


MOVIES_PER_PERIOD_SQL = f"""
SELECT CAST(least(floor((y - 2000) / 5) + 1, 4) AS INTEGER) AS period, count(DISTINCT movie_id) AS movies
FROM (SELECT movie_id, {RELEASE_YEAR_SQL} AS y FROM movies) WHERE y >= 2000 GROUP BY 1
"""


def summary_length_by_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Pairs, mean and longest summary length (code points, null as 0) per genre."""
    pairs = movies.select("movie_id", text_length("summary").alias("len")).join(
        tagged(genres).select("movie_id", "genre"), "movie_id")
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("pairs"),
                                      F.avg("len").alias("avg_summary_chars"),
                                      F.max("len").cast("int").alias("max_summary_chars"))


SUMMARY_LENGTH_BY_GENRE_SQL = """
SELECT g.genre, count(*) AS pairs, avg(coalesce(length(m.summary), 0)) AS avg_summary_chars,
       CAST(max(coalesce(length(m.summary), 0)) AS INTEGER) AS max_summary_chars
FROM movies m JOIN genres g ON g.movie_id = m.movie_id WHERE g.genre IS NOT NULL GROUP BY g.genre
"""


def top_profitable_movies(movies: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` movies with the highest percentage return, ranked 1..n (ties by lowest id).

    Planned as a top-k: each partition keeps its own best ``n`` and only those are merged.
    """
    top = positive_profit(movies).orderBy(F.desc("profit_pct"), F.asc("movie_id")).limit(n)
    w = Window.orderBy(F.desc("profit_pct"), F.asc("movie_id"))
    return top.select(F.row_number().over(w).alias("rank"), "movie_id", "title",
                      "profit_pct").orderBy("rank")


TOP_PROFITABLE_MOVIES_SQL = """
WITH p AS (SELECT DISTINCT movie_id, title, (revenue - cost) / CAST(cost AS DOUBLE) * 100 AS profit_pct
           FROM movies WHERE cost > 0 AND revenue > 0)
SELECT CAST(row_number() OVER (ORDER BY profit_pct DESC, movie_id) AS INTEGER) AS rank, movie_id, title, profit_pct
FROM p ORDER BY rank LIMIT 50
"""


def catalogue_sorted_by_title(movies: DataFrame) -> DataFrame:
    """The whole catalogue, one row per movie, globally sorted by title (binary) then movie_id.

    A range-partitioned sort: each output partition holds one title range, in order.
    """
    m = one_row_per_movie(movies.select("movie_id", "title", "release_date"))
    return m.orderBy(F.asc("title"), F.asc("movie_id"))


CATALOGUE_SORTED_BY_TITLE_SQL = """
SELECT DISTINCT movie_id, title, release_date FROM movies ORDER BY title COLLATE "binary", movie_id
"""


def share_of_profitable_movies(movies: DataFrame) -> DataFrame:
    """Per release year (null for unknown), movies with known money and how many made a profit."""
    p = positive_profit(movies).withColumn("release_year", release_year("release_date"))
    return (p.groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("known_movies"),
                 F.count_if(F.col("revenue") > F.col("cost")).alias("profitable"))
            .withColumn("pct_profitable",
                        F.lit(100.0) * F.col("profitable") / F.col("known_movies")))


SHARE_OF_PROFITABLE_MOVIES_SQL = f"""
WITH p AS (SELECT DISTINCT movie_id, cost, revenue, {RELEASE_YEAR_SQL} AS release_year
           FROM movies WHERE cost > 0 AND revenue > 0)
SELECT release_year, count(*) AS known_movies, count(*) FILTER (WHERE revenue > cost) AS profitable,
       100.0 * count(*) FILTER (WHERE revenue > cost) / count(*) AS pct_profitable
FROM p GROUP BY release_year
"""


def genre_memberships(genres: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) tags with a genre."""
    return tagged(genres).select("movie_id", "genre").distinct()


def most_profitable_movie_per_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre, every movie at the genre's highest percentage return (ties kept)."""
    cand = positive_profit(movies).join(genre_memberships(genres), "movie_id")
    best = top_per_group(cand, ["genre"], [F.desc("profit_pct")], "all")
    return best.select("genre", "movie_id", "title", "profit_pct")


MOST_PROFITABLE_MOVIE_PER_GENRE_SQL = """
WITH p AS (SELECT DISTINCT movie_id, title, (revenue - cost) / CAST(cost AS DOUBLE) * 100 AS profit_pct
           FROM movies WHERE cost > 0 AND revenue > 0),
g AS (SELECT DISTINCT movie_id, genre FROM genres WHERE genre IS NOT NULL)
SELECT g.genre, p.movie_id, p.title, p.profit_pct FROM p JOIN g ON g.movie_id = p.movie_id
QUALIFY rank() OVER (PARTITION BY g.genre ORDER BY p.profit_pct DESC) = 1
"""


def profit_by_genre_year(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre and release year: money-known movies, exact total cost and revenue, and return."""
    m = (positive_profit(movies).withColumn("release_year", release_year("release_date"))
         .where(F.col("release_year").isNotNull()))
    j = m.join(genre_memberships(genres), "movie_id")
    return (j.groupBy("genre", "release_year")
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("cost").alias("total_cost"),
                 F.sum("revenue").alias("total_revenue"))
            .withColumn("overall_return_pct",
                        profit_pct(F.col("total_cost"), F.col("total_revenue"))))


PROFIT_BY_GENRE_YEAR_SQL = f"""
WITH m AS (SELECT DISTINCT movie_id, cost, revenue, {RELEASE_YEAR_SQL} AS release_year
           FROM movies WHERE cost > 0 AND revenue > 0),
g AS (SELECT DISTINCT movie_id, genre FROM genres WHERE genre IS NOT NULL),
a AS (SELECT g.genre, m.release_year, count(*) AS movies, CAST(sum(m.cost) AS BIGINT) AS total_cost,
             CAST(sum(m.revenue) AS BIGINT) AS total_revenue
      FROM m JOIN g ON g.movie_id = m.movie_id WHERE m.release_year IS NOT NULL GROUP BY 1, 2)
SELECT *, (total_revenue - total_cost) / CAST(total_cost AS DOUBLE) * 100 AS overall_return_pct FROM a
"""


def catalogue_coverage(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue movie: distinct genre tags and counted ratings (0 when none).

    Both tables are aggregated per movie before the joins, so the joins see one row per movie.
    """
    tags = (tagged(genres).groupBy("movie_id")
            .agg(F.count_distinct("genre").alias("genre_tags")))
    rated = counted_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    m = one_row_per_movie(movies.select("movie_id", "title"))
    return (m.join(tags, "movie_id", "left").join(rated, "movie_id", "left")
            .select("movie_id", "title",
                    F.coalesce("genre_tags", F.lit(0)).cast("bigint").alias("genre_tags"),
                    F.coalesce("rating_count", F.lit(0)).cast("bigint").alias("rating_count")))


CATALOGUE_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT movie_id, title FROM movies),
t AS (SELECT movie_id, count(DISTINCT genre) AS n FROM genres WHERE genre IS NOT NULL GROUP BY 1),
r AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT m.movie_id, m.title, coalesce(t.n, 0) AS genre_tags, coalesce(r.n, 0) AS rating_count
FROM m LEFT JOIN t ON t.movie_id = m.movie_id LEFT JOIN r ON r.movie_id = m.movie_id
"""


def dangling_movie_references(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie ids used by genres or ratings but absent from the catalogue, with their row counts.

    Each table is counted per movie id first; only those counts meet the anti-join.
    """
    known = movies.select("movie_id")
    out = None
    for source, df in (("genres", genres), ("ratings", ratings)):
        counts = df.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
        part = counts.join(known, "movie_id", "left_anti").select(
            F.lit(source).alias("source"), "movie_id", "rows")
        out = part if out is None else out.unionByName(part)
    return out


DANGLING_MOVIE_REFERENCES_SQL = """
SELECT 'genres' AS source, movie_id, count(*) AS rows FROM genres
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
UNION ALL
SELECT 'ratings' AS source, movie_id, count(*) AS rows FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""


def table_row_counts(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal) and distinct movie ids of each analysis table."""
    out = None
    for name, df in (("movies", movies), ("genres", genres), ("ratings", ratings)):
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        part = grouped.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("movie_id").alias("distinct_movie_ids"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "distinct_movie_ids")
        out = part if out is None else out.unionByName(part)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'movies' AS table_name, (SELECT count(*) FROM movies) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS distinct_rows,
       (SELECT count(DISTINCT movie_id) FROM movies) AS distinct_movie_ids
UNION ALL
SELECT 'genres', (SELECT count(*) FROM genres), (SELECT count(*) FROM (SELECT DISTINCT * FROM genres)),
       (SELECT count(DISTINCT movie_id) FROM genres)
UNION ALL
SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)),
       (SELECT count(DISTINCT movie_id) FROM ratings)
"""


def rating_coverage_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Counted rating rows, distinct raters, rated movies, and how rated and catalogue ids overlap.

    Ratings are reduced to one row per movie, full-outer-joined with the catalogue ids, and all
    counts come from one aggregation over that join plus one distinct count of users.
    """
    counted = counted_ratings(ratings)
    rated = counted.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    cat = movies.select("movie_id").distinct().withColumn("in_catalogue", F.lit(True))
    both = rated.join(cat, "movie_id", "full")
    is_rated, in_cat = F.col("n").isNotNull(), F.col("in_catalogue").isNotNull()
    movie_side = both.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rating_rows"),
        F.count_if(is_rated).alias("distinct_movies"),
        F.count_if(is_rated & ~in_cat).alias("unknown_movies"),
        F.count_if(in_cat).alias("catalogue_movies"),
        F.count_if(in_cat & ~is_rated).alias("unrated_catalogue_movies"),
    ).withColumn("_k", F.lit(1))
    users = counted.agg(F.count_distinct("user_id").alias("distinct_users")).withColumn("_k", F.lit(1))
    return movie_side.join(users, "_k").select(
        "rating_rows", "distinct_users", "distinct_movies", "unknown_movies", "catalogue_movies",
        "unrated_catalogue_movies")


RATING_COVERAGE_COUNTS_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
rm AS (SELECT DISTINCT movie_id FROM r), cm AS (SELECT DISTINCT movie_id FROM movies)
SELECT (SELECT count(*) FROM r) AS rating_rows,
       (SELECT count(DISTINCT user_id) FROM r) AS distinct_users,
       (SELECT count(*) FROM rm) AS distinct_movies,
       (SELECT count(*) FROM rm WHERE movie_id NOT IN (SELECT movie_id FROM cm)) AS unknown_movies,
       (SELECT count(*) FROM cm) AS catalogue_movies,
       (SELECT count(*) FROM cm WHERE movie_id NOT IN (SELECT movie_id FROM rm)) AS unrated_catalogue_movies
"""
