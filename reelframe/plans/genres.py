"""Genre-level queries over ratings paired with genre tags (and the catalogue where needed).

Genres are few (about twenty), so nothing here ever partitions raw ratings by genre: ratings are
aggregated by a finer key (movie, user, or both) first, and only those aggregates meet the genre
level, where aggregation is combined on the map side.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import exact_mean, release_year
from reelframe.operators.filters import counted_ratings, tagged
from reelframe.operators.joins import join_dimension, one_row_per_movie, ratings_with_genres
from reelframe.operators.ranking import best_rated, top_per_group, worst_rated
from reelframe.plans.analyses import RELEASE_YEAR_SQL, genre_user_activity
from reelframe.plans.catalogue import genre_memberships


def movie_genre_dimension(movies: DataFrame, genres: DataFrame, collapse: bool) -> DataFrame:
    """Catalogue rows joined with their tagged genre rows: the dimension side of enrichment.

    Joining the two small tables first means the ratings meet a single join.  With ``collapse``,
    repeated catalogue rows are collapsed first.
    """
    m = movies.select("movie_id", "title", "popularity")
    if collapse:
        m = one_row_per_movie(m)
    return m.join(tagged(genres).select("movie_id", "genre"), "movie_id")


def enriched_ratings(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every combination of a counted rating, a tagged genre row and a movies row of one movie."""
    dim = movie_genre_dimension(movies, genres, collapse=False)
    return (counted_ratings(ratings).select("user_id", "movie_id", "rating").join(dim, "movie_id")
            .select("genre", "user_id", "movie_id", "title", "rating", "popularity"))


ENRICHED_RATINGS_SQL = """
SELECT g.genre, r.user_id, r.movie_id, m.title, r.rating, m.popularity
FROM ratings r JOIN genres g ON g.movie_id = r.movie_id JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL
"""


def _extreme_movie_per_user_genre(movies, genres, ratings, pick) -> DataFrame:
    dim = movie_genre_dimension(movies, genres, collapse=True)
    cand = join_dimension(counted_ratings(ratings).select("user_id", "movie_id", "rating"), dim)
    # Users first: rows are sorted by these keys, and numbers that mostly differ compare fastest.
    return (pick(cand, ["user_id", "genre"], "all")
            .select("genre", "user_id", "movie_id", "title", "rating", "popularity").distinct())


def best_movie_per_user_genre(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (genre, user): the highest-rated movies, ties broken by higher popularity (null last)."""
    return _extreme_movie_per_user_genre(movies, genres, ratings, best_rated)


def worst_movie_per_user_genre(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (genre, user): the lowest-rated movies, ties broken by higher popularity (null last)."""
    return _extreme_movie_per_user_genre(movies, genres, ratings, worst_rated)


_EXTREME_SQL = """
WITH c AS (
  SELECT g.genre, r.user_id, r.movie_id, m.title, r.rating, m.popularity
  FROM ratings r JOIN genres g ON g.movie_id = r.movie_id JOIN movies m ON m.movie_id = r.movie_id
  WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL)
SELECT DISTINCT genre, user_id, movie_id, title, rating, popularity FROM c
QUALIFY rank() OVER (PARTITION BY genre, user_id ORDER BY rating {dir}, popularity DESC NULLS LAST) = 1
"""
BEST_MOVIE_PER_USER_GENRE_SQL = _EXTREME_SQL.format(dir="DESC")
WORST_MOVIE_PER_USER_GENRE_SQL = _EXTREME_SQL.format(dir="ASC")


def genre_pooled_rating(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rating pairs, their pooled mean (every rating weighs once per pair), raters."""
    rg = ratings_with_genres(ratings, genres)
    return rg.groupBy("genre").agg(F.count(F.lit(1)).alias("rating_pairs"),
                                   F.avg("rating").alias("pooled_mean"),
                                   F.count_distinct("user_id").alias("distinct_users"))


GENRE_POOLED_RATING_SQL = """
SELECT g.genre, count(*) AS rating_pairs, avg(r.rating) AS pooled_mean, count(DISTINCT r.user_id) AS distinct_users
FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL GROUP BY g.genre
"""


def user_genre_rating_counts(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating pairs per (genre, user): the activity behind the top rater of a genre."""
    return genre_user_activity(genres, ratings)


USER_GENRE_RATING_COUNTS_SQL = """
SELECT g.genre, r.user_id, count(*) AS rating_count
FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL GROUP BY 1, 2
"""


def rating_histogram_by_genre(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pairs per (genre, rating value).

    Ratings are first counted per (movie, rating value): the hot movie shrinks to a dozen rows
    before the genre join, whose output is then summed per genre and value.
    """
    per_movie = counted_ratings(ratings).groupBy("movie_id", "rating").agg(
        F.count(F.lit(1)).alias("n"))
    j = per_movie.join(tagged(genres).select("movie_id", "genre"), "movie_id")
    return j.groupBy("genre", "rating").agg(F.sum("n").alias("pairs"))


RATING_HISTOGRAM_BY_GENRE_SQL = """
SELECT g.genre, r.rating, count(*) AS pairs
FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL GROUP BY 1, 2
"""


def genre_mean_of_user_means(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: raters, and the plain mean of each rater's mean rating within the genre."""
    per_user = ratings_with_genres(ratings, genres).groupBy("genre", "user_id").agg(
        F.avg("rating").alias("user_mean"))
    return per_user.groupBy("genre").agg(F.count(F.lit(1)).alias("users"),
                                         exact_mean("user_mean").alias("avg_user_mean"))


GENRE_MEAN_OF_USER_MEANS_SQL = """
WITH u AS (SELECT g.genre, r.user_id, avg(r.rating) AS m
           FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
           WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL GROUP BY 1, 2)
SELECT genre, count(*) AS users, CAST(sum(CAST(m AS DECIMAL(38, 18))) AS DOUBLE) / count(m) AS avg_user_mean FROM u GROUP BY genre
"""


def favorite_genre_per_user(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each user's most rated genre(s) with the count and its share of the user's activity.

    Windows are partitioned by user over the (genre, user) activity table, so each window holds at
    most one row per genre.
    """
    act = genre_user_activity(genres, ratings)
    per_user = Window.partitionBy("user_id")
    with_total = act.withColumn("_total", F.sum("rating_count").over(per_user))
    top = top_per_group(with_total, ["user_id"], [F.desc("rating_count")], "all")
    return top.select("user_id", "genre", "rating_count",
                      (F.lit(100.0) * F.col("rating_count") / F.col("_total")).alias("share_pct"))


FAVORITE_GENRE_PER_USER_SQL = """
WITH a AS (SELECT r.user_id, g.genre, count(*) AS rating_count
           FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
           WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL GROUP BY 1, 2)
SELECT user_id, genre, rating_count, 100.0 * rating_count / sum(rating_count) OVER (PARTITION BY user_id) AS share_pct
FROM a QUALIFY rank() OVER (PARTITION BY user_id ORDER BY rating_count DESC) = 1
"""


def genre_year_rating_trend(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and release year: rating combinations, their mean and distinct movies.

    Ratings are reduced to (count, sum) per movie before meeting the genre and catalogue rows;
    the mean is the exact pooled sum over the pooled count.
    """
    per_movie = counted_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    m = (movies.select("movie_id", release_year("release_date").alias("release_year"))
         .where(F.col("release_year").isNotNull()))
    dim = m.join(tagged(genres).select("movie_id", "genre"), "movie_id")
    j = dim.join(per_movie, "movie_id")
    return (j.groupBy("genre", "release_year")
            .agg(F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating"),
                 F.count_distinct("movie_id").alias("movies")))


GENRE_YEAR_RATING_TREND_SQL = f"""
SELECT g.genre, m.y AS release_year, count(*) AS ratings, avg(r.rating) AS mean_rating,
       count(DISTINCT r.movie_id) AS movies
FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
JOIN (SELECT movie_id, {RELEASE_YEAR_SQL} AS y FROM movies) m ON m.movie_id = r.movie_id
WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL AND m.y IS NOT NULL GROUP BY 1, 2
"""


def _movie_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies with at least one counted rating: count and mean, one row per movie."""
    per_movie = counted_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("mean_rating"))
    return per_movie.join(one_row_per_movie(movies.select("movie_id", "title")), "movie_id")


def most_rated_movie_per_genre(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre, the catalogue movie(s) with the most counted ratings (ties kept)."""
    cand = _movie_counts(movies, ratings).join(genre_memberships(genres), "movie_id")
    top = top_per_group(cand, ["genre"], [F.desc("rating_count")], "all")
    return top.select("genre", "movie_id", "title", "rating_count")


MOST_RATED_MOVIE_PER_GENRE_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1),
m AS (SELECT DISTINCT movie_id, title FROM movies),
g AS (SELECT DISTINCT movie_id, genre FROM genres WHERE genre IS NOT NULL)
SELECT g.genre, m.movie_id, m.title, c.n AS rating_count
FROM c JOIN m ON m.movie_id = c.movie_id JOIN g ON g.movie_id = c.movie_id
QUALIFY rank() OVER (PARTITION BY g.genre ORDER BY c.n DESC) = 1
"""


def top_rated_movies_per_genre(movies: DataFrame, genres: DataFrame, ratings: DataFrame,
                               min_ratings: int = 20, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` best-rated catalogue movies among those with ``min_ratings`` ratings.

    Order: mean rating, then rating count (both descending), then movie_id.
    """
    elig = _movie_counts(movies, ratings).where(F.col("rating_count") >= min_ratings)
    cand = elig.join(genre_memberships(genres), "movie_id")
    top = top_per_group(cand, ["genre"], [F.desc("mean_rating"), F.desc("rating_count")],
                        "first", id_col="movie_id", k=k, rank_name="rank")
    return top.select("genre", "rank", "movie_id", "title", "mean_rating", "rating_count")


TOP_RATED_MOVIES_PER_GENRE_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY 1),
m AS (SELECT DISTINCT movie_id, title FROM movies),
g AS (SELECT DISTINCT movie_id, genre FROM genres WHERE genre IS NOT NULL),
x AS (SELECT g.genre, CAST(row_number() OVER (PARTITION BY g.genre ORDER BY c.mean DESC, c.n DESC, c.movie_id) AS INTEGER) AS rank,
             c.movie_id, m.title, c.mean AS mean_rating, c.n AS rating_count
      FROM c JOIN m ON m.movie_id = c.movie_id JOIN g ON g.movie_id = c.movie_id WHERE c.n >= 20)
SELECT * FROM x WHERE rank <= 10
"""


def genre_popularity_rating_correlation(movies: DataFrame, genres: DataFrame,
                                        ratings: DataFrame) -> DataFrame:
    """Per genre: Pearson correlation of a movie's popularity and its mean rating.

    The sample is the genre's distinct catalogue movies with a popularity and a rating; the
    correlation is null for fewer than two movies or a constant variable.
    """
    per_movie = counted_ratings(ratings).groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"))
    pop = one_row_per_movie(movies.select("movie_id", "popularity")).where(
        F.col("popularity").isNotNull())
    s = per_movie.join(pop, "movie_id").join(genre_memberships(genres), "movie_id")
    agg = s.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"), F.corr("popularity", "mean_rating").alias("_c"),
        (F.min("popularity") < F.max("popularity")).alias("_vx"),
        (F.min("mean_rating") < F.max("mean_rating")).alias("_vy"))
    ok = (F.col("movies") >= 2) & F.col("_vx") & F.col("_vy")
    return agg.select("genre", "movies", F.when(ok, F.col("_c")).alias("correlation"))


GENRE_POPULARITY_RATING_CORRELATION_SQL = """
WITH c AS (SELECT movie_id, avg(rating) AS mr FROM ratings WHERE rating IS NOT NULL GROUP BY 1),
m AS (SELECT DISTINCT movie_id, popularity FROM movies WHERE popularity IS NOT NULL),
g AS (SELECT DISTINCT movie_id, genre FROM genres WHERE genre IS NOT NULL),
s AS (SELECT g.genre, m.popularity, c.mr FROM c JOIN m ON m.movie_id = c.movie_id JOIN g ON g.movie_id = c.movie_id)
SELECT genre, count(*) AS movies,
       CASE WHEN count(*) >= 2 AND min(popularity) < max(popularity) AND min(mr) < max(mr)
            THEN corr(popularity, mr) END AS correlation
FROM s GROUP BY genre
"""


def approx_distinct_raters_per_genre(genres: DataFrame, ratings: DataFrame,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raters per genre from HyperLogLog++ sketches, in one pass.

    Each task builds one sketch per genre and only the sketches are shuffled, so no (genre, user)
    pairs cross the network.  With ``rsd=0.01`` the relative standard error is 1%, so the 5% bound
    holds at five standard deviations; repeats cannot inflate a sketch.
    """
    rg = ratings_with_genres(ratings, genres)
    return rg.groupBy("genre").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("estimated_users"))


def approx_median_rating_per_genre(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Quartiles of each genre's rating pairs, each a rating of the data.

    Ratings are counted per movie and value before they meet the genres, so what is left to rank is one row for each
    value of a genre.  The ranks are exact, which meets any error bound.
    """
    value = Window.partitionBy("genre").orderBy("rating")
    ranked = rating_histogram_by_genre(genres, ratings).select(
        "genre", "rating", "pairs", F.sum("pairs").over(value).alias("upto"),
        F.sum("pairs").over(Window.partitionBy("genre")).alias("all"))
    quartiles = [F.min(F.when(F.col("upto") >= F.ceil(F.col("all") * q), F.col("rating"))).alias(name)
                 for q, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75"))]
    return ranked.groupBy("genre").agg(F.sum("pairs").alias("pairs"), *quartiles)


def approx_most_rated_movies(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most rated movie ids with their counts, ranked by count then movie_id.

    Counting is a combining aggregation (each task holds one counter per movie it saw, spilling
    if needed), and the selection is a top-k that keeps ``k`` rows per partition, so the driver
    only ever sees ``k`` rows.  The counts are exact, which meets any error bound.
    """
    counts = counted_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("double").alias("estimated_ratings"))
    top = counts.orderBy(F.desc("estimated_ratings"), F.asc("movie_id")).limit(k)
    w = Window.orderBy(F.desc("estimated_ratings"), F.asc("movie_id"))
    return top.select(F.row_number().over(w).alias("rank"), "movie_id", "estimated_ratings")


def standardize_genre_labels(genres: DataFrame, synonyms: dict[str, str] | None = None) -> DataFrame:
    """The genre bridge with one spelling per genre and one row per movie and genre.

    White space around a genre is dropped and each run inside becomes one space.  ``synonyms`` (by
    default Sci-Fi for Science Fiction) are matched in any case.  Texts that differ only in the case of A to
    Z are one genre, spelled as most rows spell it, then as the first in code-point order.  Null and blank
    genres are dropped.  Only counts per spelling decide, so no task holds a whole genre.
    """
    def folded(text: Column) -> Column:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    text = F.trim(F.regexp_replace("genre", r"[\x20\x09-\x0D]+", " "))
    for other, name in (synonyms or {"Sci-Fi": "Science Fiction"}).items():
        text = F.when(folded(text) == folded(F.lit(other)), F.lit(name)).otherwise(text)
    tags = genres.select("movie_id", text.alias("text")).where("text <> ''").withColumn("label", folded(F.col("text")))
    spelling = F.min(F.struct((-F.col("rows")).alias("order"), "text"))["text"]
    spellings = (tags.groupBy("label", "text").agg(F.count(F.lit(1)).alias("rows"))
                 .groupBy("label").agg(spelling.alias("genre")))
    return tags.select("movie_id", "label").distinct().join(spellings, "label").select("movie_id", "genre")


STANDARDIZE_GENRE_LABELS_SQL = r"""
WITH t AS (SELECT movie_id, trim(regexp_replace(genre, '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS text FROM genres),
u AS (SELECT movie_id, CASE WHEN text ILIKE 'sci-fi' THEN 'Science Fiction' ELSE text END AS text FROM t WHERE text <> ''),
l AS (SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label FROM u),
s AS (SELECT label, text AS genre FROM l GROUP BY label, text
      QUALIFY row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, text) = 1)
SELECT DISTINCT movie_id, genre FROM l JOIN s USING (label)
"""
