"""Rating-level queries: per-user and per-movie statistics, time activity, arrival lateness and
co-rating pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import utc_day, utc_month
from reelframe.operators.aggregates import share_matching
from reelframe.operators.filters import counted_ratings
from reelframe.operators.joins import materialize
from reelframe.operators.pairs import movie_pairs
from reelframe.operators.ranking import first_many
from reelframe.plans.analyses import users_above_mean_rating


def users_with_high_mean(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Users whose mean counted rating is strictly above ``threshold``, with mean and count."""
    per_user = counted_ratings(ratings).groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("rating_count"))
    return per_user.where(F.col("mean_rating") > threshold)


USERS_WITH_HIGH_MEAN_SQL = """
SELECT user_id, avg(rating) AS mean_rating, count(*) AS rating_count FROM ratings
WHERE rating IS NOT NULL GROUP BY user_id HAVING avg(rating) > 3.0
"""


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: counted ratings, their exact sum and mean, and distinct movies rated."""
    return (counted_ratings(ratings).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"),
                 F.count_distinct("movie_id").alias("distinct_movies"))
            .select("user_id", "rating_count", "rating_sum",
                    (F.col("rating_sum") / F.col("rating_count")).alias("mean_rating"),
                    "distinct_movies"))


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS rating_count, sum(rating) AS rating_sum, sum(rating) / count(*) AS mean_rating,
       count(DISTINCT movie_id) AS distinct_movies
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rated movie: count, mean, lowest, highest rating and distinct raters.

    The distinct count is planned as a two-step aggregation keyed by (movie, user) first, so the
    hot movie's raters spread over all tasks before being counted.
    """
    return counted_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.count_distinct("user_id").alias("distinct_users"))


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, count(DISTINCT user_id) AS distinct_users
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value and their share of all counted rows.

    The denominator is a one-row aggregate of the histogram, broadcast back to it.
    """
    hist = counted_ratings(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    total = hist.agg(F.sum("rows").alias("_total")).withColumn("_k", F.lit(1))
    return (hist.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("rating", "rows", (F.lit(100.0) * F.col("rows") / F.col("_total")).alias("share_pct")))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""


def latest_rating_per_user_movie(ratings: DataFrame, *also: str) -> DataFrame:
    """One current rating per (user, movie): the latest rated_at wins (null time is earliest),
    then the highest rating; with how many counted rows the pair had.

    Reduced per time first and then per pair, each combined before its shuffle.  All values in between
    are plain numbers, which hash aggregation can update; ``max`` over a struct would sort every
    rating twice.

    ``also`` names columns that a pair's rows have in common.  They are kept, and ratings that are already dealt
    by them and the pair are not shuffled again.
    """
    pair = ["user_id", "movie_id", *also]
    per_time = (counted_ratings(ratings).groupBy(*pair, "rated_at")
                .agg(F.max("rating").alias("best"), F.count(F.lit(1)).alias("n")))
    untimed = F.max(F.when(F.col("rated_at").isNull(), F.col("best")))
    return per_time.groupBy(*pair).agg(
        F.coalesce(F.max_by("best", "rated_at"), untimed).alias("rating"),
        F.max("rated_at").alias("rated_at"), F.sum("n").alias("times_rated"))


LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, [coalesce(epoch_us(rated_at), -9223372036854775807), rating]) AS rating,
       timezone('UTC', max(rated_at)) AS rated_at, count(*) AS times_rated
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""


def users_above_mean_latest_ratings(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """The generous-rater share over current ratings only (one per user and movie)."""
    return users_above_mean_rating(latest_rating_per_user_movie(ratings), threshold)


USERS_ABOVE_MEAN_LATEST_RATINGS_SQL = """
WITH cur AS (
  SELECT user_id, movie_id,
         arg_max(rating, [coalesce(epoch_us(rated_at), -9223372036854775807), rating]) AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id),
u AS (SELECT user_id, avg(rating) AS m FROM cur GROUP BY user_id)
SELECT count(*) AS total_users, count(*) FILTER (WHERE m > 3.0) AS users_above,
       100.0 * count(*) FILTER (WHERE m > 3.0) / nullif(count(*), 0) AS pct_above
FROM u
"""


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of rated_at: counted ratings, their mean and distinct users."""
    r = counted_ratings(ratings).where(F.col("rated_at").isNotNull())
    return r.groupBy(utc_month("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("distinct_users"))


MONTHLY_RATING_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month,
       count(*) AS ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS distinct_users
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1
"""


def user_activity_span(ratings: DataFrame) -> DataFrame:
    """Per user: first and last rating time, rows with a time, and distinct active UTC days."""
    r = ratings.where(F.col("rated_at").isNotNull())
    return r.groupBy("user_id").agg(
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"),
        F.count(F.lit(1)).alias("ratings"), F.count_distinct(utc_day("rated_at")).alias("active_days"))


USER_ACTIVITY_SPAN_SQL = """
SELECT user_id, timezone('UTC', min(rated_at)) AS first_rated_at, timezone('UTC', max(rated_at)) AS last_rated_at,
       count(*) AS ratings,
       count(DISTINCT CAST(timezone('UTC', rated_at) AS DATE)) AS active_days
FROM ratings WHERE rated_at IS NOT NULL GROUP BY user_id
"""


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Of the users who began rating in one UTC month, how many rate in each month from then on.

    Ratings without a value or time are ignored.  A user's months fit in one row, so the ratings are
    shuffled once, already reduced; what follows has one row per cohort and month.
    """
    months = (counted_ratings(ratings).where(F.col("rated_at").isNotNull())
              .groupBy("user_id").agg(F.collect_set(utc_month("rated_at")).alias("months")))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Every user is active in the first month of the cohort.
    users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_users", users).withColumn(
        "retention_pct", F.lit(100.0) * F.col("active_users") / F.col("cohort_users"))


USER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', rated_at)) AS month
           FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
n AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS active_users, any_value(users) AS cohort_users, 100.0 * count(*) / any_value(users) AS retention_pct
FROM a JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY cohort, month
"""


def movie_mean_before_rating(ratings: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Every rating with the number and mean of its movie's ratings given strictly earlier.

    Ratings without a value or time are left out.  The running sums of a movie are taken over blocks
    of time first and then inside each block, so a movie with a large part of all ratings is spread
    over many tasks.
    """
    r = (counted_ratings(ratings).where(F.col("rated_at").isNotNull())
         .select("user_id", "movie_id", "rated_at", "rating",
                 F.floor(F.unix_seconds("rated_at") / F.lit(block_seconds)).alias("block")))
    sums = r.groupBy("movie_id", "block").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    earlier = Window.partitionBy("movie_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("movie_id", "block", F.sum("n").over(earlier).alias("n"), F.sum("s").over(earlier).alias("s"))
    within = (Window.partitionBy("movie_id", "block").orderBy(F.unix_micros("rated_at"))
              .rangeBetween(Window.unboundedPreceding, -1))

    def both(of_blocks: str, of_rows: Column) -> Column:
        return F.coalesce(F.col(of_blocks), F.lit(0)) + F.coalesce(of_rows.over(within), F.lit(0))

    return (r.join(before, ["movie_id", "block"])
            .withColumn("prior_ratings", both("n", F.count(F.lit(1)))).withColumn("total", both("s", F.sum("rating")))
            .select("user_id", "movie_id", "rated_at", "rating", "prior_ratings",
                    F.try_divide("total", "prior_ratings").alias("prior_mean")))


MOVIE_MEAN_BEFORE_RATING_SQL = """
SELECT user_id, movie_id, timezone('UTC', rated_at) AS rated_at, rating, count(*) OVER earlier AS prior_ratings,
       avg(rating) OVER earlier AS prior_mean
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
WINDOW earlier AS (PARTITION BY movie_id ORDER BY epoch_us(rated_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def ratings_arrival_order(arrivals: DataFrame, block_rows: int = 250_000) -> DataFrame:
    """Received ratings with their ``position`` in the order of ``arrival_seq``, the latest rating time
    received before (``latest_before``) and by how many microseconds they lag behind it (``lag_us``).

    Rows are cut into blocks of about ``block_rows`` rows that follow each other, however far apart their
    numbers are.  Counts and latest times of the blocks before, one row per block, are added to those inside
    each block, so no task sees the whole table.
    """
    blocks = max(1, -(-arrivals.count() // block_rows))
    # Written once, since the bounds of the blocks come from a sample.
    rows = materialize(arrivals.repartitionByRange(blocks, "arrival_seq").withColumn("block", F.spark_partition_id()))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("block").agg(F.count(F.lit(1)).alias("rows"), F.max("rated_at").alias("latest"))
    before = sizes.select("block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                          F.max("latest").over(earlier).alias("time_before"))
    within = Window.partitionBy("block").orderBy("arrival_seq")
    latest = F.max("rated_at").over(within.rowsBetween(Window.unboundedPreceding, -1))
    lag = F.unix_micros("latest_before") - F.unix_micros("rated_at")
    return (rows.join(before, "block")
            .withColumn("position", F.col("rows_before") + F.row_number().over(within))
            .withColumn("latest_before", F.greatest("time_before", latest))
            .select("arrival_seq", "position", "user_id", "movie_id", "rating", "rated_at", "latest_before",
                    F.when(F.col("rated_at").isNotNull(), F.greatest(lag, F.lit(0))).alias("lag_us")))


RATINGS_ARRIVAL_ORDER_SQL = """
SELECT arrival_seq, row_number() OVER (ORDER BY arrival_seq) AS position, user_id, movie_id, rating,
       timezone('UTC', rated_at) AS rated_at, timezone('UTC', max(rated_at) OVER earlier) AS latest_before,
       CASE WHEN rated_at IS NOT NULL
            THEN greatest(coalesce(epoch_us(max(rated_at) OVER earlier) - epoch_us(rated_at), 0), 0) END AS lag_us
FROM rating_arrivals
WINDOW earlier AS (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def with_arrival_position(ratings_scan: DataFrame) -> DataFrame:
    """Attach the delivery position of each row: its file and its row index within the file.

    Must be applied to a direct file scan, before any other operator.  Files are taken in name
    order, rows in file order.
    """
    return ratings_scan.select(
        "*", F.col("_metadata.file_path").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"))


def late_rating_rows(ratings: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """Rows delivered after a row with a later rating time, with how far they lag behind it.

    ``ratings`` must carry ``arrival_file`` and ``arrival_row`` (see :func:`with_arrival_position`).
    For each row, ``latest_before`` is the latest rated_at among all rows delivered before it;
    the row is late when its own rated_at is earlier, and ``lag_seconds`` is the difference.

    The running maximum over the delivery order is a distributed prefix scan: rows are cut into
    blocks of ``block_rows`` consecutive positions; the maximum of every block is computed in
    parallel; a prefix maximum over the small block table (one row per block) gives each block
    the latest time delivered before it; a window bounded to one block finishes the scan.  No task
    ever holds more than one block.
    """
    r = ratings.where(F.col("rated_at").isNotNull()).withColumn(
        "block", F.floor(F.col("arrival_row") / F.lit(block_rows)))
    block_max = r.groupBy("arrival_file", "block").agg(F.max("rated_at").alias("block_max"))
    order = Window.orderBy("arrival_file", "block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = block_max.select(
        "arrival_file", "block", F.max("block_max").over(order).alias("before_block"))
    within = Window.partitionBy("arrival_file", "block").orderBy("arrival_row").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = (r.join(before_block, ["arrival_file", "block"])
               .withColumn("latest_before",
                           F.greatest(F.col("before_block"), F.max("rated_at").over(within))))
    late = scanned.where(F.col("rated_at") < F.col("latest_before"))
    return late.select(
        "arrival_file", "arrival_row", "user_id", "movie_id", "rating", "rated_at", "latest_before",
        (F.unix_seconds("latest_before") - F.unix_seconds("rated_at")).alias("lag_seconds"))


def newest_ratings(ratings: DataFrame, share: float = 0.1) -> DataFrame:
    """The newest tenth of all ratings with a value and a time, newest first by ``rank``: a test set of exact size for
    models that learn from the ratings before.  Ratings of one time follow each other by user, movie and value."""
    timed = counted_ratings(ratings).where("rated_at is not null").select("user_id", "movie_id", "rating", "rated_at")
    return first_many(timed, F.unix_micros("rated_at"), ["user_id", "movie_id", "rating"], share=share).select(
        "rank", "user_id", "movie_id", "rating", "rated_at")


NEWEST_RATINGS_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL)
SELECT row_number() OVER (ORDER BY rated_at DESC, user_id, movie_id, rating) AS rank, user_id, movie_id, rating,
       timezone('UTC', rated_at) AS rated_at
FROM r QUALIFY rank <= (SELECT count(*) // 10 FROM r)
"""


def movie_pair_common_raters(ratings: DataFrame, min_common: int = 25, block_movies: int = 16_384) -> DataFrame:
    """Unordered movie pairs with at least ``min_common`` common raters, with their Jaccard index.

    Exact at any size: blocks of about ``block_movies`` movies meet in one task each, which counts the common
    raters of all their pairs at once (see :mod:`reelframe.operators.pairs`).
    """
    seen = materialize(counted_ratings(ratings).select("movie_id", "user_id").distinct())
    return movie_pairs(seen, min_common, block_movies=block_movies)


def similar_movies(movies: DataFrame, ratings: DataFrame, k: int = 10,
                   min_common: int = 25) -> DataFrame:
    """For each catalogue movie, its ``k`` most similar catalogue movies by Jaccard index of raters.

    Built on the exact pairs of :func:`movie_pair_common_raters` (so only partners with at least
    ``min_common`` common raters qualify).  Each pair is seen from both sides.  The tasks that count the pairs
    already leave out those that cannot be among a movie's first ``k`` (Jaccard, then common raters, both
    descending, then partner id), so the pairs themselves are neither stored nor shuffled.
    """
    cat = movies.select("movie_id", "title").distinct()
    seen = materialize(counted_ratings(ratings).select("movie_id", "user_id").distinct()
                       .join(cat.select("movie_id"), "movie_id", "left_semi"))
    both = movie_pairs(seen, min_common, closest=k).select(
        F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("similar_id"), "common_raters", "jaccard")
    w = Window.partitionBy("movie_id").orderBy(F.desc("jaccard"), F.desc("common_raters"),
                                                F.asc("similar_id"))
    titles = cat.select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    top = (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).join(titles, "similar_id")
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return top.select("movie_id", "rank", "similar_id", "similar_title", "common_raters", "jaccard")


SIMILAR_MOVIES_SQL = """
WITH r AS (SELECT DISTINCT movie_id, user_id FROM ratings WHERE rating IS NOT NULL),
n AS (SELECT movie_id, count(*) AS raters FROM r GROUP BY movie_id),
p AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_raters
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 25),
j AS (SELECT p.movie_a, p.movie_b, p.common_raters,
             p.common_raters / CAST(na.raters + nb.raters - p.common_raters AS DOUBLE) AS jaccard
      FROM p JOIN n na ON na.movie_id = p.movie_a JOIN n nb ON nb.movie_id = p.movie_b),
b AS (SELECT movie_a AS movie_id, movie_b AS similar_id, common_raters, jaccard FROM j
      UNION ALL SELECT movie_b, movie_a, common_raters, jaccard FROM j),
c AS (SELECT DISTINCT movie_id, title FROM movies),
x AS (SELECT b.movie_id, CAST(row_number() OVER (PARTITION BY b.movie_id
             ORDER BY b.jaccard DESC, b.common_raters DESC, b.similar_id) AS INTEGER) AS rank,
             b.similar_id, s.title AS similar_title, b.common_raters, b.jaccard
      FROM b JOIN c s ON s.movie_id = b.similar_id WHERE b.movie_id IN (SELECT movie_id FROM c))
SELECT * FROM x WHERE rank <= 10
"""


MOVIE_PAIR_COMMON_RATERS_SQL = """
WITH r AS (SELECT DISTINCT movie_id, user_id FROM ratings WHERE rating IS NOT NULL),
n AS (SELECT movie_id, count(*) AS raters FROM r GROUP BY movie_id),
p AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_raters
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 25)
SELECT p.movie_a, p.movie_b, p.common_raters,
       p.common_raters / CAST(na.raters + nb.raters - p.common_raters AS DOUBLE) AS jaccard
FROM p JOIN n na ON na.movie_id = p.movie_a JOIN n nb ON nb.movie_id = p.movie_b
"""


def sampled_users_above_mean(ratings: DataFrame, fraction: float = 0.1, seed: int = 7,
                             threshold: float = 3.0, z: float = 1.96) -> DataFrame:
    """Estimate the generous-rater share from a random sample of users, with a confidence interval.

    Users are sampled by a seeded hash of user_id, so every rating of a sampled user is kept and
    the sample is the same on every run and every partitioning; the filter runs in the scan stage,
    before any shuffle.  The interval is the normal approximation ``p +- z * sqrt(p(1-p)/n)``.
    """
    bucket = F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(1_000_000))
    sampled = counted_ratings(ratings).where(bucket < F.lit(int(fraction * 1_000_000)))
    per_user = sampled.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    est = share_matching(per_user, F.col("mean") > threshold, "sampled_users", "sampled_above",
                         "estimated_pct_above")
    p = F.col("estimated_pct_above") / F.lit(100.0)
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / F.col("sampled_users")) * F.lit(100.0)
    return est.select(
        F.lit(fraction).alias("sample_fraction"), "sampled_users", "sampled_above",
        "estimated_pct_above",
        F.greatest(F.col("estimated_pct_above") - half, F.lit(0.0)).alias("ci_low_pct"),
        F.least(F.col("estimated_pct_above") + half, F.lit(100.0)).alias("ci_high_pct"))
