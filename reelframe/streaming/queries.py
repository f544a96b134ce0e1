"""Structured Streaming versions of the analyses and of feed ingestion.

Every function starts a streaming query over a file-source stream (appended Parquet files) and
returns the :class:`StreamingQuery`; progress and state live in the given checkpoint folder, so a
stopped query resumes where it left off.  Results are published by ``foreachBatch`` either as the
aggregate state Spark keeps (complete mode over compact keys: movies, users, days) or as
versioned tables (see :mod:`reelframe.streaming.state`), of which the last ``keep`` versions stay.
An output folder belongs to one checkpoint folder: use a new one with a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe import schemas
from reelframe.functions.columns import exact_mean, utc_day
from reelframe.operators.aggregates import share_matching
from reelframe.operators.filters import counted_ratings, tagged
from reelframe.operators.joins import attach_extremes, join_dimension, materialize, one_row_per_movie
from reelframe.operators.ranking import best_rated, outer_rated, top_per_group, worst_rated
from reelframe.schemas import MOVIE_COLUMNS
from reelframe.sources.sinks import write_atomic
from reelframe.streaming.state import StateTable, read_latest


def table_stream(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files appearing under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(stream: DataFrame, checkpoint: str, handler, output_mode: str = "complete",
           available_now: bool = True):
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def genre_rating_summary_stream(ratings: DataFrame, genres: DataFrame, output: str,
                                checkpoint: str, available_now: bool = True, keep: int = 3):
    """Keep ``genre_rating_summary`` current: per-movie (sum, count) is the streaming state;
    each micro-batch joins the whole per-movie state with the static genre table and publishes
    the per-genre mean of movie means."""
    per_movie = counted_ratings(ratings).groupBy("movie_id").agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    g = tagged(genres).select("movie_id", "genre")
    results = StateTable(output, keep=keep)

    def publish(batch: DataFrame, epoch: int) -> None:
        means = batch.select("movie_id", (F.col("s") / F.col("n")).alias("movie_mean"))
        # Spark knows the size of the batch, not of the state, and would send the means of all movies to every task.
        out = g.hint("merge").join(means, "movie_id").groupBy("genre").agg(
            exact_mean("movie_mean").alias("avg_rating"), F.count(F.lit(1)).alias("rated_movies"))
        results.publish(out, epoch)

    return _start(per_movie, checkpoint, publish, available_now=available_now)


def users_above_mean_stream(ratings: DataFrame, output: str, checkpoint: str,
                            threshold: float = 3.0, available_now: bool = True, keep: int = 3):
    """Keep the generous-rater count and share current; per-user (sum, count) is the state."""
    per_user = counted_ratings(ratings).groupBy("user_id").agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    results = StateTable(output, keep=keep)

    def publish(batch: DataFrame, epoch: int) -> None:
        out = share_matching(batch, (F.col("s") / F.col("n")) > threshold,
                             "total_users", "users_above", "pct_above")
        results.publish(out, epoch)

    return _start(per_user, checkpoint, publish, available_now=available_now)


def daily_rating_counts_stream(ratings: DataFrame, output: str, checkpoint: str,
                               available_now: bool = True, keep: int = 3):
    """Ratings per UTC day of rated_at, late rows included (no watermark: a day never closes)."""
    per_day = (ratings.where(F.col("rated_at").isNotNull())
               .groupBy(utc_day("rated_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("s"),
                    F.count("rating").alias("n")))
    results = StateTable(output, keep=keep)

    def publish(batch: DataFrame, epoch: int) -> None:
        out = batch.select("day", "ratings",
                           F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_rating"))
        results.publish(out, epoch)

    return _start(per_day, checkpoint, publish, available_now=available_now)


def windowed_rating_counts_stream(ratings: DataFrame, output: str, checkpoint: str,
                                  window: str = "1 hour", lateness: str = "6 hours",
                                  available_now: bool = True):
    """Hourly rating counts that close a window once the watermark (latest rated_at seen minus
    ``lateness``) passes its end; rows arriving after their window closed are dropped.  Closed
    windows are appended to ``output`` as Parquet, exactly once."""
    counts = (ratings.where(F.col("rated_at").isNotNull())
              .withWatermark("rated_at", lateness)
              .groupBy(F.window("rated_at", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "ratings", "mean_rating"))
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def top_rater_by_genre_stream(ratings: DataFrame, movies: DataFrame, genres: DataFrame,
                              output: str, checkpoint: str, available_now: bool = True,
                              keep: int = 3, buckets: int = 64):
    """Maintain each genre's most active rater(s) with best and worst movie.

    Activity, best and worst movies per (genre, user) are kept in ``buckets`` each, of which a
    micro-batch rewrites those that its rows fall in.  Counts only grow, so the new leaders are among
    the old ones and the users of these buckets.  The result is the table ``output/result``.
    """
    g = tagged(genres).select("movie_id", "genre")
    cat = one_row_per_movie(movies.select("movie_id", "title", "popularity"))
    known = g.join(cat.select("movie_id", F.lit(True).alias("known")).distinct(), "movie_id", "left")
    keys, by_user = ["genre", "user_id"], ["user_id", "genre"]
    root = output.rstrip("/")
    activity, best, worst = (StateTable(f"{root}/{name}", keys, buckets, keep)
                             for name in ("activity", "best", "worst"))
    leading, results = (StateTable(f"{root}/{name}", keep=keep) for name in ("leaders", "result"))

    def publish(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # The batch is read once: its rows are brought together and sorted, without their titles, to be counted and to
        # find the few that the two rankings need.  Movies missing from the catalogue count, but are not ranked.
        rg = join_dimension(counted_ratings(batch).select("user_id", "movie_id", "rating"), known).select(
            *keys, "movie_id", F.when(F.col("known"), F.col("rating")).alias("rating"))
        rg = rg.withColumn("rating_count", F.count(F.lit(1)).over(Window.partitionBy(*by_user)))
        found = materialize(outer_rated(rg, by_user).distinct().join(cat, "movie_id", "left"))
        touched = activity.buckets_of(found)
        counts = found.select(*keys, "rating_count").distinct()
        activity.publish(activity.with_earlier(counts, epoch, touched).groupBy(*keys)
                         .agg(F.sum("rating_count").alias("rating_count")), epoch)
        rated = found.where("rating is not null").select(*keys, "movie_id", "title", "rating", "popularity")
        best.publish(best_rated(best.with_earlier(rated, epoch, touched), by_user, gather=False).distinct(), epoch)
        worst.publish(worst_rated(worst.with_earlier(rated, epoch, touched), by_user, gather=False).distinct(), epoch)

        # An old leader whose count has grown is there twice; the higher count is the current one.
        rivals = activity.with_earlier(counts.limit(0), epoch + 1, touched)
        before = read_latest(spark, leading.root, before=epoch)
        rivals = rivals if before is None else rivals.unionByName(before)
        rivals = rivals.groupBy(*keys).agg(F.max("rating_count").alias("rating_count"))
        leading.publish(top_per_group(rivals, ["genre"], [F.desc("rating_count")], "all"), epoch)
        leaders = read_latest(spark, leading.root, before=epoch + 1)
        where = activity.buckets_of(leaders)
        b, w = (table.with_earlier(rated.limit(0), epoch + 1, where).select(
                    *keys, F.col("title").alias(f"{name}_title"), F.col("rating").alias(f"{name}_rating"))
                for name, table in (("best", best), ("worst", worst)))
        results.publish(attach_extremes(leaders, b, w, keys).select(
            *keys, "rating_count", "best_title", "best_rating", "worst_title", "worst_rating").distinct(), epoch)

    return _start(ratings, checkpoint, publish, output_mode="append", available_now=available_now)


def current_catalogue(spark: SparkSession, catalogue: str) -> DataFrame | None:
    """The newest state of the catalogue with the eight movies columns."""
    df = StateTable(catalogue, ["movie_id"]).read(spark)
    return None if df is None else df.select(*MOVIE_COLUMNS)
