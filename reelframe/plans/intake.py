"""Both intakes of ratings as one clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.columns import utc_month
from reelframe.sources.sinks import publish, staging_folder

RATING = ["user_id", "movie_id", "rating", "rated_at"]


def consolidate_ratings(ratings: DataFrame, arrivals: DataFrame, path: str) -> DataFrame:
    """Each distinct rating of both intakes once, with ``copies``, the number of rows it stands for.

    Writes ``path/ratings``, partitioned by UTC ``month`` of rating (null for ratings without a time), and the rows
    without a rating as ``path/quarantine``; returns the ratings as read back.
    """
    spark = ratings.sparkSession
    staging = staging_folder(path)
    rows = (ratings.select(*RATING, F.lit("ratings").alias("intake"))
            .union(arrivals.select(*RATING, F.lit("rating_arrivals").alias("intake"))))
    rows.where("rating is null").write.parquet(f"{staging}/quarantine")
    distinct = rows.where("rating is not null").groupBy(*RATING).agg(F.count("*").alias("copies"))
    # Rebalancing gives a month few files, and a busy month several tasks.
    (distinct.withColumn("month", utc_month("rated_at")).hint("rebalance", "month")
     .write.partitionBy("month").parquet(f"{staging}/ratings"))
    publish(spark, staging, path)
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, copies bigint, month date"
    return spark.read.schema(schema).parquet(f"{path}/ratings").drop("month")


CONSOLIDATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, timezone('UTC', rated_at) AS rated_at, count(*) AS copies
FROM (SELECT user_id, movie_id, rating, rated_at FROM ratings
      UNION ALL SELECT user_id, movie_id, rating, rated_at FROM rating_arrivals)
WHERE rating IS NOT NULL GROUP BY ALL
"""
