"""The catalogue as a sorted listing on disk, which can be opened at any page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.sources.sinks import publish, staging_folder

#: Rows in a file of the listing, so that a page needs little reading however long the listing is.
FILE_ROWS = 100_000


def write_listing(movies: DataFrame, path: str, file_rows: int = FILE_ROWS) -> str:
    """Write the catalogue, one row per movie, in the order of title and movie id.

    ``path/movies`` holds the rows, in order within and between files (by name), and ``path/files`` the place of
    each file's first row in the whole.
    """
    spark = movies.sparkSession
    staging = staging_folder(path)
    (movies.select("movie_id", "title", "release_date").distinct().orderBy("title", "movie_id")
     .write.option("maxRecordsPerFile", file_rows).parquet(f"{staging}/movies"))
    sizes = spark.read.parquet(f"{staging}/movies").groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count("*").alias("movies"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes.withColumn("first", F.coalesce(F.sum("movies").over(before), F.lit(0))).write.parquet(f"{staging}/files")
    return publish(spark, staging, path)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """The listing with each movie's ``place``, from 0."""
    rows = spark.read.parquet(f"{path}/movies").select(
        "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = spark.read.parquet(f"{path}/files").select("file", "first")
    return rows.join(files, "file").select("movie_id", "title", "release_date", (F.col("first") + F.col("row")).alias("place"))


def title_page_index(listing: DataFrame, page_movies: int = 50) -> DataFrame:
    """Each page of the listing: ``page`` (from 1), ``movies`` on it, and its first and last movie."""
    movie = F.struct("place", "title", "movie_id")
    return (listing.groupBy((F.floor(F.col("place") / page_movies) + 1).alias("page"))
            .agg(F.count("*").alias("movies"), F.min(movie).alias("head"), F.max(movie).alias("tail"))
            .select("page", "movies", F.col("head.title").alias("first_title"), F.col("head.movie_id").alias("first_movie_id"),
                    F.col("tail.title").alias("last_title"), F.col("tail.movie_id").alias("last_movie_id")))


def read_page(spark: SparkSession, path: str, page: int, page_movies: int = 50) -> DataFrame:
    """The movies of one page in order, read from the one or two files that hold them."""
    start, end = (page - 1) * page_movies, page * page_movies
    files = spark.read.parquet(f"{path}/files").where((F.col("first") < end) & (F.col("first") + F.col("movies") > start))
    parts = [spark.read.parquet(f"{path}/movies/{f.file}").select("*", (F.col("_metadata.row_index") + f.first).alias("place"))
             for f in files.select("file", "first").collect()]
    found = spark.read.parquet(f"{path}/movies").limit(0).withColumn("place", F.lit(0).cast("bigint"))
    for part in parts:
        found = found.union(part)
    return found.where((F.col("place") >= start) & (F.col("place") < end)).orderBy("place").drop("place")


TITLE_PAGE_INDEX_SQL = """
WITH m AS (SELECT *, row_number() OVER (ORDER BY title COLLATE "binary", movie_id) - 1 AS place
           FROM (SELECT DISTINCT movie_id, title FROM movies))
SELECT place // 50 + 1 AS page, count(*) AS movies, arg_min(title, place) AS first_title, arg_min(movie_id, place) AS first_movie_id,
       arg_max(title, place) AS last_title, arg_max(movie_id, place) AS last_movie_id FROM m GROUP BY place // 50
"""
