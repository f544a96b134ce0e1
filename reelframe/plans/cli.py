"""Command-line entry point: run the five core analyses on three table files.

Usage::

    python -m reelframe <movies> <genres> <ratings> <output-folder>

Each input is headerless CSV (``.csv``) or Parquet, read by column position with its declared
schema.  Each analysis result is written to its own folder under the output folder, and a run
fails before any work if one of those folders already exists.  Intermediate tables go to
``spark.checkpoint.dir``, or to ``_intermediate`` under the output folder where that is not set.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.plans import analyses
from reelframe.sources.sinks import path_exists, write_result
from reelframe.sources.tables import read_table

USAGE = "usage: reelframe <movies> <genres> <ratings> <output-folder>"

ANALYSES = [
    "top_profit_by_year", "users_above_mean_rating", "genre_rating_summary",
    "summary_length_by_period", "top_rater_by_genre",
]


# Number of rows each analysis returns, stated in DuckDB SQL over the same tables.
RUN_ALL_ANALYSES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS analysis, (SELECT count(*) FROM ({sql.rstrip().rstrip(';')})) AS result_rows"
    for name, sql in [
        ("top_profit_by_year", analyses.TOP_PROFIT_BY_YEAR_SQL),
        ("users_above_mean_rating", analyses.USERS_ABOVE_MEAN_RATING_SQL),
        ("genre_rating_summary", analyses.GENRE_RATING_SUMMARY_SQL),
        ("summary_length_by_period", analyses.SUMMARY_LENGTH_BY_PERIOD_SQL),
        ("top_rater_by_genre", analyses.TOP_RATER_BY_GENRE_SQL),
    ])


def build_analyses(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> dict[str, DataFrame]:
    return {
        "top_profit_by_year": analyses.top_profit_by_year(movies),
        "users_above_mean_rating": analyses.users_above_mean_rating(ratings),
        "genre_rating_summary": analyses.genre_rating_summary(genres, ratings),
        "summary_length_by_period": analyses.summary_length_by_period(movies, genres),
        "top_rater_by_genre": analyses.top_rater_by_genre(movies, genres, ratings),
    }


def run_all_analyses(spark: SparkSession, movies_path: str, genres_path: str, ratings_path: str,
                     output: str, fmt: str = "parquet") -> DataFrame:
    """Run the five analyses, write each under ``output/<analysis>``, and return one row per
    analysis with the number of rows it wrote (read back from what was written)."""
    out = output.rstrip("/")
    for name in ANALYSES:
        if path_exists(spark, f"{out}/{name}"):
            raise FileExistsError(f"[PATH_ALREADY_EXISTS] {out}/{name} already exists")
    movies = read_table(spark, movies_path, "movies")
    genres = read_table(spark, genres_path, "genres")
    ratings = read_table(spark, ratings_path, "ratings")
    results = build_analyses(movies, genres, ratings)
    counts = None
    for name in ANALYSES:
        write_result(results[name], f"{out}/{name}", fmt=fmt)
        written = spark.read.format(fmt).load(f"{out}/{name}")
        part = written.agg(F.count(F.lit(1)).alias("result_rows")).select(
            F.lit(name).alias("analysis"), "result_rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 4:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("reelframe").getOrCreate()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        # The results' storage is one that all machines share.
        spark.sparkContext.setCheckpointDir(f"{args[3].rstrip('/')}/_intermediate")
    try:
        run_all_analyses(spark, *args).show(truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
