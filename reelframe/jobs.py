"""Table-folder entry points: one function per query, taking ``(spark, folder)``.

``folder`` holds the tables as ``movies.parquet``, ``genres.parquet``, ``ratings.parquet``,
``landing_lines.parquet``, ``rating_arrivals.parquet``, ``files.parquet`` and ``license_wordings.parquet``; each table
is read by column position with its declared schema.  Every function returns a DataFrame over the whole tables; some first write intermediate or result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.plans import (
    analyses, catalogue, cli, duplicates, file_licenses as licenses, genres, intake, intervals, landing, listing, models, raters,
    ratings, versions,
)
from reelframe.session import work_folder
from reelframe.sources.sinks import write_atomic
from reelframe.sources.tables import project_positional, read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as the declared table ``name``."""
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", name, "parquet")


def _m(spark, folder):
    return table(spark, folder, "movies")


def _g(spark, folder):
    return table(spark, folder, "genres")


def _r(spark, folder):
    return table(spark, folder, "ratings")


def top_profit_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_profit_by_year(_m(spark, folder))


def top_profit_by_year_single(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_profit_by_year_single(_m(spark, folder))


def users_above_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.users_above_mean_rating(_r(spark, folder))


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.genre_rating_summary(_g(spark, folder), _r(spark, folder))


def summary_length_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.summary_length_by_period(_m(spark, folder), _g(spark, folder))


def top_rater_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_rater_by_genre(_m(spark, folder), _g(spark, folder), _r(spark, folder))


def top_rater_by_genre_single(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_rater_by_genre_single(_m(spark, folder), _g(spark, folder),
                                              _r(spark, folder))


def _l(spark, folder):
    return table(spark, folder, "landing_lines")


# Catalogue ---------------------------------------------------------------------------------

def movies_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.movies_validation_report(_m(spark, folder))


def movies_released_since(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.movies_released_since(_m(spark, folder))


def movie_profit_pct(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.movie_profit_pct(_m(spark, folder))


def movies_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.movies_in_genre(_m(spark, folder), _g(spark, folder))


def movie_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.movie_genre_pairs(_m(spark, folder), _g(spark, folder))


def release_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.release_year_counts(_m(spark, folder))


def movies_per_period(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.movies_per_period(_m(spark, folder))


def summary_length_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.summary_length_by_genre(_m(spark, folder), _g(spark, folder))


def top_profitable_movies(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.top_profitable_movies(_m(spark, folder))


def catalogue_sorted_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Write the listing in title order, and return it in that order."""
    path = listing.write_listing(_m(spark, folder), work_folder(spark, "listing"))
    return listing.read_listing(spark, path).orderBy("place").drop("place")


def duplicate_movie_groups(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.duplicate_movie_groups(_m(spark, folder))


def file_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.file_licenses(table(spark, folder, "files"), table(spark, folder, "license_wordings"))


def title_page_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the listing in title order, and return the first and last movie of each page of 50."""
    path = listing.write_listing(_m(spark, folder), work_folder(spark, "listing"))
    return listing.title_page_index(listing.read_listing(spark, path))


def share_of_profitable_movies(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.share_of_profitable_movies(_m(spark, folder))


def most_profitable_movie_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.most_profitable_movie_per_genre(_m(spark, folder), _g(spark, folder))


def profit_by_genre_year(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.profit_by_genre_year(_m(spark, folder), _g(spark, folder))


def catalogue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.catalogue_coverage(_m(spark, folder), _g(spark, folder), _r(spark, folder))


def dangling_movie_references(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.dangling_movie_references(_m(spark, folder), _g(spark, folder),
                                               _r(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.table_row_counts(_m(spark, folder), _g(spark, folder), _r(spark, folder))


def rating_coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.rating_coverage_counts(_m(spark, folder), _r(spark, folder))


# Ratings -----------------------------------------------------------------------------------

def users_with_high_mean(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.users_with_high_mean(_r(spark, folder))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_rating_stats(_r(spark, folder))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_rating_stats(_r(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rating_histogram(_r(spark, folder))


def latest_rating_per_user_movie(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.latest_rating_per_user_movie(_r(spark, folder))


def users_above_mean_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.users_above_mean_latest_ratings(_r(spark, folder))


def newest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.newest_ratings(_r(spark, folder))


def monthly_rating_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.monthly_rating_activity(_r(spark, folder))


def user_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_activity_span(_r(spark, folder))


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_cohort_retention(_r(spark, folder))


def movie_mean_before_rating(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_mean_before_rating(_r(spark, folder))


def ratings_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.ratings_arrival_order(table(spark, folder, "rating_arrivals"))


def late_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    scan = ratings.with_arrival_position(spark.read.parquet(f"{folder.rstrip('/')}/ratings.parquet"))
    typed = project_positional(scan, "ratings", keep=["arrival_file", "arrival_row"])
    return ratings.late_rating_rows(typed)


def movie_pair_common_raters(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_pair_common_raters(_r(spark, folder))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.similar_movies(_m(spark, folder), _r(spark, folder))


def sampled_users_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.sampled_users_above_mean(_r(spark, folder))


# Genres ------------------------------------------------------------------------------------

def enriched_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return genres.enriched_ratings(_m(spark, folder), _g(spark, folder), _r(spark, folder))


def best_movie_per_user_genre(spark: SparkSession, folder: str) -> DataFrame:
    return genres.best_movie_per_user_genre(_m(spark, folder), _g(spark, folder), _r(spark, folder))


def worst_movie_per_user_genre(spark: SparkSession, folder: str) -> DataFrame:
    return genres.worst_movie_per_user_genre(_m(spark, folder), _g(spark, folder),
                                             _r(spark, folder))


def genre_pooled_rating(spark: SparkSession, folder: str) -> DataFrame:
    return genres.genre_pooled_rating(_g(spark, folder), _r(spark, folder))


def user_genre_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return genres.user_genre_rating_counts(_g(spark, folder), _r(spark, folder))


def rating_histogram_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return genres.rating_histogram_by_genre(_g(spark, folder), _r(spark, folder))


def genre_mean_of_user_means(spark: SparkSession, folder: str) -> DataFrame:
    return genres.genre_mean_of_user_means(_g(spark, folder), _r(spark, folder))


def favorite_genre_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return genres.favorite_genre_per_user(_g(spark, folder), _r(spark, folder))


def genre_year_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return genres.genre_year_rating_trend(_m(spark, folder), _g(spark, folder), _r(spark, folder))


def most_rated_movie_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return genres.most_rated_movie_per_genre(_m(spark, folder), _g(spark, folder),
                                             _r(spark, folder))


def top_rated_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return genres.top_rated_movies_per_genre(_m(spark, folder), _g(spark, folder),
                                             _r(spark, folder))


def genre_popularity_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return genres.genre_popularity_rating_correlation(_m(spark, folder), _g(spark, folder),
                                                      _r(spark, folder))


def standardize_genre_labels(spark: SparkSession, folder: str) -> DataFrame:
    return genres.standardize_genre_labels(_g(spark, folder))


def approx_distinct_raters_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return genres.approx_distinct_raters_per_genre(_g(spark, folder), _r(spark, folder))


def approx_median_rating_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return genres.approx_median_rating_per_genre(_g(spark, folder), _r(spark, folder))


def approx_most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    return genres.approx_most_rated_movies(_r(spark, folder))


# Landing -----------------------------------------------------------------------------------

def landing_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_quarantine_report(_l(spark, folder))


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_file_inventory(_l(spark, folder))


def dedupe_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing.dedupe_redelivered_lines(_l(spark, folder))


def upsert_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the movie feed into the catalogue and publish the result as a Parquet table."""
    path = work_folder(spark, "catalogue")
    landing.write_catalogue(landing.upsert_movie_lines(_m(spark, folder), _l(spark, folder)), path)
    return spark.read.parquet(path)


def refresh_movie_mart(spark: SparkSession, folder: str) -> DataFrame:
    return landing.refresh_movie_mart(_m(spark, folder), _g(spark, folder), _r(spark, folder),
                                      _l(spark, folder), work_folder(spark, "movie_mart"))


def ratings_with_movie_version(spark: SparkSession, folder: str) -> DataFrame:
    """Store the movie versions with the time in which they hold, and join every rating with its own."""
    path = write_atomic(versions.movie_versions(_m(spark, folder), _l(spark, folder)), work_folder(spark, "movie_versions"))
    return versions.ratings_with_movie_version(_r(spark, folder), spark.read.parquet(path))


def consolidate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return intake.consolidate_ratings(_r(spark, folder), table(spark, folder, "rating_arrivals"),
                                      work_folder(spark, "consolidated_ratings"))


def genre_mean_interval(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.genre_mean_interval(_g(spark, folder), _r(spark, folder))


def monthly_mart_releases(spark: SparkSession, folder: str) -> DataFrame:
    return landing.monthly_mart_releases(_m(spark, folder), _g(spark, folder), _r(spark, folder), _l(spark, folder),
                                         work_folder(spark, "mart_releases"))


def distinct_raters_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store who rated what and when as bits, and count the raters of all groups from there."""
    path = write_atomic(raters.rater_bits(_g(spark, folder), _r(spark, folder)), work_folder(spark, "rater_bits"))
    return raters.distinct_raters_rollup(spark.read.parquet(path))


def _convert(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    out = work_folder(spark, f"convert_{feed}_lines")
    return landing.convert_feed_lines(_l(spark, folder), feed, f"{out}/accepted",
                                      f"{out}/quarantine")


def convert_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _convert(spark, folder, "ratings")


def convert_genre_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _convert(spark, folder, "genres")


def convert_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _convert(spark, folder, "movies")


def run_all_analyses(spark: SparkSession, folder: str) -> DataFrame:
    f = folder.rstrip("/")
    return cli.run_all_analyses(spark, f"{f}/movies.parquet", f"{f}/genres.parquet",
                                f"{f}/ratings.parquet", work_folder(spark, "run_all_analyses"))


def movie_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    return models.movie_baseline_scores(_r(spark, folder))


def rating_matrix_factorization(spark: SparkSession, folder: str) -> DataFrame:
    return models.rating_matrix_factorization(_m(spark, folder), _r(spark, folder))


def recommend_movies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return models.recommend_movies_per_user(_m(spark, folder), _r(spark, folder))


def recommendation_holdout_hits(spark: SparkSession, folder: str) -> DataFrame:
    return models.recommendation_holdout_hits(_r(spark, folder))
