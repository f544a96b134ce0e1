"""Results worked out by hand on small made-up tables with repeats, nulls and unknown ids."""

import datetime as dt
import glob

import pytest

from reelframe import jobs
from reelframe.plans import catalogue, genres, ratings
from reelframe.sources.sinks import write_result

MOVIES = ("movie_id long, title string, summary string, release_date string, runtime string, cost long, "
          "revenue long, popularity double")


@pytest.fixture(scope="module")
def small(spark):
    movies = [(1, "One", "s", "2001-05-01", None, 100, 150, 1.0), (1, "One", "s", "2001-05-01", None, 100, 150, 1.0),
              (2, "Two", "s", "2001-01-01T00:30:00.000+02:00", None, 300, 250, 2.0),
              (3, "three", None, "2003-02-30", None, 10, 20, 3.0), (4, " Four", None, None, None, 0, 5, None)]
    tags = [(1, "Drama"), (1, "Drama"), (2, "Drama"), (2, "Comedy"), (3, "Comedy"), (9, "Comedy"), (4, None)]
    ratings = [(7, 1, 4.0), (7, 2, 1.0), (7, 9, 3.0), (8, 3, 5.0), (8, 2, None), (8, 2, 2.0), (8, 4, 5.0)]
    return (spark.createDataFrame(movies, MOVIES), spark.createDataFrame(tags, "movie_id long, genre string"),
            spark.createDataFrame(ratings, "user_id long, movie_id long, rating double"))


def rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_favorite_genre(small):
    _, tags, ratings = small
    # User 7: Drama twice through movie 1 and once through 2, Comedy through 2 and 9.
    # User 8: Comedy through 3 and 2, Drama through 2; the null rating counts nowhere.
    assert rows(genres.favorite_genre_per_user(tags, ratings)) == [
        (7, "Drama", 3, 60.0), (8, "Comedy", 2, round(200 / 3, 9))]


def test_genre_trend_by_release_year(small):
    movies, tags, ratings = small
    # Movie 1 is listed twice and tagged twice, so its rating of 4 counts four times.  Movie 3 has no year.
    assert rows(genres.genre_year_rating_trend(movies, tags, ratings)) == [
        ("Comedy", 2001, 2, 1.5, 1), ("Drama", 2001, 6, round(19 / 6, 9), 2)]


def test_profit_by_genre_and_year(small):
    movies, tags, _ = small
    assert rows(catalogue.profit_by_genre_year(movies, tags)) == [
        ("Comedy", 2001, 1, 300, 250, round(-50 / 3, 9)), ("Drama", 2001, 2, 400, 400, 0.0)]


def test_sorted_listing_keeps_its_order_in_files(spark, small, tmp_out):
    listing = catalogue.catalogue_sorted_by_title(small[0])
    write_result(listing, f"{tmp_out}/listing")
    lines = [line for name in sorted(glob.glob(f"{tmp_out}/listing/part-*"))
             for line in open(name, encoding="utf-8").read().splitlines()[1:]]
    titles = [r["title"] for r in listing.collect()]
    assert len(lines) == len(titles) and all(t in line for t, line in zip(titles, lines))


def test_one_spelling_per_genre(spark):
    tags = [(1, " Drama"), (1, "drama"), (2, "drama\t"), (3, "Drama"), (3, "SCI-FI"), (4, "science \n fiction"),
            (5, " "), (5, None), (6, "Zoo"), (7, "ZOO"), (8, "Ärzte"), (9, "ärzte")]
    once = genres.standardize_genre_labels(spark.createDataFrame(tags, "movie_id long, genre string"))
    # Drama and drama have two rows each, so the first in code-point order wins, as with ZOO.
    want = [(1, "Drama"), (2, "Drama"), (3, "Drama"), (3, "Science Fiction"), (4, "Science Fiction"), (6, "ZOO"), (7, "ZOO"),
            (8, "Ärzte"), (9, "ärzte")]
    assert rows(once) == want and rows(genres.standardize_genre_labels(once)) == want


def test_means_before_a_rating_at_block_edges(spark):
    at = [dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s) for s in (-1, 0, 0, 1, 7200)]
    data = [(1, 5, float(i), t) for i, t in enumerate(at)] + [(2, 6, 3.0, at[0]), (2, 5, None, at[0]), (2, 5, 9.0, None)]
    table = spark.createDataFrame(data, "user_id long, movie_id long, rating double, rated_at timestamp")
    got = sorted((r["movie_id"], r["rating"], r["prior_ratings"], r["prior_mean"])
                 for r in ratings.movie_mean_before_rating(table).collect())
    assert got == [(5, 0.0, 0, None), (5, 1.0, 1, 0.0), (5, 2.0, 1, 0.0), (5, 3.0, 3, 1.0), (5, 4.0, 4, 1.5), (6, 3.0, 0, None)]


def test_arrival_order_does_not_depend_on_blocks(spark, data_dir):
    arrivals = jobs.table(spark, f"{data_dir}/odd", "rating_arrivals")
    assert sorted(map(str, ratings.ratings_arrival_order(arrivals, 7).collect())) == sorted(
        map(str, ratings.ratings_arrival_order(arrivals).collect()))


def test_arrivals_with_numbers_far_apart_share_blocks(spark, monkeypatch):
    """Numbers with wide gaps must not give every row a block of its own, since one task reads all blocks."""
    kept = []
    monkeypatch.setattr(ratings, "materialize", lambda df, write=ratings.materialize: kept.append(write(df)) or kept[-1])
    data = [(i * 10**9, i, 1, 3.0, dt.datetime(2020, 1, 1) + dt.timedelta(seconds=i % 7)) for i in range(100)]
    arrivals = spark.createDataFrame(data, "arrival_seq long, user_id long, movie_id long, rating double, rated_at timestamp")
    got = ratings.ratings_arrival_order(arrivals, 30).orderBy("arrival_seq").collect()
    assert [r["position"] for r in got] == list(range(1, 101)) and [r["lag_us"] for r in got[7:14]] == [
        s * 10**6 for s in (6, 5, 4, 3, 2, 1, 0)]
    assert 2 <= kept[0].select("block").distinct().count() <= 4
