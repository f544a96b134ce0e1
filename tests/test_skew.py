"""Results must not change when one movie and one user hold a third of all rows and the joins run
as shuffled sort-merge joins with skewed partitions split by adaptive execution."""

import random

import pytest

from reelframe import schemas
from reelframe.plans import analyses, genres as gplans, ratings as rplans

QUERIES = {
    "top_rater_by_genre": lambda m, g, r: analyses.top_rater_by_genre(m, g, r),
    "top_rater_by_genre_single": lambda m, g, r: analyses.top_rater_by_genre_single(m, g, r),
    "genre_rating_summary": lambda m, g, r: analyses.genre_rating_summary(g, r),
    "users_above_mean_rating": lambda m, g, r: analyses.users_above_mean_rating(r),
    "best_movie_per_user_genre": lambda m, g, r: gplans.best_movie_per_user_genre(m, g, r),
    "genre_pooled_rating": lambda m, g, r: gplans.genre_pooled_rating(g, r),
    "movie_rating_stats": lambda m, g, r: rplans.movie_rating_stats(r),
    "movie_pair_common_raters": lambda m, g, r: rplans.movie_pair_common_raters(r, 5),
    "favorite_genre_per_user": lambda m, g, r: gplans.favorite_genre_per_user(g, r),
}


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up tables: movie 1 and user 1 each take a third of the ratings.
    rnd = random.Random(11)
    movies = [(i, f"Movie {i}", None, f"20{i % 20:02d}-01-01", "90", 10 * i, 30 * i, float(i % 7))
              for i in range(1, 301)]
    genre_names = ["Drama", "Comedy", "Action", "drama"]
    genres = [(i, genre_names[i % 4]) for i in range(1, 301)] + [(i, "Comedy") for i in range(1, 301, 3)]
    ratings = []
    for n in range(30000):
        if n % 3 == 0:
            u, m = 1, rnd.randint(1, 300)
        elif n % 3 == 1:
            u, m = rnd.randint(2, 500), 1
        else:
            u, m = rnd.randint(2, 500), rnd.randint(2, 320)
        ratings.append((u, m, rnd.choice([0.5, 1.0, 2.5, 3.0, 4.5, 5.0, None]), None))
    return (spark.createDataFrame(movies, schemas.MOVIES), spark.createDataFrame(genres, schemas.GENRES),
            spark.createDataFrame(ratings, schemas.RATINGS))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_skewed_keys(spark, skewed, name):
    m, g, r = skewed
    q = QUERIES[name]
    plain = sorted(map(tuple, q(m, g, r).collect()))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        shuffled = sorted(map(tuple, q(m, g, r).collect()))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert shuffled == plain
    assert plain
