"""Property checks with generated inputs (the lines and ratings are made up by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelframe import schemas
from reelframe.plans import analyses

FIELD = st.text(alphabet='0123456789 .,"-xAé', max_size=12)
LINES = st.lists(FIELD, min_size=1, max_size=10).map(lambda fs: ",".join(fs))
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _landing(spark, feed, lines):
    data = [(i, feed, "f.csv", i, line, dt.datetime(2000, 1, 1)) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, schemas.LANDING_LINES)


RATING_ROWS = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 8),
                                 st.sampled_from([None, 0.5, 1.0, 2.5, 3.0, 3.5, 5.0, 10.0])),
                       min_size=0, max_size=40)


@FAST
@given(RATING_ROWS)
def test_generous_share_matches_python(spark, rows):
    df = spark.createDataFrame([(u, m, r, None) for u, m, r in rows], schemas.RATINGS)
    got = analyses.users_above_mean_rating(df).first()
    per_user = {}
    for u, _, r in rows:
        if r is not None:
            per_user.setdefault(u, []).append(r)
    above = sum(1 for v in per_user.values() if sum(v) / len(v) > 3.0)
    assert (got.total_users, got.users_above) == (len(per_user), above)
    if per_user:
        assert abs(got.pct_above - 100.0 * above / len(per_user)) < 1e-9
    else:
        assert got.pct_above is None


@FAST
@given(RATING_ROWS, st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["A", "B", "a", None])), max_size=12))
def test_top_rater_invariants(spark, rows, tags):
    movies = spark.createDataFrame(
        [(m, f"T{m}", None, None, None, 1, 1, float(m % 3) if m % 4 else None) for m in range(1, 8)], schemas.MOVIES)
    ratings = spark.createDataFrame([(u, m, r, None) for u, m, r in rows], schemas.RATINGS)
    genres = spark.createDataFrame(tags, schemas.GENRES)
    every = analyses.top_rater_by_genre(movies, genres, ratings).collect()
    one = analyses.top_rater_by_genre_single(movies, genres, ratings).collect()
    assert all(r.best_rating >= r.worst_rating for r in every + one)
    assert {(r.genre, r.user_id, r.rating_count, r.best_title, r.best_rating, r.worst_title, r.worst_rating)
            for r in one} <= {tuple(r) for r in every}
    assert len({r.genre for r in one}) == len(one)
