"""Queries without reference SQL, checked against brute-force versions on data built here."""

import itertools
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from reelframe import jobs, schemas
from reelframe.plans import ratings as rplans


def test_movie_pairs_with_many_heavy_raters_in_blocks(spark):
    """Forty users with most of the movies each, cut into blocks (ratings made up for the test)."""
    seen = {(m, u) for u in range(40) for m in range(60) if (m * 7 + u * 3) % 5}
    seen |= {(m, u) for u in range(40, 90) for m in range(60) if (m + u) % 11 == 0}
    df = spark.createDataFrame([(u, m, 3.0, None) for m, u in seen], "user_id long, movie_id long, rating double, rated_at timestamp")
    raters = {m: {u for n, u in seen if n == m} for m in range(60)}
    want = {(a, b): len(raters[a] & raters[b]) for a in raters for b in raters
            if a < b and len(raters[a] & raters[b]) >= 25}
    for size in (7, 1024):
        got = rplans.movie_pair_common_raters(df, 25, block_movies=size).collect()
        assert {(r.movie_a, r.movie_b): r.common_raters for r in got} == want and len(got) == len(want) > 0


def test_movie_pairs_with_heavy_raters(spark):
    # Made-up ratings: three heavy raters who rated everything, plus light raters.
    rnd = random.Random(3)
    rows = []
    for u in range(3):
        rows += [(1000 + u, m, 4.0, None) for m in range(40)]
    for u in range(60):
        for m in rnd.sample(range(40), rnd.randint(1, 25)):
            rows.append((u, m, 3.0, None))
            if rnd.random() < 0.1:
                rows.append((u, m, 2.0, None))
    df = spark.createDataFrame(rows, schemas.RATINGS)
    for min_common in (2, 5, 12):
        got = {(r.movie_a, r.movie_b): (r.common_raters, round(r.jaccard, 9))
               for r in rplans.movie_pair_common_raters(df, min_common).collect()}
        raters = {}
        for u, m, _, _ in rows:
            raters.setdefault(m, set()).add(u)
        want = {}
        for a, b in itertools.combinations(sorted(raters), 2):
            c = len(raters[a] & raters[b])
            if c >= min_common:
                want[(a, b)] = (c, round(c / len(raters[a] | raters[b]), 9))
        assert got == want


def test_movie_pairs_make_no_row_for_each_pair_of_a_user(spark):
    df = spark.range(90).selectExpr("id % 3 as user_id", "id div 3 as movie_id", "3.0d as rating", "cast(null as timestamp) as rated_at")
    pairs = rplans.movie_pair_common_raters(df, 3)
    assert pairs.count() == 30 * 29 // 2
    assert "Join" not in pairs._jdf.queryExecution().toString()


def test_similar_movies_brute_force(spark):
    # Made-up ratings: movie 0 co-rated with everything, plus random overlaps.
    rnd = random.Random(5)
    rows = [(u, m, 4.0, None) for u in range(40) for m in rnd.sample(range(12), 6)]
    rows += [(u, 0, 3.0, None) for u in range(40)]
    movies = spark.createDataFrame([(m, f"M{m}", None, None, None, 1, 1, 1.0) for m in range(11)], schemas.MOVIES)
    df = spark.createDataFrame(rows, schemas.RATINGS)
    got = [(r.movie_id, r.rank, r.similar_id, r.common_raters) for r in rplans.similar_movies(movies, df, 3, 4).collect()]
    raters = {}
    for u, m, _, _ in rows:
        raters.setdefault(m, set()).add(u)
    want = []
    for a in range(11):
        cands = []
        for b in range(11):
            if b == a or b not in raters or a not in raters:
                continue
            c = len(raters[a] & raters[b])
            if c >= 4:
                cands.append((-c / len(raters[a] | raters[b]), -c, b))
        for i, (_, negc, b) in enumerate(sorted(cands)[:3]):
            want.append((a, i + 1, b, -negc))
    assert sorted(got) == sorted(want)


def test_late_rating_rows_brute_force(spark, data_dir, tmp_out):
    path = f"{data_dir}/sf0.01/ratings.parquet"
    got = jobs.late_rating_rows(spark, f"{data_dir}/sf0.01")
    got = {r.arrival_row: r.lag_seconds for r in got.collect()}
    small_blocks = rplans.late_rating_rows(
        rplans.with_arrival_position(spark.read.parquet(path)), block_rows=777)
    assert {r.arrival_row: r.lag_seconds for r in small_blocks.collect()} == got
    ts = duckdb.sql(f"SELECT epoch(rated_at) FROM '{path}'").fetchall()
    want, latest = {}, None
    for i, (t,) in enumerate(ts):
        if t is None:
            continue
        if latest is not None and t < latest:
            want[i] = int(latest - t)
        latest = t if latest is None else max(latest, t)
    assert got == want


def test_baseline_matches_direct_solution(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r.movie_id: (r.observations, r.baseline_score)
           for r in jobs.movie_baseline_scores(spark, folder).collect()}
    r = duckdb.sql(f"SELECT user_id, movie_id, rating FROM '{folder}/ratings.parquet' "
                   "WHERE rating BETWEEN 0.5 AND 5.0").fetchnumpy()
    _, u = np.unique(r["user_id"], return_inverse=True)
    mids, m = np.unique(r["movie_id"], return_inverse=True)
    y, mu, lam = r["rating"], r["rating"].mean(), 10.0
    nu, nm = np.bincount(u), np.bincount(m)
    n_m, n_u = nm.size, nu.size
    a = np.zeros((n_m + n_u, n_m + n_u))
    np.add.at(a, (m, m), 1.0)
    np.add.at(a, (n_m + u, n_m + u), 1.0)
    np.add.at(a, (m, n_m + u), 1.0)
    np.add.at(a, (n_m + u, m), 1.0)
    a += lam * np.eye(n_m + n_u)
    rhs = np.concatenate([np.bincount(m, y - mu, n_m), np.bincount(u, y - mu, n_u)])
    b = np.linalg.solve(a, rhs)
    assert len(got) == n_m
    for j, mid in enumerate(mids):
        obs, score = got[int(mid)]
        assert obs == nm[j]
        assert abs(score - (mu + b[j])) <= 1e-4 * abs(mu + b[j])


def test_factorization_beats_global_mean(spark, data_dir):
    res = {(r.model, r.split): r.rmse for r in jobs.rating_matrix_factorization(spark, f"{data_dir}/sf0.01").collect()}
    assert res[("als", "test")] < res[("global_mean", "test")]


def test_recommendations_are_unrated_catalogue_movies(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    recs = jobs.recommend_movies_per_user(spark, folder)
    rated = {(r.user_id, r.movie_id) for r in jobs.table(spark, folder, "ratings").collect()}
    catalogue = {r.movie_id for r in jobs.table(spark, folder, "movies").collect()}
    rows = recs.collect()
    assert rows
    per_user = {}
    for r in rows:
        assert (r.user_id, r.movie_id) not in rated and r.movie_id in catalogue
        per_user.setdefault(r.user_id, []).append((r.rank, r.predicted_rating))
    for lst in per_user.values():
        lst.sort()
        assert len(lst) <= 10 and [k for k, _ in lst] == list(range(1, len(lst) + 1))
        assert all(lst[i][1] >= lst[i + 1][1] for i in range(len(lst) - 1))


def test_sketches_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ("genres", "ratings"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    exact = dict(con.sql("SELECT g.genre, count(DISTINCT r.user_id) FROM ratings r JOIN genres g "
                         "USING (movie_id) WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL GROUP BY 1").fetchall())
    est = {r.genre: r.estimated_users for r in jobs.approx_distinct_raters_per_genre(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[g] - exact[g]) <= 0.05 * exact[g] for g in exact)
    pairs = con.sql("SELECT g.genre, r.rating FROM ratings r JOIN genres g USING (movie_id) "
                    "WHERE r.rating IS NOT NULL AND g.genre IS NOT NULL").fetchall()
    by_genre = {}
    for g, v in pairs:
        by_genre.setdefault(g, []).append(v)
    for r in jobs.approx_median_rating_per_genre(spark, folder).collect():
        vals = sorted(by_genre[r.genre])
        n = len(vals)
        assert r.pairs == n and r.q25 <= r.median <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            target = int(np.ceil(p * n))
            lo, hi = vals.index(q) + 1, n - vals[::-1].index(q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
    top = jobs.approx_most_rated_movies(spark, folder).collect()
    counts = dict(con.sql("SELECT movie_id, count(*) FROM ratings WHERE rating IS NOT NULL GROUP BY 1").fetchall())
    assert [r.rank for r in top] == list(range(1, 21))
    assert all(r.estimated_ratings == counts[r.movie_id] for r in top)


def test_sampled_share_is_close(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    (full,) = [r.pct_above for r in jobs.users_above_mean_rating(spark, folder).collect()]
    r = jobs.sampled_users_above_mean(spark, folder).first()
    assert r.sampled_users > 0 and r.ci_low_pct - 2 <= full <= r.ci_high_pct + 2
