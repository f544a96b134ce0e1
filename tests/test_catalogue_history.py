"""Movie versions, title pages, both intakes of ratings, and intervals of genre means."""

import datetime as dt
from collections import defaultdict

import numpy as np

from reelframe import jobs, schemas
from reelframe.functions.columns import utc_month
from reelframe.plans import intake, intervals, listing, versions


def test_any_page_reads_few_files(spark, data_dir, tmp_out):
    movies = jobs.table(spark, f"{data_dir}/sf0.01", "movies")
    path = listing.write_listing(movies, f"{tmp_out}/listing", file_rows=70)
    order = sorted({(r.title.encode(), r.movie_id) for r in movies.collect()})
    pages = -(-len(order) // 50)
    assert listing.title_page_index(listing.read_listing(spark, path)).count() == pages
    for page in (1, 2, pages, pages + 1):
        found = listing.read_page(spark, path, page)
        assert [(r.title.encode(), r.movie_id) for r in found.collect()] == order[50 * (page - 1):50 * page]
        assert page > pages or len(found.inputFiles()) <= 12


def test_consolidated_ratings_lie_by_month(spark, data_dir, tmp_out):
    folder = f"{data_dir}/odd"
    ratings, arrivals = (jobs.table(spark, folder, t) for t in ("ratings", "rating_arrivals"))
    got = intake.consolidate_ratings(ratings, arrivals, f"{tmp_out}/all")
    missing = spark.read.parquet(f"{tmp_out}/all/quarantine").count()
    assert sum(r.copies for r in got.collect()) + missing == ratings.count() + arrivals.count()
    stored = spark.read.parquet(f"{tmp_out}/all/ratings")
    assert stored.where(~stored["month"].eqNullSafe(utc_month("rated_at"))).count() == 0


def test_interval_equals_drawing_users(spark):
    """Against plain draws with replacement, for users of very different activity (made up for the test)."""
    rng = np.random.default_rng(4)
    rows = [(u, m, float(rng.integers(1, 11)) / 2 if u % 3 else 5.0, None) for u in range(200)
            for m in range(int(rng.pareto(1.2) * 3) % 300 + 1)]
    tags = [(m, "A") for m in range(300)] + [(m, "B") for m in range(0, 300, 7)] + [(299, "C")]
    got = {r.genre: r for r in intervals.genre_mean_interval(
        spark.createDataFrame(tags, schemas.GENRES), spark.createDataFrame(rows, schemas.RATINGS)).collect()}
    for genre in "AB":
        inside = {m for m, g in tags if g == genre}
        sums = defaultdict(lambda: np.zeros(2))
        for u, m, rating, _ in rows:
            if m in inside:
                sums[u] += rating, 1
        sums = np.array(list(sums.values()))
        draws = rng.integers(0, len(sums), (20_000, len(sums)))
        totals = sums[draws].sum(axis=1)
        low, high = np.quantile(totals[:, 0] / totals[:, 1], [0.025, 0.975])
        r = got[genre]
        assert (r.raters, r.rating_pairs) == (len(sums), sums[:, 1].sum())
        assert abs(r.low - low) < 0.15 * (high - low) and abs(r.high - high) < 0.15 * (high - low)
    assert "C" not in got or got["C"].low is None
