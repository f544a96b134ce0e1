"""Streaming queries equal their batch versions after a stop and a restart on one checkpoint."""

import pytest
from pyspark.sql import functions as F

from reelframe import jobs
from reelframe.plans import analyses
from reelframe.sources.sinks import write_atomic
from reelframe.streaming import queries as sq
from reelframe.streaming import state


def deliver_in_two_rounds(spark, table, name, root, start, parts=4):
    """Append ``table`` as ``parts`` file deliveries, running the query after each half."""
    n = table.count()
    indexed = table.withColumn("_pos", F.monotonically_increasing_id())
    cuts = [r[0] for r in indexed.select("_pos").orderBy("_pos").collect()]
    bounds = [cuts[n * i // parts] if n * i // parts < n else None for i in range(parts + 1)]
    for half in (range(0, parts // 2), range(parts // 2, parts)):
        for p in half:
            cond = F.col("_pos") >= bounds[p]
            if bounds[p + 1] is not None:
                cond = cond & (F.col("_pos") < bounds[p + 1])
            # One file per delivery, so with one file per trigger a delivery is one micro-batch.
            write_atomic(indexed.where(cond).drop("_pos").coalesce(1), f"{root}/source/d{p:03d}")
        q = start(sq.table_stream(spark, f"{root}/source/*", name, max_files_per_trigger=1))
        q.awaitTermination()
        q.stop()


def rows(df, digits=9):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return {t: jobs.table(spark, folder, t) for t in ("movies", "genres", "ratings", "landing_lines")}


def test_genre_summary_stream(spark, tables, tmp_out):
    deliver_in_two_rounds(spark, tables["ratings"], "ratings", tmp_out,
                          lambda s: sq.genre_rating_summary_stream(s, tables["genres"], f"{tmp_out}/out", f"{tmp_out}/ck"))
    got = state.read_latest(spark, f"{tmp_out}/out")
    assert rows(got) == rows(analyses.genre_rating_summary(tables["genres"], tables["ratings"]))


def test_users_above_mean_stream(spark, tables, tmp_out):
    deliver_in_two_rounds(spark, tables["ratings"], "ratings", tmp_out,
                          lambda s: sq.users_above_mean_stream(s, f"{tmp_out}/out", f"{tmp_out}/ck"))
    got = state.read_latest(spark, f"{tmp_out}/out")
    assert rows(got) == rows(analyses.users_above_mean_rating(tables["ratings"]))


def test_top_rater_stream(spark, tables, tmp_out):
    deliver_in_two_rounds(spark, tables["ratings"], "ratings", tmp_out,
                          lambda s: sq.top_rater_by_genre_stream(s, tables["movies"], tables["genres"],
                                                                 f"{tmp_out}/out", f"{tmp_out}/ck"))
    got = state.read_latest(spark, f"{tmp_out}/out/result")
    want = analyses.top_rater_by_genre(tables["movies"], tables["genres"], tables["ratings"])
    assert rows(got) == rows(want)


def test_top_rater_stream_reads_each_batch_once(spark, tmp_out):
    """With movies missing from the catalogue, some users' only ones, and repeated rows."""
    movies = spark.createDataFrame([(1, "A", 2.0), (1, "A", 2.0), (2, "B", None), (4, "C", 1.0)],
                                   "movie_id long, title string, popularity double")
    genres = spark.createDataFrame([(1, "Drama"), (1, "Drama"), (2, "Drama"), (3, "Drama"), (3, "War"), (4, "War"), (4, None)],
                                   "movie_id long, genre string")
    first = [(7, 1, 3.0), (7, 1, 3.0), (7, 2, 3.0), (7, 3, 5.0), (8, 3, 1.0), (8, 3, 2.0), (8, 3, 2.0), (9, 4, None), (9, 9, 4.0)]
    second = [(8, 4, 2.0), (9, 3, 1.0), (9, 4, 4.0), (9, 4, 4.0), (9, 4, 1.0), (7, 2, float("nan"))]
    for n, batch in enumerate((first, second)):
        ratings = spark.createDataFrame(batch, "user_id long, movie_id long, rating double")
        write_atomic(ratings.withColumn("rated_at", F.lit(None).cast("timestamp")).coalesce(1), f"{tmp_out}/source/d{n}")
        q = sq.top_rater_by_genre_stream(sq.table_stream(spark, f"{tmp_out}/source/*", "ratings"), movies, genres,
                                         f"{tmp_out}/out", f"{tmp_out}/ck")
        q.awaitTermination()
        # Spark counts a row each time it is read.
        assert [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]] == [len(batch)]
        got = state.read_latest(spark, f"{tmp_out}/out/result")
        so_far = spark.read.parquet(f"{tmp_out}/source/*")
        assert sorted(map(str, got.collect())) == sorted(map(str, analyses.top_rater_by_genre(movies, genres, so_far).select(
            *got.columns).collect()))
    assert got.count() > 1


def test_daily_counts_stream(spark, tables, tmp_out):
    from reelframe.functions.columns import utc_day
    deliver_in_two_rounds(spark, tables["ratings"], "ratings", tmp_out,
                          lambda s: sq.daily_rating_counts_stream(s, f"{tmp_out}/out", f"{tmp_out}/ck"))
    got = state.read_latest(spark, f"{tmp_out}/out")
    r = tables["ratings"].where("rated_at IS NOT NULL")
    want = r.groupBy(utc_day("rated_at").alias("day")).agg(F.count(F.lit(1)).alias("ratings"),
                                                          F.avg("rating").alias("mean_rating"))
    assert rows(got) == rows(want)


def test_watermarked_windows_match_simulation(spark, tables, tmp_out):
    import datetime as dt
    deliver_in_two_rounds(spark, tables["ratings"], "ratings", tmp_out,
                          lambda s: sq.windowed_rating_counts_stream(s, f"{tmp_out}/out", f"{tmp_out}/ck"))
    got = {(r.window_start, r.ratings) for r in spark.read.parquet(f"{tmp_out}/out").collect()}
    # Replay the deliveries in order: a row is dropped when its hour window ended at or before the
    # watermark left by earlier batches; the watermark is the latest time seen minus six hours;
    # only windows that end at or before the final watermark are emitted.
    hour, delay = 3600, 6 * 3600
    wm, kept = None, {}
    for p in range(4):
        batch = [r.rated_at for r in spark.read.parquet(f"{tmp_out}/source/d{p:03d}").collect()
                 if r.rated_at is not None]
        secs = [int(t.replace(tzinfo=dt.timezone.utc).timestamp()) for t in batch]
        for t in secs:
            start = t - t % hour
            if wm is None or start + hour > wm:
                kept[start] = kept.get(start, 0) + 1
        if secs:
            wm = max(wm if wm is not None else -2**62, max(secs) - delay)
    want = {(dt.datetime.fromtimestamp(s0, dt.timezone.utc).replace(tzinfo=None), n)
            for s0, n in kept.items() if s0 + hour <= wm}
    assert got == want


def _forget_last_commit(checkpoint):
    """Make the query re-run its last micro-batch, as after a crash between publishing and
    committing: drop the newest commit marker (and its checksum) of this test's own checkpoint."""
    import os
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return last


def test_state_table_rewrites_touched_buckets_and_keeps_few_copies(spark, tmp_out):
    import os
    table = state.StateTable(f"{tmp_out}/t", ["k"], buckets=8, keep=2)
    table.publish(spark.range(100).selectExpr("id AS k", "0 AS v"), 0)
    one = table.buckets_of(spark.sql("SELECT 7L AS k"))
    for version in range(1, 6):
        rows = table.with_earlier(spark.sql(f"SELECT 7L AS k, {version} AS v"), version, one)
        table.publish(rows.groupBy("k").agg(F.max("v").alias("v")), version)
    # The same version again, as after a stop before the commit, changes nothing.
    table.publish(spark.sql("SELECT 7L AS k, -1 AS v"), 5)
    assert {r.k: r.v for r in table.read(spark).collect()} == {k: 5 * (k == 7) for k in range(100)}
    assert {r.k: r.v for r in table.read(spark, before=5).collect()}[7] == 4
    buckets = {v: sum(b.startswith("bucket=") for b in os.listdir(f"{tmp_out}/t/{v}")) for v in os.listdir(f"{tmp_out}/t")}
    assert buckets == {"v=0": 7, "v=4": 1, "v=5": 1}


def test_leader_without_a_catalogue_movie_still_leads(spark, tmp_out):
    """Made-up ratings: user 1 leads with movies that the catalogue lacks, so the genre has no row."""
    ratings = spark.createDataFrame([(1, 90, 4.0), (1, 91, 4.0), (1, 92, 4.0), (2, 10, 3.0), (2, 10, 2.0), (2, 10, 5.0), (2, 10, 1.0)],
                                    "user_id long, movie_id long, rating double").withColumn("rated_at", F.lit(None).cast("timestamp"))
    genres = spark.createDataFrame([(m, "Drama") for m in (10, 90, 91, 92)], "movie_id long, genre string")
    movies = spark.createDataFrame([(10, "Ten", 1.0)], "movie_id long, title string, popularity double")
    results = []
    for n, part in enumerate((ratings.where("user_id = 1 OR rating < 3"), ratings.where("user_id = 2 AND rating >= 3"))):
        write_atomic(part.coalesce(1), f"{tmp_out}/source/d{n}")
        sq.top_rater_by_genre_stream(sq.table_stream(spark, f"{tmp_out}/source/*", "ratings"), movies, genres,
                                     f"{tmp_out}/out", f"{tmp_out}/ck").awaitTermination()
        results.append([tuple(r) for r in state.read_latest(spark, f"{tmp_out}/out/result").collect()])
    assert results == [[], [("Drama", 2, 4, "Ten", 5.0, "Ten", 1.0)]]
