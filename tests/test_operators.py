"""The reusable operators and column functions on small tables built here (made-up values)."""

import pytest
from pyspark.sql import functions as F

from reelframe.operators.ranking import best_rated
from reelframe import jobs, schemas
from reelframe.functions.columns import profit_pct, text_length, to_numeric
from reelframe.operators import (
    distinct_count, first_many, first_n, group_count, group_min_max, group_sum, groups_above, mean_of_means,
    row_count, sort_by, top_per_group,
)
from reelframe.plans import analyses
from reelframe.plans.sql import SUMMARY_LENGTH_BY_PERIOD_SPARK_SQL, TOP_PROFIT_BY_YEAR_SPARK_SQL, run_sql


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(
        [("a", 1, 2.0), ("a", 1, 4.0), ("a", 2, 6.0), ("b", 3, 1.0), ("b", 3, None), ("c", None, 5.0)],
        "k string, g int, v double")


def test_aggregates(df):
    assert sorted(map(tuple, group_count(df, ["k"]).collect())) == [("a", 3), ("b", 2), ("c", 1)]
    assert sorted(map(tuple, group_sum(df, ["k"], "v").collect())) == [("a", 12.0), ("b", 1.0), ("c", 5.0)]
    assert sorted(map(tuple, group_min_max(df, ["k"], "v").collect())) == [("a", 2.0, 6.0), ("b", 1.0, 1.0), ("c", 5.0, 5.0)]
    assert row_count(df).first()[0] == 6
    assert distinct_count(df, "g").first()[0] == 3
    got = {r[0]: (r[1], r[2]) for r in mean_of_means(df, ["k"], ["g"], "v").collect()}
    assert got["a"] == (4.5, 2)  # means 3.0 and 6.0 weigh equally
    assert sorted(r.k for r in groups_above(df, ["k"], "v", 3.5).collect()) == ["a", "c"]


def test_selection_and_sorting(df):
    top = top_per_group(df.where("v IS NOT NULL"), ["k"], [F.desc("v")], "all")
    assert sorted(map(tuple, top.collect())) == [("a", 2, 6.0), ("b", 3, 1.0), ("c", None, 5.0)]
    assert [r.v for r in first_n(df.where("v IS NOT NULL"), [F.desc("v")], 2).collect()] == [6.0, 5.0]
    assert [(r.v, r.rank) for r in first_many(df, "v", ["k"], 2).orderBy("rank").collect()] == [(6.0, 1), (5.0, 2)]
    words = df.sparkSession.createDataFrame([("Thriller",), ("TV Movie",), (" Drama",), ("drama",)], "t string")
    assert [r.t for r in sort_by(words, "t").collect()] == [" Drama", "TV Movie", "Thriller", "drama"]


def test_column_functions(spark):
    d = spark.createDataFrame([(0, 10, "αβγ"), (100, 3000000000, None), (200, 100, "  x  ")],
                              "cost bigint, revenue bigint, s string")
    got = d.select(profit_pct(), text_length("s")).collect()
    assert [tuple(r) for r in got] == [(None, 3), (2999999900.0, 0), (-50.0, 5)]
    n = spark.createDataFrame([("12",), ("x",), (" 3",)], "t string")
    assert [r[0] for r in n.select(to_numeric("t", "bigint")).collect()] == [12, None, 3]
    with pytest.raises(Exception):
        n.select(to_numeric("t", "bigint", strict=True)).collect()


def test_sql_form_matches_dataframe_form(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    movies, genres = jobs.table(spark, folder, "movies"), jobs.table(spark, folder, "genres")
    a = run_sql(spark, TOP_PROFIT_BY_YEAR_SPARK_SQL, movies=movies).collect()
    assert a == analyses.top_profit_by_year(movies).collect() or \
        sorted(a) == sorted(analyses.top_profit_by_year(movies).collect())
    b = run_sql(spark, SUMMARY_LENGTH_BY_PERIOD_SPARK_SQL, movies=movies, genres=genres).collect()
    assert sorted(b) == sorted(analyses.summary_length_by_period(movies, genres).collect())
    plan = run_sql(spark, TOP_PROFIT_BY_YEAR_SPARK_SQL, movies=movies)._jdf.queryExecution().toString()
    assert "BatchEvalPython" not in plan


def test_positional_csv_ignores_extra_fields(spark, tmp_path):
    from reelframe.sources.tables import read_csv
    p = tmp_path / "r.csv"
    p.write_text("1,2,4.5,838000000,extra\n3,4,x\n", encoding="utf-8")
    rows = [tuple(r) for r in read_csv(spark, str(p), "ratings").collect()]
    assert [r[:3] for r in rows] == [(1, 2, 4.5), (3, 4, None)]
    assert rows[1][3] is None and rows[0][3] is not None
    assert schemas.RATINGS.names == ["user_id", "movie_id", "rating", "rated_at"]


def test_materialize_writes_a_table(spark):
    from reelframe.operators.joins import materialize
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    written = materialize(df)
    assert sorted(r.id for r in written.collect()) == list(range(100))
    assert "parquet" in written._jdf.queryExecution().toString().lower()


def test_a_small_written_table_is_broadcast(spark):
    from reelframe.operators.joins import materialize
    plan = spark.range(5000).join(materialize(spark.range(10)), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_write_result_keeps_spaces_and_header(spark, tmp_path):
    from reelframe.sources.sinks import write_result
    df = spark.createDataFrame([(" padded ", 1), ('say "hi", ok', 2)], "t string, n int")
    path = str(tmp_path / "out")
    write_result(df.coalesce(1), path)
    import glob
    text = open(glob.glob(f"{path}/*.csv")[0], encoding="utf-8").read()
    assert text.splitlines()[0] == "t,n"
    assert " padded ,1" in text and '"say ""hi"", ok",2' in text


@pytest.mark.parametrize("n", [0, 1, 4_321, 19_990, 50_000])
def test_many_first_rows_are_exact(spark, n):
    # A third of all rows share one key, some have none, and some keys lie beyond the exact doubles.
    rows = spark.range(20_000, numPartitions=7).selectExpr(
        "id", "case when id % 3 = 0 then 500 when id % 1000 = 1 then null when id % 7 = 0 then 9007199254740992 + id % 5 "
              "else hash(id) % 1000 end as key")
    known = sorted(((-r.key, r.id) for r in rows.collect() if r.key is not None))[:n]
    got = first_many(rows, "key", ["id"], n)
    assert sorted((r.rank, -r.key, r.id) for r in got.collect()) == [(i, *k) for i, k in enumerate(known, 1)]
    assert first_many(rows.where("false"), "key", ["id"], n).count() == 0


def test_best_rated_keeps_parts_small(spark):
    """One group's rows are more than a part may hold: they are ranked in several parts, and the leaders stay the same."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        df = spark.range(0, 60_000, 1, 8).selectExpr("id % 3 div 2 as user_id", "id as movie_id", "id % 10 / 2 as rating", "id * 7919 % 60013 * 1D as popularity")
        best = best_rated(df, ["user_id"])
        got = {(r.user_id, r.rating, r.popularity) for r in best.collect()}
        plan = best._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(size, before)
    rows = [(i % 3 // 2, i % 10 / 2, float(i * 7919 % 60013)) for i in range(60_000)]
    assert got == {max(r for r in rows if r[0] == user) for user in (0, 1)}
    assert "skewed" in plan
