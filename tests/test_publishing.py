"""Writing and converting tables without loss (all rows made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from reelframe.functions.columns import exact_mean
from reelframe.plans.analyses import top_profit_by_year
from reelframe.sources import sinks
from reelframe.sources.tables import parse_text

MOVIES = ("movie_id long, title string, summary string, release_date string, runtime string, cost long, "
          "revenue long, popularity double")


def test_target_that_appears_during_the_write_stays(spark, tmp_out, monkeypatch):
    target, real = f"{tmp_out}/t", sinks._fs

    def late(session, path):
        if "__staging-" in path:
            spark.range(3).write.mode("ignore").parquet(target)
        return real(session, path)

    monkeypatch.setattr(sinks, "_fs", late)
    with pytest.raises(FileExistsError):
        sinks.write_atomic(spark.range(7), target)
    assert spark.read.option("recursiveFileLookup", "true").parquet(target).count() == 3


def test_extreme_values(spark):
    times = spark.createDataFrame([("1700000000000000",), ("0",)], "t string")
    parsed = times.select(parse_text(F.col("t"), spark.range(1).select(F.current_timestamp()).schema[0].dataType))
    assert [r[0] is None for r in parsed.collect()] == [True, False]
    means = spark.createDataFrame([(1, 1e30), (1, 1e30), (2, 0.1), (2, 0.3)], "g int, v double")
    assert {r[0]: r[1] for r in means.groupBy("g").agg(exact_mean("v")).collect()} == {1: 1e30, 2: 0.2}


def test_remakes_have_a_row_each_and_repeated_movies_one(spark):
    rows = [(i, "Same", None, "2001-01-01", None, 10, 30, None) for i in (1, 2, 2)]
    assert [tuple(r) for r in top_profit_by_year(spark.createDataFrame(rows, MOVIES)).collect()] == [(2001, "Same", 200.0)] * 2
