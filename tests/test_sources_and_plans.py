"""Readers, writers and the shape of the physical plans."""

import pytest

from reelframe import jobs
from reelframe.sources.sinks import write_atomic, write_headerless_csv
from reelframe.sources.tables import read_lines, read_table


def test_text_and_parquet_inputs_agree(spark, data_dir, tmp_out):
    """The five analyses give the same rows from Parquet, headerless CSV and raw text lines."""
    from reelframe.plans.cli import build_analyses
    folder = f"{data_dir}/odd"
    tables = {t: jobs.table(spark, folder, t) for t in ("movies", "genres", "ratings")}
    csv = {}
    for t, df in tables.items():
        write_headerless_csv(df, f"{tmp_out}/{t}.csv")
        csv[t] = read_table(spark, f"{tmp_out}/{t}.csv", t)
    lines = {t: read_lines(spark, f"{tmp_out}/{t}.csv", t, quoted=True) for t in ("movies", "genres")}
    lines["ratings"] = read_lines(spark, f"{tmp_out}/ratings.csv", "ratings", quoted=False)
    want = {k: sorted(v.collect()) for k, v in build_analyses(**tables).items()}
    for src in (csv, lines):
        got = {k: sorted(v.collect()) for k, v in build_analyses(**src).items()}
        assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_native_and_pushed_down(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    q1 = jobs.top_profit_by_year(spark, folder)
    q1.collect()
    text = q1._jdf.queryExecution().executedPlan().toString() + q1._jdf.queryExecution().optimizedPlan().toString()
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text
    explained = q1._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(release_date), IsNotNull(cost), IsNotNull(revenue), GreaterThanOrEqual(release_date" in explained
    assert "ReadSchema: struct<movie_id:bigint,title:string,release_date:string,cost:bigint,revenue:bigint>" in explained
    q5 = jobs.top_rater_by_genre(spark, folder)
    assert "WindowGroupLimit" in q5._jdf.queryExecution().toString()
    q3 = jobs.genre_rating_summary(spark, folder)
    assert q3._jdf.queryExecution().toString().count("ratings.parquet") == 1


def test_write_atomic_refuses_existing(spark, tmp_out):
    df = spark.range(3)
    write_atomic(df, f"{tmp_out}/x")
    with pytest.raises(FileExistsError):
        write_atomic(df, f"{tmp_out}/x")
    write_atomic(spark.range(5), f"{tmp_out}/x", mode="ignore")
    with pytest.raises(ValueError):
        write_atomic(spark.range(5), f"{tmp_out}/x", mode="overwrite")
    assert spark.read.parquet(f"{tmp_out}/x").count() == 3


def test_cli_usage_and_run(spark, data_dir, tmp_out, capsys):
    from reelframe.plans import cli
    assert cli.main(["only", "two"]) == 2
    assert "usage" in capsys.readouterr().err
    folder = f"{data_dir}/sf0.001"
    res = dict(jobs.run_all_analyses(spark, folder).collect())
    assert res["users_above_mean_rating"] == 1 and set(res) == set(cli.ANALYSES)
    out = f"{tmp_out}/run"
    cli.run_all_analyses(spark, f"{folder}/movies.parquet", f"{folder}/genres.parquet",
                         f"{folder}/ratings.parquet", out)
    with pytest.raises(FileExistsError):
        cli.run_all_analyses(spark, f"{folder}/movies.parquet", f"{folder}/genres.parquet",
                             f"{folder}/ratings.parquet", out)


def test_rater_unions_are_formed_once(spark, data_dir):
    """No level of the rollup goes through the raters of all genres again."""
    plan = jobs.distinct_raters_rollup(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "explode" not in plan
