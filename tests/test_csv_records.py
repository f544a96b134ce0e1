"""CSV files with line breaks in quoted fields, cut into many blocks (all titles are made up for the tests)."""

import csv
import random

import pytest

from reelframe.sources.records import csv_records, ends_inside
from reelframe.sources.tables import CSV_READ_OPTIONS, read_csv


@pytest.fixture()
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def export(rng, n, end):
    """A file of movie lines whose quoted titles hold commas, quotes and line breaks."""
    parts = ["A", "\n", '""', ",", "\r\n", "é漢", " ", "x,y", "\n\n", '"",']
    lines = []
    for i in range(n):
        title = rng.choice(["Plain", '7" Single', "", '""', '"' + "".join(rng.choices(parts, k=rng.randrange(1, 9))) + '"',
                            '"' + "long\n" * rng.choice([1, 400]) + '"'] if i % 50 == 0 else
                           ["Plain", "", '7" Single', '"' + "".join(rng.choices(parts, k=rng.randrange(1, 9))) + '"'])
        lines.append(f"{i},{title},S,2000-01-01,90,{i},2,1.5")
    return end.join(lines) + end


def test_blocks_equal_one_reader_for_the_file(spark, small_blocks, tmp_out):
    rng = random.Random(11)
    for name, end in (("a", "\n"), ("b", "\r\n"), ("c", "\n")):
        with open(f"{tmp_out}/{name}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(export(rng, 600, end))
    for name in ("a", "b", "c"):
        path = f"{tmp_out}/{name}.csv"
        with open(path, newline="", encoding="utf-8") as f:
            want = sorted((int(r[0]), r[1] or None, r[2]) for r in csv.reader(f))
        assert len(want) == 600
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        got = read_csv(spark, path, "movies", multi_line=True).collect()
        assert sorted((r.movie_id, r.title, r.summary) for r in got) == want
    whole = (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true")
             .schema("movie_id string, title string, summary string").csv(path))
    assert sorted((int(r.movie_id), (r.title or "").replace("\r\n", "\n")) for r in whole.collect()) == [
        (i, (title or "").replace("\r\n", "\n")) for i, title, _ in want]
    assert read_csv(spark, tmp_out, "movies", multi_line=True).count() == 1800


def test_unclosed_field_runs_to_the_end_of_the_file(spark, small_blocks, tmp_out):
    text = "1,a\n2,\"open" + "\nmore, text" * 300
    with open(f"{tmp_out}/x.csv", "w") as f:
        f.write(text)
    assert sorted(r.record for r in csv_records(spark, tmp_out).collect()) == ["1,a", text[4:]]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_records_where_no_field_holds_a_line_break(spark, small_blocks, tmp_out):
    rows = ['1,"A, ""b""",,2000-01-01', '', '2,7" Single,"",', '3,,Plain,"2001-01-01"', '3,,Plain,"2001-01-01"'] * 40
    for name, end in (("a", "\n"), ("b", "\r\n")):
        with open(f"{tmp_out}/{name}.csv", "w", newline="") as f:
            f.write(end.join(rows))
    records = csv_records(spark, tmp_out)
    assert plan_of(records).count("FileScan text") == 1 and "MapInArrow" not in plan_of(records)
    assert sorted(r.record for r in records.collect()) == sorted([r for r in rows if r] * 2)


def test_files_are_read_again_only_for_records_across_blocks(spark, tmp_out):
    with open(f"{tmp_out}/a.csv", "w") as f:
        f.write('1,"two\nlines"\n2,b\n' * 100)
    records = csv_records(spark, tmp_out)
    assert plan_of(records).count("FileScan text") == 1
    assert sorted(r.record for r in records.collect()) == ['1,"two\nlines"'] * 100 + ["2,b"] * 100


def test_line_state():
    assert ends_inside('1,"a', False) and not ends_inside('b",2', True)
    assert ends_inside("no quotes", True) and not ends_inside("no quotes", False)
    assert not ends_inside('1,7" Single', False) and ends_inside('""', True) and not ends_inside('""', False)
