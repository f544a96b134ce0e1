"""Hand-checked cases on tiny tables built here (the values are made up for the tests)."""

import pytest

from reelframe import schemas
from reelframe.functions.columns import release_year, year_bucket
from reelframe.plans import analyses
from reelframe.sources.tables import read_csv

MOVIES_CSV = "\n".join([
    '1,"Alpha, Part I",abcd,2000-01-01T00:00:00.000+02:00,90,100,300,5.0',
    "2,Beta,,2000-06-01,90,50,150,9.0",
    '3,Γάμμα,"say ""hi""",2004-12-31,90,0,500,9.0',
    "4,Delta,αβγδεζ,2005-01-01,90,200,100,9.5",
    "5,Epsilon,xy,2021-03-03,90,1,3000000000,10.5",
    "6,Zeta,old,1999-12-31,90,10,20,2.0",
    "7,Eta,undated,,90,10,20,3.0",
    "8,Theta,,2010-01-01,90,10,0,4.0",
]) + "\n"
GENRES_CSV = "1,Drama\n2,Drama\n3,Drama\n4,Drama\n5,Drama\n6,Drama\n7,Drama\n8,Drama\n1,Comedy\n2,Comedy\n99,Comedy\n99,Western\n"
RATINGS_CSV = "10,1,5.0\n10,2,5.0\n10,3,5.0\n10,4,1.0\n10,5,1.0\n20,1,2.0\n20,99,4.0\n30,1,0.5\n"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("edge")
    out = {}
    for name, text in (("movies", MOVIES_CSV), ("genres", GENRES_CSV), ("ratings", RATINGS_CSV)):
        p = d / f"{name}.csv"
        p.write_text(text, encoding="utf-8")
        out[name] = read_csv(spark, str(p), name)
    return out


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_profit_by_year(tables):
    got = rows(analyses.top_profit_by_year(tables["movies"]))
    assert sorted(got) == sorted([(2000, "Alpha, Part I", 200.0), (2000, "Beta", 200.0),
                                  (2005, "Delta", -50.0), (2021, "Epsilon", 299999999900.0)])
    single = rows(analyses.top_profit_by_year_single(tables["movies"]))
    assert single == [(2000, 1, "Alpha, Part I", 200.0), (2005, 4, "Delta", -50.0),
                      (2021, 5, "Epsilon", 299999999900.0)]


def test_users_above_mean(tables):
    (total, above, pct), = rows(analyses.users_above_mean_rating(tables["ratings"]))
    assert (total, above) == (3, 1) and abs(pct - 100 / 3) < 1e-9


def test_genre_rating_summary(tables):
    got = {g: (round(a, 6), n) for g, a, n in rows(analyses.genre_rating_summary(tables["genres"], tables["ratings"]))}
    assert got == {"Comedy": (3.833333, 3), "Drama": (2.9, 5), "Western": (4.0, 1)}


def test_summary_length_by_period(tables):
    got = dict(rows(analyses.summary_length_by_period(tables["movies"], tables["genres"])))
    assert got == {1: 4.0, 2: 6.0, 3: 0.0, 4: 2.0}


def test_top_rater_by_genre(tables):
    got = sorted(rows(analyses.top_rater_by_genre(tables["movies"], tables["genres"], tables["ratings"])))
    assert got == sorted([
        ("Comedy", 10, 2, "Beta", 5.0, "Beta", 5.0),
        ("Comedy", 20, 2, "Alpha, Part I", 2.0, "Alpha, Part I", 2.0),
        ("Drama", 10, 5, "Beta", 5.0, "Epsilon", 1.0),
        ("Drama", 10, 5, "Γάμμα", 5.0, "Epsilon", 1.0),
    ])
    single = rows(analyses.top_rater_by_genre_single(tables["movies"], tables["genres"], tables["ratings"]))
    assert [r[:3] for r in single] == [("Comedy", 10, 2), ("Drama", 10, 5)]
    for r in single:
        assert r[5] >= r[8]


def test_empty_tables(spark):
    empty_r = spark.createDataFrame([], schemas.RATINGS)
    empty_g = spark.createDataFrame([], schemas.GENRES)
    empty_m = spark.createDataFrame([], schemas.MOVIES)
    assert rows(analyses.users_above_mean_rating(empty_r)) == [(0, 0, None)]
    assert rows(analyses.genre_rating_summary(empty_g, empty_r)) == []
    assert rows(analyses.top_profit_by_year(empty_m)) == []
    assert rows(analyses.summary_length_by_period(empty_m, empty_g)) == []
    assert rows(analyses.top_rater_by_genre(empty_m, empty_g, empty_r)) == []
    assert rows(analyses.top_rater_by_genre_single(empty_m, empty_g, empty_r)) == []


def test_strict_reading_rejects_bad_numbers(spark, tmp_path):
    # Made-up ratings file with a non-numeric rating.
    p = tmp_path / "bad.csv"
    p.write_text("1,2,x\n", encoding="utf-8")
    assert [r.rating for r in read_csv(spark, str(p), "ratings").collect()] == [None]
    with pytest.raises(Exception):
        read_csv(spark, str(p), "ratings", strict=True).collect()


def test_release_year_and_buckets(spark):
    df = spark.createDataFrame([(d,) for d in ["2003-02-30", "2000-01-01T00:30:00.000+02:00", "1999",
                                               "2003/04/05", "n/a", "", None, "2024-02-29"]], "d string")
    got = [r[0] for r in df.select(release_year("d")).collect()]
    assert got == [None, 2000, None, None, None, None, None, 2024]
    y = spark.createDataFrame([(v,) for v in [1999, 2000, 2004, 2005, 2014, 2015, 2090, None]], "y int")
    got = [r[0] for r in y.select(year_bucket("y")).collect()]
    assert got == [None, 1, 1, 2, 3, 4, 4, None]


def test_ties_first_is_subset_of_all(spark, data_dir):
    from reelframe import jobs
    folder = f"{data_dir}/sf0.01"
    every = {(r.year, r.title, r.profit_pct) for r in jobs.top_profit_by_year(spark, folder).collect()}
    one = {(r.year, r.title, r.profit_pct) for r in jobs.top_profit_by_year_single(spark, folder).collect()}
    assert one <= every


def test_partitioning_does_not_change_results(spark, data_dir):
    from reelframe import jobs
    folder = f"{data_dir}/sf0.01"
    a = sorted(jobs.top_rater_by_genre(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(jobs.top_rater_by_genre(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_null_rating_rows_ignored(spark):
    r = spark.createDataFrame([(1, 1, None, None), (1, 2, 4.0, None), (2, 1, 3.0, None)], schemas.RATINGS)
    assert rows(analyses.users_above_mean_rating(r).select("total_users", "users_above")) == [(2, 1)]
