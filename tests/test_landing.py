"""Feed-line parsing checked against a plain-Python reading of the same rules."""

import csv
import re

import pytest

from reelframe import jobs

INT64 = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def as_int(s):
    if s is None or not INT64.fullmatch(s):
        return None
    v = int(s)
    return v if -2**63 <= v < 2**63 else None


def as_dec(s):
    return float(s) if s is not None and DEC.fullmatch(s) else None


def brute_rating(line):
    if line == "":
        return None
    f = [x.strip(" ") for x in line.split(",")]
    if len(f) < 3 or as_int(f[0]) is None or as_int(f[1]) is None:
        return None
    ts = as_int(f[3]) if len(f) > 3 else None
    if ts is not None and abs(ts) > (2**63 - 1) // 10**6:  # more than a timestamp holds
        ts = None
    return (as_int(f[0]), as_int(f[1]), as_dec(f[2]), ts)


def brute_genre(line):
    if line == "":
        return None
    f = next(csv.reader([line]))
    if len(f) < 2 or as_int(f[0].strip(" ")) is None or f[1] == "":
        return None
    return (as_int(f[0].strip(" ")), f[1])


def ends_in_quotes(line):
    """Whether the last field opens a quote as its first character and never closes it."""
    state = "start"
    for c in line:
        if state == "quoted":
            state = "closed" if c == '"' else "quoted"
        elif state == "closed" and c == '"':
            state = "quoted"
        elif c == ",":
            state = "start"
        else:
            state = "quoted" if state == "start" and c == '"' else "plain"
    return state == "quoted"


def brute_movie(line):
    f = next(csv.reader([line]), [])
    if ends_in_quotes(line) or len(f) < 8 or as_int(f[0].strip(" ")) is None:
        return None
    text = [v if v != "" else None for v in f[1:5]]
    return (as_int(f[0].strip(" ")), *text, as_int(f[5].strip(" ")), as_int(f[6].strip(" ")),
            as_dec(f[7].strip(" ")))


# Made-up feed lines for the tests, including broken ones.
LINES = {
    "ratings": ["1,2,4.5,838000000", "userId,movieId,rating,timestamp", "", "3,4", "5,6, 3.5 ,7",
                "7,8,x,9", "9,10,,", "11,12,2.0", "a,1,1.0,1", "13,14,1.0,12.5,extra",
                "99999999999999999999,1,1,1", "17,18,1.0,1700000000000000", " 15 , 16 ,0.5,17"],
    "genres": ["1,Drama", "movie_id,genre", "", "2,", "3", '4,"Science, Fiction"', " 5 ,Drama ",
               "id6,drama", '7,"Dra""ma"', "8,Comedy,extra", '""0,0', '3,"Drama"x', '4,"open, end',
               "9,Wide" + ",x" * 30_000],
    "movies": ['1,"A, B","s ""q""",2000-01-01,90,100,200,1.5',
               "2,T,S,2001-01-01,80,n/a,1.50e+08,x", "3,T,S,2001,80,1,2", "", '4,"open,S,d,r,1,2,3',
               "id,title,summary,release_date,runtime,cost,revenue,popularity",
               "5,T,,,,,,", "6,T,S,D,R,1,2,3,extra", '0,,,0",",,,,', '7,7" Single,S,D,R,1,2,3',
               '8,7" and 12" Mix,S,D,R,1,2,3', '9,"T"x,S,D,R,1,2,3', '10,"T""",S,D,R,1,2,3,"',
               "11,Wide,S,D,R,1,2,3" + ",x" * 30_000, '12,"T",S,D,R,1,2,3' + ',"x,"' * 30_000],
}


def test_quarantine_report_balances(spark, data_dir):
    rep = jobs.landing_quarantine_report(spark, f"{data_dir}/sf0.1").collect()
    assert rep and all(r.lines == r.accepted + r.rejected for r in rep)


def test_line_fields_equal_plain_reader(spark):
    from pyspark.sql import functions as F

    from reelframe.sources.tables import line_fields

    lines = LINES["movies"] + LINES["genres"] + [",", ",a,", '"a""b",c,""', '"a"b"c,d', '"a,b', ' "a",b', '"",', '"a""', "é,🙂"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    for row in df.select("line", line_fields(F.col("line"), True).alias("q"), line_fields(F.col("line"), False).alias("p")).collect():
        assert row.q == (next(csv.reader([row.line]), None) or [""]), row.line
        assert row.p == row.line.split(",")
