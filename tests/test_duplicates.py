"""Duplicate movies against a comparison of all titles."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

from reelframe import jobs, schemas
from reelframe.functions.columns import release_year
from reelframe.operators.components import linked_groups
from reelframe.plans.duplicates import duplicate_movie_groups


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def groups_of(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return group


def plain_groups(movies):
    """``movies`` are (id, title, year) with a year."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    years = defaultdict(dict)
    for i, title, year in movies:
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", title).strip(" ").translate(lower)
        if plain:
            years[year][i] = plain
    links = [(a, b) for held in years.values() for (a, x), (b, y) in combinations(held.items(), 2)
             if abs(len(x) - len(y)) <= max(len(x), len(y)) // 10
             and (x == y or edit_distance(x, y) <= max(len(x), len(y)) // 10)]
    linked = {n for pair in links for n in pair}
    return {(n, g) for n, g in groups_of(links, linked).items()}


def as_movies(spark, rows):
    return spark.createDataFrame([(i, t, None, d, None, None, None, None) for i, t, d in rows], schemas.MOVIES)


def test_groups_of_edited_titles(spark):
    pick = random.Random(5)
    rows = []
    for size in (1, 8, 9, 10, 11, 19, 20, 21, 29, 30, 45, 64, 101, 120):
        for _ in range(4):
            title = "".join(pick.choice("abcdé 漢🙂") for _ in range(size))
            for _ in range(7):
                changed = list(title)
                for _ in range(pick.randint(0, size // 10 + 1)):
                    at = pick.randrange(len(changed) + 1)
                    changed[at:at + pick.randint(0, 1)] = pick.choice(["", "x", "é", " "])
                rows.append((len(rows) * 7 % 1009, "".join(changed), pick.choice(["2001-01-01", "2002-12-31T00:00"])))
    rows += [(2000, "  The\tLONG \n road home", "2001-05-05"), (2001, "the long road home", "2001-09-09"),
             (2002, "The long road home", "2003-02-30"), (2003, "The long road home", None), (2004, " \t", "2001-01-01"),
             (2005, " ", "2001-01-01"), (2000, "  The\tLONG \n road home", "2001-05-05"), (2006, "É", "2001-01-01"),
             (2007, "é", "2001-01-01")]
    table = as_movies(spark, rows)
    got = duplicate_movie_groups(table).collect()
    want = plain_groups({(i, t, int(d[:4])) for i, t, d in rows if d and d != "2003-02-30"})
    assert len(got) == len(want) > 100
    assert {(r.movie_id, r.group_id) for r in got} == want
    assert duplicate_movie_groups(table.where("false")).count() == 0


def test_groups_of_the_catalogue(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        movies = jobs.table(spark, folder, "movies")
        rows = {tuple(r) for r in movies.select("movie_id", "title", release_year()).collect() if r[2] is not None}
        got = jobs.duplicate_movie_groups(spark, folder).collect()
        assert {(r.movie_id, r.group_id) for r in got} == plain_groups(rows)
        assert {(r.movie_id, r.title, r.release_year) for r in got} <= rows


def test_linked_groups_follow_long_chains(spark):
    pick = random.Random(3)
    names = pick.sample(range(10_000), 300)
    links = list(zip(names, names[1:200])) + [(a, pick.choice(names[200:])) for a in names[200:]]
    got = {r.node: r.group_id for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups_of(links, {n for pair in links for n in pair})
