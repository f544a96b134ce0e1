"""Catalogue entries that are probably one movie under several ids."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.columns import release_year
from reelframe.operators.components import linked_groups
from reelframe.operators.joins import materialize


def plain_title(title: Column | str) -> Column:
    """A title with single spaces, none at its ends, and A-Z in lower case."""
    spaced = F.trim(F.regexp_replace(title, r"[\x20\x09-\x0D]+", " "))
    return F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase)


def _segment(length: Column, number: Column) -> tuple[Column, Column]:
    """Start and size of one of the ``length // 10 + 1`` nearly equal segments of a title."""
    count = F.floor(length / 10) + 1
    start = F.floor(number * length / count).cast("int")
    return start, F.floor((number + 1) * length / count).cast("int") - start


def similar_titles(titles: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of ``node`` whose ``plain`` titles of one ``release_year`` are at most a tenth apart.

    A tenth of the longer title's length is ``t`` edits, which leave at least one of its ``t + 1`` segments as it
    was.  Some such segment ``i`` has at most ``i`` edits before it and ``t - i`` after it, which bounds its place in
    the shorter title.  So titles are joined by year and equal segments at those places, and only these
    candidates are compared by edit distance.
    """
    sized = titles.withColumn("size", F.char_length("plain"))
    start, size = _segment(F.col("size"), F.col("i"))
    longer = (sized.where("size >= 10")
              .select("release_year", F.col("node").alias("a"), F.col("plain").alias("long"), F.col("size"),
                      F.explode(F.sequence(F.lit(0), F.floor(F.col("size") / 10).cast("int"))).alias("i"))
              .select("release_year", "a", "long", "size", "i", F.substring("long", start + 1, size).alias("segment")))

    # The longer title has ``size`` code points, the shorter one ``own``.
    edits = F.floor(F.col("size") / 10).cast("int")
    more = F.col("size") - F.col("own")
    places = (sized.where("size >= 9").withColumnRenamed("size", "own")
              .select("release_year", F.col("node").alias("b"), F.col("plain").alias("short"), "own",
                      F.explode(F.sequence("own", F.floor(F.col("own") * 10 / 9).cast("int") + 1)).alias("size"))
              .where((F.col("size") >= 10) & (more <= edits))
              .select("*", F.explode(F.sequence(F.lit(0), edits)).alias("i"))
              .withColumns({"low": F.greatest(-F.col("i"), F.col("i") - edits - more),
                            "high": F.least(F.col("i"), edits - F.col("i") - more)}).where("low <= high")
              .select("*", F.explode(F.sequence("low", "high")).alias("shift"))
              .where((start + F.col("shift") >= 0) & (start + F.col("shift") + size <= F.col("own")))
              .select("release_year", "b", "short", "own", "size", "i",
                      F.substring("short", start + F.col("shift") + 1, size).alias("segment")))
    met = longer.join(places, ["release_year", "size", "i", "segment"]).where(
        ((F.col("size") > F.col("own")) | (F.col("a") < F.col("b"))) & (F.levenshtein("long", "short") <= edits))
    return met.select("a", "b").distinct()


def duplicate_movie_groups(movies: DataFrame) -> DataFrame:
    """Movies of one release year whose titles are equal or nearly so, with the smallest id of their group.

    Case, and white space beyond single spaces, do not count; a tenth of the longer title's code points may differ.  Movies
    without a release year or a title are left out, as are those without a partner.  Equal titles are
    compared as one, so many copies of a title make no pairs.
    """
    titles = materialize(movies.select("movie_id", "title", release_year().alias("release_year"),
                                       plain_title("title").alias("plain")).distinct()
                         .where("release_year is not null and plain <> ''"))
    same = materialize(titles.groupBy("release_year", "plain").agg(
        F.min("movie_id").alias("node"), F.count_distinct("movie_id").alias("movies")))
    grouped = same.join(linked_groups(similar_titles(same)), "node", "left").withColumn(
        "group_id", F.coalesce("group_id", "node"))
    several = grouped.groupBy("group_id").agg(F.sum("movies").alias("members")).where("members > 1")
    found = grouped.join(several, "group_id").select("release_year", "plain", "group_id")
    return titles.join(found, ["release_year", "plain"]).select("movie_id", "title", "release_year", "group_id")
