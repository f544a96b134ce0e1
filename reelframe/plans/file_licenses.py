"""Licenses of the files of a source tree, stated in a file or inherited from its folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reelframe.operators.joins import materialize

#: Words in a row by which a wording is looked up.
GRAM = 4
#: Names of files that speak for their folder and the folders below it.
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying)(?:\.txt|\.md)?\z"


def _words(text: Column | str) -> Column:
    """Runs of ASCII letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", " ")), " "), "")


def _grams(words: Column, size: Column | int) -> Column:
    """All runs of ``size`` words, in order; none for fewer words."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size), lambda i: F.array_join(F.slice(words, i + 1, size), " ")))


def _lookup(wordings: DataFrame) -> DataFrame:
    """Every wording with the run of words (``gram``, ``offset`` words from its start) that fewest others have."""
    known = (wordings.select("license", _words("wording").alias("words")).where(F.size("words") > 0).distinct()
             .select("license", F.size("words").alias("length"), F.array_join("words", " ").alias("phrase"), "words"))
    grams = known.select("phrase", F.posexplode(_grams(F.col("words"), F.least(F.size("words"), F.lit(GRAM))))
                         .alias("offset", "gram")).distinct()
    common = grams.groupBy("gram").agg(F.count_distinct("phrase").alias("phrases"))
    best = grams.join(common, "gram").groupBy("phrase").agg(
        F.min(F.struct("phrases", "offset", "gram")).alias("best"))
    return known.drop("words").join(best, "phrase").select("license", "phrase", "length", "best.offset", "best.gram")


def stated_licenses(files: DataFrame, wordings: DataFrame) -> DataFrame:
    """``file_id`` and ``licenses`` (distinct names in code point order) of the files that state any.

    A file states a license if all words of one of its wordings follow each other in the text.  A match inside a
    longer one does not count.  Each wording is looked up by its rarest run of four words, and compared as a whole only
    where a text has that run.
    """
    known = materialize(_lookup(wordings))
    texts = files.select("file_id", _words("text").alias("words"))
    # At most four numbers: wordings of fewer than four words are looked up as a whole.
    sizes = [r[0] for r in known.select(F.least("length", F.lit(GRAM))).distinct().collect()]
    runs = F.concat(*[F.coalesce(F.transform(_grams(F.col("words"), n), lambda g, i: F.struct(i.alias("at"), g.alias("gram"))),
                                 F.array().cast("array<struct<at:int,gram:string>>")) for n in sorted(sizes)]) if sizes else (
        F.array().cast("array<struct<at:int,gram:string>>"))
    hits = (texts.select("file_id", F.inline(runs)).join(known, "gram").withColumn("start", F.col("at") - F.col("offset"))
            .where("start >= 0").groupBy("file_id")
            .agg(F.collect_set(F.struct("start", "length", "license", "phrase")).alias("hits")))
    matches = (texts.join(hits, "file_id").select("file_id", F.inline(F.filter("hits", lambda h: F.array_join(
        F.slice("words", h["start"] + 1, h["length"]), " ") == h["phrase"])))
        .select("file_id", "start", "length", (F.col("start") + F.col("length")).alias("end"), "license"))
    # A span lies inside a longer one if any span before it, in this order, ends no earlier.
    before = Window.partitionBy("file_id").orderBy("start", F.desc("length"))
    spans = (matches.groupBy("file_id", "start", "length", "end").agg(F.collect_set("license").alias("names"))
             .withColumn("reach", F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))))
    return (spans.where("reach is null or reach < end").select("file_id", F.explode("names").alias("name"))
            .groupBy("file_id").agg(F.array_sort(F.collect_set("name")).alias("licenses")))


def file_licenses(files: DataFrame, wordings: DataFrame) -> DataFrame:
    """The licenses of every file, with the folder they come from if the file states none itself.

    Such a file takes all licenses that the license files of the nearest folder with any state, its own folder
    first.  If those state none, neither does the file, though ``inherited_from`` still names the folder.
    """
    folder = F.regexp_extract("path", r"(?s)^(.*)/[^/]*\z", 1)
    named = files.select("file_id", "path", folder.alias("folder"),
                         F.rlike(F.regexp_extract("path", r"(?s)([^/]*)\z", 1), F.lit(LICENSE_FILE)).alias("speaks"))
    named = materialize(named.join(stated_licenses(files, wordings), "file_id", "left"))
    spoken = (named.where("speaks").select("folder", F.explode_outer("licenses").alias("name"))
              .groupBy("folder").agg(F.array_sort(F.collect_set("name")).alias("given")))
    parts = F.split("folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = (named.where("licenses is null").select("folder").distinct()
               .select(F.col("folder").alias("below"), F.explode(F.array_distinct(above)).alias("folder"))
               .join(spoken, "folder").groupBy(F.col("below").alias("folder"))
               .agg(F.max(F.struct(F.length("folder").alias("depth"), F.col("folder").alias("from"), "given")).alias("nearest")))
    none = F.array().cast("array<string>")
    return named.join(nearest, "folder", "left").select(
        "file_id", "path", F.coalesce("licenses", "nearest.given", none).alias("licenses"),
        F.when(F.col("licenses").isNull(), F.col("nearest.from")).alias("inherited_from"))
