"""Mix the sources of a corpus to target weights, to the exact number of words.

Rows of a source are put in a random order by a hash key.  Sums over ranges of that key, and then
over the keys inside the one range where a source's budget ends, give the key at which each source
is cut.  Only these sums move between machines; texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.common import packed, unpacked, word_count, written

#: A source's keys fall into 2 ** RANGE_BITS ranges of about equal numbers of rows.
RANGE_BITS = 12


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float,
                   epochs: int) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all
    words by weight.  No source gives more than ``epochs`` times its words; what lies above goes to
    the others by weight.  That is the level L at which the sum of min(weight * L, cap) is reached.
    """
    by_name = Window.orderBy(F.col("source.name").asc_nulls_last())
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source.name").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    level = ((share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    return (totals
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
            .withColumn("cap", F.col("source_size") * epochs)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                        .over(everyone))
            .select("source", "source_size",
                    F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
                    .cast("double").alias("target")))


def _mixed(df: DataFrame, weights: tuple[int, ...], share: float, epochs: int, source: str,
           text: str, seed: int) -> DataFrame:
    """Every row, packed, with ``size``, ``source_size``, ``target`` and ``taken``."""
    everything = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    # Within a struct a null source equals itself, as joins need it.
    rows = packed(df, source=F.struct(F.col(source).alias("name")), size=word_count(F.col(text)),
                  key=F.xxhash64(F.lit(seed), *everything))
    keys = written(rows.groupBy("source", "key").agg(F.sum("size").alias("words")), "mix-keys")
    ranged = keys.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = ranged.groupBy("source", "range").agg(F.sum("words").alias("words"))
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = (source_targets(totals, weights, share, epochs)
               .withColumn("whole", whole.cast("long"))
               .withColumn("rest", budget - F.col("whole") * F.col("source_size")))

    def cut(sums: DataFrame, by: str) -> DataFrame:
        """The line of each source on which the running sum passes ``rest``; ``left`` is what
        remains of ``rest`` there."""
        start = F.sum("words").over(Window.partitionBy("source").orderBy(by)) - F.col("words")
        return (sums.withColumn("left", F.col("rest") - start)
                .where((F.col("left") >= 0) & (F.col("left") < F.col("words"))))

    at_range = cut(ranges.join(targets.select("source", "rest"), "source"), "range")
    inside = ranged.join(at_range.select("source", "range", F.col("left").alias("rest")),
                         ["source", "range"])
    at_key = cut(inside, "key").select("source", F.col("key").alias("cut_key"), "left",
                                       F.col("words").alias("cut_words"))
    cuts = written(targets.join(at_key, "source", "left"), "mix-cuts")

    once_more = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
                 .when(F.col("key") == F.col("cut_key"),
                       F.floor(F.col("size").cast("decimal(19,0)") * F.col("left") / F.col("cut_words")))
                 .otherwise(0))
    return (rows.join(cuts, "source")
            .withColumn("taken", (F.col("whole") * F.col("size") + once_more).cast("long")))


def mix_sources(df: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                epochs: int = 2, source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """Add what the mix takes of each row: ``size`` (words), ``source_size``, ``target`` (of its
    source, in words) and ``taken`` (words taken, repeats counted).

    A source's rows are taken whole as often as its budget allows, then once more in random order
    until the budget is used up; the row at the cut gives only its first words.  Rows with the same
    content share one place in the order, and a cut there falls on all of them in equal parts.  The
    order depends on the rows and ``seed`` alone, so a second run agrees.  Rows without words, and
    null texts, have ``size`` and ``taken`` 0.  Null is a source of its own.
    """
    mixed = _mixed(df, weights, share, epochs, source, text, seed)
    return unpacked(mixed, size="size", source_size="source_size", target="target", taken="taken")


def draw_mix(df: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
             epochs: int = 2, source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``df``, each as often as :func:`mix_sources` takes it, with whole texts.

    The row at the cut is taken once more or not, whichever comes nearer to the budget of its source.
    """
    copies = F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.col("size"))).cast("int")
    drawn = (_mixed(df, weights, share, epochs, source, text, seed).where("taken > 0")
             .withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))))
    return unpacked(drawn)
