"""Phrases of two or three words that stand together more often than their parts suggest.

A phrase's score compares its count with those of its parts: ``floor(1000000 * a * a / (l * r))`` for the
cut that gives the lowest value.  Phrases grow by one word at a time, best first.  No phrase that
begins with ``w1 w2`` scores over ``f(w1 w2) / f(w1)``, since every further word only makes it rarer.  So
only beginnings whose bound reaches the scores still in question are grown, and the search is over for a
language once enough of its phrases are known to beat all that could still appear.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.common import written
from reelframe.llm.text_blocks import coded, text_blocks

#: Marks between pieces, which no phrase reaches over, and words.
TOKEN = re.compile(rb"[.,;:!?\n-\r]|[^ \t.,;:!?\n-\r]+")
BREAKS = [bytes([b]) for b in b".,;:!?\n\v\f\r"]
SCALE = 1_000_000


def _counted(batch: pa.RecordBatch, lengths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """``first`` (all words but the last), ``last`` and ``times`` of a block's phrases, by ``lang``.

    With length 1 come the totals of all words, where both are null.
    """
    # A break ends each text.  Lowering bytes changes ASCII letters only.
    texts = [TOKEN.findall((t or b"").lower()) + [b"\n"] for t in batch["text"].cast(pa.binary()).to_pylist()]
    table, codes, ends = coded(texts, pa.binary())
    codes = codes.astype(np.int64)
    is_word = ~pc.is_in(table, value_set=pa.array(BREAKS, pa.binary())).to_numpy(zero_copy_only=False)[codes]
    table = table.cast(pa.string())
    langs = batch["lang"].dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(ends))

    def rows(lang_codes: np.ndarray, words: list[pa.Array], times: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(times), pa.string())
        first = pc.binary_join_element_wise(*words[:-1], " ") if len(words) > 1 else none
        return pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang_codes)), first, words[-1] if words else none, pa.array(times, pa.int64())],
            ["lang", "first", "last", "times"])

    if 1 in lengths:
        totals = np.bincount(lang[is_word], minlength=len(langs.dictionary))
        yield rows(np.arange(len(totals)), [], totals)
    # Where phrases start, and the number of each phrase: the same for equal ones of one language.
    places = np.flatnonzero(is_word)
    numbers = lang[places]
    for length in range(1, max(lengths) + 1):
        goes_on = is_word[places + length - 1]
        places, numbers = places[goes_on], numbers[goes_on]
        _, at, numbers, times = np.unique(numbers * len(codes) + codes[places + length - 1], return_index=True,
                                          return_inverse=True, return_counts=True)
        if length in lengths:
            starts = places[at]
            yield rows(lang[starts], [table.take(pa.array(codes[starts + i])) for i in range(length)], times)


def phrase_counts(df: DataFrame, *lengths: int) -> DataFrame:
    """Phrases of ``text`` with the given numbers of words, counted by ``lang`` within blocks of texts.

    The same phrase comes once for each block that has it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches):
            yield from _counted(part, lengths)

    return df.select("lang", "text").mapInArrow(count, "lang string, first string, last string, times long")


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "first", "last").agg(F.sum("times").alias("a"))


def _ratio(top: str, bottom: str) -> Column:
    """``floor(SCALE * top / bottom)`` of two products, exact for up to 38 digits."""
    return F.expr(f"cast({SCALE} as decimal(38, 0)) * {top} div (cast(1 as decimal(38, 0)) * {bottom})")


def _joined(*words: str) -> Column:
    return F.concat_ws(" ", *words)


def _scored_pairs(counts: DataFrame) -> DataFrame:
    """Phrases of two words with their score, and ``bound``, which no longer phrase that they begin exceeds."""
    word = counts.where("first is null and last is not null")
    return (counts.where("first is not null")
            .join(word.select("lang", F.col("last").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(word.select("lang", "last", F.col("a").alias("r")), ["lang", "last"])
            .select("lang", _joined("first", "last").alias("phrase"), "first", "last", "a", "l", "r",
                    _ratio("a * a", "l * r").alias("score"), _ratio("a", "l").alias("bound")))


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases of three words with the lower score of their two cuts."""
    begin = pairs.select("lang", F.col("phrase").alias("first"), F.col("a").alias("begins"), F.col("l").alias("word1"))
    end = pairs.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("ends"), F.col("r").alias("word3"))
    phrase = _joined("first", "last")
    cuts = (triples.withColumn("rest", F.substring_index(phrase, " ", -2))
            .join(begin, ["lang", "first"]).join(end, ["lang", "rest"])
            .withColumn("score1", _ratio("a * a", "word1 * ends")).withColumn("score2", _ratio("a * a", "begins * word3")))
    early = F.col("score1") <= F.col("score2")
    return cuts.select("lang", phrase.alias("phrase"), "a", F.when(early, F.col("word1")).otherwise(F.col("begins")).alias("l"),
                       F.when(early, F.col("ends")).otherwise(F.col("word3")).alias("r"),
                       F.least("score1", "score2").alias("score"), F.array("first", "rest").alias("parts"))


def _levels(pairs: DataFrame, depth: int) -> DataFrame:
    """The score of each language's pair in place ``depth``; 0 if it has fewer."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    return (pairs.select("lang", "score", F.row_number().over(order).alias("place")).where(F.col("place") <= depth)
            .groupBy("lang").agg(F.when(F.max("place") == depth, F.min("score")).otherwise(0).alias("level")))


def _to_grow(pairs: DataFrame, levels: DataFrame, cover: int) -> DataFrame:
    """The pairs that may begin a phrase of three words which matters: one that reaches the level itself, or
    one that covers a pair which does."""
    near = pairs.join(levels, "lang")
    # A pair (w1, w2) is covered from the left by phrases that begin with (w0, w1).
    asking = (near.where("score >= level").groupBy("lang", F.col("first").alias("last"))
              .agg(F.min("a").alias("rarest")))
    return (near.join(asking, ["lang", "last"], "left")
            .where((F.col("bound") >= F.col("level")) | (100 * F.col("a") >= cover * F.col("rarest")))
            .select("lang", F.col("phrase").alias("first")))


def top_collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, limit: int = 2000,
                     cover: int = 50) -> DataFrame:
    """The ``limit`` best phrases of two or three words of each language: ``lang``, ``rank``, ``phrase``,
    ``a`` (its count), ``l`` and ``r`` (those of its parts), ``n`` (all words) and ``score``.

    Words are runs of anything but spaces and tabs, with A to Z in lower case; no phrase reaches over
    punctuation or a line break.  Phrases found fewer than ``least`` times do not count, nor do those of which
    at least ``cover`` percent stand within one same longer phrase.  Equal scores go by count, then phrase.
    Null languages are ``und``; null and empty texts have no words.
    """
    texts = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = written(_total(phrase_counts(texts, 1, 2)).where((F.col("a") >= least) | F.col("last").isNull()), "phrases")
    pairs = written(_scored_pairs(counts), "phrase-pairs")
    levels = triples = asked = None
    depth = 2 * limit
    while True:
        deeper = _levels(pairs if levels is None else pairs.join(unsettled, "lang", "left_semi"), depth)
        levels = written(deeper if levels is None else
                         deeper.union(levels.join(unsettled, "lang", "left_anti")), "phrase-levels")
        growing = _to_grow(pairs, levels, cover)
        growing = written(growing.join(asked, ["lang", "first"], "left_anti") if asked else growing, "phrase-frontier")
        grown = written(_total(phrase_counts(texts, 3).join(growing, ["lang", "first"], "left_semi"))
                        .where(F.col("a") >= least), "phrase-triples")
        triples, asked = (triples.union(grown), asked.union(growing)) if asked else (grown, growing)

        longer = _scored_triples(triples, pairs)
        covering = (longer.select("lang", F.explode("parts").alias("phrase"), "a").groupBy("lang", "phrase")
                    .agg(F.max("a").alias("within")))
        alone = (pairs.join(covering, ["lang", "phrase"], "left")
                 .where(F.coalesce(100 * F.col("within") < cover * F.col("a"), F.lit(True))))
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        settled = written(alone.select(columns).union(longer.select(columns)).join(levels, "lang")
                          .where("score >= level"), "phrases-settled")
        unsettled = written(levels.where("level > 0").join(settled.groupBy("lang").count(), "lang", "left")
                            .where(F.coalesce("count", F.lit(0)) < limit).select("lang"), "phrase-languages")
        if unsettled.isEmpty():
            break
        depth *= 4
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.where("last is null").select("lang", F.col("a").alias("n"))
    return (settled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).join(total, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
