"""Uniform shuffle of a table into shards of exact size.

The number of rows that each partition sends to each piece of a shard follows one multivariate
hypergeometric law over all partitions, so the pieces' sizes are exact before any row moves.
Nobody stores that matrix: a task finds its own row by halving the range of partitions, drawing at
each step how the remaining places split between both halves, from a seed that names the range.
Then rows are permuted where they lie, exchanged once, and permuted again inside their piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.common import packed, unpacked

#: ``monotonically_increasing_id`` has the partition above this bit and the row's place below it.
PLACE_BITS = 33
#: numpy draws hypergeometric counts for populations below this size.
NUMPY_POPULATION = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good items among ``draws`` drawn without replacement, for any population size.

    Inverts the distribution within 12 standard deviations of its mode.
    """
    total = good + bad
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = int(12 * np.sqrt(draws / total * good / total * bad)) + 20
    k = np.arange(max(0, draws - bad, mode - reach), min(good, draws, mode + reach) + 1, dtype=float)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(mass, rng.random() * mass[-1], side="right")])


def split_places(rng: np.random.Generator, places: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` rows fall on each piece, when every free place is equally likely."""
    left = int(places.sum())
    if left < NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(places, draws, method="marginals")
    out = np.zeros_like(places)
    for i, size in enumerate(places.tolist()):
        out[i] = hypergeometric(rng, size, left - size, draws) if draws else 0
        left, draws = left - size, draws - int(out[i])
    return out


def deal_partition(starts: np.ndarray, part: int, places: np.ndarray, seed: int) -> np.ndarray:
    """The piece of every row of partition ``part``, in a random order.

    ``starts[p]`` is the number of rows before partition ``p``; ``places`` are the pieces' sizes.
    """
    low, high = 0, len(starts) - 1
    while high - low > 1:
        mid = (low + high) // 2
        first = split_places(np.random.default_rng([seed, low, high]), places,
                             int(starts[mid] - starts[low]))
        low, high, places = (low, mid, first) if part < mid else (mid, high, places - first)
    dealt = np.repeat(np.arange(len(places)), places)
    np.random.default_rng([seed, part]).shuffle(dealt)
    return dealt


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0,
                        piece_rows: int = 100_000) -> DataFrame:
    """Give every row a ``shard`` and a ``slot`` (its place in the shard, from 0 without gaps).

    All assignments of rows to slots are equally likely, and shard sizes differ by one row at most.
    ``df`` must be read from files, so that a repeated task sees the same rows in the same order;
    write other results to a table first.  A shard of more than ``piece_rows`` rows is made of
    several pieces of its slots, so no task holds a whole shard.  Contents do not matter: nulls,
    repeats and long texts are dealt like any other row.
    """
    counts = {r["part"]: r["count"] for r in
              df.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    sizes = [counts.get(p, 0) for p in range(max(counts, default=-1) + 1)]
    starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
    total = int(starts[-1])
    per_shard = -(-total // shards // piece_rows) or 1
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]
    places = np.array([n // per_shard + (p < n % per_shard) for n in shard_sizes
                       for p in range(per_shard)], dtype=np.int64)

    @F.pandas_udf("long")
    def piece_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        part, dealt = -1, places
        for batch in batches:
            ids = batch.to_numpy()
            out = np.empty(len(ids), dtype=np.int64)
            for p in np.unique(ids >> PLACE_BITS):
                if p != part:
                    part, dealt = p, deal_partition(starts, int(p), places, seed)
                mine = ids >> PLACE_BITS == p
                out[mine] = dealt[ids[mine] & ((1 << PLACE_BITS) - 1)]
            yield pd.Series(out)

    dealt = packed(df, id=F.monotonically_increasing_id()).withColumn("piece", piece_of("id"))
    order = Window.partitionBy("piece").orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    shard = F.floor(F.col("piece") / per_shard)
    nth = F.col("piece") % per_shard
    size = F.lit(total // shards) + F.when(shard < total % shards, 1).otherwise(0)
    start = nth * F.floor(size / per_shard) + F.least(nth, size % per_shard)
    return unpacked(dealt.withColumn("place", F.row_number().over(order) - 1),
                    shard=shard.cast("int"), slot=(start + F.col("place")).cast("long"))
