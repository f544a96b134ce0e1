"""Confidence intervals of genre means, by resampling users.

A user's ratings hang together, so users are drawn, not ratings.  Each of many replicates gives every user a
Poisson(1) number of places, derived from the user's id and the replicate's number: one pass over the
users builds all replicates at once, in any order and on any number of machines, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.joins import ratings_with_genres
from reelframe.plans.genres import genre_pooled_rating

#: Chances of a Poisson(1) number to be at most 0, 1, 2, ...
POISSON = np.cumsum([np.exp(-1) / factorial(k) for k in range(20)])
#: Users that are drawn at once, in all replicates.
CHUNK = 2000


def drawn(users: np.ndarray, replicates: int) -> np.ndarray:
    """How often each replicate draws each user, by a mixing function of both numbers."""
    with np.errstate(over="ignore"):
        x = (users.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
             + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(31)
    return np.searchsorted(POISSON, (x >> np.uint64(11)) / 2.0**53, side="right")


def genre_mean_interval(genres: DataFrame, ratings: DataFrame, replicates: int = 1000, least_raters: int = 30) -> DataFrame:
    """Each genre's pooled mean rating with ``low`` and ``high``, the ends of its 95% interval over users.

    The ends are null for genres with fewer than ``least_raters`` raters.
    """
    sums = ratings_with_genres(ratings, genres).groupBy("genre", "user_id").agg(
        F.sum("rating").alias("total"), F.count("*").cast("double").alias("pairs"))

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            genre = batch["genre"].dictionary_encode()
            codes, users = genre.indices.to_numpy(), batch["user_id"].to_numpy()
            values = np.stack([batch["total"].to_numpy(), batch["pairs"].to_numpy()])
            for code, name in enumerate(genre.dictionary.to_pylist()):
                own = np.flatnonzero(codes == code)
                for at in range(0, len(own), CHUNK):
                    part = own[at:at + CHUNK]
                    found[name] = found.get(name, 0) + values[:, part] @ drawn(users[part], replicates)
        for name, (total, pairs) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * replicates), pa.array(range(replicates), pa.int32()),
                                              pa.array(total), pa.array(pairs)], ["genre", "replicate", "total", "pairs"])

    means = (sums.mapInArrow(resample, "genre string, replicate int, total double, pairs double")
             .groupBy("genre", "replicate").agg((F.try_divide(F.sum("total"), F.sum("pairs"))).alias("mean")))
    ends = means.groupBy("genre").agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    enough = F.col("raters") >= least_raters
    return (genre_pooled_rating(genres, ratings).withColumnRenamed("distinct_users", "raters").join(ends, "genre")
            .select("genre", "rating_pairs", "raters", "pooled_mean", F.when(enough, F.col("ends")[0]).alias("low"),
                    F.when(enough, F.col("ends")[1]).alias("high")))
