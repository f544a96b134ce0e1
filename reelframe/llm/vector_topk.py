"""Exact top-k search by inner product over sorted lists.

For a query, every component is a list of candidates sorted by what it adds to the score.  The lists are
read from the top, all to the same depth.  What a candidate has not shown yet is at most the value
reached in that list, which bounds its score from above; the scores of the leaders so far bound the
k-th best from below.  Reading stops when few candidates can still qualify, and their final scores decide.

Candidates and queries are dealt into blocks, and every pair of blocks is searched on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.common import written

#: Shares of the lists read before each decision.
DEPTHS = (1 / 32, 3 / 8, 5 / 8)
#: Reading stops when at most this share of a block can still qualify.
FEW = 1 / 16


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    parts = vector.cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(parts, lambda x: F.floor(x * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; components that a shorter vector lacks are 0."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


class SortedLists:
    """One block of candidates with a sorted list per component."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray, vectors: np.ndarray):
        self.ids, self.numbers, self.vectors = ids, numbers, vectors
        up = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        values = np.take_along_axis(vectors.T, up, axis=1)
        # Read from the low end where the query's component is negative.
        self.order = np.stack([up, up[:, ::-1]])
        self.values = np.stack([values, values[:, ::-1]])

    def best(self, query: np.ndarray, number: int, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) of the block, ties to the smaller id, without row ``number``."""
        n = len(self.ids)
        parts = np.flatnonzero(query)
        ends, weights = (query[parts] > 0).astype(int), query[parts, None]
        others = self.numbers != number
        contenders, least = np.flatnonzero(others), -np.inf
        for depth in DEPTHS:
            read = int(n * depth)
            if read <= k or not len(parts):
                break
            gains = self.values[ends, parts, :read] * weights
            reached = gains[:, -1:]
            most = reached.sum() + np.bincount(self.order[ends, parts, :read].ravel(), (gains - reached).ravel(), n)
            most[~others] = -np.inf
            leaders = np.argpartition(most, n - k)[n - k:]
            scores = self.vectors[leaders] @ query
            least = max(least, scores[others[leaders]].min(initial=np.inf) if others[leaders].all() else -np.inf)
            contenders = np.flatnonzero(most >= least)
            if len(contenders) <= n * FEW:
                break
        contenders = contenders[others[contenders]]
        scores = self.vectors[contenders] @ query
        first = np.lexsort((self.ids[contenders], -scores))[:k]
        return [(int(scores[i]), int(self.ids[contenders[i]])) for i in first]


def top_matches(df: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                vector: str = "embedding", block_rows: int = 16_384, block_queries: int = 512) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that satisfies ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), the match's id and ``score``; ties go to the smaller id.
    Components are made whole by ``floor(scale * x)``, so scores are exact.  A row does not match
    itself, but repeated rows match each other.  Null ids, and vectors that are null or hold null or
    non-finite components, take no part; shorter vectors count as filled with 0.
    """
    rows = written(df.select(F.col(id_column).alias("id"), whole_vector(F.col(vector), scale).alias("vector"),
                             is_query.alias("asks"), F.monotonically_increasing_id().alias("number"))
                   .where("id is not null and vector is not null"), "vectors")
    total, queries, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    blocks, groups = -(-total // block_rows) or 1, -(-queries // block_queries) or 1

    def dealt(seed: int, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    offered = rows.select("id", "vector", "number", dealt(1, blocks).alias("block"), everywhere(groups).alias("group"))
    asking = rows.where("asks").select("id", "vector", "number", dealt(2, groups).alias("group"),
                                       everywhere(blocks).alias("block"))

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(group):
            lists = SortedLists(block["id"].to_numpy(), block["number"].to_numpy(), _matrix(block["vector"], width))
            for own, number, query in zip(group["id"], group["number"], _matrix(group["vector"], width)):
                found += [(own, number, match, score) for score, match in lists.best(query, number, k)]
        return pd.DataFrame(found, columns=["query_id", "number", "match", "score"])

    found = (offered.groupBy("block", "group").cogroup(asking.groupBy("block", "group"))
             .applyInPandas(search, "query_id long, number long, match long, score long"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "match")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("match").alias(id_column), "score"))
