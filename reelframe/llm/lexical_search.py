"""Ranked search for documents that share rare terms with a query, exact, with bounds on pairs of terms.

Documents are dealt into blocks, each with an inverted index of the terms that queries ask for.  What a term
adds to a document's score is its impact.  Terms are taken from the highest impact down, two at a time.  For
each two the index holds the most that any document has of them together, which is less than the sum of
their own maxima unless one document has both.  What the remaining pairs can add at most then decides
which documents may still reach the best ones, and only these are looked up in the remaining lists.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.common import written
from reelframe.llm.text_blocks import coded, text_blocks

#: Letters and digits of ASCII, and everything beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
POSTING = "number long, id long, words long, term string, times long"


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct term of each text, with how often the text has it and how many terms it has in all.

    The empty term stands for the text itself.
    """
    for part in text_blocks(batches):
        texts = part["text"].cast(pa.binary()).to_pylist()
        # Lowering bytes changes ASCII letters only.
        table, codes, ends = coded([[b"", *TERM.findall((t or b"").lower())] for t in texts], pa.binary())
        words = np.diff(ends)
        keys, times = np.unique(np.repeat(np.arange(len(words)), words) * len(table) + codes, return_counts=True)
        row, term = np.divmod(keys, len(table))
        yield pa.RecordBatch.from_arrays(
            [part["number"].take(pa.array(row)), part["id"].take(pa.array(row)), pa.array(words[row] - 1),
             table.cast(pa.string()).take(pa.array(term)), pa.array(times)], ["number", "id", "words", "term", "times"])


class BlockIndex:
    """Inverted lists of one block: for each term its documents, in order, and their impacts."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, ids: np.ndarray):
        order = np.lexsort((documents, terms))
        self.documents, self.impacts, self.ids = documents[order], impacts[order], ids
        known, starts = np.unique(terms[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        self.lists = {t: slice(s, e) for t, s, e in zip(known.tolist(), starts.tolist(), ends.tolist())}
        most = np.maximum.reduceat(self.impacts, starts) if len(order) else []
        self.most = dict(zip(self.lists, map(int, most)))
        self.joint: dict[tuple[int, ...], int] = {}

    def pairs(self, terms: list[int]) -> list[tuple[int, ...]]:
        """The terms that the block has, from the highest impact down, two by two."""
        found = sorted((t for t in terms if t in self.lists), key=lambda t: (-self.most[t], t))
        return [tuple(found[i:i + 2]) for i in range(0, len(found), 2)]

    def intersect(self, pairs: set[tuple[int, ...]]) -> None:
        """Store the most that a document has of each pair."""
        at = np.zeros(len(self.ids), dtype=np.int64)
        for pair in sorted(pairs - self.joint.keys()):
            first, last = self.lists[pair[0]], self.lists[pair[-1]]
            self.joint[pair] = self.most[pair[0]]
            if len(pair) > 1:
                at[self.documents[first]] = self.impacts[first]
                both = at[self.documents[last]] + self.impacts[last]
                self.joint[pair] = max(self.joint[pair], int(both.max()))
                at[self.documents[first]] = 0

    def best(self, pairs: list[tuple[int, ...]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` highest scores above 0, ties to the smaller id."""
        left = sum(self.joint[p] for p in pairs)
        scores = np.zeros(len(self.ids), dtype=np.int64)
        open_ = np.arange(len(self.ids))
        for pair in pairs:
            for term in pair:
                documents, impacts = self.documents[self.lists[term]], self.impacts[self.lists[term]]
                if len(open_) < len(documents):
                    place = np.minimum(np.searchsorted(documents, open_), len(documents) - 1)
                    has = documents[place] == open_
                    scores[open_[has]] += impacts[place[has]]
                else:
                    scores[documents] += impacts
            left -= self.joint[pair]
            if len(open_) > k:
                so_far = scores[open_]
                least = np.partition(so_far, len(so_far) - k)[len(so_far) - k]
                open_ = open_[so_far + left >= least]
        open_ = open_[scores[open_] > 0]
        first = open_[np.lexsort((self.ids[open_], -scores[open_]))[:k]]
        return first, scores[first]


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text", id_column: str = "doc_id",
                   item_column: str = "item_id", block_rows: int = 4096, block_items: int = 4096) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A term's weight is ``floor(1000 * ln((2 N + 2) / (2 df + 1)))`` with N documents that have terms and df
    that have this one.  Each term of the item adds, once, its weight times
    ``1000000000 tf div (1000 tf + 20 m)``, where m grows from 50 with the document's length and is 100 for the
    average.  Equal scores go to the smaller id; repeated documents and items are ranked each on their own.
    Null ids take no part, and null texts and texts without terms find nothing and are not found.
    """
    def numbered(df: DataFrame, id_: str) -> DataFrame:
        return df.select(F.monotonically_increasing_id().alias("number"), F.col(id_).cast("long").alias("id"),
                         F.col(text).alias("text")).where("id is not null")

    asked = written(numbered(items, item_column).mapInArrow(_postings, POSTING), "search-items")
    code = F.when(F.col("term") != "", F.monotonically_increasing_id()).otherwise(-1)
    terms = written(asked.select("term").distinct().withColumn("code", code), "search-terms")
    found = written(numbered(docs, id_column).mapInArrow(_postings, POSTING).join(terms, "term")
                    .select("number", "id", "words", "code", "times"), "search-postings")
    total, length = (found.where("code = -1 and words > 0")
                     .agg(F.count("*"), F.greatest(F.coalesce(F.sum("words"), F.lit(0)), F.lit(1))).first())
    found = found.where("code >= 0")

    weight = F.floor(1000 * F.log((2 * F.lit(total) + 2) / (2 * F.count("*") + 1)))
    weights = written(found.groupBy("code").agg(weight.alias("weight")).where("weight > 0"), "search-weights")
    impact = F.expr(f"weight * ((1000000000 * times) div (1000 * times + 20 * (50 + (50 * words * {total}) div {length})))")
    blocks = -(-total // block_rows) or 1
    groups = -(-asked.select("number").distinct().count() // block_items) or 1

    def dealt(seed: int, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    offered = found.join(weights, "code").select("number", "id", "code", impact.alias("impact"),
                                                 dealt(1, blocks).alias("block"), everywhere(groups).alias("group"))
    asking = asked.join(terms, "term").join(weights, "code").select(
        "number", "id", "code", dealt(2, groups).alias("group"), everywhere(blocks).alias("block"))

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        _, first, documents = np.unique(block["number"], return_index=True, return_inverse=True)
        index = BlockIndex(documents, block["code"].to_numpy(), block["impact"].to_numpy(), block["id"].to_numpy()[first])
        queries = [(number, own["id"].iloc[0], index.pairs(own["code"].tolist())) for number, own in group.groupby("number")]
        index.intersect({pair for *_, pairs in queries for pair in pairs})
        rows = [pd.DataFrame({"number": [], "item": [], "id": [], "score": []}, dtype="int64")]
        for number, item, pairs in queries:
            best, scores = index.best(pairs, k)
            rows.append(pd.DataFrame({"number": number, "item": item, "id": index.ids[best], "score": scores}))
        return pd.concat(rows)

    best = (offered.groupBy("block", "group").cogroup(asking.groupBy("block", "group"))
            .applyInPandas(search, "number long, item long, id long, score long"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score"))
