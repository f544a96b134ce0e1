"""Near-duplicate texts by SimHash fingerprints, found through a ring of segments.

A 64-bit fingerprint is cut into d + 1 segments on a ring.  If two fingerprints differ in at most d
bits, some segment begins a chain whose first l segments differ in at most l * d / (d + 1) bits, for
every l.  So its first segment is equal and the second differs in one bit at most, which leaves one
half of the second equal.  Fingerprints meet where these parts agree, and must then keep the
budgets of the whole chain before all bits are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelframe.llm.common import packed, unpacked, written
from reelframe.llm.components import connected_components

BITS = 64
#: Hashes whose bits are counted at once.
BLOCK = 1 << 15


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of a text, as a signed 64-bit number; 0 if it has no words.

    A bit is set if more than half of the hashes of all word shingles, repeats included, have it.
    Letters A to Z count as a to z.  A text with fewer words is one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle - 1:].tolist() or [len(line)]
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), BLOCK):
        hashes = np.array([xxh64_intdigest(line[s:e], 42) for s, e in
                           zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """:func:`simhash` of a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _mask(first: int, width: int) -> int:
    """Signed number with ``width`` bits set, from bit ``first`` on around the ring."""
    bits = sum(1 << ((first + i) % BITS) for i in range(width))
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of a column ``print`` of distinct fingerprints that differ in 1 to
    ``distance`` bits (``distance`` at least 1)."""
    segments = distance + 1
    edges = [i * BITS // segments for i in range(segments)]
    edges += [BITS + e for e in edges]

    def between(first: int, end: int) -> int:
        return _mask(first, end - first)

    meeting = []
    for start in range(segments):
        first, second, end = edges[start:start + 3]
        middle = (second + end) // 2
        for half in (between(second, middle), between(middle, end)):
            meeting.append(F.struct(F.lit(len(meeting)).alias("place"),
                                    F.col("print").bitwiseAND(F.lit(between(first, second) | half)).alias("bits")))
    keyed = prints.select("print", F.explode(F.array(*meeting)).alias("key")).select("print", "key.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    unlike = F.col("a.print").bitwiseXOR(F.col("b.print"))
    near = (F.col("a.place") == F.col("b.place")) & (F.col("a.bits") == F.col("b.bits"))
    near &= F.col("a.print") < F.col("b.print")
    for length in range(2, segments):
        chains = F.array(*[F.lit(between(edges[s], edges[s + length])) for s in range(segments) for _ in range(2)])
        chain = unlike.bitwiseAND(F.element_at(chains, F.col("a.place") + 1))
        near &= F.bit_count(chain) <= length * distance // segments
    near &= F.bit_count(unlike) <= distance
    return a.join(b, near).select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).distinct()


def near_duplicate_groups(df: DataFrame, text: str = "text", id_column: str = "doc_id",
                          shingle: int = 4, distance: int = 4) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to every row.

    Rows are linked if their fingerprints differ in at most ``distance`` bits; ``component_id`` is
    the smallest id that links reach from the row, its own included (null if all of these are null).
    Equal fingerprints are compared once, so copies cost no pairs.  Texts without words have
    fingerprint zero and are linked like others.
    """
    return unpacked(_grouped(df, text, id_column, shingle, distance),
                    fingerprint=F.lower(F.lpad(F.hex("print"), 16, "0")), component_id="component_id")


def _grouped(df: DataFrame, text: str, id_column: str, shingle: int, distance: int) -> DataFrame:
    """The packed rows with ``print``, ``id``, ``number`` (of the row) and, of their group,
    ``component_id`` and ``first`` (the number of the row that stands for it)."""
    rows = written(packed(df, id=F.col(id_column), print=fingerprints(F.col(text), shingle),
                          number=F.monotonically_increasing_id()), "fingerprints")
    # The row with the smallest id stands for its group, the first of several such rows.
    best = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "number")).alias("best")
    alike = written(rows.groupBy("print").agg(best), "fingerprint-classes")
    parts = connected_components(close_fingerprints(alike, distance)).withColumnRenamed("node", "print")
    linked = alike.join(parts, "print")
    of_part = linked.groupBy("component").agg(F.min("best").alias("reached"))
    reached = parts.join(of_part, "component").select("print", "reached")
    # Written first, so that the join below can split the rows of one very common fingerprint.
    groups = written(alike.join(reached, "print", "left").select(
        "print", F.coalesce("reached", "best").alias("best")), "fingerprint-groups")
    return rows.join(groups, "print").select("row", "print", "id", "number",
                                             F.col("best.id").alias("component_id"),
                                             F.col("best.number").alias("first"))


def drop_near_duplicates(df: DataFrame, text: str = "text", id_column: str = "doc_id",
                         shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of :func:`near_duplicate_groups`: the one with the smallest id."""
    return unpacked(_grouped(df, text, id_column, shingle, distance).where("number = first"))
