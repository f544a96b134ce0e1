"""Ranked search against scoring every document (texts are made up for the tests)."""

import math
import random
import re
from collections import Counter

import numpy as np

from reelframe.llm.lexical_search import BlockIndex, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, k):
    docs = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    docs = [(i, c) for i, c in docs if c]
    total, length = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in docs:
            m = 50 + 50 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_equals_scoring_every_document(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "漢字", "The", "THE"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.randrange(1, 40))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, " .,!"), (None, "w1 w2"), (7, "w50 w51 w52"), (7, "w50 w51 w52"), (203, text(5000)), (204, "w3_w4-w5")]
    items = [(i, text(6)) for i in range(20)] + [(20, None), (21, ""), (22, "unknown words"), (23, "w50 w51"), (24, "w0 w0 W0")]
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    q = spark.createDataFrame(items, "item_id long, text string")
    for k, rows, group in ((3, 4096, 4096), (50, 30, 7)):
        got = best_documents(d, q, k, block_rows=rows, block_items=group).collect()
        assert sorted(tuple(r) for r in got) == plain(docs, items, k)
    assert best_documents(d.limit(0), q).count() == 0
    assert best_documents(d, q.limit(0)).count() == 0


def test_pair_maxima_are_tighter_and_lose_nothing():
    rng = np.random.default_rng(3)
    has = rng.random((40, 300)) < 0.1
    impacts = rng.integers(1, 1000, (40, 300)) * has
    term, doc = np.nonzero(impacts)
    index = BlockIndex(doc, term, impacts[term, doc], np.arange(300))
    tighter = 0
    for _ in range(50):
        asked = rng.choice(40, 12, replace=False)
        pairs = index.pairs(asked.tolist())
        index.intersect(set(pairs))
        for a, b in pairs:
            assert index.joint[a, b] == (impacts[a] + impacts[b]).max()
            tighter += index.joint[a, b] < index.most[a] + index.most[b]
        scores = impacts[asked].sum(axis=0)
        first = np.lexsort((np.arange(300), -scores))[:5]
        documents, found = index.best(pairs, 5)
        assert documents.tolist() == first.tolist() and found.tolist() == scores[first].tolist()
    assert tighter > 100


def test_documents(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("documents", "benchmark"))
    got = best_documents(docs, items).collect()
    want = plain([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    assert sorted(tuple(r) for r in got) == want
