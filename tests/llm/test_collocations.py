"""Collocations against counting every phrase (texts are made up for the tests)."""

import random
import re
from collections import Counter, defaultdict

from reelframe.llm.collocations import top_collocations


def plain(rows, least, limit, cover=50):
    found = defaultdict(Counter)
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = Counter()
        for p, c in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside[part], c)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] >= cover * a:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:limit])]
    return sorted(out)


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["a", "B", "ça", "d", "the", "The", "of", "x1", "🙂", "y-z", "q"]
    passage = "once upon a time there was"
    rows = []
    for _ in range(n):
        text = "".join(rng.choices(words, range(len(words), 0, -1))[0] + rng.choices([" ", "  ", "\t", ", ", ".", "\n", "\r\v", " ! "], [9, 1, 1, 1, 1, 1, 1, 1])[0]
                       for _ in range(rng.randrange(30)))
        rows.append((text + (passage if rng.random() < 0.3 else ""), rng.choice(["en", "en", "en", "de", None])))
    return rows + [(None, "en"), ("", "fr"), ("one", "it"), (" \t ", None), ("und", "und")]


def test_equals_counting_every_phrase(spark):
    for seed, least, limit, n in ((1, 2, 3, 60), (2, 2, 10, 60), (3, 10, 2000, 200), (4, 3, 1, 40)):
        rows = made_up(seed, n)
        df = spark.createDataFrame(rows, "text string, lang string").repartition(3)
        got = sorted(tuple(r) for r in top_collocations(df, least=least, limit=limit).collect())
        assert got == plain(rows, least, limit), seed


def test_empty_table(spark):
    assert top_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = [(r.text, r.lang) for r in docs.collect()]
    assert sorted(tuple(r) for r in top_collocations(docs, limit=50).collect()) == plain(rows, 10, 50)
