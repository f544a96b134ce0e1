"""Text quality classifier: naive Bayes features under a linear support vector machine.

Indicators of byte n-grams are scaled by the log ratio of how often both classes have them, and a
linear model with hinge loss is fitted to these by dual coordinate descent.  It is fitted on a
bounded sample of labelled texts and applied to any number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.common import packed, unpacked

#: n-grams are hashed to 2 ** HASH_BITS features.
HASH_BITS = 18
#: Shares of words that follow themselves, each of which is a feature once it is passed.
DOUBLED = (0.02, 0.2, 0.5)
#: Bytes read at once, so that a long text needs little memory.
BLOCK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """The distinct features of a whole text, sorted: its runs of 3 and 4 bytes, and whether words
    follow themselves."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
    seen = []
    for at in range(0, len(data), BLOCK):
        part = data[at:at + BLOCK + 3]
        three = part[:-2] << 16 | part[1:-1] << 8 | part[2:] if len(part) > 2 else part[:0]
        four = three[:-1] << 8 | part[3:] if len(part) > 3 else part[:0]
        grams = np.concatenate([three * np.uint32(2654435761), (four ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)])
        seen.append(np.unique(grams >> np.uint32(32 - HASH_BITS)))
    words = raw.split()
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    # Features of their own, numbered after the hashed ones: repeated words are rare, common, or most of the text.
    marks = [(1 << HASH_BITS) + i for i, share in enumerate(DOUBLED) if doubled > share * len(words)]
    return np.unique(np.concatenate([*seen, np.array(marks, dtype=np.uint32)])).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of all features, and the margin of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> pd.Series:
        """Score of each text from 0 to 1; above 0.5, class 1 is likelier."""
        margins = [self._margin(features(t)) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, dtype=float), -30, 30))))

    def _margin(self, own: np.ndarray) -> float:
        return self.bias + float(self.weights[own].sum()) / max(len(own), 1) ** 0.5


def fit_model(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 20,
              smoothing: float = 1.0, seed: int = 0) -> QualityModel:
    """Fit the model to texts, given by their features, with labels 0 and 1.

    Errors on the rarer class cost more, so both classes weigh the same.  With one class only, every
    text gets its score.
    """
    size = (1 << HASH_BITS) + len(DOUBLED)
    signs = np.where(labels > 0, 1.0, -1.0)
    if len(set(signs)) < 2:
        return QualityModel(np.zeros(size, dtype=np.float32), float(signs[0]) if len(signs) else 0.0)
    counts = {1.0: np.full(size, smoothing), -1.0: np.full(size, smoothing)}
    for row, sign in zip(rows, signs):
        counts[sign][row] += 1
    ratios = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())

    def values(i: int) -> np.ndarray:
        return ratios[rows[i]] / max(len(rows[i]), 1) ** 0.5

    norms = np.array([v @ v + 1.0 for v in map(values, range(len(rows)))])
    caps = cost * np.where(signs > 0, len(signs) / (2 * (signs > 0).sum()), len(signs) / (2 * (signs < 0).sum()))
    weights, bias, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            own = values(i)
            slack = signs[i] * (weights[rows[i]] @ own + bias) - 1
            new = min(max(dual[i] - slack / norms[i], 0.0), caps[i])
            if step := (new - dual[i]) * signs[i]:
                weights[rows[i]] += step * own
                bias += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return QualityModel((weights * ratios).astype(np.float32), bias)


def train_quality_model(df: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id",
                        label: str = "quality", most_rows: int = 8_000) -> QualityModel:
    """Learn the classes of ``labels`` (``id_column``, ``label``) from the texts of ``df``.

    At most ``most_rows`` labelled ids are used, picked by a hash of the id.  Null ids and labels are
    left out; an id with several labels counts with the smallest.
    """
    known = (labels.groupBy(id_column).agg(F.min(label).alias("label")).dropna()
             .orderBy(F.xxhash64(id_column), id_column).limit(most_rows))
    grams = F.pandas_udf(lambda texts: pd.Series([features(t) for t in texts]), "array<int>")
    texts = df.select(id_column, F.col(text).alias("text")).join(F.broadcast(known), id_column)
    sample = (texts.select("label", F.xxhash64(id_column, "text").alias("order"), grams("text").alias("features"))
              .orderBy("order").limit(most_rows).toArrow())
    rows = [f.values.to_numpy() for f in sample["features"]]
    return fit_model(rows, sample["label"].to_numpy())


def score_texts(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) for each whole text; a null text scores like an empty one."""
    def score(text: Column) -> Column:
        return F.pandas_udf(model.scores, "double")(text)

    return unpacked(packed(df, score=score(F.col(text))), score="score")
