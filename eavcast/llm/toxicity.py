"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-grams.

The model is a logistic regression trained by FTRL-proximal: every feature has
its own learning rate, and L1 regularisation leaves most weights at zero, so
the weights that remain fit in a small broadcast.  Training reads a sample of
the labelled rows whose size is a parameter; scoring reads every text whole.

Results on odd input: a null or empty text has no features and gets the score
of the model's bias; texts of any length are read whole; repeated rows each get
their score; without labelled rows the model is empty and every score is 0.5;
an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the feature space; the bias has the place behind it.
BITS = 20
BIAS = 1 << BITS

# Words whose hashes a worker keeps; a full cache is emptied.
CACHE_ENTRIES = 500_000

_EDGES = re.compile(r"^\W+|\W+$")


class WordHashes(dict):
    """A 32-bit hash by word as written; case and punctuation around the word don't count."""

    def __missing__(self, word: str) -> int:
        value = zlib.crc32(_EDGES.sub("", word.lower()).encode())
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = value
        return value


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The distinct features of a text: its words, neighbouring pairs and pairs with one word between them."""
    words = (text or "").split()
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    grams = [own]
    for distance in (1, 2):
        # Odd multipliers keep the two words' order and distance apart.
        grams.append(own[:-distance] * np.uint64(0x9E3779B97F4A7C15) + own[distance:] * np.uint64(0xC2B2AE3D27D4EB4F + 2 * distance))
    mixed = np.concatenate(grams) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


class FtrlProximal:
    """Logistic regression with per-feature learning rates and L1 and L2 regularisation."""

    def __init__(self, alpha: float, beta: float, l1: float, l2: float) -> None:
        self._alpha, self._beta, self._l1, self._l2 = alpha, beta, l1, l2
        self._z, self._n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self._z[at], self._n[at]
        rate = (self._beta + np.sqrt(n)) / self._alpha + self._l2
        return np.where(np.abs(z) <= self._l1, 0.0, (np.sign(z) * self._l1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        own = self.weights(at)
        gradient = sigmoid(own.sum()) - label
        n = self._n[at]
        self._z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self._alpha * own
        self._n[at] = n + gradient**2


def train(docs: DataFrame, labels: DataFrame, *, max_rows: int = 10_000, epochs: int = 3, alpha: float = 1.0,
          beta: float = 1.0, l1: float = 8.0, l2: float = 1.0,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """The model's weights, fitted on at most ``max_rows`` labelled documents chosen by a hash of their id.

    Rows without a label are left out; of several labels for one id the largest counts.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = (known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(features(t, hashes)).astype("<u4").tobytes() for t in batch["_text"]]
            yield pd.DataFrame({"_id": batch["_id"].astype(str), "_label": batch["_label"], "features": found})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        # The order is that of a hash, whatever the order in which the rows arrived.
        rows = rows.assign(order=[zlib.crc32(i.encode()) for i in rows["_id"]]).sort_values(["order", "_id", "features"])
        model = FtrlProximal(alpha, beta, l1, l2)
        inputs = [np.append(np.frombuffer(f, "<u4").astype(np.int64), BIAS) for f in rows["features"]]
        for _ in range(epochs):
            for at, label in zip(inputs, rows["_label"].tolist()):
                model.learn(at, label)
        weights = model.weights()
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": used, "weight": weights[used]})

    # At most max_rows short rows are broadcast, and as many lists of features meet in the training task.
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    fitted = (sample.mapInPandas(extract, "_id string, _label int, features binary").groupBy()
              .applyInPandas(fit, "feature long, weight double").toPandas())
    weights = np.zeros(BIAS + 1, np.float32)
    weights[fitted["feature"].to_numpy(np.int64)] = fitted["weight"]
    return weights


def scorer(docs: DataFrame, weights: np.ndarray, *, text_col: str = "text") -> Column:
    """The score of each text, from 0 to 1."""
    used = np.flatnonzero(weights)
    sparse = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = np.zeros(BIAS + 1)
        own[sparse.value[0]] = sparse.value[1]
        hashes = WordHashes()

        def of(text: str | None) -> float:
            at = features(text, hashes)
            at = at[own[at] != 0]
            return sigmoid(own[np.unique(at)].sum() + own[BIAS])

        for batch in texts:
            yield pd.Series([of(t) for t in batch], dtype="float64")

    return score(F.col(text_col))
