"""Text quality by logistic regression over hashed word n-grams.

A text's words and marks, and the pairs of neighbours, are hashed into a fixed
number of features.  A word that repeats the one before it counts as a ditto
mark, so that runs of any repeated word look alike.  Weights are learnt with
follow-the-regularised-leader updates, one pass over the labelled documents,
which leaves most of them at zero; a score is a sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.texts import column, map_texts

FEATURES = 1 << 20
TRAINING_ROWS = 20_000   # labelled documents learnt from at most
PART = 100_000           # tokens hashed at once
DITTO = 0x9E3779B9

_TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~]+")


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their values, which have length one
    together; the first feature is always on.  Null and blank texts have only
    that one."""
    tokens = _TOKENS.findall(text) if text else []
    h = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    h[1:][h[1:] == h[:-1]] = DITTO
    pairs = h[:-1] * np.uint64(0x2545F4914F6CDD1D) ^ h[1:]
    grams = np.concatenate([h, pairs]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)
    count = np.bincount(grams.astype(np.int64), minlength=0) if len(grams) > FEATURES else None
    found, times = (np.flatnonzero(count), count[count > 0]) if count is not None else np.unique(
        grams.astype(np.int64), return_counts=True)
    values = times / np.sqrt(max(1.0, float((times.astype(float) ** 2).sum())))
    return np.concatenate([[0], found]), np.concatenate([[1.0], values])


def learn(rows: Iterator[tuple[bytes | None, int]], alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after one FTRL-proximal pass over (text, label) rows."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0,
                        (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for text, label in rows:
        i, x = features(text)
        w = weights(i)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
        n[i] += g * g
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from the labelled documents.

    At most ``rows`` labelled ids take part, those with the smallest hashes, so
    that the sample is the same on every run and its list can be broadcast.  Labels
    other than 0 and 1, and null ids, are left out.  Without any labelled document
    all weights are zero.
    """
    chosen = (labels.where(column(label).isin(0, 1) & column(id).isNotNull())
              .select(column(id).alias("_id"), column(label).cast("int").alias("_label"),
                      F.xxhash64(column(id)).alias("_order"))
              .orderBy("_order", "_id", "_label").limit(rows))
    sample = (docs.select(column(id).alias("_doc"), column(text).cast("string").alias("_text"))
              .join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
              .select("_text", "_label", "_order", "_id")
              .repartition(1).sortWithinPartitions("_order", "_id", "_label", "_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = learn((t, y) for b in batches
                      for t, y in zip(b.column(0).cast(pa.binary()).to_pylist(), b.column(1).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], names=["weights"])

    found = sample.select("_text", "_label").mapInArrow(run, "weights binary").first()
    return np.frombuffer(bytes(found[0]), np.float32) if found else np.zeros(FEATURES, np.float32)


def score(docs: DataFrame, weights: np.ndarray, keep: list[str], text: str = "text",
          into: str = "score") -> DataFrame:
    """The columns ``keep`` of every document and, as ``into``, the
    probability of label 1.  Null and empty texts get the score of a text
    without words; a kept column of that name gives way to it."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float64))

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        w = shared.value
        sums = []
        for t in texts:
            i, x = features(t)
            sums.append(w[i] @ x)
        return [pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -35, 35))), pa.float64())]

    return map_texts(docs, text, keep, f"`{into}` double", compute)
