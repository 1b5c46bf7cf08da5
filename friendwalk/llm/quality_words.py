"""Quality classifier: logistic regression over hashed words and word pairs.

Each whole text becomes the set of its hashed words and neighbouring word
pairs, all with equal weight and unit length. The weights are learned with
follow-the-regularised-leader updates, which keep most of them at exactly
zero, on a bounded sample of labelled documents. A score is then one sparse
dot product.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.llm.texts import fold_of, labelled_sample, with_text_columns

BITS = 20

# A word, or a run of punctuation, which is a word of its own; bytes from 128 on belong to letters.
_WORDS = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+").findall


class _WordHashes(dict):
    """64-bit hash of each word, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def hashed_ngrams(text: str, hashes: dict) -> np.ndarray:
    """Sorted distinct slots of a text's words and word pairs."""
    words = _WORDS(text.encode("utf-8", "surrogatepass"))
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs = (single[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (single[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    pairs[single[:-1] == single[1:]] = 1  # any word said twice in a row is the same feature
    both = np.concatenate([single, pairs * np.uint64(0xD6E8FEB86659FD93)]) >> np.uint64(64 - BITS)
    return np.unique(both.astype(np.uint32))


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, *, epochs: int = 5, alpha: float = 2.0,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and bias after per-coordinate follow-the-regularised-leader updates.

    With no rows the weights are zero and every score is one half.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z, bias_n = 0.0, 0.0

    def weights(z_at, n_at):
        shrunk = np.sign(z_at) * np.maximum(np.abs(z_at) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n_at)) / alpha + l2)

    def bias() -> float:
        return -bias_z / ((beta + np.sqrt(bias_n)) / alpha)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            slots = rows[k]
            x = 1 / np.sqrt(max(len(slots), 1))
            w = weights(z[slots], n[slots])
            p = 1 / (1 + np.exp(-(w.sum() * x + bias())))
            error = p - labels[k]
            g = error * x
            step = (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / alpha
            z[slots] += g - step * w
            n[slots] += g * g
            bias_z += error - (np.sqrt(bias_n + error**2) - np.sqrt(bias_n)) / alpha * bias()
            bias_n += error**2
    return weights(z, n).astype(np.float32), float(bias())


def fit_quality_words(documents: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> tuple[np.ndarray, float]:
    """Learn from at most ``max_rows`` labelled documents (``labels``: doc_id, quality) outside the held-out fold.

    The executors hash the texts; the driver receives the slots of the
    sampled documents only.
    """
    def make():
        hashes = _WordHashes()
        return lambda texts: [[hashed_ngrams(t, hashes).tobytes() for t in texts]]

    sample = with_text_columns(labelled_sample(documents, labels, "quality", max_rows), "slots binary", make)
    rows = sample.select("label", "slots").toPandas().sort_values(["label", "slots"])
    return train_ftrl([np.frombuffer(x, np.uint32) for x in rows["slots"]], rows["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float], min_score: float = 0.7) -> DataFrame:
    """``documents`` plus ``held_out``, ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``min_score``).

    A null or empty text has no words; its score is the bias alone. The
    weights have a fixed size and are broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        hashes = _WordHashes()
        weights, bias = shared.value

        def score(text: str) -> float:
            slots = hashed_ngrams(text, hashes)
            return float(weights[slots].sum()) / np.sqrt(max(len(slots), 1)) + bias

        def compute(texts: list[str]) -> list:
            margins = np.array([score(t) for t in texts], float)
            return [pa.array(1 / (1 + np.exp(-margins)))]
        return compute

    return (with_text_columns(documents, "score double", make)
            .withColumn("held_out", fold_of(F.col("doc_id")) == 2)
            .withColumn("predicted", (F.col("score") >= min_score).cast("int")))
