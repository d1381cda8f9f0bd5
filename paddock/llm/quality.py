"""Text quality by supervised subword embeddings.

A document is the average of learned vectors of its words, word pairs and character
n-grams, each hashed to a bucket and each kind with the same weight; a softmax layer turns the average into class
probabilities. Vectors and layer are fitted together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.labelled import labelled_features
from paddock.llm.words import NOT_SPACE, Words, batch_words, mix

BITS = 18
GRAMS = (2, 3, 5)  # bytes
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _bucket(h: np.ndarray) -> np.ndarray:
    return (h * _ODD >> np.uint64(64 - BITS)).astype(np.int32)


def _buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of one kind of feature after another, with the places where each document begins and ends."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    for n in GRAMS:
        yield _bucket((eight << np.uint64(64 - 8 * n)) + np.uint64(n)), _ranges(words.offset, n)
    yield _bucket(words.hash), _ranges(words.first, 1)
    pair = words.hash[:-1] * np.uint64(3) + words.hash[1:]
    pair[words.hash[:-1] == words.hash[1:]] = 0  # a word and itself again, whatever the word
    yield _bucket(mix(pair)), _ranges(words.first, 2)


def _ranges(first: np.ndarray, n: int) -> np.ndarray:
    return np.stack([first[:-1], np.maximum(first[1:] - n + 1, first[:-1])])


def _document(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a document and their shares of its features."""
    if getattr(words, "cached", None) is None:
        words.cached = list(_buckets(words))
    parts = [b[r[0, k]:r[1, k]] for b, r in words.cached]
    share = np.repeat([1 / len(parts) / max(len(p), 1) for p in parts], [len(p) for p in parts])
    found, place = np.unique(np.concatenate(parts), return_inverse=True)
    return found, np.bincount(place, share, len(found))


@dataclass
class QualityModel:
    weight: np.ndarray  # of each bucket: its vector times the difference of the classes' softmax weights
    bias: float

    @classmethod
    def fit(cls, rows: list, width: int = 8, epochs: int = 4, rate: float = 0.3, seed: int = 7) -> QualityModel:
        """Fit on (label, buckets, shares); without rows of both classes every score is the share of label 1."""
        rnd = np.random.default_rng(seed)
        vectors = rnd.uniform(-1 / width, 1 / width, (1 << BITS, width)).astype(np.float32)
        layer, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
        seen, seen_layer = np.full(1 << BITS, 1e-8, np.float32), 1e-8
        for _ in range(epochs):
            for i in rnd.permutation(len(rows)):
                label, found, share = rows[i]
                mean = share @ vectors[found]
                z = mean @ layer + bias
                error = np.exp(z - z.max())
                error /= error.sum()
                error[label] -= 1
                back = layer @ error
                # steps shrink with the gradients that a bucket has already had
                seen[found] += share ** 2 * (back @ back)
                seen_layer += float(error @ error)
                vectors[found] -= rate * (share / np.sqrt(seen[found]))[:, None] * back
                layer -= rate / np.sqrt(seen_layer) * np.outer(mean, error) * 10
                bias -= rate / np.sqrt(seen_layer) * error
        return cls(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))

    def score(self, words: Words) -> np.ndarray:
        """Probability of label 1. Averaging is linear, so one number per bucket is all that counts."""
        means = []
        for bucket, (begin, end) in _buckets(words):
            sums = np.concatenate([[0], np.cumsum(self.weight[bucket], dtype=np.float64)])
            means.append((sums[end] - sums[begin]) / np.maximum(end - begin, 1))
        return 1 / (1 + np.exp(-(np.mean(means, 0) + self.bias)))


def with_score(docs: DataFrame, model, is_word: np.ndarray = NOT_SPACE, lower: bool = False) -> DataFrame:
    """``docs`` with ``score``, the model's probability of label 1 for ``text``; a column of that name is replaced.

    A NULL text scores as an empty one. ``model`` has a ``score`` method for the words of a slice of texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size
    docs = docs.drop("score")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(words) for words in batch_words(batch["text"], is_word, lower)]
            yield batch.append_column("score", pa.array(np.concatenate([*scores, np.zeros(0)])))

    return docs.mapInArrow(rows, docs.withColumn("score", F.lit(0.0)).schema)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4000) -> QualityModel:
    """Fit on about ``most`` of the documents that ``labels`` covers."""
    return QualityModel.fit(labelled_features(docs, labels, label, _document, most))


def remainder(divisor: int):
    """The remainder that assigns a document to training or to evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that every fifth labelled document was kept from."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality(docs, labels.where(remainder(5) != 0))
    return with_score(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
