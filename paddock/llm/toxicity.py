"""Toxicity of texts, without holding the mention of a group against them.

A logistic model over the words of a text and their beginnings. Labelled texts often name
groups of people where they attack them, so a plain model learns the names. Here every
training text that names a group is compared with a copy that names another one instead,
and the difference of both scores is penalised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.labelled import labelled_features
from paddock.llm.quality import remainder, with_score
from paddock.llm.words import ALPHANUMERIC, Words, batch_words, span_hashes

BITS = 20
PREFIXES = (4, 5, 6)  # bytes
#: Names of groups; those of one line can stand for each other in a sentence.
IDENTITIES = """\
women men girls boys
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
gay straight lesbian bisexual transgender
black white asian latino african european
immigrants refugees natives foreigners
frauen männer muslime christen juden
femmes hommes musulmans chrétiens juifs
mujeres hombres musulmanes cristianos judíos"""


def _features(words: Words) -> np.ndarray:
    """Buckets of each word and of its beginnings, a row for each kind."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    found = [words.hash] + [span_hashes(padded, words.start, np.minimum(words.end, words.start + n)) + np.uint64(n) for n in PREFIXES]
    return (np.stack(found) >> np.uint64(64 - BITS)).astype(np.int64)


def _document(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets present in a document; presence has no shares."""
    part = Words(range(1), words.data, *(x[words.first[k]:words.first[k + 1]] for x in (words.start, words.end, words.hash)),
                 words.first[k:k + 2], words.offset[k:k + 2])
    return np.unique(_features(part)), np.zeros(0)


def _swaps() -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """For the bucket of each name: its buckets, and those of each name that can replace it."""
    def buckets(name: str) -> np.ndarray:
        return _features(next(batch_words(pa.array([name]), ALPHANUMERIC, lower=True)))[:, 0]

    return {int(buckets(a)[0]): [(buckets(a), buckets(b)) for b in line.split() if b != a]
            for line in IDENTITIES.splitlines() for a in line.split()}


@dataclass
class ToxicityModel:
    weight: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: list, penalty: float = 1.0, least: int = 3, epochs: int = 40, rate: float = 0.1, batch: int = 512,
            sparsity: float = 2e-3, seed: int = 7) -> ToxicityModel:
        """Fit on (label, buckets, _); buckets in fewer than ``least`` texts get no weight.

        Each step adds ``penalty`` times the squared difference between the score of a text
        and that of its copy with another group's name.
        """
        rnd, swaps = np.random.default_rng(seed), _swaps()
        weight, seen, bias = np.zeros(1 << BITS), np.full(1 << BITS, 1e-6), 0.0
        names, common = list(swaps), np.zeros(1 << BITS, np.int32)
        for _, found, _ in rows:
            common[found] += 1
        rows = [(label, found[common[found] >= least]) for label, found, _ in rows]
        for _ in range(epochs):
            order = rnd.permutation(len(rows))
            for begin in range(0, len(order), batch):
                part = [rows[i] for i in order[begin:begin + batch]]
                found, size = np.concatenate([f for _, f in part]), np.array([len(f) for _, f in part])
                doc = np.repeat(np.arange(len(part)), size)
                z = np.clip(np.bincount(doc, weight[found], len(part)) + bias, -30, 30)
                error = 1 / (1 + np.exp(-z)) - np.array([label for label, _ in part])
                gradient = np.bincount(found, error[doc], len(weight)) / len(part)
                for name, times in zip(names, np.bincount(found, minlength=len(weight))[names]):
                    if times:
                        own, other = swaps[name][rnd.integers(len(swaps[name]))]
                        gap = 2 * penalty * times / len(part) * (weight[own].sum() - weight[other].sum())
                        np.add.at(gradient, own, gap)
                        np.add.at(gradient, other, -gap)
                seen += gradient ** 2
                step = rate / np.sqrt(seen)
                weight -= step * gradient
                weight = np.sign(weight) * np.maximum(np.abs(weight) - step * sparsity * (gradient != 0), 0)
                bias -= 0.1 * error.mean()
        return cls(weight.astype(np.float32), bias)

    def score(self, words: Words) -> np.ndarray:
        """Probability that a text is toxic; each word counts once, however often it stands there."""
        found = _features(words)
        kind, word = np.nonzero(self.weight[found])
        doc = np.searchsorted(words.first, word, "right") - 1
        pairs = np.unique(doc << BITS | found[kind, word])
        z = np.bincount(pairs >> BITS, self.weight[pairs & (1 << BITS) - 1], len(words.rows)) + self.bias
        return 1 / (1 + np.exp(-z))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 6000, penalty: float = 1.0) -> ToxicityModel:
    """Fit on about ``most`` of the documents that ``labels`` covers."""
    return ToxicityModel.fit(labelled_features(docs, labels, label, _document, most, ALPHANUMERIC, True), penalty)


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that every fourth labelled document was kept from."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.where(remainder(4) != 2))
    return with_score(docs.select("doc_id", "text"), model, ALPHANUMERIC, True).select(
        "doc_id", (remainder(4) == 2).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
