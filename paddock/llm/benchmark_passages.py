"""Passages of evaluation sets inside training texts.

Each shard of texts gets an FM-index of its words, in which the phrases of the evaluation
set are searched for backwards, a word at a time. A run of words too short for any phrase,
or a word that no phrase has, can't be part of an occurrence and is left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.fm_index import FMIndex
from paddock.llm.words import ALPHANUMERIC, Words, batch_words

_PROBE = np.uint64((1 << 20) - 1)


@dataclass
class Phrases:
    """Windows of ``window`` words of the items; an item with fewer is one window."""

    vocabulary: np.ndarray  # sorted word hashes; symbol i + 1 stands for word i
    probe: np.ndarray  # by the last bits of a hash: False if no word has them
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # windows; first and last place in items
    items: dict[int, np.ndarray]  # items of each window

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Phrases:
        words = next(batch_words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True, slice_bytes=1 << 62))
        vocabulary, symbol = np.unique(words.hash, return_inverse=True)
        probe = np.zeros(int(_PROBE) + 1, bool)
        probe[vocabulary & _PROBE] = True
        found: dict[int, list] = {}
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            for at in range(a, max(b - window, a) + 1 if b > a else a):
                found.setdefault(min(window, b - a), []).append((i, *(symbol[at:min(at + window, b)] + 1)))
        by_length, owners = {}, {}
        for length, rows in found.items():
            rows = np.unique(np.array(rows, np.int64), axis=0)
            windows, which = np.unique(rows[:, 1:], axis=0, return_inverse=True)
            order = np.argsort(which, kind="stable")
            place = np.searchsorted(which[order], np.arange(len(windows) + 1))
            by_length[length], owners[length] = (windows, place[:-1], place[1:]), rows[order, 0]
        return cls(vocabulary, probe, by_length, owners)

    def search(self, words: Words) -> tuple[np.ndarray, list[set[int]]]:
        """Which words lie in an occurrence, and the items found in each document."""
        hit, items = np.zeros(len(words.hash) + 1, np.int64), [set() for _ in words.rows]
        at = np.flatnonzero(self.probe[words.hash & _PROBE])
        symbol = np.searchsorted(self.vocabulary, words.hash[at])
        known = self.vocabulary[np.minimum(symbol, len(self.vocabulary) - 1)] == words.hash[at]
        at, symbol = at[known], symbol[known] + 1
        doc = np.searchsorted(words.first, at, "right") - 1
        new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(doc) != 0)]) if len(at) else np.zeros(0, bool)
        run = np.cumsum(new) - 1
        long = np.bincount(run)[run] >= min(self.by_length) if len(at) else new
        at, symbol, doc, new = at[long], symbol[long], doc[long], new[long]
        if not len(at):
            return np.zeros(len(words.hash), bool), items
        place = np.arange(len(at)) + np.cumsum(new)  # a separator before each run
        text, back = np.zeros(len(at) + int(new.sum()) + 1, np.int64), np.zeros(len(at) + int(new.sum()) + 1, np.int64)
        text[place], back[place] = symbol, np.arange(len(at))
        index = FMIndex(text)
        for length, (windows, first, last) in self.by_length.items():
            low, high = index.search(windows)
            which = np.repeat(np.arange(len(windows)), high - low)
            suffix = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)
            begin = back[index.locate(suffix)]
            np.add.at(hit, at[begin], 1)
            np.add.at(hit, at[begin] + length, -1)
            for d, w in np.unique(np.stack([doc[begin], which], 1), axis=0):
                items[d].update(self.items[length][first[w]:last[w]].tolist())
        return np.cumsum(hit[:-1]) > 0, items


def _mark(phrases: Phrases, ids: list[str], cut: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch_words(batch["text"], ALPHANUMERIC, lower=True):
                hit, items = phrases.search(words)
                old = batch.slice(words.rows.start, len(words.rows))
                n_words, spans, texts = [], [], []
                for k, text in enumerate(old["text"]):
                    a, b = words.first[k], words.first[k + 1]
                    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]])))
                    mine = _merged(np.concatenate([edge.reshape(-1, 2), np.array(
                        [(s["start"], s["end"]) for s in old["_spans"][k].as_py()], np.int64).reshape(-1, 2)]))
                    n_words.append(b - a)
                    spans.append([{"start": s, "end": e} for s, e in mine])
                    if cut and mine:
                        raw, base = text.as_py().encode(), words.offset[k]
                        ends = [0, *(p for s, e in mine for p in (words.start[a + s] - base, words.end[a + e - 1] - base)), len(raw)]
                        texts.append(b"".join(raw[s:e] for s, e in zip(ends[::2], ends[1::2])).decode())
                    elif cut:
                        texts.append(text.as_py())
                found = [sorted({ids[i] for i in s} | set(old["_items"][k].as_py())) for k, s in enumerate(items)]
                new = {"_n_words": pa.array(n_words, pa.int64()), "_spans": pa.array(spans, batch.schema.field("_spans").type),
                       "_items": pa.array(found, batch.schema.field("_items").type)}
                if cut:
                    new["text"] = pa.array(texts, batch.schema.field("text").type)
                yield pa.record_batch([new.get(name, old[name]) for name in batch.schema.names], batch.schema.names)
    return rows


def _merged(spans: np.ndarray) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(map(tuple, spans.tolist())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, cut: bool = False,
                            block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with the passages of ``window`` words that items of ``benchmark`` (item_id, text) have too.

    Adds ``_n_words``, ``_spans`` (merged runs of words, start and end) and ``_items`` (ids
    as strings, sorted). Words are compared in lower case. With ``cut``, the passages are
    also taken out of ``text``, after all items are searched; spans count words of the whole text. Items
    go to every task in blocks of about ``block_bytes``, each searched in a pass of its own,
    so their number has no limit. Columns with the names of the three are replaced. A NULL or empty text has no words and stays; rows are
    judged one by one.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL AND item_id IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    out = docs.drop("_n_words", "_spans", "_items").selectExpr("*", "0L AS _n_words", "CAST(array() AS array<struct<start:bigint,end:bigint>>) AS _spans",
                          "CAST(array() AS array<string>) AS _items")
    for block in range(max(blocks, 1)):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))) == block).toArrow()
        phrases = Phrases.of(table, window) if len(table) else None
        if phrases is None or not phrases.by_length:
            phrases = Phrases(np.zeros(1, np.uint64), np.zeros(int(_PROBE) + 1, bool), {}, {})
        shared = docs.sparkSession.sparkContext.broadcast((phrases, table["item_id"].to_pylist()))
        last = block == max(blocks, 1) - 1
        out = out.mapInArrow(lambda batches, shared=shared, last=last: _mark(*shared.value, cut and last)(batches), out.schema)
    return out


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is passages of the benchmark, and whose."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = mark_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.col("_n_words").alias("n_words"), n_hit.alias("n_hit"), F.size("_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"), (F.size("_spans") > 0).alias("contaminated"))
