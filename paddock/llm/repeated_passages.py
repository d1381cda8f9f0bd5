"""Removal of long word passages that an earlier document already has.

A match of ``window`` words between two documents may start at any word of either, so
comparing windows at fixed positions would miss it. A difference cover does not: it is a
set of residues modulo a period such that every distance is a difference of two members.
For any two start positions, some common offset below the period then puts both documents
on a cover position. Hashing shorter anchors at cover positions alone (a fifth of all
words) therefore finds every match, which is then extended to its exact windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import Words, batch_words, run_hashes
from paddock.session import materialize

#: A perfect difference set: each distance below PERIOD is the difference of exactly one pair.
PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])


def _anchors(words: Words, first: int, last: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a document (words ``first:last``) and hashes of its anchors."""
    at = np.add.outer(np.arange(0, last - first, PERIOD), COVER).ravel()
    at = at[at + size <= last - first]
    return at, run_hashes(words.hash[first:last], at, size)


def _anchor_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch_words(batch["text"]):
                begin, doc = words.windows(size)
                on_cover = np.isin((begin - words.first[doc]) % PERIOD, COVER)
                found = run_hashes(words.hash, begin[on_cover], size).view(np.int64)
                row = pa.array(words.rows.start + doc[on_cover])
                yield pa.record_batch([pa.array(found), batch["doc_id"].take(row), batch["content"].take(row)],
                                      ["anchor", "doc_id", "content"])
    return rows


def _window_rows(window: int):
    """Hashes of the windows that hold an anchor listed in ``hits``."""
    size = window - PERIOD + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch_words(batch["text"]):
                found, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for k, row in enumerate(words.rows):
                    first, last = words.first[k], words.first[k + 1]
                    at, anchors = _anchors(words, first, last, size)
                    at = at[np.isin(anchors.view(np.int64), batch["hits"][row].values.to_numpy())]
                    begin = np.flatnonzero(_covered(at - PERIOD + 1, PERIOD, last - first - window + 1))
                    found.append(np.unique(run_hashes(words.hash[first:last], begin, window)))
                    docs.append(np.full(len(found[-1]), row))
                yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64)),
                                       batch["doc_id"].take(pa.array(np.concatenate(docs)))], ["found", "doc_id"])
    return rows


def _covered(begin: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``size`` positions from one of ``begin``."""
    change = np.zeros(max(n, 0) + 1, np.int64)
    np.add.at(change, np.clip(begin, 0, max(n, 0)), 1)
    np.add.at(change, np.clip(begin + size, 0, max(n, 0)), -1)
    return np.cumsum(change[:-1]) > 0


def _cut(window: int):
    """Each text without the windows listed in ``hits``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch_words(batch["text"]):
                total, removed, texts = [], [], []
                for k, row in enumerate(words.rows):
                    first, last = words.first[k], words.first[k + 1]
                    kept = (batch["text"][row].as_py() or "").encode().split()
                    total.append(len(kept))
                    if batch["copy"][row].as_py() and len(kept) >= window:
                        kept = []
                    elif batch["hits"][row].is_valid and len(kept) >= window:
                        own = run_hashes(words.hash[first:last], np.arange(last - first - window + 1), window)
                        begin = np.flatnonzero(np.isin(own.view(np.int64), batch["hits"][row].values.to_numpy()))
                        kept = [kept[i] for i in np.flatnonzero(~_covered(begin, window, len(kept)))]
                    removed.append(total[-1] - len(kept))
                    texts.append(b" ".join(kept).decode())
                docs = batch["doc_id"].slice(words.rows.start, len(words.rows))
                yield pa.record_batch([docs, pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])
    return rows


def cut_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word inside a ``window``-word run that also occurs in a document with a smaller doc_id.

    Takes ``doc_id`` and ``text`` of ``docs`` and ignores other columns. Returns, for each
    row, doc_id, n_words, n_removed and ``kept``, the words that stay, joined by one space.
    Windows are judged on the input. A NULL or empty text has no words; texts shorter than
    ``window`` stay whole; a row without doc_id stays whole and removes nothing elsewhere;
    rows that repeat a doc_id count as one document. Windows are compared by 64-bit hashes.

    Texts that equal an earlier one as a whole take part in neither search: their windows
    are known to repeat, and one member of each such group stands for all of them.
    """
    if window <= PERIOD:
        raise ValueError(f"window must exceed {PERIOD} words")
    texts = docs.select("doc_id", "text")
    digest = texts.where("doc_id IS NOT NULL").select("doc_id", F.md5("text").alias("digest"))
    copies = (digest.join(digest.groupBy("digest").agg(F.min("doc_id").alias("lowest")), "digest")
              .where("doc_id > lowest").groupBy("doc_id").agg(F.lit(True).alias("copy")))
    doc_type = dict(docs.dtypes)["doc_id"]

    anchors = texts.where("doc_id IS NOT NULL").withColumn("content", F.xxhash64("text")).mapInArrow(
        _anchor_rows(window - PERIOD + 1), f"anchor bigint, doc_id {doc_type}, content bigint")
    shared = (anchors.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b"))
              .where("a < b").select("anchor"))
    hits = anchors.select("anchor", "doc_id").join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_list("anchor").alias("hits"))

    # Stored, since two branches read it and each would shuffle the texts anew.
    windows = materialize(texts.join(hits.join(copies, "doc_id", "left_anti"), "doc_id")
                          .mapInArrow(_window_rows(window), f"found bigint, doc_id {doc_type}"))
    earliest = windows.groupBy("found").agg(F.min("doc_id").alias("lowest"))
    repeated = (windows.join(earliest, "found").where("doc_id > lowest")
                .groupBy("doc_id").agg(F.collect_list("found").alias("hits")))
    return (texts.join(repeated, "doc_id", "left").join(copies, "doc_id", "left")
            .mapInArrow(_cut(window), f"doc_id {doc_type}, n_words bigint, n_removed bigint, kept string"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once passages of 50 words that an earlier one has are cut."""
    cut = cut_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
