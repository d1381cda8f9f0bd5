"""Groups of documents with nearly the same word n-grams: an exact Jaccard similarity join.

Every set puts its n-grams in one common order, the rarest first. Two similar sets then
share one of their first few, so an index list per n-gram holds only the sets that have it
up front, with its position. Lists of one set are skipped, and so are pairs that cannot have
enough in common behind their positions. Within a list, each set is first compared with
one pivot. Its further answers follow from that one: sets that the pivot links need no
comparison, nor do sets whose distances from the pivot differ by more than two linked
sets' can. What is left open is compared in pairs, unless short parity marks already show
that two sets differ in too many n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.similar_sets import bit_table, link_groups, named_rows, on_set_bits, set_name, text_sets, word_runs
from paddock.llm.words import mix
from paddock.session import materialize

CHUNK = 1 << 22  # n-grams looked through at a time for frequent ones
ENTRIES = 1 << 18  # of the index, handed on at a time
ROWS = 1000  # texts whose sets are held at a time
ROOM = 1 << 21  # frequent n-grams whose frequency every task knows


def _repeated(size: int):
    """N-grams that several of the different sets in a chunk of the texts have, and how many."""
    def repeats(held: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(held or [np.zeros(0, np.uint64)])
        held.clear()  # sorted in place, so that there is one copy of the chunk
        every.sort()
        gram, more = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        return pa.record_batch([pa.array(gram.view(np.int64)), pa.array(more + 1)], ["gram", "sets"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, names, total = [], set(), 0
        for batch in batches:
            for found in word_runs(batch["text"], size):
                if (name := set_name(found)) in names:
                    continue
                names.add(name)
                held.append(found)
                total += len(found)
                if total > CHUNK:
                    yield repeats(held)
                    held, names, total = [], set(), 0
        yield repeats(held)
    return rows


def _frequent(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, at most ROOM and sorted, with the magnitude of their frequency.

    An n-gram of m sets meets itself in some chunk once m is a few times the root of the
    number of chunks. Those that never do can't make more pairs than in proportion to the
    input. What is known here only sets the order of n-grams: it changes the cost and not the result.
    """
    seen = texts.mapInArrow(_repeated(size), "gram bigint, sets bigint").groupBy("gram").agg(
        F.floor(F.log2(F.sum("sets"))).cast("int").alias("level"))
    seen, least, room = materialize(seen), None, ROOM
    for level, count in sorted(seen.groupBy("level").count().collect(), reverse=True):
        room -= count
        if room < 0:
            break
        least = level
    table = seen.where(F.col("level") >= least).toArrow() if least is not None else pa.table({"gram": pa.array([], pa.int64()), "level": pa.array([], pa.int32())})
    gram, level = table["gram"].to_numpy().view(np.uint64), table["level"].to_numpy()
    order = np.argsort(gram)
    return gram[order], level[order].astype(np.int8)


def _front(found: np.ndarray, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The n-grams, rarest first, of which similar sets share at least one."""
    gram, level = frequent
    if len(gram):
        at = np.minimum(np.searchsorted(gram, found), len(gram) - 1)
        known = gram[at] == found
        if known.any():
            found = found[np.argsort(np.where(known, level[at], 0), kind="stable")]
    return found[:len(found) - -(-percent * len(found) // 100) + 1]


def _classes(n: int, percent: int) -> list[int]:
    """Size classes in which a set of ``n`` can have partners; two similar sets share one."""
    width = 130 / percent
    k = int(math.log(n) / math.log(width) + 1e-9)
    return [k, k + 1] if 100 * n >= percent * math.ceil(width ** (k + 1) - 1e-6) else [k]


def _indexed(size: int, percent: int, frequent, shared=None):
    """List entries of each text's set: ``behind`` counts its n-grams from the entry's position on.

    With the bit table ``shared``, entries whose key falls on no set bit are left out.
    """
    def wanted(entries: pa.RecordBatch) -> pa.RecordBatch:
        return entries if shared is None else on_set_bits(entries, shared.value)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets, held = [], [], 0
            for found in word_runs(batch["text"], size):
                if not len(found):
                    continue
                name, front = set_name(found), _front(found, percent, frequent.value)
                for k in _classes(len(found), percent):
                    keys.append(mix(front + np.uint64(k * 1_000_003)))
                    sets.append((name, len(found), len(front)))
                    held += len(front)
                if held > ENTRIES:
                    yield wanted(_entries(keys, sets))
                    keys, sets, held = [], [], 0
            if keys:
                yield wanted(_entries(keys, sets))
    return rows


def _entries(keys: list[np.ndarray], sets: list[tuple[int, int, int]]) -> pa.RecordBatch:
    name, n, front = np.array(sets, np.int64).T
    behind = np.concatenate([np.arange(total, total - count, -1) for total, count in zip(n, front)])
    return pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(name, front)),
                            pa.array(np.repeat(n, front)), pa.array(behind)], ["key", "name", "n", "behind"])


def _named(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                yield named_rows(part, list(word_runs(part["text"], size)))
    return rows


def copy_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near copies as ``near_copies`` returns them, with what ``keep_one_of_each`` needs."""
    sets = text_sets(docs, _named(size))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs.select("text"), size))
    # Most n-grams stand in one set alone, so the index isn't stored: it is made once to find the shared ones and again for their rows.
    entries = "key bigint, name bigint, n bigint, behind bigint"
    keys = docs.select("text").mapInArrow(_indexed(size, percent, frequent), entries)
    # The set with the fewest rare n-grams of its own in front lies in the middle of its copies and links most of them.
    # Thousandths are exact enough to find it, and whole numbers take far less room in the shuffle than fractions.
    pivots = materialize(keys.groupBy("key").agg(
        F.min("name").alias("c"), F.max("name").alias("d"), F.max_by("name", F.expr("1000 * behind div n")).alias("pivot")).where("c < d").select("key", "pivot"))
    shared = docs.sparkSession.sparkContext.broadcast(bit_table(pivots))
    keys = docs.select("text").mapInArrow(_indexed(size, percent, frequent, shared), entries)
    lists = materialize(keys.join(pivots, "key").distinct())
    return link_groups(docs, sets, lists, size, percent)


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs``.

    Two texts link when their sets of ``size``-word runs have at least ``percent`` % in
    common; component_id is the smallest doc_id that links lead to. Words are compared in
    lower case. A text with fewer words is one run. A NULL, empty or blank text links with
    nothing and keeps its own doc_id; rows that repeat are copies of each other.
    """
    return copy_groups(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), 4, 85)
