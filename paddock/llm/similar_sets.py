"""Sets of word n-grams of texts, and exact groups of similar ones from lists of candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import NOT_SPACE, batch_words, mix, run_hashes
from paddock.session import materialize

MARKS = 64  # 64-bit words of parity marks for each set, enough to tell texts of ten thousand words apart
FOLDED = 16  # words of marks in longer lists
BITS = 1 << 27  # of a table that tells every task which keys may be wanted: 16 MB, whatever the input


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def word_runs(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``size``-word runs of each text; a shorter text is one run."""
    for words in batch_words(texts, NOT_SPACE, lower=True):
        runs = run_hashes(words.hash, np.arange(max(len(words.hash) - size + 1, 0)), size)
        for a, b in zip(words.first, words.first[1:]):
            if b - a >= size:
                yield _distinct(runs[a:b - size + 1])
            else:
                yield run_hashes(words.hash[a:b], np.zeros(int(b > a), np.int64), b - a)


def set_name(found: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(found).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def set_marks(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of n-grams falls on each bit: marks differ in no more bits than sets do in n-grams."""
    count = np.bincount((found & np.uint64(64 * MARKS - 1)).view(np.int64), minlength=64 * MARKS)
    return np.packbits(count.astype(np.uint8) & 1).view(np.int64)


def named_rows(batch: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
    """The batch's doc_id and copy with the name, size and marks of each text's set."""
    marks = pa.array([set_marks(s) for s in found], pa.list_(pa.int64()))
    return pa.record_batch([batch["doc_id"], batch["copy"], pa.array([set_name(s) for s in found], pa.int64()),
                            pa.array([len(s) for s in found], pa.int64()), marks], ["doc_id", "copy", "name", "n", "marks"])


def bit_table(keys: DataFrame) -> np.ndarray:
    """BITS bits, those set on which some of the ``keys`` fall."""
    place = F.col("key").bitwiseAND(BITS - 1)
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(key & 63 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def on_set_bits(rows: pa.RecordBatch, table: np.ndarray) -> pa.RecordBatch:
    """The rows whose ``key`` falls on a set bit of a :func:`bit_table`: all that it was made of, and few others."""
    key = rows["key"].to_numpy()
    return rows.filter(pa.array((table[(key & (BITS - 1)) >> 6] >> (key & 63)) & 1 == 1))


def _compared(size: int):
    """How much each pair of texts has in common."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                    for a, b in zip(word_runs(batch["text_a"], size), word_runs(batch["text_b"], size))]
            same = pa.array(np.array([common / max(total - common, 1) for common, total in both], np.float64))
            yield pa.record_batch([batch["a"], batch["b"], same], ["a", "b", "same"])
    return rows


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): every node and the smallest one that it reaches.

    Alternates large-star and small-star steps until the edges stay as they are; each node
    only ever meets the minimum of its neighbours.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where("a <> b").distinct())


def text_sets(docs: DataFrame, rows, extra: str = "") -> DataFrame:
    """doc_id, ``copy`` (a hash of the text), set name, size, marks and what else ``rows`` finds for each text, stored."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    return materialize(texts.mapInArrow(rows, f"doc_id {dict(docs.dtypes)['doc_id']}, copy bigint, name bigint, n bigint, marks array<bigint>{extra}"))


def link_groups(docs: DataFrame, sets: DataFrame, lists: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, copy, n_shingles and component_id of each row of ``sets``, which has those of ``docs``.

    ``lists`` (key, name, n, behind, pivot) holds the names of two sets in one list at least if they have
    ``percent`` % in common; ``behind`` bounds what a set can share with the others there. Each set of a list is first
    compared with its pivot. Sets that the pivot links need no comparison, nor do sets whose distances from the
    pivot differ by more than two linked sets' can. What is left open is compared in pairs. Texts are
    compared only where parity marks don't already show that two sets differ in too many n-grams.
    """
    first = materialize(sets.where("n > 0").groupBy("name").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "copy")).alias("first"), F.count("*").alias("rows")))

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.distinct())
        sides = F.explode(F.array(F.struct(F.col("a").alias("name"), F.lit(True).alias("is_a")), F.struct(F.col("b").alias("name"), F.lit(False).alias("is_a"))))
        # Stored, so that its size is known before the texts would be shuffled.
        wanted = materialize(pairs.select("a", "b", sides.alias("side")).select("a", "b", "side.*").join(first, "name").select(
            "a", "b", "is_a", F.xxhash64("first.doc_id", "first.copy").alias("key")))
        table = docs.sparkSession.sparkContext.broadcast(bit_table(wanted))
        # Texts that no pair needs are left out before the shuffle. The others go to their pairs at once.
        texts = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("key"), "text").mapInArrow(
            lambda batches: (on_set_bits(batch, table.value) for batch in batches), "key bigint, text string")
        text = lambda side: F.max(F.when(side, F.col("text")))
        both = texts.join(wanted, "key").groupBy("a", "b").agg(text(F.col("is_a")).alias("text_a"), text(~F.col("is_a")).alias("text_b"))
        return materialize(both.mapInArrow(_compared(size), "a bigint, b bigint, same double"))

    least = percent / 100 - 1e-12
    differ = lambda x, y, words: " + ".join(f"bit_count({x}[{i}] ^ {y}[{i}])" for i in range(words))
    # Chance brings together many sets that have little in common. Their marks are far smaller than their texts.
    marked = sets.where("n > 0").select("name", "n", "marks").dropDuplicates(["name"])
    pairs = lists.where("name <> pivot").select(F.greatest("name", "pivot").alias("a"), F.least("name", "pivot").alias("b")).distinct()
    pairs = materialize(pairs.join(marked.toDF("a", "n_a", "marks_a"), "a").join(marked.toDF("b", "n_b", "marks_b"), "b").select(
        "a", "b", F.expr("n_a + n_b").alias("total"), F.expr(differ("marks_a", "marks_b", MARKS)).alias("differ")))
    may_link = f"{100 + percent} * differ <= {100 - percent} * total"
    compared = compare(pairs.where(may_link).select("a", "b"))
    group = materialize(components(compared.where(F.col("same") >= least).select("a", "b")))

    # What is left are lists that hold sets of several groups; a list of two has no pair but that with its pivot.
    placed = lists.join(group.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    mixed = materialize(placed.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d"), F.count("*").alias("sets"))
                        .where("c < d AND sets > 2").select("key"))
    # What a set has in common with its pivot lies between two bounds, which are equal if the texts were compared.
    known = compared.select("a", "b", "same", "same").union(
        pairs.where(f"NOT ({may_link})").selectExpr("a", "b", "0D", "(total - differ) / (total + differ)")).toDF("a", "b", "low", "high")
    known = known.union(known.select("b", "a", "low", "high")).toDF("name", "pivot", "low", "high")
    placed = placed.join(mixed, "key").join(known, ["name", "pivot"], "left").withColumns(
        {bound: F.expr(f"if(name = pivot, 1, {bound})") for bound in ("low", "high")})
    folded = ", ".join(" ^ ".join(f"marks[{i}]" for i in range(first_word, MARKS, FOLDED)) for first_word in range(FOLDED))
    marks = sets.join(placed.select("name").distinct(), "name", "left_semi").selectExpr("name", f"array({folded}) AS marks").dropDuplicates(["name"])
    placed = materialize(placed.join(marks, "name"))
    x, y = placed.alias("x"), placed.alias("y")
    open_pairs = x.join(y, F.expr(f"""x.key = y.key AND x.component < y.component
        AND x.low - y.high <= {1 - least} AND y.low - x.high <= {1 - least}
        AND {100 + percent} * least(x.behind, y.behind) >= {percent} * (x.n + y.n)
        AND {100 + percent} * ({differ("x.marks", "y.marks", FOLDED)}) <= {100 - percent} * (x.n + y.n)"""))
    more = compare(open_pairs.select(F.expr("greatest(x.name, y.name)").alias("a"), F.expr("least(x.name, y.name)").alias("b"))
                   .distinct().join(compared, ["a", "b"], "left_anti"))
    group = components(compared.union(more).where(F.col("same") >= least).select("a", "b"))

    # Groups are joined set by set and not row by row, so many copies of one text weigh no more than one.
    named = first.join(group.withColumnRenamed("node", "name"), "name", "left")
    lowest = materialize(named.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("lowest")))
    named = materialize(named.where("component IS NOT NULL OR rows > 1").join(lowest, "component", "left").select(
        "name", F.coalesce("lowest", "first").alias("lowest")))
    out = sets.join(named, "name", "left").withColumn("alone", F.isnull("lowest"))
    return out.select("doc_id", "copy", F.col("n").alias("n_shingles"),
                      F.when(F.col("alone"), F.col("doc_id")).otherwise(F.col("lowest.doc_id")).alias("component_id"),
                      F.expr("alone OR (doc_id <=> lowest.doc_id AND copy = lowest.copy)").alias("kept"))


def keep_one_of_each(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``link_groups`` found to be a copy of another.

    A text without words has no copies. Of rows with the same doc_id and text one stays; different
    texts that share a doc_id, or have none, are different documents.
    """
    # The few rows that change are stored, so that the texts need no shuffle while they are.
    rows = grouped.where("n_shingles > 0").groupBy("doc_id", "copy").agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
    changed = materialize(rows.where("NOT kept OR rows > 1"))
    docs = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    same = F.expr("id <=> doc_id AND text_hash = copy")
    one = docs.join(changed.where("kept"), same, "left_semi").dropDuplicates(["id", "text_hash"])
    return docs.join(changed, same, "left_anti").union(one).select("row.*")
