"""Groups of near copies from a few minhashes, combined into many tables.

Two texts whose sets of word n-grams have the share s in common agree in a minhash with probability s.
Usual tables each need minhashes of their own. Here two small collections of ``bands`` keys, ``rows``
minhashes each, give a table for every pair of a key from the one and a key from the other: 12 keys of 3 minhashes
twice, 72 minhashes, make 144 tables that 6 minhashes decide, for which 864 would be needed otherwise. Two texts that
have 80 % in common meet in some table with a probability of 0.9996, and the more they share, the surer.

A pair of keys is shared only if both keys are. So keys that one set alone has are left out before they are
combined, and tables hold rows for similar texts only. What meets in a table is then compared on its full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.similar_sets import link_groups, named_rows, text_sets, word_runs
from paddock.llm.words import mix
from paddock.session import materialize

BANDS, ROWS = 12, 3
BLOCK = 4096  # n-grams hashed at a time


def _minhashes(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), BLOCK):
        hashed = found[at:at + BLOCK, None] * factors
        hashed ^= hashed >> np.uint64(32)
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def _banded(size: int, bands: int, rows: int):
    """Each text's set with its keys, those of both collections one after the other."""
    factors = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    place = np.arange(2 * bands, dtype=np.uint64)

    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys = list(word_runs(batch["text"], size)), []
            for one in found:
                key = place
                for part in _minhashes(one, factors).reshape(rows, -1):
                    key = mix(key ^ part) + place
                keys.append(key.view(np.int64) if len(one) else key[:0].view(np.int64))
            named = named_rows(batch, found)
            yield pa.record_batch([*named.columns, pa.array(keys, pa.list_(pa.int64()))], [*named.schema.names, "keys"])
    return out


def banded_groups(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, n_shingles, component_id and ``kept`` (the document stands for its group) of each row of ``docs``.

    Texts link when their sets of ``size``-word runs in lower case have at least ``percent`` % in common; a link
    is missed with the small probability above. A text with fewer words is one run. A NULL, empty or blank text links with nothing.
    Rows that repeat are copies of each other, also those without a doc_id.
    """
    sets = text_sets(docs, _banded(size, bands, rows), ", keys array<bigint>")
    distinct = materialize(sets.where("n > 0").select("name", "n", "keys").dropDuplicates(["name"]))
    keys = distinct.select("name", "n", F.posexplode("keys").alias("place", "half"))
    shared = materialize(keys.groupBy("half").agg(F.min("name").alias("a"), F.max("name").alias("b")).where("a < b").select("half"))
    one_side = lambda first: F.collect_list(F.when(first, F.col("half")))
    halves = materialize(keys.join(shared, "half").groupBy("name").agg(
        F.first("n").alias("n"), one_side(F.col("place") < bands).alias("a"), one_side(F.col("place") >= bands).alias("b")))

    tables = halves.select("name", "n", (F.size("a") * F.size("b")).alias("met"), F.explode("a").alias("x"), "b").select(
        "name", "n", "met", "x", F.explode("b").alias("y")).select(F.xxhash64("x", "y").alias("key"), "name", "n", "met")
    # The set that meets others in the most tables lies in the middle of its copies.
    pivots = materialize(tables.groupBy("key").agg(F.min("name").alias("c"), F.max("name").alias("d"), F.max_by("name", F.struct("met", "name")).alias("pivot"))
                         .where("c < d").select("key", "pivot"))
    lists = materialize(tables.join(pivots, "key").select("key", "name", "n", F.col("n").alias("behind"), "pivot"))
    out = link_groups(docs, sets, lists, size, percent)
    return out.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def banded_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word runs."""
    return banded_groups(spark.read.parquet(f"{root}/documents.parquet"), 4, 80)
