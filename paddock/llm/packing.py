"""Packing of tokenised documents into training sequences of a fixed length.

Groups of pieces are packed on their own, each by best fit, largest piece first. What a
group leaves badly filled becomes items of a next, smaller set of groups, and so on in a
tree, until one group is left.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECE = "doc_id {}, piece int, start bigint, length bigint, ids_crc32 bigint"


def _pieces(ranks: bytes, size: int, end: int):
    """Tokenise texts, end each with the id ``end`` and cut them into pieces of at most ``size`` ids."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        coder = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        for batch in batches:
            found = []
            for row, text in enumerate(batch["text"]):
                ids = np.array([*coder.encode(text.as_py() or "", allowed_special="all"), end], "<u4")
                first = (len(ids) - 1) % size + 1
                cuts = [0, *range(first, len(ids) + 1, size)]
                found += [(row, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, *rest = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.record_batch([batch["doc_id"].take(pa.array(row)), pa.array(rest[0].astype(np.int32)), *map(pa.array, rest[1:])],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])
    return rows


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: largest first, each into the fullest bin that can take it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(size + 1)]  # bins by the room they have left
    some, n = 0, 0  # bit r of some: there are bins with room r
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fits = some >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            which = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, which, n = size, n, n + 1
        bins[i], offsets[i] = which, size - left
        room[left - length].append(which)
        some |= 1 << (left - length)
    return bins, offsets


def _packed(size: int, nearly_full: int, handed_on: int):
    """Pack one group of items; mark the bins that it hands on.

    Two bins that are at most half full would share one, so a group ends with at most one
    such bin. Later rounds therefore can only add one item per group to what this one
    hands on, and its ``handed_on`` emptiest bins, as many as there are groups, are enough.
    """
    def rows(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        length = table["length"].to_numpy()
        bins, offset = best_fit(length, size)
        used = np.bincount(bins, length).astype(np.int64)
        first = np.full(len(used), np.iinfo(np.int64).max)
        np.minimum.at(first, bins, table["item"].to_numpy())
        open_bin = np.zeros(len(used), bool)
        open_bin[np.argsort(used, kind="stable")[:handed_on]] = True
        open_bin &= used < nearly_full
        return pa.table({"item": table["item"], "bin": first[bins], "at": offset, "used": used[bins], "open": open_bin[bins]})
    return rows


def pack(docs: DataFrame, ranks: bytes, size: int = 1024, end: int = 2, nearly_full: float = 0.99,
         group_items: int = 100_000, merge: int = 8) -> DataFrame:
    """Pack the texts into sequences of at most ``size`` token ids; returns one row per piece.

    ``ranks`` is the content of a byte-pair rank file. Only documents longer than ``size``
    are cut, and only their first piece may be shorter. Columns: doc_id, piece, start (ids
    of the document before the piece), length, ids_crc32, sequence_id and offset. A NULL or
    empty text is one piece that holds ``end``; rows that repeat are packed each.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(ranks)  # a vocabulary file, about 1 MB
    cut = docs.select("doc_id", "text").mapInArrow(lambda batches: _pieces(ranks.value, size, end)(batches),
                                                   PIECE.format(dict(docs.dtypes)["doc_id"]))
    pieces = materialize(cut.withColumn("item", F.monotonically_increasing_id()))
    items = pieces.where(F.col("length") < size).select("item", "length")
    groups = -(-items.count() // group_items) or 1
    items = items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups)))
    placed = None
    while True:
        packed = materialize(items.groupBy("group").applyInArrow(
            _packed(size, int(size * nearly_full), groups if groups > 1 else 0), "item bigint, bin bigint, at bigint, used bigint, open boolean"))
        if placed is None:
            placed = packed.select("item", "bin", "at")
        else:  # the bins of earlier rounds were this round's items
            moved = packed.select(F.col("item").alias("bin"), F.col("bin").alias("outer"), F.col("at").alias("shift"))
            placed = placed.join(moved, "bin", "left").select(
                "item", F.coalesce("outer", "bin").alias("bin"), (F.col("at") + F.coalesce("shift", F.lit(0))).alias("at"))
        if groups == 1:
            break
        groups = -(-groups // merge)
        items = (packed.where("open").select(F.col("bin").alias("item"), F.col("used").alias("length")).distinct()
                 .withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups))))
    return pieces.join(placed, "item", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("bin", "item").alias("sequence_id"),
        F.coalesce("at", F.lit(0)).cast("long").alias("offset"))


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-pair ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 token ids."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), read_ranks())
