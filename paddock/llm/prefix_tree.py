"""The tree of shared beginnings of conversations, with what each node would save if it were computed once.

Conversations are sorted by their turns, so those that begin alike are neighbours. How many turns
two neighbours share is the depth of an edge between them. Within each partition, edges are
taken from the deepest to the shallowest; each joins the conversations on its two sides, and where two
groups join, their common node branches or ends. Nodes between two such places have one child and the same members.

A partition's tree is complete but for the nodes that the next or the previous partition continues,
at most one for each depth and border. These are added up across partitions: all their
figures are sums or minima, since what a conversation adds follows from the depth of its edge alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize, work_root

NO_ID = (1 << 63) - 1  # stands for a conversation without conv_id, the last one in order
EMPTY = hashlib.sha256(b"").hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = "origin int, depth bigint, conv_id bigint, parent_conv_id bigint, parent_origin int, " + \
    ", ".join(f"{c} bigint" for c in SUMS) + ", ends_sha256 string, ender bigint"


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id and ``path``: two numbers for each turn, a hash and another hash with the text's UTF-8 bytes in its lower half."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    size = F.octet_length(said[1]).cast("bigint")
    turn = F.struct("turn", F.xxhash64(*said).alias("a"), F.shiftleft(F.hash(*said).cast("bigint"), 32).bitwiseOR(size).alias("b"))
    rows = turns.select(F.col("conv_id").cast("bigint"), turn.alias("said"))
    rows = rows.union(conversations.select(F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["said"].dataType)).distinct())
    told = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))  # collect_list leaves out NULL
    return told.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"),
                       F.flatten(F.transform("said", lambda s: F.array(s["a"], s["b"]))).alias("path"))


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition with rows, in order: how many turns its first conversation shares with the one before
    (-1: there is none) and how many all its conversations share."""
    ends = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.orderBy("part")))  # one row per partition

    def shared(one: str, other: str):
        differ = F.array_position(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), False)
        return F.coalesce(F.floor(F.when(differ == 0, F.size(other)).otherwise(differ - 1) / 2), F.lit(-1))

    return {part: (before, inner) for part, before, inner in ends.orderBy("part").select(
        "part", shared("before", "first"), shared("first", "last")).collect()}


@dataclass
class _Sorted:
    """Conversations of one partition in order."""

    ids: np.ndarray
    size: np.ndarray  # turns of each
    start: np.ndarray  # where its turns begin in total
    total: np.ndarray  # bytes of all turns before each
    shared: np.ndarray  # turns shared with the conversation before

    @classmethod
    def of(cls, table: pa.Table, before: int) -> _Sorted:
        paths = table["path"].combine_chunks()
        offsets = paths.offsets.to_numpy().astype(np.int64)
        turns = paths.values.to_numpy()[offsets[0]:offsets[-1]].reshape(-1, 2)
        offsets = (offsets - offsets[0]) // 2
        size, start = np.diff(offsets), offsets[:-1]
        shared = np.minimum(size, np.concatenate([[0], size[:-1]]))
        row = np.repeat(np.arange(len(size)), shared)
        place = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
        differ = np.flatnonzero((turns[start[row] + place] != turns[start[row - 1] + place]).any(axis=1))[::-1]
        shared[row[differ]] = place[differ]  # the first difference is written last
        shared[0] = before
        total = np.concatenate([[0], np.cumsum(turns[:, 1] & 0xFFFFFFFF)])
        return cls(table["conv_id"].to_numpy(), size, start, total, shared)

    def bytes_to(self, row, depth):
        """Bytes of the first ``depth`` turns."""
        return self.total[self.start[row] + depth] - self.total[self.start[row]]


def _chains(told: _Sorted, after: int) -> dict[str, np.ndarray]:
    """Runs of nodes with the same members: depths ``low`` to ``high``, conversations ``first`` to ``last``, and their sums."""
    n = len(told.ids)
    group, first, last, top = list(range(n)), list(range(n)), list(range(n)), told.size.tolist()
    least, leaves = told.ids.tolist(), (np.append(told.shared[1:], after) < told.size).astype(int).tolist()
    saved = [0] * n  # bytes that members share with the member before them
    children: list[list[int]] = [[] for _ in range(n)]
    chains, parents = [], []
    depth_of, bytes_of = told.shared.tolist(), told.bytes_to(np.arange(n), np.maximum(told.shared, 0)).tolist()

    def find(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    def close(x: int, depth: int) -> None:
        """The group's nodes deeper than ``depth`` are complete."""
        if top[x] > depth:
            for child in children[x]:
                parents[child] = len(chains)
            chains.append((depth + 1, top[x], first[x], last[x], least[x], leaves[x], saved[x], len(children[x])))
            parents.append(-1)
            children[x], top[x] = [len(chains) - 1], depth

    for edge in (np.argsort(-told.shared[1:], kind="stable") + 1).tolist():
        a, b = find(edge - 1), find(edge)
        close(a, depth_of[edge])
        close(b, depth_of[edge])
        group[b], last[a], least[a] = a, last[b], min(least[a], least[b])
        leaves[a] += leaves[b]
        saved[a] += saved[b] + bytes_of[edge]
        few, many = sorted((children[a], children[b]), key=len)
        many.extend(few)
        children[a], children[b] = many, []
    close(find(0), -1)
    names = ("low", "high", "first", "last", "least", "leaves", "saved", "children")
    return dict(zip(names, np.array(chains, np.int64).T)) | {"parent": np.array(parents, np.int64)}


def _ends(told: _Sorted, rows: np.ndarray) -> list[np.ndarray]:
    """conv_ids of the conversations equal to each of ``rows``, the first of their kind."""
    same = (told.shared == told.size) & (np.concatenate([[-1], told.size[:-1]]) == told.size)
    same[0] = False
    starts = np.append(np.flatnonzero(~same), len(same))
    return [told.ids[a:b] for a, b in zip(rows, starts[np.searchsorted(starts, rows, "right")])]


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(str(i) for i in ids.tolist() if i != NO_ID).encode()).hexdigest()


def _trees(borders: dict[int, tuple[int, int]]):
    """Nodes of each partition; those with an ``origin`` are parts of a node that begins in that partition."""
    parts, (before, inner) = list(borders), np.array(list(borders.values()), np.int64).reshape(-1, 2).T

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        at = parts.index(table["part"][0].as_py())
        after = int(before[at + 1]) if at + 1 < len(parts) else -1
        told = _Sorted.of(table, int(before[at]))
        chain = _chains(told, after)
        # Where the node of each depth begins that continues into this partition: the last one before that it doesn't span.
        spanned = np.minimum(before, inner)[:at]
        origin_of = np.array([np.flatnonzero(spanned < depth)[-1] for depth in range(int(before[at]) + 1)], np.int64)

        which = np.repeat(np.arange(len(chain["low"])), chain["high"] - chain["low"] + 1)
        bottom = np.concatenate([[True], which[1:] != which[:-1]])
        low, high, first, last, parent = (chain[c][which] for c in ("low", "high", "first", "last", "parent"))
        depth = low + np.arange(len(which)) - np.flatnonzero(bottom)[np.cumsum(bottom) - 1]

        def origin(depth, first, last):
            """Place of the partition where a node begins, -1 for a node of this partition alone."""
            left, right = (first == 0) & (depth <= before[at]), (last == len(told.ids) - 1) & (depth <= after) & (depth >= 0)
            old = origin_of[np.clip(depth, 0, before[at])] if len(origin_of) else -1
            return np.where(left & (depth >= 0), old, np.where(right, at, -1))

        own = origin(depth, first, last)
        up = np.where(bottom, parent, which)
        above = origin(depth - 1, chain["first"][up], chain["last"][up])
        continued = (first == 0) & (depth <= before[at])
        counted = last - first + continued  # members whose nodes a member before them has made
        saved = chain["saved"][which] + np.where(continued, told.bytes_to(0, max(int(before[at]), 0)), 0)
        saved = saved - counted * told.bytes_to(first, np.maximum(depth - 1, 0))
        children = np.where(depth == high, chain["children"][which], 1) - ((first == 0) & (depth < before[at]))

        ending = np.flatnonzero((depth == high) & (told.size[first] == depth))
        ends, enders = np.full(len(which), EMPTY, object), []
        for node, ids in zip(ending, _ends(told, first[ending])):
            if own[node] < 0:
                ends[node] = _digest(ids)
            else:
                enders.append((own[node], depth[node], ids))
        columns = [pa.array(own, pa.int32(), mask=own < 0), pa.array(depth), pa.array(chain["least"][which]),
                   pa.array(chain["least"][up], mask=(above >= 0) | (depth == 0)), pa.array(above, pa.int32(), mask=above < 0),
                   *[pa.array(c, pa.int64()) for c in (last - first + 1, children, chain["leaves"][which], saved)],
                   pa.array(ends, pa.string()), pa.nulls(len(which), pa.int64())]
        names = [field.split()[0] for field in _NODES.split(", ")]
        yield pa.record_batch(columns, names)
        for begun, deep, ids in enders:
            given = {"origin": pa.array(np.full(len(ids), begun, np.int32)), "depth": pa.array(np.full(len(ids), deep, np.int64)), "ender": pa.array(ids)}
            yield pa.record_batch([given.get(c, pa.nulls(len(ids), column.type)) for c, column in zip(names, columns)], names)
    return rows


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the conv_ids that end in each node, which arrive in order."""
    node, state, done = None, None, []
    for batch in batches:
        for origin, depth, ender in zip(*(batch[c].to_pylist() for c in ("origin", "depth", "ender"))):
            if (origin, depth) != node:
                done += [(*node, state.hexdigest())] if node else []
                node, state, text = (origin, depth), hashlib.sha256(), ""
            if ender != NO_ID:
                state.update(f"{text}{ender}".encode())
                text = ","
    done += [(*node, state.hexdigest())] if node else []
    columns = list(zip(*done)) or [()] * 3
    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.string()))], ["origin", "depth", "ends"])


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node: a distinct sequence of first turns (role and text) of the conversations.

    ``turns`` has conv_id, turn, role and text; turns go by their number, NULL first, and a NULL role or text
    is empty. ``conversations`` lists the conv_ids, those without turns included. The root has
    depth 0. A node goes by its smallest member ``conv_id`` and its ``depth``; ``saved_tokens`` is what its subtree
    repeats, in bytes of text. Equal conversations all end in one node. A conversation's turns are held as 16 bytes each, and a partition of
    conversations at a time. A NULL conv_id counts as one conversation, the last in order, and is left out of digests.
    """
    work_root(turns.sparkSession)
    told = materialize(_sequences(turns, conversations))
    ordered = told.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    borders = _borders(ordered)
    nodes = materialize(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_trees(borders), _NODES))

    continued = nodes.where("origin IS NOT NULL AND ender IS NULL").groupBy("origin", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_origin").alias("parent_origin"), *[F.sum(c).alias(c) for c in SUMS])
    enders = nodes.where("ender IS NOT NULL").select("origin", "depth", "ender").repartition("origin", "depth")
    digests = enders.sortWithinPartitions("origin", "depth", "ender").mapInArrow(_joined_digests, "origin int, depth bigint, ends string")
    continued = materialize(continued.join(digests, ["origin", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(EMPTY))))

    columns = ["conv_id", "depth", "parent_conv_id", "parent_origin", *SUMS, "ends_sha256"]
    every = nodes.where("origin IS NULL").select(columns).union(
        continued.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(columns))
    above = continued.select(F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    known = lambda c: F.nullif(c, F.lit(NO_ID))
    return every.join(above, ["parent_origin", "depth"], "left").select(
        known(F.col("conv_id")).alias("conv_id"), "depth", known(F.coalesce("parent_conv_id", "above")).alias("parent_conv_id"), *SUMS, "ends_sha256")
