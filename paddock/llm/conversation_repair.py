"""Mend conversations whose speakers no longer take turns, with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and
an assistant's turn. Edits go through the turns in order:

    Keep    0, for a turn that may stand where it is
    Rerole  2, the turn is given to the user or the assistant
    Delete  3, the only way for blank and repeated turns
    Insert  2, an empty turn of the user or the assistant, anywhere

A truncated turn that stays costs 1 more. Of equally cheap repairs, the one whose edits'
initials come first in ASCII order is taken.

Costs are found from the end of a conversation: a vector holds the cost of the rest for each
speaker that came last. Vectors are kept only at checkpoints, about as many as the square root
of the turns; on the way forward, the vectors of one block at a time are computed again. What
grows with a conversation in a task is one letter per turn, as in the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

#: Speakers by initial; a turn's code is 4 times the place of its speaker here, plus its fault.
INITIALS = "sua"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

# Who came last: nobody, the system, the user, the assistant. Then who must follow, and the cost of closing the last pair.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWER = (USER, USER, ASSISTANT, USER)
CLOSING = (0, 4, 2, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _choices(code: int, last: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn after ``last``: initial, cost, who came last then. In ASCII order."""
    speaker, fault = code // 4 + 1, code % 4
    yield "D", 3, last
    if fault in (FINE, TRUNCATED):
        extra = int(fault == TRUNCATED)
        if speaker == FOLLOWER[last] or (speaker == SYSTEM and last == NOBODY):
            yield "K", extra, speaker
        yield "R", 2 + extra, FOLLOWER[last]


@lru_cache(maxsize=None)
def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from a turn on, given the costs ``after`` it."""
    cost = [min(c + after[then] for _, c, then in _choices(code, last)) for last in range(4)]
    for _ in range(3):  # inserted turns lead from one state to the next
        cost = [min(c, 2 + cost[FOLLOWER[last]]) for last, c in enumerate(cost)]
    return tuple(cost)


@lru_cache(maxsize=None)
def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs above the least one: few different vectors remain, however long the conversation."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def _edits(code: int, after: tuple[int, ...], last: int) -> tuple[str, int, int]:
    """The ASCII-least cheapest edits up to and with a turn, their cost, and who came last then."""
    before, letters, spent = _before(code, after), "", 0
    while True:
        tight = {letter: (cost, then) for letter, cost, then in _choices(code, last) if cost + after[then] == before[last]}
        if before[last] == 2 + before[FOLLOWER[last]]:
            tight["I"] = (2, FOLLOWER[last])
        letter = min(tight)
        cost, last = tight[letter]
        letters, spent = letters + letter, spent + cost
        if letter != "I":
            return letters, spent, last


def cheapest_edits(codes: bytes) -> tuple[str, int]:
    """Initials and total cost of the edits that repair turns with these codes."""
    size = isqrt(len(codes)) + 1
    starts = range(0, len(codes), size)
    costs, checkpoints = CLOSING, []
    for start in reversed(starts):
        checkpoints.append(costs)
        for code in reversed(codes[start:start + size]):
            costs = _level(_before(code, costs))
    letters, total, last = [], 0, NOBODY
    for start in starts:
        block, after = codes[start:start + size], [checkpoints.pop()]
        for code in reversed(block[1:]):
            after.append(_level(_before(code, after[-1])))
        for code in block:
            edits, cost, last = _edits(code, after.pop(), last)
            letters.append(edits)
            total += cost
    return "".join(letters) + "I" * (CLOSING[last] // 2), total + CLOSING[last]


class _Turns:
    """What is known of one conversation while its turns pass by in order."""

    def __init__(self, conv_id):
        self.conv_id, self.codes, self.first, self.last, self.distinct = conv_id, bytearray(), None, None, 0

    def add(self, turn, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

    def report(self) -> tuple:
        faults, speakers = [c % 4 for c in self.codes], [c // 4 + 1 for c in self.codes]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
        illegal = sum(pair not in legal for pair in zip(speakers, speakers[1:]))
        audit, cost = cheapest_edits(bytes(self.codes))
        return self.conv_id, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation; turns arrive in order."""
    current = None

    def table(reports: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*reports)) or [()] * (len(COUNTS) + 2)
        kinds = [ids, *[pa.int64()] * len(COUNTS), pa.string()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", *COUNTS, "audit"])

    for batch in batches:
        ids, done = batch.schema.field("conv_id").type, []
        for conv_id, turn, code in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "code"))):
            if current is None or conv_id != current.conv_id:
                done += [current.report()] if current else []
                current = _Turns(conv_id)
            current.add(turn, code)
        yield table(done)
    if current:
        yield table([current.report()])


def _said(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts as one space, and a digest that orders those of one turn number."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.unhex(F.md5(text)).alias("digest"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and their cost for each conversation in ``turns`` (conv_id, turn, role, text).

    Turns go by their number, NULL first; those that share one go by role and a digest of the
    text. A turn's first fault counts: ``blank``, ``duplicate`` (role and text were there before)
    or ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``gaps`` are missing turn numbers,
    ``illegal`` neighbours that don't take turns, ``audit`` the initials of the edits. A NULL role
    or text counts as a space, a NULL conv_id as a conversation, and other columns are ignored.
    """
    space = r"[\x20\x09-\x0D]"
    narrow = _said(turns).select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "digest",
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(~F.col("text").rlike(rf"[.!?]{space}*\z"), TRUNCATED)
        .otherwise(FINE).alias("fault")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = F.when((F.col("seen") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    speaker = F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1
    speaker = F.when(F.col("role") == "", len(INITIALS)).when(speaker < 0, len(INITIALS)).otherwise(speaker)
    ordered = narrow.withColumn("seen", seen).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "digest", "seen").select("conv_id", "turn", (4 * speaker + fault).alias("code"))
    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    return ordered.mapInArrow(_planned, f"conv_id {dict(turns.dtypes)['conv_id']}, {counts}, audit string")


class _Editor:
    """Applies the edits of one conversation after the other to turns that arrive in order."""

    def __init__(self):
        self.done = []
        self.begin(None, "")

    def begin(self, conv_id, audit: str) -> None:
        self.conv_id, self.letters, self.last, self.place = conv_id, iter(audit), NOBODY, 0

    def put(self, role: str, text: str) -> None:
        self.done.append((self.conv_id, self.place, role, text))
        self.place += 1

    def insert(self) -> str | None:
        """Add the turns missing here; returns the initial of the edit that follows."""
        for letter in self.letters:
            if letter != "I":
                return letter
            self.last = FOLLOWER[self.last]
            self.put(ROLES[self.last], "")
        return None

    def turn(self, role: str, text: str) -> None:
        letter = self.insert()
        if letter != "D":
            self.last = SYSTEM if letter == "K" and role[0] == "s" else FOLLOWER[self.last]
            self.put(role if letter == "K" else ROLES[self.last], text)

    def table(self, ids: pa.DataType) -> pa.RecordBatch:
        columns, self.done = list(zip(*self.done)) or [()] * 4, []
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (ids, pa.int64(), pa.string(), pa.string()))],
                               ["conv_id", "place", "role", "text"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation arrives as its edits and then its turns in order."""
    editor, ids = _Editor(), None
    for batch in batches:
        ids = batch.schema.field("conv_id").type
        for conv_id, is_turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
            if is_turn:
                editor.turn(role, text)
            else:
                editor.insert()  # what the conversation before lacks at its end
                editor.begin(conv_id, text)
        yield editor.table(ids)
    if ids is not None:
        editor.insert()
        yield editor.table(ids)


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text), those of a conversation in order in one partition.

    ``plans`` is the result of ``plan_repairs`` for the same turns. Texts pass by one batch
    after the other, so a long conversation needs no more memory than a short one but for its audit.
    """
    nothing = F.lit(None)
    edits = plans.select("conv_id", F.lit(False).alias("is_turn"), nothing.cast("bigint").alias("turn"), nothing.cast("string").alias("role"),
                         F.col("audit").alias("text"), nothing.cast("binary").alias("digest"))
    both = edits.union(_said(turns).select("conv_id", F.lit(True), F.col("turn").cast("bigint"), "role", "text", "digest"))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest")
    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(
        _edited, f"conv_id {dict(turns.dtypes)['conv_id']}, place bigint, role string, text string")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines."""
    state, conv, ids = None, None, None
    for batch in batches:
        ids, done = batch.schema.field("conv_id").type, []
        for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
            line = f"{role}:{text}".encode()
            if place == 0:
                done += [(conv, state.hexdigest())] if state else []
                state, conv = hashlib.sha256(line), conv_id
            else:
                state.update(b"\n" + line)
        yield pa.record_batch([pa.array([c for c, _ in done], ids), pa.array([h for _, h in done], pa.string())], ["conv_id", "digest"])
    if state:
        yield pa.record_batch([pa.array([conv], ids), pa.array([state.hexdigest()])], ["conv_id", "digest"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired turns for every conv_id in ``conversations``.

    A conversation without turns has no faults and no edits, and its repaired form is empty.
    """
    plans = materialize(plan_repairs(turns))
    digests = repair(turns, plans).mapInArrow(_digested, f"conv_id {dict(turns.dtypes)['conv_id']}, digest string")
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    out = every.join(plans, F.expr("id <=> conv_id"), "left").drop("conv_id").join(digests, F.expr("id <=> conv_id"), "left")
    return out.select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in COUNTS],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
