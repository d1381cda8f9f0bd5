import hashlib
import heapq
import random
import re
from collections import defaultdict

from paddock.llm.conversation_repair import DUPLICATE, cheapest_edits, plan_repairs, repair, repair_report


def faults(rows):
    """Rows of one conversation, in order, with their first fault."""
    seen, out = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def search(rows):
    """Cheapest edits by trying all of them in order of cost and letters: (cost, letters, repaired turns)."""
    heap = [(0, "", 0, ())]
    while True:
        cost, letters, i, turns = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in turns)):
            return cost, letters, turns
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, letters + "I", i, (*turns, (role, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, turns))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + extra, letters + "K", i + 1, (*turns, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 2, letters + "R", i + 1, (*turns, (other, text))))


def expected(turns):
    numbers = [n for n, _, _ in turns if n is not None]
    rows = faults([(role, text) for _, role, text in turns])
    initials = [role[:1] for role, _, _ in rows]
    cost, letters, repaired = search(rows)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(f == kind for *_, f in rows) for kind in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def test_equals_a_search_through_all_edits(spark):
    """Invented conversations of up to five turns with odd roles, texts and turn numbers."""
    rnd = random.Random(5)
    told = {}
    for conv in range(150):
        numbers = sorted(rnd.sample(range(-2, 9), rnd.randrange(1, 5)))
        turns = [(n, rnd.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
                  rnd.choice(["Yes.", "No", "Why? \n", "", " \t", "Ü!", "a "])) for n in numbers]
        at = rnd.randrange(len(turns))
        turns[at:at] = [turns[at]] * (rnd.random() < .3)
        if rnd.random() < .2:
            turns[0] = (None, *turns[0][1:])
        told[conv] = turns
    rows = [(conv, *turn, "x") for conv, turns in told.items() for turn in turns]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string")
    ids = spark.range(151).withColumnRenamed("id", "conv_id")
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, ids).collect()}
    assert got.pop(150) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {conv: expected(turns) for conv, turns in told.items()}


def test_repaired_turns(spark):
    """An invented conversation; NULL counts as blank, and a NULL conv_id as a conversation."""
    rows = [(None, 1, "assistant", "Hello."), (None, 2, "user", "Where"), (None, 3, "user", None), (None, None, "system", "Be kind."), (4, 1, None, None)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    plans = plan_repairs(turns)
    assert {r.conv_id: (r.audit, r.cost) for r in plans.collect()} == {None: ("KIKDD", 8), 4: ("D", 3)}
    fixed = defaultdict(list)
    for r in repair(turns, plans).orderBy("place").collect():
        fixed[r.conv_id].append((r.role, r.text))
    assert fixed == {None: [("system", "Be kind."), ("user", ""), ("assistant", "Hello.")]}
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0


def test_long_conversation():
    """Repeated turns are cut out of any length; the pairs around them stay."""
    turn = {"u": 4, "a": 8}
    pairs = bytes([turn["u"], turn["a"], turn["a"] + DUPLICATE]) * 100_000
    letters, cost = cheapest_edits(pairs)
    assert cost == 300_000 and letters == "KKD" * 100_000
