import hashlib
import random

import pytest

from paddock.llm.prefix_tree import prefix_tree


def brute_force(told):
    """Every node of {conv_id: turns}, by looking at all beginnings."""
    begun = {}
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            begun.setdefault(tuple(turns[:depth]), []).append(conv)
    out = {}
    for node, members in begun.items():
        below = [n for n in begun if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        ends = ",".join(str(c) for c in sorted(members) if len(told[c]) == len(node))
        out[min(members), len(node)] = (
            min(begun[node[:-1]]) if node else None, len(members), len(children), len(leaves),
            sum((len(begun[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.fixture
def many_partitions(spark):
    """Keep small partitions apart, so that most nodes cross a border."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield spark
    spark.conf.set(name, "true")


@pytest.mark.parametrize("seed,convs,words", [(1, 60, 2), (2, 200, 3), (3, 40, 1), (4, 3, 2), (5, 120, 8)])
def test_equals_brute_force(many_partitions, seed, convs, words):
    """Invented conversations of few different turns: many are equal, or one begins like the other."""
    rnd = random.Random(seed)
    told = {c * 7 % 1009: [(rnd.choice("ua"), "ü" * rnd.randrange(words)) for _ in range(rnd.randrange(7))] for c in range(convs)}
    rows = [(c, n, *turn, 1) for c, turns in told.items() for n, turn in enumerate(turns)]
    rnd.shuffle(rows)
    spark = many_partitions
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth int")
    got = prefix_tree(turns, spark.createDataFrame([(c,) for c in told], "conv_id bigint")).collect()
    assert {(r.conv_id, r.depth): tuple(r[2:]) for r in got} == brute_force(told)
    assert len(got) == len(brute_force(told))


def test_odd_tables(spark):
    """A NULL role or text is empty, a NULL conv_id is one conversation."""
    turns = spark.createDataFrame([(1, None, None, "a"), (1, 2, "u", None), (None, 0, "", "a")], "conv_id int, turn int, role string, text string")
    got = sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.saved_tokens) for r in prefix_tree(turns, turns).collect()), key=str)
    assert got == [(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 1, 0)]
    assert prefix_tree(turns.limit(0), turns.limit(0)).count() == 0
