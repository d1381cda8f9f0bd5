import random

from paddock.llm.banded_copies import banded_groups
from tests.llm.test_near_copies import brute_force


def test_finds_groups_of_brute_force(spark):
    """Invented families of texts with more and more changed words."""
    rnd = random.Random(2)
    texts = []
    for n in [5, 8, 12, 20, 30, 60, 120] * 12:
        base = [f"w{rnd.randrange(500)}" for _ in range(n)]
        for copies in range(5):
            copy = list(base)
            for _ in range(rnd.randrange(1 + n // 30)):
                copy[rnd.randrange(n)] = f"w{rnd.randrange(500)}"
            texts.append(" ".join(copy))
    texts += [texts[9]] * 30 + ["", None, " ", "a b", "A b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, kept int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in banded_groups(docs, 4, 80).collect()}
    expected = brute_force(texts, 4, 80)
    assert {i: n for i, (n, _) in got.items()} == {i: n for i, (n, _) in expected.items()}
    # Groups never hold more than linked texts, and fewer than 1 in 100 texts may have missed its group.
    assert all(expected[i][1] == expected[group][1] for i, (_, group) in got.items())
    assert sum(got[i] != expected[i] for i in got) <= len(got) // 100


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "x y"), (3, None)], "doc_id int, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in banded_groups(docs).collect()), key=str)
    assert got == [(2, 2, True), (2, 2, True), (3, 3, True), (None, 2, False)]
    assert banded_groups(docs.limit(0)).count() == 0
