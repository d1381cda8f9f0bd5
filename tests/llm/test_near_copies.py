import random

from paddock.llm import similar_sets
from paddock.llm.near_copies import _named, near_copies
from paddock.llm.similar_sets import bit_table, on_set_bits
from paddock.session import materialize


def brute_force(texts, size, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().encode().split()
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_equals_brute_force(spark):
    """Invented families of texts with more and more changed words, many near the threshold."""
    rnd = random.Random(8)
    fresh = lambda n: [f"w{rnd.randrange(300)}" for _ in range(n)]
    texts = []
    for n in (3, 4, 8, 9, 10, 12, 15, 20, 25, 40, 60, 90, 150, 400):
        for _ in range(4):
            base = fresh(n)
            for _ in range(9):
                copy = list(base)
                for _ in range(rnd.randrange(0, 2 + n // 25)):
                    at = rnd.choice([0, len(copy) - 1, rnd.randrange(len(copy))])
                    copy[at:at + rnd.randrange(2)] = fresh(rnd.randrange(2))
                    copy = copy or fresh(1)
                texts.append(" ".join(copy).upper() if rnd.random() < .2 else " ".join(copy))
                base = copy if rnd.random() < .3 else base
    texts += [texts[5]] * 20 + ["", None, " ", "a b", "A b"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, name string")
    for size, percent in ((4, 85), (3, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, size, percent).collect()}
        assert got == brute_force(texts, size, percent)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id bigint, text string")
    assert sorted(((r.doc_id, r.component_id) for r in near_copies(docs).collect()), key=str) == [(2, 2), (2, 2), (3, 3), (None, 2)]
    assert near_copies(docs.limit(0)).count() == 0


def test_rows_that_no_pair_needs_are_left_out_before_a_shuffle(spark):
    keys = spark.range(5000).selectExpr("xxhash64(id) AS key")
    table = bit_table(keys.where("key % 10 = 0"))
    left = on_set_bits(keys.toArrow().combine_chunks().to_batches()[0], table)["key"].to_pylist()
    wanted = {r.key for r in keys.where("key % 10 = 0").collect()}
    assert wanted <= set(left) and len(left) < len(wanted) + 50


def test_texts_that_met_by_chance_are_not_read_again(spark, monkeypatch):
    """Twelve made-up texts and a near copy of one, all on one list."""
    rnd = random.Random(4)
    texts = [[f"w{rnd.randrange(10 ** 6)}" for _ in range(600)] for _ in range(12)]
    texts.append(texts[3][:-1])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    sets, compared = similar_sets.text_sets(docs, _named(5)), []

    def counted(df):
        df = materialize(df)
        compared.append(df.count() if df.columns == ["a", "b", "same"] else 0)
        return df

    monkeypatch.setattr(similar_sets, "materialize", counted)
    pivot = sets.where("doc_id = 7").first().name
    lists = sets.selectExpr("1L AS key", "name", "n", "n AS behind", f"{pivot}L AS pivot")
    got = {r.doc_id: r.component_id for r in similar_sets.link_groups(docs, sets, lists, 5, 80).collect()}
    assert got == {**{i: i for i in range(12)}, 12: 3} and sum(compared) == 1
