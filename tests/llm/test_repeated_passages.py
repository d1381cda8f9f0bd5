import random

from paddock.llm.repeated_passages import COVER, PERIOD, cut_repeated_passages


def brute_force(rows, window):
    """Word by word, straight from the definition."""
    earliest = {}
    words = {i: (t or "").encode().split() for i, t in rows}
    for i, w in sorted(words.items()):
        for p in range(len(w) - window + 1):
            earliest.setdefault(tuple(w[p:p + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - window + 1):
            if earliest[tuple(w[p:p + window])] < i:
                gone.update(range(p, p + window))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def made_up_rows():
    """Invented texts: shared passages at every alignment, copies, runs of one word, odd rows."""
    rnd = random.Random(5)
    fresh = lambda n: [f"w{rnd.randrange(10**6)}é" for _ in range(n)]
    passage, rows = fresh(90), []
    for i in range(60):
        a = rnd.randrange(0, 45)
        rows.append(fresh(rnd.randrange(0, 70)) + passage[a:a + rnd.randrange(40, 90)] + fresh(rnd.randrange(0, 70)))
    rows += [rows[3], rows[3], rows[7][:-1] + ["x"], ["same"] * 130, ["same"] * 60, fresh(49), []]
    texts = [" ".join(r) for r in rows] + [None, " \n\t ", "a b c " * 60, "\x0b".join(rows[5])]
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_cover_has_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id bigint, text string, hits string, copy string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in cut_repeated_passages(docs.repartition(5)).collect()}
    assert found == brute_force(rows, 50)


def test_odd_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert cut_repeated_passages(docs).count() == 0
    text = " ".join(map(str, range(80)))
    repeated = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id bigint, text string")
    assert sorted((r.doc_id or -1, r.n_removed) for r in cut_repeated_passages(repeated).collect()) == [
        (-1, 0), (4, 0), (4, 0), (9, 80)]
