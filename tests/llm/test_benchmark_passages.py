import random
import re

import numpy as np

from paddock.llm.benchmark_passages import mark_benchmark_passages
from paddock.llm.fm_index import FMIndex


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for a in range(max(len(w) - window, 0) + 1) if w else []:
            part = w[a:a + window]
            for p in range(len(own) - len(part) + 1):
                if own[p:p + len(part)] == part:
                    hit.update(range(p, p + len(part)))
                    found.add(str(item))
    return len(own), sorted(hit), sorted(found)


def test_index_finds_every_place():
    rnd = np.random.default_rng(1)
    text = rnd.integers(0, 4, 500)
    index, phrases = FMIndex(text), rnd.integers(1, 6, (60, 3))
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high):
        assert sorted(index.locate(np.arange(a, b))) == [i for i in range(498) if (text[i:i + 3] == phrase).all()]


def test_equals_brute_force_in_one_and_many_blocks(spark):
    """Invented texts over few words, so that phrases recur, overlap and repeat."""
    rnd = random.Random(6)
    make = lambda n: "".join(rnd.choice(["Sea", "sea", "sky", "é1", "X"]) + rnd.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(i, make(rnd.randrange(1, 9))) for i in range(25)] + [(90, None), (91, " .. "), (92, items_text := make(7)), (93, items_text)]
    texts = [make(rnd.randrange(0, 60)) for _ in range(150)] + [None, "", "...", "unknown words only"] + [t for _, t in items]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = {i: brute_force(t, items, 5) for i, t in enumerate(texts)}
    for size in (1 << 20, 200):
        got = {r.doc_id: (r._n_words, [k for s in r._spans for k in range(s.start, s.end)], r._items)
               for r in mark_benchmark_passages(docs, benchmark, 5, block_bytes=size).collect()}
        assert got == expected


def test_cut_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, "Before: one TWO three, after"), (1, "one two"), (None, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id bigint, text string")
    cut = mark_benchmark_passages(docs, benchmark, 3, cut=True)
    assert [r.text for r in cut.collect()] == ["Before: , after", "one two", None]
    assert mark_benchmark_passages(docs, benchmark.limit(0)).where("size(_items) > 0").count() == 0
    assert mark_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_cut_does_not_depend_on_blocks(spark):
    """Invented items whose passages overlap in the text."""
    words = [f"w{i}" for i in range(60)]
    items = spark.createDataFrame([(i, " ".join(words[i:i + 14])) for i in range(5, 40, 7)], "item_id int, text string")
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "none of them"), (3, None)], "doc_id int, text string")
    one, many = (sorted(map(str, mark_benchmark_passages(docs, items, cut=True, block_bytes=b).collect())) for b in (1 << 20, 40))
    assert one == many and "w4  w47" in one[0]
