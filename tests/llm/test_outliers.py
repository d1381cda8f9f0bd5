import random

from paddock.llm.outliers import judge_quality


def brute_force(text):
    words, lines = (text or "").encode().split(), [x for x in (text or "").split("\n") if x.encode().split()]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {p for i, r in enumerate(runs) if runs.count(r) > 1 for p in range(i, i + 8)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(twice), len(words) < 20 or 100 * len(twice) > 30 * len(words))


def test_statistics_and_outliers(spark):
    """Invented texts: plain ones, and a few full of symbols or of very long words."""
    rnd = random.Random(9)
    plain = lambda n: "".join(rnd.choice(["sea", "tree", "é", "road", "house", "window"]) + rnd.choice("     \n") for _ in range(n))
    texts = [plain(rnd.randrange(60, 300)) for _ in range(150)]
    junk = [plain(80).replace("e", "#|") for _ in range(4)] + [plain(80).replace(" ", "x") + " " + "long" * 900 for _ in range(4)]
    odd = ["", None, " \n ", "a b c d e f g h " * 5, "one\none\n\none two\x0b", plain(30) + "x y z 1 2 3 4 5 6 x y z 1 2 3 4 5 6"]
    rows = [(i, t, "en", "s", 1.0) for i, t in enumerate(texts + junk + odd)] + [(900, texts[0], None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, x0 double")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: brute_force(t) for i, t, *_ in rows}
    assert all(got[i].kept for i in [*range(150), 900]) and not any(got[i].kept for i in range(150, 158))
    assert judge_quality(docs.limit(0)).count() == 0


def test_small_groups_are_judged_by_wider_ones(spark):
    """Invented texts: sources of a few texts each, one of them in a language of its own, with some full of symbols."""
    rnd = random.Random(5)
    plain = lambda: " ".join(rnd.choice(["sea", "tree", "road", "house", "window"]) for _ in range(rnd.randrange(60, 300)))
    rows = [(i, plain(), "en", f"s{i % 20}") for i in range(200)] + [(i, plain(), "fr", "s") for i in range(200, 205)]
    junk = [(300 + i, plain().replace("e", "#|"), lang, "s") for i, lang in enumerate(["en", "fr"])]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows + junk, "doc_id int, text string, lang string, source string")).collect()}
    assert len(got) == 207 and all(r.distance is not None for r in got.values())
    assert all(got[i].kept for i in range(205)) and not got[300].kept and not got[301].kept
