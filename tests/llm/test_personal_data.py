import random
import re

from pyspark.sql import functions as F

from paddock.llm.personal_data import _spread, find_personal_data, remove_personal_data
from paddock.llm.spans import written

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def right(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return True


def made_up_texts():
    """Invented fragments in random order; the card numbers are published test numbers."""
    rnd = random.Random(4)
    parts = ["a.b", "@", "x-y.org", "_", " ", "\n", "é", "😀", "12", "255", "256", "007", ".", "1.2.3.4", "+", "+1 (555) 010-9999", "(", "-",
             "4111 1111 1111 1111", "5500-0000-0000-0004", "4111111111111112", "bob@mail.example.com", ", "]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 30))) for _ in range(400)] + ["", None]


def test_forms_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = dict(find_personal_data(docs).select("doc_id", written(F.col("base"))).collect())
    assert got == {i: ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items()
                               for m in re.finditer(p, t or "") if right(k, m[0])) for i, t in enumerate(texts)}


def test_telling_words_and_odd_rows(spark):
    """Invented people: 'Zuckmayer' stands beside one address in several texts, 'the' and 'from' everywhere."""
    rnd = random.Random(1)
    fill = lambda: " ".join(rnd.choice(["the", "a", "of", "sea", "tree", "from"]) for _ in range(40))
    texts = [f"{fill()} the Zuckmayer wrote{i} from z@mail.example.com {fill()}" for i in range(5)] + [fill() for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "y"), (0, texts[0], "z")],
                                 "doc_id bigint, text string, terms string")
    cut = {(r.doc_id, r.terms): r.text for r in remove_personal_data(docs).collect()}
    assert len(cut) == 47 and cut[None, "y"] is None and cut[0, "z"] == cut[0, "x"]
    for i in range(5):
        assert cut[i, "x"] == texts[i].replace("Zuckmayer", "<term>").replace("z@mail.example.com", "<email>")
    assert cut[9, "x"] == texts[9]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_telling_words_are_found_in_copies_and_everywhere(spark):
    """Invented people: 'Zuckmayer' stands beside one address, in passages of which one is copied many times."""
    rnd = random.Random(2)
    fill = lambda n=40: " ".join(rnd.choice(["the", "and", "off", "sea", "tree", "from"]) for _ in range(n))
    beside = [f"Zuckmayer {i} z@mail.example.com {fill()}" for i in range(4)] + [f"{fill()} z@mail.example.com Zuckmayer"]
    far = f"{beside[0]} {fill(60)} (Zuckmayer), {fill()}"
    texts = [*beside, far, f"{fill()} Zuckmayer."] + [beside[1]] * 300 + [fill() for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in remove_personal_data(docs).collect()}
    assert got == {i: t.replace("Zuckmayer", "<term>").replace("z@mail.example.com", "<email>") for i, t in enumerate(texts)}


def test_a_frequent_word_is_one_row_however_many_texts_have_it(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('Common word ', id + 1000, ' common') AS text")
    spread = _spread(docs.union(docs))
    assert [tuple(r) for r in spread.where("n_word > 1").orderBy("word").collect()] == [("common", 200), ("word", 200)]
