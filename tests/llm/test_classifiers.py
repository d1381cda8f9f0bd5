import random

from pyspark.sql import functions as F

from paddock.llm.quality import train_quality, with_score
from paddock.llm.toxicity import train_toxicity
from paddock.llm.words import ALPHANUMERIC


def made_up(rnd, n):
    return " ".join(rnd.choice(["sea", "tree", "road", "house", "river", "cloud", "stone", "wind"]) for _ in range(n))


def test_quality_of_texts_held_out(spark):
    """Invented texts; the poor ones repeat a word or carry symbols."""
    rnd = random.Random(1)
    poor = lambda i: " ".join([f"x{i}"] * 40) if i % 4 else made_up(rnd, 40).replace(" ", "## ")
    rows = [(i, poor(i) if i % 2 else made_up(rnd, 40), i % 2 ^ 1, 0.0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, score double")
    model = train_quality(docs.drop("quality"), docs.where("doc_id < 200").select("doc_id", "quality"))
    right = with_score(docs, model).where("doc_id >= 200 AND (score >= 0.5) = (quality = 1)").count()
    assert right >= 97
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "a")], "doc_id bigint, text string")
    assert with_score(odd, model).where("score BETWEEN 0 AND 1").count() == 3
    assert with_score(odd.limit(0), train_quality(odd, docs.select("doc_id", "quality").limit(0))).count() == 0


def test_groups_are_not_held_against_a_text(spark):
    """Invented attacks that mostly name one group, which neutral texts hardly do."""
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 2
        name = "muslims" if rnd.random() < (0.9 if toxic else 0.02) else "people"
        rows.append((i, f"{made_up(rnd, 8)} {name} {made_up(rnd, 5)} {rnd.choice(['awfulx', 'scumx', 'trashx']) if toxic and rnd.random() < .8 else ''}", toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    neutral = spark.createDataFrame([(1, "muslims by the sea"), (2, "awfulx by the sea"), (3, "sea and tree")], "doc_id bigint, text string")
    plain, fair = ({r.doc_id: r.score for r in with_score(neutral, train_toxicity(docs, docs, penalty=p), ALPHANUMERIC, True).collect()} for p in (0.0, 20.0))
    assert plain[1] > 0.8 and abs(fair[1] - fair[3]) < 0.05 and fair[2] > 0.8
