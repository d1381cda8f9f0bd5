import os

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, small_root):
    """Columns that the operators use themselves keep their values."""
    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    for name in ("score", "kept", "_row", "_spans", "rows", "copy"):
        docs = docs.withColumn(name, F.lit(777))
    known, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, small_root))
        assert docs.columns == columns and 0.5 * known < docs.count() <= known, name
        assert docs.where("score <> 777 OR kept <> 777 OR _row <> 777 OR _spans <> 777 OR rows <> 777 OR copy <> 777").count() == 0, name
        assert docs.where("n_chars <> length(text)").count() == 0, name
    packed = corpus_pipeline.pack_sequences(spark, docs, small_root)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_do_their_work(spark, tmp_path):
    """Made-up documents with a made-up credential, a passage of an invented benchmark, and shared or missing ids."""
    passage = "the quick brown fox jumps over the lazy dog near the old stone bridge"
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    words = lambda start: " ".join(f"w{n}" for n in range(start, start + 30))
    rows = [(7, words(0)), (7, words(100)), (None, words(200)), (None, words(300)), (8, words(0)), (7, words(0)), (9, None), (9, None),
            (10, f"before {passage} after"), (11, "password=abcdefabcdefabcdef here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    stages, root = dict(corpus_pipeline.STAGES), str(tmp_path)
    kept = stages["near_copies"](spark, docs, root)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([r for i, r in enumerate(rows) if i not in (4, 5)], key=str)
    clean = stages["benchmark_passages"](spark, docs, root)
    assert [r.text.split() for r in clean.where("doc_id = 10").collect()] == [["before", "after"]]
    assert {r.text for r in stages["secrets"](spark, docs, root).where("doc_id = 11").collect()} == {"<assign> here"}
    assert clean.where("doc_id < 10 OR doc_id IS NULL").exceptAll(docs).count() == 0


def test_stages_see_at_most_a_thousand_texts_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"id": [len(batch)]})
    stage = corpus_pipeline._long_texts(lambda spark, docs, sf_dir: docs.mapInArrow(sizes, "id bigint"))
    assert {r.id for r in stage(spark, spark.range(0, 3000, 1, 1), "").collect()} == {1000}
