import numpy as np
import pyarrow as pa

from paddock.llm.labelled import labelled_features


def test_features_are_not_copied_to_put_them_in_order(spark):
    """Made-up texts with large features, whose ids arrive out of order."""
    docs = spark.createDataFrame([(i * 7 % 40, f"text {i}") for i in range(40)], "doc_id bigint, text string").repartition(4)
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS good")
    wide = lambda words, k: (np.arange(100_000), np.full(100_000, .5))
    usual, counted = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(counted)
    try:
        rows = labelled_features(docs, labels, "good", wide, 1000)
    finally:
        pa.set_memory_pool(usual)
    size = sum(f.nbytes + s.nbytes for _, f, s in rows)
    assert [label for label, _, _ in rows] == [i % 2 for i in range(40)] and size == 40 * 800_000
    assert counted.max_memory() < size
