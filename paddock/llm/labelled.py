"""A bounded sample of labelled documents as hashed features, for models that are fitted in one process."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import NOT_SPACE, Words, batch_words

Features = Callable[[Words, int], tuple[np.ndarray, np.ndarray]]


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, features: Features, most: int,
                      is_word: np.ndarray = NOT_SPACE, lower: bool = False) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, feature buckets and their shares for about ``most`` documents that ``labels`` (doc_id, ``label``) covers.

    The sample follows from the ids alone. Tasks compute the features; only these come back.
    """
    known = labels.where(f"doc_id IS NOT NULL AND {label} IS NOT NULL").groupBy("doc_id").agg(F.max(label).alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch_words(batch["text"], is_word, lower):
                found = [features(words, k) for k in range(len(words.rows))]
                old = batch.slice(words.rows.start, len(words.rows))
                yield pa.record_batch([old["doc_id"], old["label"], pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
                                       pa.array([s.astype(np.float32) for _, s in found], pa.list_(pa.float32()))],
                                      ["doc_id", "label", "features", "shares"])

    table = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most about ``most`` ids
             .mapInArrow(rows, f"doc_id {dict(docs.dtypes)['doc_id']}, label int, features array<int>, shares array<float>")
             .toArrow())
    # Put in order by reference: the features are most of what this process holds, and sorting the table would copy them.
    return [(table["label"][i].as_py(), np.asarray(table["features"][i].values), np.asarray(table["shares"][i].values))
            for i in pc.sort_indices(table["doc_id"]).to_pylist()]
