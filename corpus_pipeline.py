"""From raw documents to packed training sequences, in stages that each rest on what the one before kept."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.benchmark_passages import mark_benchmark_passages
from paddock.llm.near_copies import copy_groups
from paddock.llm.packing import pack, read_ranks
from paddock.llm.quality import train_quality, with_score
from paddock.llm.secrets import remove_secrets
from paddock.llm.similar_sets import keep_one_of_each
from paddock.session import materialize


def _with_texts(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the texts that ``change`` makes, and n_chars brought up to date where it exists.

    ``change`` sees the text and the row as it was, so columns may have any names.
    """
    changed = change(docs.select(F.struct("*").alias("row"), "text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, scores under 0.3.

    NULL and empty texts are scored like any other, and equal texts get equal scores.
    """
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("row"), "text")  # whatever the columns are called
    return with_score(rows, model).where("score >= 0.3").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Of rows with the same doc_id and text one stays. Documents without words all stay, and so do
    different texts that share a doc_id or have none.
    """
    return keep_one_of_each(docs, materialize(copy_groups(docs)))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of the benchmark out of the texts; NULL and empty texts and repeated rows stay as they are."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with_texts(docs, lambda rows: mark_benchmark_passages(rows, benchmark, cut=True))


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; NULL and empty texts and repeated rows stay as they are."""
    return _with_texts(docs, remove_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens; a NULL text counts as empty."""
    return pack(docs, read_ranks())


def _long_texts(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with a thousand rows in an Arrow batch, as whole texts take much memory on both sides of it.

    The setting stays, since a stage's rows are computed only when its result is stored.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, sf_dir)
    return run_stage


STAGES = [(name, _long_texts(stage)) for name, stage in [
    ("quality", keep_good),
    ("near_copies", keep_one_of_each_group),
    ("benchmark_passages", cut_benchmark_passages),
    ("secrets", cut_secrets),
    ("packing", pack_sequences),
]]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
