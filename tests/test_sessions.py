"""Qualifying and practice documents: publishing the stored rows as JSON arrays and reading
them back gives the same rows (a file's modification time becomes captured_at)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.operators.sessions import check_documents, practice_rows, qualifying_rows
from paddock.sources.sessions import PRACTICE_FIELDS, read_practice, read_qualifying
from paddock.sources.tables import read_table


def _publish(df, keys, fields, out):
    """One JSON array per key folder, as the documents are published."""
    docs = df.groupBy(*keys).agg(F.to_json(F.collect_list(F.struct(*fields))).alias("value"))
    docs.write.partitionBy(*keys).text(out)


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_qualifying_round_trip(spark, request, folder):
    root = request.getfixturevalue(folder)
    stored = read_table(spark, root, "qualifying_entries")
    out = tempfile.mkdtemp(prefix="paddock-qual-") + "/docs"
    _publish(stored, ["race_id"], ["position", "driver_id", "qualifying_round"], out)
    got = read_qualifying(spark, out)
    assert got.columns == stored.columns
    assert got.where(F.col("captured_at").isNull()).count() == 0
    cols = ["race_id", "position", "driver_id", "qualifying_round"]
    assert _bag(got.select(*cols)) == _bag(stored.select(*cols))


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_practice_round_trip(spark, request, folder):
    root = request.getfixturevalue(folder)
    stored = read_table(spark, root, "practice_laps")
    out = tempfile.mkdtemp(prefix="paddock-practice-") + "/docs"
    renamed = stored.select("year", "series_id", "race_id", "session",
                            *[F.col(dst).alias(src) for src, dst in PRACTICE_FIELDS.items()])
    _publish(renamed, ["year", "series_id", "race_id", "session"], list(PRACTICE_FIELDS), out)
    got = read_practice(spark, out)
    assert got.columns == stored.columns
    cols = [c for c in stored.columns if c != "captured_at"]
    assert _bag(got.select(*cols)) == _bag(stored.select(*cols))
    # A read of one season prunes to its folders.
    year = stored.agg(F.min("year")).first()[0]
    plan = got.where(F.col("year") == year)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_only_whole_arrays_of_objects_are_documents(spark):
    """Made-up bodies as failed downloads and other services leave them."""
    good = ['[{"position": 1}]', ' [ {"position":2} , {} ]\n']
    bad = [None, "", "[]", "{}", "[{}", "[1]", "[{}, null]", "null", "<html>[{}]</html>", '[{}],"a":2', "[{}]} x", "[{}] [{}]", "[{}],[{}]", "[{}] x", '"[{}]"']
    docs = spark.createDataFrame([(i, body) for i, body in enumerate(good + bad)], "race_id bigint, body string")
    reasons = {r.race_id: r.reason for r in check_documents(docs).collect()}
    assert [i for i, reason in reasons.items() if reason is None] == [0, 1], reasons
    usable = docs.where("race_id < 2").selectExpr("*", "'qualifying' AS kind", "1 AS session", "timestamp'2024-01-01' AS published_at")
    assert sorted(map(tuple, qualifying_rows(usable).select("race_id", "item", "position").collect())) == [(0, 1, 1), (1, 1, 2), (1, 2, None)]


def test_practice_rows_by_hand(spark):
    """A made-up session: 999 means no value, and a decorated name is cleaned."""
    body = '[{"BestLapRank": 2, "FullName": "* Ann Lee (i)", "BestLapTime": 30.5, "Con5Lap": 999, "Other": [1]}]'
    docs = spark.createDataFrame([(5, body)], "race_id bigint, body string").selectExpr(
        "*", "'practice' AS kind", "1 AS session", "1L AS series_id", "2024 AS year", "timestamp'2024-01-01' AS published_at")
    row = practice_rows(docs).first()
    assert (row.best_lap_rank, row.driver_name.strip(), row.best_lap_time, row[9]) == (2, "Ann Lee", 30.5, None)
