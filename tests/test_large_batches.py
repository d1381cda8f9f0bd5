"""A stream's batches may hold far more documents than fit into memory, most of them of one race."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import live as live_ops
from paddock.plans import live as live_plans
from paddock.sources.tables import read_table
from paddock.streaming import live, state


def test_a_race_with_many_rows_is_written_by_several_tasks(spark, tmp_path):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        now = state.RaceState(spark, str(tmp_path), 0, [7], live.STATE_SCHEMAS, set())
        rows = spark.range(0, 200_000, 1, 8).select(F.lit(7).cast("bigint").alias("race_id"), F.col("id").alias("driver_id"))
        empty = spark.createDataFrame([], live.STATE_SCHEMAS["cars"])
        kept = now.append("cars", empty.unionByName(rows, allowMissingColumns=True))
        assert kept.count() == 200_000
        assert len(kept.inputFiles()) > 1
    finally:
        spark.conf.set(key, before)


def test_the_number_of_folders_does_not_follow_from_the_number_of_races(spark, tmp_path):
    races = list(range(1, 501))
    now = state.RaceState(spark, str(tmp_path), 0, races, live.STATE_SCHEMAS, set())
    empty = spark.createDataFrame([], live.STATE_SCHEMAS["status"])
    now.merge("status", empty.unionByName(now.touched, allowMissingColumns=True), lambda rows: rows)
    now.commit()
    folders = [path for path in (tmp_path / "status" / "segment=0").iterdir() if path.is_dir()]
    assert len(folders) == state.BUCKETS
    kept = state.current(spark, str(tmp_path), "status", live.STATE_SCHEMAS["status"])
    assert sorted(r.race_id for r in kept.collect()) == races


@pytest.mark.parametrize("query", [live_plans.lap_changes, live_plans.stage_transition, live_plans.feed_ingest])
def test_documents_of_a_batch_are_not_held_in_memory(spark, small_root, monkeypatch, query):
    held = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: held.append(df.columns) or df)
    assert query(spark, small_root).count() > 0
    assert held == []


def test_lap_history_filters_the_stored_laps_where_they_are_read(spark, small_root, tmp_path):
    live_ops.lap_parts(live_ops.car_rows(read_table(spark, small_root, "race_feeds"))).write.parquet(str(tmp_path / "laps"))
    plan = live_ops.lap_positions(spark.read.parquet(str(tmp_path / "laps")))._jdf.queryExecution().executedPlan().toString()
    laps = plan.partition("Union")[2].partition("FileScan")
    assert laps[1] and "Exchange" not in laps[0]


def test_tables_that_are_not_dealt_out_by_race_are_replaced_race_by_race(spark, tmp_path):
    schema, made = live.OUTPUT_SCHEMAS["lap_history"], set()
    state.start(spark, str(tmp_path))
    for epoch, races, position in ((0, [1, 2], 5), (1, [2, 3], 6), (1, [2, 3], 7)):  # the last batch is repeated
        now = state.RaceState(spark, str(tmp_path), epoch, races, live.STATE_SCHEMAS, made)
        now.replace("lap_history", spark.createDataFrame([(race, 1, 0, position) for race in [*races, None]], schema), by_race=False)
        now.commit()
    kept = state.current(spark, str(tmp_path), "lap_history", schema)
    assert sorted((r.race_id, r.position) for r in kept.collect()) == [(1, 5), (2, 7), (3, 7)]
