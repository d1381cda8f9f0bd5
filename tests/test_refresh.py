"""Refreshing the stored results, the statistics report and the landing of session documents."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import merge, sessions
from paddock.plans import jobs, maintenance, reports, scoring
from paddock.session import fresh_path
from tests.oracle import spark_rows


def _by(df, *cols):
    return spark_rows(df.select(*cols))[1]


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_refresh_combines_the_merges_and_repeats_without_change(spark, request, folder):
    root = request.getfixturevalue(folder)
    wh = jobs.load_warehouse(spark, root, fresh_path(spark, "refresh-test"))
    jobs.refresh_job(spark, root, wh)
    first = spark_rows(wh.read("results"))
    stored = wh.read("results").join(jobs.Tables(spark, root).race_results, ["race_id", "driver_id"], "left_semi")
    key = ["race_id", "driver_id"]
    assert _by(stored, *key, "stage1", "stage2", "stage3") == _by(
        maintenance.apply_stage_positions(spark, root), *key, "stage1", "stage2", "stage3")
    assert _by(stored, *key, "laps_led") == _by(maintenance.replace_laps_led(spark, root), *key, "laps_led")
    assert _by(wh.read("drivers"), "driver_id", "driver_name") == _by(
        maintenance.insert_drivers(spark, root), "driver_id", "driver_name")
    jobs.refresh_job(spark, root, wh)
    assert spark_rows(wh.read("results")) == first


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_changes_lead_from_the_stored_to_the_refreshed_results(spark, request, folder):
    root = request.getfixturevalue(folder)
    stored = jobs.Tables(spark, root).race_results
    wh = jobs.load_warehouse(spark, root, fresh_path(spark, "changes-test"), ("drivers", "races", "results"))
    jobs.refresh_job(spark, root, wh)
    refreshed = {(r.race_id, r.driver_id): r.asDict() for r in wh.read("results").collect()}
    rows = {(r.race_id, r.driver_id): r.asDict() for r in stored.collect()}
    changes = merge.result_changes(stored, wh.read("results")).collect()
    for c in changes:
        key = c.race_id, c.driver_id
        assert c.is_new == (key not in rows) or rows[key].get("made here")
        row = rows.setdefault(key, {"made here": True})
        assert str(row.get(c.field)) == str(c.old_value) != str(c.new_value)
        row[c.field] = c.new_value
    fields = {c.field for c in changes}
    assert {k: [str(r.get(f)) for f in fields] for k, r in rows.items()} == {k: [str(r[f]) for f in fields] for k, r in refreshed.items()}


def test_what_a_refresh_cannot_store(spark):
    """Made-up notices and entrants: misspelt, ambiguous and unknown names; cars without an id or a scheduled race."""
    racers = spark.createDataFrame([(1, "Ñolo Vel"), (2, "Ann Bo"), (3, "ANN BO"), (4, "Kim Lo")], "driver_id long, driver_name string")
    notices = spark.sql("SELECT * FROM VALUES ('  ÑOLO   VEL '), ('Nolo Vel'), ('ann bo'), ('Kim Lo') AS n(driver_name)").selectExpr(
        "9L AS race_id", "driver_name", "5 AS points", "timestamp'2024-01-01' AS issued_at")
    got = merge.unknown_notices(racers, notices.union(notices)).collect()
    assert {r.name: r.driver_id for r in got} == {"  ÑOLO   VEL ": 1, "Nolo Vel": None, "ann bo": None} and len(got) == 3

    cars = "array(named_struct('driver', named_struct('driver_id', 1L, 'full_name', 'A')), named_struct('driver', named_struct('driver_id', {}, 'full_name', 'B')))"
    feeds = spark.sql(" UNION ALL ".join(
        f"SELECT {race}L AS race_id, 0 AS feed_type, 1 AS flag_state, timestamp'2024-01-0{day}' AS captured_at, timestamp'2024-01-02' AS landed_at, "
        f"{cars.format(other)} AS vehicles" for race, day, other in [(1, 1, "CAST(NULL AS BIGINT)"), (1, 2, "5L"), (2, 1, "6L")]))
    stored = spark.createDataFrame([(2, 1)], "race_id long, driver_id long")
    got = merge.unstorable_entrants(stored, feeds, spark.createDataFrame([(1,)], "race_id long")).collect()
    assert sorted((r.race_id, r.name, r.reason) for r in got) == [(1, "B", "no driver id"), (2, "B", "race not in the calendar")]


@pytest.mark.parametrize("job", [jobs.seeding_job, jobs.stage_positions_job, jobs.laps_led_job, jobs.penalties_job])
def test_jobs_repeat_without_change(spark, odd_root, job):
    wh = jobs.load_warehouse(spark, odd_root, fresh_path(spark, "repeat-test"))
    job(spark, odd_root, wh)
    once = spark_rows(wh.read("results"))
    job(spark, odd_root, wh)
    assert spark_rows(wh.read("results")) == once


def test_rescored_seasons_keep_every_ranked_driver(spark, small_root):
    got = jobs.rescore_seasons(spark, small_root)
    key = ["series_id", "year", "driver_id"]
    assert _by(got.where("old_total IS NOT NULL"), *key, "old_total", "old_ordinal") == _by(
        scoring.countback_rank(spark, small_root), *key, "total", "ordinal")
    assert got.groupBy(*key).count().where("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_statistics_report_agrees_with_its_parts(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = reports.stats_report(spark, root)
    key = ["series_id", "year", "driver_id"]
    assert _by(got, *key, "points", "ordinal") == _by(scoring.countback_rank(spark, root), *key, "total", "ordinal")
    assert _by(got, *key, "pos") == _by(scoring.tie_labels(spark, root), *key, "label")
    assert _by(got, *key, "delta") == _by(scoring.points_delta(spark, root), *key, "delta")
    wins = F.size(F.filter("finishes", lambda f: f["finish"] == 1))
    assert got.where(wins != F.col("wins")).count() == 0


def test_unusable_session_documents_have_a_reason(spark):
    # Deliberately broken texts, made up for this test.
    texts = {None: "no text", "": "not a JSON list", "[{\"position\": 1}": "not a JSON list", "<p>busy</p>":
             "not a JSON list", "{\"position\": 1}": "not a JSON list", "[]": "empty list", "[1]": "not a list of cars",
             "[{}, null]": "not a list of cars", "[{}] x": "not a JSON list", " [ {} ]": None, "[\"{}\"]":
             "not a list of cars", "null": "not a JSON list"}
    rows = spark.createDataFrame([(t,) for t in texts], "body STRING")
    assert {r.body: r.reason for r in sessions.check_documents(rows).collect()} == texts
