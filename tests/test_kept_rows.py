"""Rows that must not get lost: documents that differ only by a NULL, laps led without a position, and drivers without times."""

from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import merge
from paddock.operators.live import lap_history, stage_results


def test_laps_led_without_a_position(spark):
    settled = spark.sql("SELECT 1L AS race_id, 10 AS stage_end_lap, true AS is_finish, timestamp'2024-01-01' AS settled_at, "
                        "timestamp'2024-01-01' AS settled_landed_at")
    car = spark.sql("SELECT 1L AS race_id, 0 AS feed_type, timestamp'2024-01-01' AS captured_at, timestamp'2024-01-01' AS landed_at, "
                    "7L AS driver_id, CAST(NULL AS INT) AS running_position, 12 AS laps_led")
    calendar = spark.sql("SELECT 1L AS race_id, 5 AS stage_length")
    rows, _ = stage_results(settled, car, calendar)
    assert [tuple(r) for r in rows.select("race_id", "stage", "driver_id", "position", "laps_led").collect()] == [(1, 0, 7, None, 12)]


def test_a_capture_that_starts_late_numbers_its_stages_by_the_schedule(spark):
    at = "timestamp'2024-01-01' + make_interval(0, 0, 0, 0, 0, {})"
    ends = [(1, 20, False), (1, 40, False), (2, 20, False)]  # stages of 10 laps; the schedule lacks race 2
    settled = spark.sql(" UNION ALL ".join(
        f"SELECT {race}L AS race_id, {lap} AS stage_end_lap, {fin} AS is_finish, {at.format(lap)} AS settled_at, {at.format(lap)} AS settled_landed_at"
        for race, lap, fin in ends))
    car = settled.selectExpr("race_id", "0 AS feed_type", "settled_at AS captured_at", "settled_landed_at AS landed_at", "7L AS driver_id",
                             "3 AS running_position", "4 AS laps_led")
    rows, rejects = stage_results(settled, car, spark.sql("SELECT 1L AS race_id, 10 AS stage_length"))
    assert [(r.race_id, r.stage, r.position) for r in rows.collect()] == [(1, 2, 3)]
    assert sorted((r.race_id, r.stage_end_lap, r.reason) for r in rejects.collect()) == [
        (1, 40, "no such stage"), (2, 20, "no stage length in the calendar")]


def _documents(spark, rows):
    """Live documents from (race, captured at, landed at, [(driver, sponsor)]), times in seconds."""
    car = ("struct<race_id: bigint, captured_at: bigint, landed_at: bigint, vehicles: "
           "array<struct<sponsor_name: string, driver: struct<driver_id: bigint>>>>")
    docs = spark.createDataFrame([(race, at, landed, [(sponsor, (driver,)) for driver, sponsor in cars]) for race, at, landed, cars in rows], car)
    docs = docs.withColumns({c: F.timestamp_seconds(c) for c in ("captured_at", "landed_at")}).withColumns({"feed_type": F.lit(0), "flag_state": F.lit(1)})
    fields = {f.name: f.dataType for f in schemas.schema("race_feeds")["vehicles"].dataType.elementType}
    docs = docs.withColumn("vehicles", F.transform("vehicles", lambda v: F.struct(*[
        F.struct(v["driver"]["driver_id"].alias("driver_id"), F.lit(None).cast("string").alias("full_name")).alias(name) if name == "driver"
        else v[name].alias(name) if name == "sponsor_name" else F.lit(None).cast(kind).alias(name) for name, kind in fields.items()])))
    return docs.select(*[F.col(f.name) if f.name in docs.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.schema("race_feeds")])


def test_rebuilt_rows_come_from_the_last_document_with_the_driver(spark):
    docs = _documents(spark, [
        (1, 10, 11, [(1, "old"), (2, "left early"), (None, "nobody")]),
        (1, 20, 22, [(1, "landed last")]), (1, 20, 21, [(1, "landed first"), (3, "only here")]),
        (1, None, 99, [(1, "no time"), (4, "no time")]),
        (2, None, 5, [(1, "never timed")]), (None, 10, 10, [(1, "no race")])])
    rows = merge.backfill_results(docs.union(docs)).select("race_id", "driver_id", "sponsor").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, 1, "landed last"), (1, 2, "left early"), (1, 3, "only here"), (1, 4, "no time"), (2, 1, "never timed"), (None, 1, "no race")]


def test_lap_history_of_drivers_without_a_grid_place_a_lap_or_a_race(spark):
    rows = [(1, 1, 10, None, 3, 30), (1, 2, 10, None, 4, 40), (1, None, 10, None, 5, 50),  # the first document names no lap
            (1, 1, 20, 0, 1, None), (1, 1, 30, 7, None, None), (1, 3, 30, 7, 9, 90),  # driver 3 joins later
            (None, 1, 10, 1, 1, 1), (2, 1, 10, 5, 2, 20)]
    car = spark.createDataFrame(rows, "race_id bigint, driver_id bigint, at bigint, lap_number int, running_position int, starting_position int")
    car = car.withColumns({"captured_at": F.timestamp_seconds("at"), "landed_at": F.timestamp_seconds("at"), "feed_type": F.lit(0)})
    got = lap_history(car.union(car)).select("race_id", "driver_id", "lap", "position").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0, 1), (1, 1, 7, None), (1, 2, 0, 40), (2, 1, 0, 20), (2, 1, 5, 2)]
