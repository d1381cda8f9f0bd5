"""Plans that have to stay cheap on tables much larger than these: what they shuffle and how they deal it out."""

import pytest

from paddock.operators import feed, live as live_ops, merge
from paddock.sources.tables import Tables


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as too large to be broadcast unasked, as on large inputs."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def joins_by_time(df):
    """The plan's joins that find documents by their times."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Join" in line and "landed_at" in line]


def test_laps_led_shuffle_no_documents_but_the_latest(spark, small_root, no_small_tables):
    t = Tables(spark, small_root)
    joins = joins_by_time(merge.replace_laps_led(t.race_results, t.race_feeds))
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_seeding_shuffles_no_documents_but_the_first(spark, small_root, no_small_tables):
    t = Tables(spark, small_root)
    joins = joins_by_time(merge.seed_results(t.race_results, t.race_feeds, t.race_calendar))
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_leaderboard_shuffles_no_documents_but_the_latest(spark, small_root, no_small_tables):
    t = Tables(spark, small_root)
    joins = joins_by_time(feed.leaderboard(t.race_feeds, t.racers))
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_key_documents_are_found_without_a_shuffle_of_the_others(spark, small_root, no_small_tables):
    joins = joins_by_time(live_ops.key_docs(Tables(spark, small_root).race_feeds))
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_rebuilding_results_unpacks_and_sorts_the_cars_of_picked_documents_alone(spark, small_root, no_small_tables):
    plan = merge.backfill_results(Tables(spark, small_root).race_feeds)._jdf.queryExecution().executedPlan().toString().splitlines()
    unpacked = [k for k, line in enumerate(plan) if "Generate explode(vehicles" in line]
    sources = [next(line for line in plan[k:] if "Join" in line or "FileScan" in line) for k in unpacked]
    assert sources and all("BroadcastHashJoin" in line for line in sources)
