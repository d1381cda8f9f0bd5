"""Plan shape: no Python in batch plans, no Cartesian products, windows always partitioned."""

import pytest

from paddock.plans import feeds, field, live, maintenance, practice, reports, scoring

QUERIES = [feeds.leaderboard, feeds.running_order, scoring.countback_rank, scoring.standings_history,
           scoring.driver_stats, scoring.manufacturer_delta, field.playoff_field, maintenance.backfill_races,
           maintenance.seed_results, feeds.qualifying_order, practice.practice_session_report, live.lap_chart,
           maintenance.upsert_tracks, maintenance.apply_penalties, reports.points_standings]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_plan_shape(spark, small_root, fn):
    plan = fn(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            assert "], [" in line, line


def test_scan_prunes_columns(spark, small_root):
    plan = scoring.season_calendar(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<race_id:bigint,series_id:bigint,year:int,track_id:bigint,race_number:int>" in plan
