"""Properties: standings ordinals run 1..n in every view, results do not depend on how the stored
rows are ordered or split into files, later races never change an earlier view, and every keyed
merge applied twice changes nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.operators import merge
from paddock.plans import reports, scoring
from paddock.sources.tables import Tables, read_table

SEASON = ["series_id", "year"]


def _root_with_results(source_root, results):
    """A folder with the tables of ``source_root`` but ``results`` as the stored results."""
    root = tempfile.mkdtemp(prefix="paddock-prop-")
    for f in os.listdir(source_root):
        if f.endswith(".parquet") and f != "race_results.parquet":
            os.symlink(f"{source_root}/{f}", f"{root}/{f}")
    results.write.parquet(f"{root}/race_results.parquet")
    return root


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_ordinals_run_from_one_in_every_view(spark, request, folder):
    history = scoring.standings_history(spark, request.getfixturevalue(folder))
    per_view = history.groupBy(*SEASON, "as_of").agg(
        F.count(F.lit(1)).alias("n"), F.min("ordinal").alias("lo"), F.max("ordinal").alias("hi"),
        F.count_distinct("ordinal").alias("k"))
    assert per_view.count() > 0
    assert per_view.where("lo != 1 OR hi != n OR k != n").count() == 0


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_row_order_and_files_do_not_matter(spark, request, folder):
    root = request.getfixturevalue(folder)
    results = read_table(spark, root, "race_results")
    shuffled = _root_with_results(root, results.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5)))

    def table(r):
        t = reports.points_standings(spark, r)
        return t.select(*[c for c in t.columns if c != "race_points"],
                        F.array_sort(F.map_entries("race_points")).alias("cells"))

    assert _bag(table(shuffled)) == _bag(table(root))


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_later_races_do_not_change_an_earlier_view(spark, request, folder):
    root = request.getfixturevalue(folder)
    results = read_table(spark, root, "race_results")
    calendar = read_table(spark, root, "race_calendar")
    numbered = results.select("race_id").distinct().join(calendar, "race_id")
    n = numbered.groupBy(*SEASON).agg(F.max("race_number").alias("n"))
    keep = calendar.join(n, SEASON).where(F.col("race_number") <= F.col("n") - 2).select("race_id")
    early_root = _root_with_results(root, results.join(keep, "race_id", "left_semi"))
    early = scoring.countback_rank(spark, early_root)
    views = (results.join(keep, "race_id", "left_semi").select("race_id").join(calendar, "race_id")
             .groupBy(*SEASON).agg(F.max("race_number").alias("as_of")))
    history = scoring.standings_history(spark, root).join(views, [*SEASON, "as_of"], "left_semi")
    cols = [*SEASON, "driver_id", "total", "ordinal"]
    assert early.count() > 0
    assert _bag(history.select(*cols)) == _bag(early.select(*cols))


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_merges_applied_twice_change_nothing(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    feeds = t.race_feeds
    steps = {
        "drivers": (t.racers, lambda x: merge.insert_drivers(x, feeds)[0]),
        "tracks": (t.circuits, lambda x: merge.upsert_tracks(x, feeds)),
        "races": (t.race_calendar, lambda x: merge.upsert_races(x, feeds)),
        "seeded": (t.race_results, lambda x: merge.seed_results(x, feeds, t.race_calendar)),
        "stages": (t.race_results, lambda x: merge.apply_stage_positions(x, feeds)),
        "laps_led": (t.race_results, lambda x: merge.replace_laps_led(x, feeds)),
        "penalties": (t.race_results, lambda x: merge.apply_penalties(x, t.racers, t.penalty_notices)[0]),
    }
    for name, (table, step) in steps.items():
        once = step(table)
        twice = step(once).select(*once.columns)
        assert _bag(twice) == _bag(once), name
