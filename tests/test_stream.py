"""The live stream's final tables equal the batch operators over all documents,
however the documents are split into micro-batches, repeated or delayed, and
across a restart from the checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.operators import live as live_ops, merge
from paddock.operators.results import SEASON
from paddock.plans import live as live_plans
from paddock.sources.tables import Tables, read_table
from paddock.streaming import live, state

OUTPUTS = ("lap_changes", "stage_transitions", "stage_ends", "settled", "stage_corrections", "stage_rejects", "lap_history")


def _batch(feeds, calendar):
    status = live_ops.status_rows(feeds)
    cars = live_ops.car_rows(feeds)
    ends = live_ops.stage_ends(status)
    settled = live_ops.settled_snapshots(status, ends)
    staged, rejects = live_ops.stage_results(settled, cars, calendar)
    return {"lap_changes": live_ops.lap_changes(status), "stage_transitions": live_ops.stage_transitions(status),
            "stage_ends": ends, "settled": settled, "stage_corrections": live_ops.stage_corrections(staged, cars),
            "stage_rejects": rejects,
            "lap_history": live_ops.lap_history(cars)}


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((x is None, repr(x)) for x in r))


def _split(feeds, folder, parts, salt):
    """Write the documents as several files in a scrambled order, the first part repeated at the end."""
    keyed = feeds.withColumn("_part", F.pmod(F.xxhash64("captured_at", "race_id", F.lit(salt)), F.lit(parts)))
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    keyed.where(F.col("_part") == 0).drop("_part").coalesce(1).write.parquet(f"{folder}/repeat")


def _land(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        for f in os.listdir(f"{src}/{n}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/{n}/{f}", f"{dst}/{n}-{f}")


def test_stream_equals_batch_with_restart(spark, odd_root):
    feeds, calendar = (read_table(spark, odd_root, name) for name in ("race_feeds", "race_calendar"))
    work = tempfile.mkdtemp(prefix="paddock-stream-")
    _split(feeds, f"{work}/src", 4, 7)
    landing, out = f"{work}/landing", f"{work}/out"
    _land(f"{work}/src", landing, ["part2", "part0"])
    live.follow_races(spark, landing, out, max_files=1, calendar=calendar)
    _land(f"{work}/src", landing, ["part3", "part1", "repeat"])
    live.follow_races(spark, landing, out, max_files=1, calendar=calendar)
    want = _batch(feeds, calendar)
    for name in OUTPUTS:
        got = live.read_output(spark, out, name)
        cols = got.columns
        assert _rows(got, cols) == _rows(want[name], cols), name


def _merges(t, docs, results):
    drivers, rejects = merge.insert_drivers(t.racers, docs)
    return {"drivers": drivers, "rejects": rejects, "tracks": merge.upsert_tracks(t.circuits, docs),
            "races": merge.upsert_races(t.race_calendar, docs),
            "seeded": merge.seed_results(results, docs, t.race_calendar)}


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_key_documents_of_each_batch_give_the_same_merges(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    feeds = t.race_feeds
    cut = feeds.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = feeds.where(F.unix_micros("landed_at") <= cut)
    late = feeds.where(F.unix_micros("landed_at") > cut)
    keyed = live_ops.key_docs(early).unionByName(live_ops.key_docs(late))
    assert keyed.count() < feeds.count()
    want = _merges(t, feeds, t.race_results)
    got = _merges(t, keyed, t.race_results)
    for name, df in want.items():
        assert _rows(got[name], df.columns) == _rows(df, df.columns), name


def test_live_updates_seed_a_race_without_stored_rows(spark, small_root):
    t = Tables(spark, small_root)
    usable_races = live_ops.status_rows(t.race_feeds).select("race_id").distinct()
    race_id, number = (t.race_results.join(usable_races, "race_id", "left_semi")
                       .join(t.race_calendar.where("race_number >= 1"), "race_id")
                       .agg(F.min_by(F.struct("race_id", "race_number"), "race_id")).first()[0])
    root = tempfile.mkdtemp(prefix="paddock-root-")
    for f in os.listdir(small_root):
        if f.endswith(".parquet") and f != "race_results.parquet":
            os.symlink(f"{small_root}/{f}", f"{root}/{f}")
    rest = t.race_results.where(F.col("race_id") != race_id)
    rest.write.parquet(f"{root}/race_results.parquet")
    table = live_plans.live_race_updates(spark, root)
    season = t.race_calendar.where(F.col("race_id") == race_id).select(*SEASON)
    entrants = (merge.seed_results(rest, t.race_feeds, t.race_calendar)
                .where((F.col("race_id") == race_id) & F.col("ineligible").isNull())
                .join(t.racers, "driver_id", "left_semi").select("driver_id"))
    assert entrants.count() > 0
    # Each entrant's points cell for the race exists, so the race was seeded and scored.
    shown = (table.join(season, list(SEASON), "left_semi")
             .where(F.map_contains_key("race_points", F.lit(number))).select("driver_id"))
    assert entrants.join(shown, "driver_id", "left_anti").count() == 0


def test_a_batch_reads_only_the_races_it_touches(spark, small_root, tmp_path, monkeypatch):
    """Documents of one race after the other, twelve times; the state stays whole and its files don't pile up."""
    monkeypatch.setattr(state, "MOST_SEGMENTS", 3)
    feeds = read_table(spark, small_root, "race_feeds")
    races = [r[0] for r in feeds.groupBy("race_id").count().orderBy("count", "race_id").limit(2).collect()]
    known, made, root = {name: live.STATE_SCHEMAS[name] for name in ("status", "cars")}, set(), str(tmp_path)
    for epoch in range(12):
        race = races[epoch % 5 == 4]  # the second race is touched now and then
        part = feeds.where((F.col("race_id") == race) & (F.pmod(F.xxhash64("captured_at"), F.lit(12)) == epoch))
        now = state.RaceState(spark, root, epoch, [race], known, made)
        status = now.merge("status", live_ops.status_rows(part), lambda rows: rows.distinct())
        cars = now.append("cars", live_ops.car_rows(part))
        # Every file read belongs to the race, and there are no more of them than segments may be.
        for rows, most in ((status, 1), (cars, 4)):
            segments = {f.split("/segment=")[1].split("/")[0] for f in rows.inputFiles()}
            assert len(segments) <= most
            assert "PartitionFilters: [" in rows._jdf.queryExecution().executedPlan().toString()
        now.commit()
    seen = [e for e in range(12) if e % 5 != 4]
    first = feeds.where((F.col("race_id") == races[0]) & F.pmod(F.xxhash64("captured_at"), F.lit(12)).isin(seen))
    again = state.RaceState(spark, root, 12, [races[0]], known, made)
    for name, want in (("status", live_ops.status_rows(first)), ("cars", live_ops.car_rows(first))):
        assert _rows(again.merge(name, want.limit(0), lambda rows: rows), want.columns) == _rows(want, want.columns)
    assert len(os.listdir(tmp_path / "status")) <= 4  # current and previous segments; older ones are removed
