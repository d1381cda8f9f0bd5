"""Jobs that write: warehouse creation, backfill from feeds, penalty application.

Each job reads the stored tables from ``root`` (a folder of ``<name>.parquet``)
and writes the warehouse under ``warehouse_root``; ``root`` is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import live, merge, standings
from paddock.operators.feed import usable, usable_live
from paddock.operators.results import SEASON, distinct_results, scored_rows
from paddock.session import fresh_path, materialize
from paddock.sources.tables import Tables
from paddock.sources.warehouse import Warehouse


def load_warehouse(spark: SparkSession, root: str, warehouse_root: str,
                   tables: tuple[str, ...] = ("drivers", "tracks", "races", "results")) -> Warehouse:
    """Create the warehouse and fill ``tables`` from the stored tables of ``root``."""
    t = Tables(spark, root)
    stored = {"drivers": t.racers, "tracks": t.circuits, "races": t.race_calendar, "results": distinct_results(t.race_results)}
    wh = Warehouse(spark, warehouse_root)
    wh.init()
    for table in tables:
        wh.write(table, stored[table])
    return wh


def warehouse_summary(wh: Warehouse) -> DataFrame:
    """Rows and partitions of each warehouse table, read back from what was written."""
    parts = []
    for table in ("results", "races", "tracks", "drivers"):
        df = wh.read(table)
        key = [F.col("series_id"), F.col("year")] if table in ("results", "races") else []
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     (F.count_distinct(*key) if key else F.lit(0)).alias("partitions"))
        parts.append(agg.select(F.lit(table).alias("table"), F.lit(wh.name(table)).alias("name"),
                                F.col("rows").cast("bigint"), F.col("partitions").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_init(spark: SparkSession, root: str) -> DataFrame:
    """Create the typed, partitioned warehouse in a fresh folder, load it, and report its tables."""
    wh = load_warehouse(spark, root, fresh_path(spark, "warehouse"))
    wh.init()
    return warehouse_summary(wh)


def backfill_job(spark: SparkSession, root: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Rebuild every race in the feeds and merge it into the warehouse, one write per table.

    Unseen drivers are inserted (never renamed; clashes returned as rejects),
    tracks and races are upserted, and the rebuilt result rows are merged into the stored
    ones by race and driver. Running it twice leaves the tables unchanged. Returns the rebuilt rows too.
    """
    feeds = Tables(spark, root).race_feeds
    drivers, rejects = merge.insert_drivers(wh.read("drivers"), feeds)
    tracks = merge.upsert_tracks(wh.read("tracks"), feeds)
    races = merge.upsert_races(wh.read("races"), feeds)
    rebuilt = materialize(merge.backfill_results(feeds))
    rejects = materialize(rejects)
    results = merge.merge_results(wh.read("results"), rebuilt, races)
    # Results first: their plan reads the races table, which is replaced next.
    wh.write("results", results, whole=True)
    wh.write("drivers", drivers)
    wh.write("tracks", tracks)
    wh.write("races", races, whole=True)
    return {"driver_rejects": rejects, "rebuilt": rebuilt}


def rewrite_seasons(wh: Warehouse, results: DataFrame, races: DataFrame) -> None:
    """Store ``results`` for the seasons that one of ``races`` (race_id) belongs to; other seasons aren't written."""
    results = materialize(results)
    season = results.join(races, "race_id", "left_semi").select(F.col("series_id").alias("_series"), F.col("year").alias("_year")).distinct()
    # A partition overwrite replaces whole seasons, so every row of a touched season is written.
    wh.write("results", results.join(season, F.expr("series_id <=> _series AND year <=> _year"), "left_semi"))


def seeding_job(spark: SparkSession, root: str, wh: Warehouse) -> None:
    """Merge each race's entrants from its first live document into the warehouse results."""
    feeds = Tables(spark, root).race_feeds
    rewrite_seasons(wh, merge.seed_results(wh.read("results"), feeds, wh.read("races")), usable_live(feeds).select("race_id"))


def stage_positions_job(spark: SparkSession, root: str, wh: Warehouse) -> None:
    """Store the positions of each race's latest stage documents in the warehouse results."""
    feeds = Tables(spark, root).race_feeds
    rewrite_seasons(wh, merge.apply_stage_positions(wh.read("results"), feeds),
                    usable(feeds).where("feed_type IN (1, 2, 3)").select("race_id"))


def laps_led_job(spark: SparkSession, root: str, wh: Warehouse) -> None:
    """Store the laps led of each race's latest live document in the warehouse results."""
    feeds = Tables(spark, root).race_feeds
    rewrite_seasons(wh, merge.replace_laps_led(wh.read("results"), feeds), usable_live(feeds).select("race_id"))


def penalties_job(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Apply the penalty notices of ``root`` to the warehouse results; returns the rejects."""
    t = Tables(spark, root)
    results, rejects = merge.apply_penalties(wh.read("results"), wh.read("drivers"), t.penalty_notices)
    rewrite_seasons(wh, results, t.penalty_notices.select("race_id"))
    return rejects


def refresh_job(spark: SparkSession, root: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Bring the warehouse's results and drivers up to date; returns what could not be stored.

    The timing documents are read once, for the few per race and driver that decide the outcome.
    The rejects are stored before the tables they derive from are replaced.
    """
    t = Tables(spark, root)
    docs = materialize(live.key_docs(t.race_feeds))
    drivers, clashes = merge.insert_drivers(wh.read("drivers"), docs)
    drivers = materialize(drivers)
    results, entrants, notices = merge.refresh_results(
        wh.read("results"), docs, wh.read("races"), drivers, t.penalty_notices)
    rejects = {"drivers": materialize(clashes), "entrants": materialize(entrants), "notices": materialize(notices)}
    wh.write("results", results)
    wh.write("drivers", drivers)
    return rejects


RESULT_COLUMNS = ("race_id", "driver_id", "series_id", "year", "qual", "pole", "stage1", "stage2", "stage3", "finish",
                  "laps_led", "ineligible", "encumbered", "penalty", "car_number", "manufacturer", "sponsor")


def results_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The stored results after a refresh from all timing documents and penalty notices, as written."""
    wh = load_warehouse(spark, root, fresh_path(spark, "refresh"))
    refresh_job(spark, root, wh)
    return wh.read("results").select(*RESULT_COLUMNS)


def results_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every stored result value that a refresh fills, changes or clears, and the values of new entrants."""
    wh = load_warehouse(spark, root, fresh_path(spark, "changes"), ("drivers", "races", "results"))
    refresh_job(spark, root, wh)
    return merge.result_changes(Tables(spark, root).race_results, wh.read("results"))


def refresh_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Entrants and penalty notices that a refresh can't store, why, and whom a misspelt notice probably means."""
    t = Tables(spark, root)
    docs = materialize(live.key_docs(t.race_feeds))
    racers = materialize(merge.insert_drivers(t.racers, docs)[0])
    entrants = merge.unstorable_entrants(t.race_results, docs, t.race_calendar).withColumn("kind", F.lit("entrant"))
    notices = merge.unknown_notices(racers, t.penalty_notices).withColumn("kind", F.lit("notice"))
    return entrants.unionByName(notices).select("kind", "race_id", "driver_id", "name", "points", "seen_at", "reason")


def rescore_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's total and place in every season before and after a refresh of the results."""
    t = Tables(spark, root)
    wh = load_warehouse(spark, root, fresh_path(spark, "rescore"))
    refresh_job(spark, root, wh)

    def ranked(results: DataFrame, racers: DataFrame, tag: str) -> DataFrame:
        scored = scored_rows(results, t.race_calendar, racers, t.points_scale, t.series_rules)
        return standings.standings(scored, standings.current_views(scored)).select(
            *SEASON, "driver_id", F.col("driver_name").alias(f"{tag}_name"), F.col("total").alias(f"{tag}_total"),
            F.col("ordinal").alias(f"{tag}_ordinal"))

    both = ranked(t.race_results, t.racers, "old").join(
        ranked(wh.read("results"), wh.read("drivers"), "new"), [*SEASON, "driver_id"], "full")
    return both.select(*SEASON, "driver_id", F.coalesce("new_name", "old_name").alias("driver_name"),
                       "old_total", "new_total", "old_ordinal", "new_ordinal")
