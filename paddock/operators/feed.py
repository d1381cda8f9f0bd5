"""Operators over timing documents: one row per document, or one row per car.

A timing document is one poll of a race's live feed (``feed_type`` 0) or one of
its official stage results (1, 2, 3). Per-car operators explode ``vehicles``
locally inside each task, so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import functions as PF
from paddock.functions.feed import FEED_LIVE, FLAG_NOT_ACTIVE

# The order that decides which of two documents is later.
DOC_ORDER = ("captured_at", "landed_at")


def is_usable() -> Column:
    """A document is usable when it lists cars and the race is not inactive.

    The cars are counted by one of their fields, so that a reader can leave out the others.
    """
    return (F.col("vehicles").isNotNull() & (F.size("vehicles.driver.driver_id") > 0)
            & ~F.col("flag_state").eqNullSafe(F.lit(FLAG_NOT_ACTIVE)))


def usable(feeds: DataFrame) -> DataFrame:
    return feeds.where(is_usable())


def usable_live(feeds: DataFrame) -> DataFrame:
    return feeds.where(is_usable() & (F.col("feed_type") == FEED_LIVE))


def doc_key() -> Column:
    return F.struct(*[F.col(c) for c in DOC_ORDER])


def cars(feeds: DataFrame, *doc_cols: str) -> DataFrame:
    """One row per car of every document, keeping ``doc_cols`` and the car as ``v``."""
    return feeds.select(*doc_cols, F.explode("vehicles").alias("v"))


def vehicle_rows(feeds: DataFrame) -> DataFrame:
    return cars(feeds, "race_id", "feed_type", "captured_at").select(
        "race_id", "feed_type", "captured_at",
        *[F.col(f"v.{c}").alias(c) for c in (
            "running_position", "starting_position", "vehicle_number", "vehicle_manufacturer",
            "sponsor_name", "delta", "last_lap_time", "last_lap_speed")],
        F.col("v.driver.driver_id").alias("driver_id"),
        F.col("v.driver.full_name").alias("full_name"))


def race_info(feeds: DataFrame) -> DataFrame:
    return feeds.select("race_id", "series_id", "track_id", F.col("run_name").alias("race_name"),
                        "track_name", "track_length").distinct()


def race_status(feeds: DataFrame) -> DataFrame:
    return feeds.select(
        "race_id", "captured_at", "lap_number", F.col("laps_in_race").alias("total_laps"),
        "laps_to_go", "flag_state", "elapsed_time", "time_of_day",
        F.col("number_of_caution_segments").alias("cautions"),
        F.col("number_of_caution_laps").alias("caution_laps"),
        F.col("number_of_lead_changes").alias("lead_changes"),
        F.col("number_of_leaders").alias("leaders"),
        F.col("stage.finish_at_lap").alias("stage_end"))


def entry_flags(feeds: DataFrame) -> DataFrame:
    c = cars(feeds, "race_id", "captured_at")
    return c.select(
        "race_id", "captured_at", F.col("v.driver.driver_id").alias("driver_id"),
        ineligible_flag(F.col("v.driver.full_name")).alias("ineligible"),
        pole_flag(F.col("v.starting_position")).alias("pole"))


def ineligible_flag(full_name: Column) -> Column:
    """1 when the raw feed name carries the ineligible marker, else NULL (never 0)."""
    return F.when(full_name.contains(PF.names.INELIGIBLE_MARKER), F.lit(1))


def pole_flag(qual: Column) -> Column:
    return F.when(qual == 1, F.lit(1))


def clean_names(feeds: DataFrame) -> DataFrame:
    return cars(feeds).select(F.col("v.driver.driver_id").alias("driver_id"),
                              F.col("v.driver.full_name").alias("full_name"),
                              PF.clean_name(F.col("v.driver.full_name")).alias("clean_name"))


def laps_led(feeds: DataFrame, legacy: bool = False) -> DataFrame:
    rule = PF.laps_led_legacy if legacy else PF.laps_led_from_spans
    return cars(feeds, "race_id", "captured_at").select(
        "race_id", "captured_at", F.col("v.driver.driver_id").alias("driver_id"),
        rule(F.col("v.laps_led")).alias("laps_led"))


def last_pit(feeds: DataFrame) -> DataFrame:
    return cars(feeds, "race_id", "captured_at").select(
        "race_id", "captured_at", F.col("v.driver.driver_id").alias("driver_id"),
        PF.last_pit(F.col("v.pit_stops")).alias("last_pit"))


def gap_text(feeds: DataFrame) -> DataFrame:
    return cars(feeds, "race_id", "captured_at").select(
        "race_id", "captured_at", F.col("v.driver.driver_id").alias("driver_id"),
        PF.gap_text(F.col("v.delta"), F.col("v.running_position"), F.col("v.last_lap_time")).alias("gap"))


def decode_codes(feeds: DataFrame) -> DataFrame:
    return feeds.select("race_id", "captured_at", "flag_state",
                        PF.flag_label(F.col("flag_state")).alias("flag_label"),
                        "feed_type", PF.feed_label(F.col("feed_type")).alias("feed_label"))


def stage_progress(feeds: DataFrame) -> DataFrame:
    end = F.col("stage.finish_at_lap")
    return feeds.select("race_id", "captured_at", "lap_number",
                        PF.stage_target(end, F.col("laps_in_race")).alias("target_lap"),
                        PF.stage_to_go(end, F.col("lap_number"), F.col("laps_to_go")).alias("to_go"))


def elapsed_text(feeds: DataFrame) -> DataFrame:
    return feeds.select("race_id", "captured_at", "elapsed_time",
                        PF.elapsed_text(F.col("elapsed_time")).alias("elapsed"))


def sorted_cars(vehicles: Column) -> Column:
    """A document's cars by running position (NULLs last), ties by driver id.

    Sorting inside the array keeps the work inside one row: no shuffle, no window.
    """
    keyed = F.transform(vehicles, lambda v: F.struct(
        v["running_position"].isNull().alias("k0"), v["running_position"].alias("k1"),
        v["driver"]["driver_id"].isNull().alias("k2"), v["driver"]["driver_id"].alias("k3"),
        v.alias("car")))
    return F.transform(F.sort_array(keyed), lambda k: k["car"])


def running_order(feeds: DataFrame) -> DataFrame:
    docs = usable(feeds).select("race_id", "feed_type", "captured_at",
                                F.posexplode(sorted_cars(F.col("vehicles"))).alias("pos", "v"))
    return docs.select("race_id", "feed_type", "captured_at", (F.col("pos") + 1).alias("ordinal"),
                       F.col("v.driver.driver_id").alias("driver_id"),
                       F.col("v.running_position").alias("running_position"))


def latest_doc(docs: DataFrame, keys: list[str], cols: list[str], earliest: bool = False) -> DataFrame:
    """The latest (or earliest) document per key, by capture then landing time.

    The times are picked first, a partial aggregate over narrow rows, so neither a race polled by
    many collectors (a hot key) nor the size of documents weighs on the shuffle. The documents are
    then found by these few times, which are broadcast (one narrow row per key), so that documents
    that aren't picked are never shuffled. A document without one of ``keys`` belongs to none.
    """
    pick = F.min if earliest else F.max
    at = docs.groupBy(*keys).agg(pick(doc_key()).alias("_at")).select(*keys, "_at.*")
    return docs.join(F.broadcast(at), [*keys, *DOC_ORDER]).dropDuplicates(keys).select(*keys, *cols)


def current_live_docs(feeds: DataFrame, cols: list[str]) -> DataFrame:
    """Each race's latest usable live document."""
    return latest_doc(usable_live(feeds), ["race_id"], cols)


def leaderboard(feeds: DataFrame, racers: DataFrame) -> DataFrame:
    docs = current_live_docs(feeds, ["lap_number", "flag_state", "vehicles"])
    c = docs.select("race_id", "lap_number", "flag_state", F.explode("vehicles").alias("v"))
    c = c.select("race_id", "lap_number", "flag_state",
                 F.col("v.driver.driver_id").alias("driver_id"),
                 F.col("v.running_position").alias("pos"),
                 F.col("v.vehicle_number").alias("car"),
                 PF.gap_text(F.col("v.delta"), F.col("v.running_position"),
                             F.col("v.last_lap_time")).alias("gap"),
                 F.col("v.last_lap_speed").alias("speed"),
                 PF.last_pit(F.col("v.pit_stops")).alias("last_pitted"))
    named = c.join(racers, "driver_id", "left")
    return named.select("race_id", "driver_id", "pos", "car",
                        PF.name_or_unknown(F.col("driver_name"), F.col("driver_id")).alias("driver"),
                        "gap", "speed", "last_pitted", "lap_number", "flag_state")


def resolve_names(feeds: DataFrame, racers: DataFrame) -> DataFrame:
    ids = (cars(feeds).select(F.col("v.driver.driver_id").alias("driver_id"))
           .where(F.col("driver_id").isNotNull()).distinct())
    r = racers.select("driver_id", "driver_name", F.lit(True).alias("_known"))
    out = ids.join(r, "driver_id", "left")
    return out.select("driver_id", PF.name_or_unknown(F.col("driver_name"), F.col("driver_id")).alias("driver"),
                      F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


def ineligible_in_feeds(feeds: DataFrame) -> DataFrame:
    c = cars(feeds, "race_id").select("race_id", F.col("v.driver.driver_id").alias("driver_id"),
                                      F.col("v.driver.full_name").alias("full_name"))
    return (c.where(F.col("full_name").contains(PF.names.INELIGIBLE_MARKER))
            .select("race_id", "driver_id").distinct())


def qualifying_order(entries: DataFrame, racers: DataFrame) -> DataFrame:
    """Qualifying rows per race in position order, NULL positions last.

    A race's qualifying list is bounded by its field (about 40 cars), so the
    window per race stays small.
    """
    rows = entries.distinct()
    w = Window.partitionBy("race_id").orderBy(
        F.col("position").asc_nulls_last(), F.col("driver_id").asc_nulls_last(),
        F.col("qualifying_round").asc_nulls_last(), F.col("captured_at").asc_nulls_last())
    ranked = rows.withColumn("ordinal", F.row_number().over(w))
    ranked = ranked.withColumn(
        "round", F.first("qualifying_round").over(w.rowsBetween(Window.unboundedPreceding,
                                                                Window.unboundedFollowing)))
    named = ranked.join(racers, "driver_id", "left")
    return named.select("race_id", F.col("ordinal").cast("int"), "position", "driver_id",
                        PF.name_or_unknown(F.col("driver_name"), F.col("driver_id")).alias("driver"),
                        "round")
