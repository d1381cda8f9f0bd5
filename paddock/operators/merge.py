"""Keyed table maintenance: each merge is a pure function ``(table, changes) -> table``.

Changes are first reduced to one row per key (the latest document, the latest
notice), then combined with the stored table by joins, so a merge over a
thousand races is one plan, and running it twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import functions as PF
from paddock.operators.feed import cars, doc_key, latest_doc, ineligible_flag, pole_flag, usable, usable_live
from paddock.operators.results import distinct_results
from paddock.functions.feed import FLAG_CHECKERED, laps_led_from_spans, car_number

RESULT_SCHEMA_COLS = ("driver_id", "race_id", "qual", "pole", "stage1", "stage2", "stage3", "finish", "laps_led",
                      "ineligible", "encumbered", "penalty", "car_number", "manufacturer", "sponsor",
                      "series_id", "year")


def insert_drivers(racers: DataFrame, feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add unseen driver ids with cleaned names, never renaming; name clashes are rejects.

    The name comes from the driver's earliest usable document (then the earliest
    landing, then the least name). A new id whose cleaned name equals a stored
    name, or another new driver's name, is returned as a reject instead.
    """
    c = cars(usable(feeds), "captured_at", "landed_at").select(
        "captured_at", "landed_at", F.col("v.driver.driver_id").alias("driver_id"),
        PF.clean_name(F.col("v.driver.full_name")).alias("name"))
    c = c.where(F.col("driver_id").isNotNull() & F.col("name").isNotNull())
    first = c.groupBy("driver_id").agg(
        F.min_by("name", F.struct("captured_at", "landed_at", "name")).alias("driver_name"))
    new = first.join(racers.select("driver_id"), "driver_id", "left_anti")
    taken = racers.select(F.col("driver_name").alias("_n"), F.lit(1).alias("_stored"))
    counts = new.groupBy("driver_name").agg(F.count(F.lit(1)).alias("_k"))
    new = new.join(counts, "driver_name").join(taken, new.driver_name == taken._n, "left")
    clash = (F.col("_k") > 1) | F.col("_stored").isNotNull()
    accepted = new.where(~clash).select("driver_id", "driver_name")
    rejects = new.where(clash).select("driver_id", "driver_name", F.when(
        F.col("_stored").isNotNull(), F.lit("name already stored")).otherwise(F.lit("name shared by new drivers"))
        .alias("reason"))
    return racers.select("driver_id", "driver_name").unionByName(accepted), rejects


def upsert_tracks(circuits: DataFrame, feeds: DataFrame) -> DataFrame:
    """Overwrite track name and length from each track's latest usable document; keep the rest."""
    latest = latest_doc(usable(feeds), ["track_id"], ["track_name", "track_length"])
    latest = latest.where(F.col("track_id").isNotNull()).select(
        "track_id", F.col("track_name").alias("_name"), F.col("track_length").alias("_length"),
        F.lit(True).alias("_seen"))
    j = circuits.join(latest, "track_id", "full")
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    return j.select("track_id",
                    F.when(seen, F.col("_name")).otherwise(F.col("track_name")).alias("track_name"),
                    F.when(seen, F.col("_length")).otherwise(F.col("length")).alias("length"),
                    "nickname", "type", "handle")


def upsert_races(calendar: DataFrame, feeds: DataFrame) -> DataFrame:
    """Overwrite series, track, name and laps of scheduled races from their latest usable live document."""
    latest = latest_doc(usable_live(feeds), ["race_id"], ["series_id", "track_id", "run_name", "laps_in_race"])
    latest = latest.select("race_id", *[F.col(c).alias(f"_{c}") for c in
                                        ("series_id", "track_id", "run_name", "laps_in_race")],
                           F.lit(True).alias("_seen"))
    j = calendar.join(latest, "race_id", "left")
    seen = F.coalesce(F.col("_seen"), F.lit(False))

    def pick(new: str, old: str):
        return F.when(seen, F.col(new)).otherwise(F.col(old))

    return j.select("race_id", pick("_series_id", "series_id").alias("series_id"), "year", "start_time",
                    pick("_track_id", "track_id").alias("track_id"), pick("_run_name", "race_name").alias("race_name"),
                    "race_number", "stage_length", pick("_laps_in_race", "total_laps").alias("total_laps"))


def _seed_cars(feeds: DataFrame) -> DataFrame:
    """Cars of each race's earliest usable live document, one per driver; cars without a driver id too."""
    seed = latest_doc(usable_live(feeds), ["race_id"], ["vehicles"], earliest=True)
    c = cars(seed, "race_id").select(
        "race_id", F.col("v.driver.driver_id").alias("driver_id"),
        F.col("v.starting_position").alias("qual"), F.col("v.driver.full_name").alias("full_name"),
        F.col("v.vehicle_number").alias("vehicle_number"),
        F.col("v.vehicle_manufacturer").alias("manufacturer"), F.col("v.sponsor_name").alias("sponsor"))
    one = c.groupBy("race_id", "driver_id").agg(F.min_by(F.struct(*[x for x in c.columns if x not in (
        "race_id", "driver_id")]), F.struct("qual", "vehicle_number")).alias("_c"))
    return one.select("race_id", "driver_id", "_c.*")


def _seeded(stored: DataFrame, feeds: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored rows with refreshed qualifying, new entrants, and cars that name no driver id."""
    cars_seen = _seed_cars(feeds)
    seed = cars_seen.where(F.col("driver_id").isNotNull()).withColumn("_seen", F.lit(True))
    j = stored.join(seed.select("race_id", "driver_id", F.col("qual").alias("_qual"), "_seen"),
                    ["race_id", "driver_id"], "left")
    existing = j.withColumn("qual", F.when(F.col("_seen"), F.col("_qual")).otherwise(F.col("qual"))) \
        .drop("_qual", "_seen")
    new = seed.join(stored.select("race_id", "driver_id"), ["race_id", "driver_id"], "left_anti")
    new = new.select(
        "race_id", "driver_id", "qual", pole_flag(F.col("qual")).alias("pole"),
        ineligible_flag(F.col("full_name")).alias("ineligible"),
        car_number(F.col("vehicle_number")).alias("car_number"), "manufacturer", "sponsor")
    return existing, new, cars_seen.where(F.col("driver_id").isNull())


def seed_results(results: DataFrame, feeds: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Insert each race's new entrants from its first live document; existing rows get only qual.

    Existing rows keep pole and ineligible (a re-seed refreshes qualifying only).
    New rows get qual, pole, ineligible, car number, make and sponsor; when the
    calendar is given they also get the race's season.
    """
    existing, new, _ = _seeded(distinct_results(results), feeds)
    if calendar is not None:
        new = new.join(calendar.select("race_id", "series_id", "year"), "race_id", "left")
    return existing.unionByName(new, allowMissingColumns=True)


def apply_stage_positions(results: DataFrame, feeds: DataFrame) -> DataFrame:
    """Write each stage feed's positions into stored rows; drivers it lacks keep theirs; never inserts."""
    stored = distinct_results(results)
    docs = usable(feeds).where(F.col("feed_type").isin(1, 2, 3))
    latest = latest_doc(docs, ["race_id", "feed_type"], ["vehicles"])
    pos = cars(latest, "race_id", "feed_type").select(
        "race_id", "feed_type", F.col("v.driver.driver_id").alias("driver_id"),
        F.col("v.running_position").alias("position"))
    pos = pos.where(F.col("driver_id").isNotNull())
    wide = pos.groupBy("race_id", "driver_id").agg(*[
        F.max(F.when(F.col("feed_type") == k, F.struct(F.lit(True).alias("seen"), F.col("position").alias("p"))))
        .alias(f"_s{k}") for k in (1, 2, 3)])
    j = stored.join(wide, ["race_id", "driver_id"], "left")
    return j.withColumns({
        f"stage{k}": F.when(F.col(f"_s{k}.seen"), F.col(f"_s{k}.p")).otherwise(F.col(f"stage{k}"))
        for k in (1, 2, 3)}).drop("_s1", "_s2", "_s3")


def apply_finish(results: DataFrame, feeds: DataFrame) -> DataFrame:
    """Write the positions of each race's latest checkered live document as finishes; drivers it lacks keep theirs."""
    checkered = latest_doc(usable_live(feeds).where(F.col("flag_state") == FLAG_CHECKERED), ["race_id"], ["vehicles"])
    fin = cars(checkered, "race_id").groupBy("race_id", F.col("v.driver.driver_id").alias("driver_id")).agg(
        F.max(F.struct(F.col("v.running_position").alias("p"))).alias("_fin"))
    j = distinct_results(results).join(fin, ["race_id", "driver_id"], "left")
    return j.withColumn("finish", F.when(F.col("_fin").isNotNull(), F.col("_fin.p")).otherwise(F.col("finish"))) \
        .drop("_fin")


def replace_laps_led(results: DataFrame, feeds: DataFrame) -> DataFrame:
    """Laps led of every stored row of a race with a live document, from its latest one."""
    stored = distinct_results(results)
    latest = latest_doc(usable_live(feeds), ["race_id"], ["vehicles"])
    led = cars(latest, "race_id").select(
        "race_id", F.col("v.driver.driver_id").alias("driver_id"),
        laps_led_from_spans(F.col("v.laps_led")).alias("_led"))
    led = led.groupBy("race_id", "driver_id").agg(F.max("_led").alias("_led"))
    touched = latest.select("race_id", F.lit(True).alias("_touched"))
    j = stored.join(touched, "race_id", "left").join(led, ["race_id", "driver_id"], "left")
    return j.withColumn("laps_led", F.when(F.col("_touched"), F.col("_led")).otherwise(F.col("laps_led"))) \
        .drop("_touched", "_led")


def apply_penalties(results: DataFrame, racers: DataFrame, notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest notice per driver and race replaces the stored penalty; unknown names are rejects.

    Names match exactly (case and spaces count). Equal issue times: the greater
    points win. A rescinding notice (0 points) sets 0.
    """
    stored = distinct_results(results)
    named = notices.join(racers.select("driver_id", "driver_name"), "driver_name")
    latest = named.groupBy("race_id", "driver_id").agg(
        F.max_by("points", F.struct("issued_at", "points")).alias("_pen"))
    j = stored.join(latest, ["race_id", "driver_id"], "left")
    merged = j.withColumn("penalty", F.when(F.col("_pen").isNotNull(), F.col("_pen")).otherwise(F.col("penalty"))) \
        .drop("_pen")
    rejects = notices.join(racers.select("driver_name"), "driver_name", "left_anti").distinct()
    return merged, rejects


def refresh_results(results: DataFrame, feeds: DataFrame, calendar: DataFrame, racers: DataFrame,
                    notices: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored results brought up to date from timing documents and penalty notices.

    Returns the results, the entrants that can't be stored (no driver id, or a race that the
    calendar lacks) and the notices that name no driver of ``racers``. Stored rows are never
    lost, and a second run over the returned results changes nothing.
    """
    existing, new, unnamed = _seeded(distinct_results(results), feeds)
    new = new.join(calendar.select("race_id", "series_id", "year", F.lit(True).alias("_known")), "race_id", "left")
    rejects = new.where("_known IS NULL").select(
        "race_id", "driver_id", "sponsor", F.lit("race not in the calendar").alias("reason")).unionByName(
        unnamed.select("race_id", "driver_id", "sponsor", F.lit("no driver id").alias("reason")))
    rows = existing.unionByName(new.where("_known").drop("_known"), allowMissingColumns=True)
    rows = replace_laps_led(apply_finish(apply_stage_positions(rows, feeds), feeds), feeds)
    rows, unknown = apply_penalties(rows, racers, notices)
    return rows, rejects, unknown


def unstorable_entrants(results: DataFrame, feeds: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cars of each race's first live document that a refresh can't store: those without a driver id, and
    new ones in races that the calendar lacks."""
    first = latest_doc(usable_live(feeds), ["race_id"], ["captured_at", "vehicles"], earliest=True)
    c = cars(first, "race_id", "captured_at").select(
        "race_id", F.col("v.driver.driver_id").alias("driver_id"), F.col("v.driver.full_name").alias("name"),
        F.lit(None).cast("int").alias("points"), F.col("captured_at").alias("seen_at"))
    unnamed = c.where("driver_id IS NULL").withColumn("reason", F.lit("no driver id"))
    homeless = c.where("driver_id IS NOT NULL").join(calendar, "race_id", "left_anti").join(
        results, ["race_id", "driver_id"], "left_anti").withColumn("reason", F.lit("race not in the calendar"))
    return unnamed.unionByName(homeless)


def _folded(name: str) -> F.Column:
    """A name without regard to case and the amount of white space."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def unknown_notices(racers: DataFrame, notices: DataFrame) -> DataFrame:
    """Penalty notices that name no driver, with the id of the only driver whose name differs in case and white space alone."""
    unknown = notices.distinct().join(racers, "driver_name", "left_anti").withColumn("_folded", _folded("driver_name"))
    meant = racers.groupBy(_folded("driver_name").alias("_folded")).agg(
        F.min("driver_id").alias("driver_id"), F.max("driver_id").alias("_other")).where("driver_id = _other")
    reason = F.when(F.col("driver_id").isNull(), "no such driver").otherwise("name is written differently")
    return unknown.join(meant, "_folded", "left").select(
        "race_id", "driver_id", F.col("driver_name").alias("name"), "points", F.col("issued_at").alias("seen_at"), reason.alias("reason"))


def result_changes(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Every value of ``refreshed`` results that differs from the stored one, as text; rows that aren't stored are new."""
    fields = [c for c in RESULT_SCHEMA_COLS if c not in ("driver_id", "race_id", "series_id", "year")]
    key = ["race_id", "driver_id"]
    old = distinct_results(stored).select(*key, F.struct(*fields).alias("_old"), F.lit(False).alias("_new"))
    both = refreshed.join(old, key, "left")
    values = F.explode(F.array(*[F.struct(
        F.lit(c).alias("field"), F.col(f"_old.{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value"))
        for c in fields]))
    return both.select(*key, values.alias("v"), F.coalesce("_new", F.lit(True)).alias("is_new")).select(
        *key, "v.*", "is_new").where("NOT old_value <=> new_value")


def _last_with_driver(docs: DataFrame) -> DataFrame:
    """The documents captured when a race last listed one of its drivers.

    A plain time is aggregated in place, without sorting the cars of all documents. Times that several
    drivers share, as most do, are broadcast once, so that the other documents are neither shuffled nor sorted.
    """
    seen = docs.select("race_id", "captured_at", F.explode("vehicles.driver.driver_id").alias("driver_id"))
    last = seen.where("driver_id IS NOT NULL").groupBy("race_id", "driver_id").agg(F.max("captured_at").alias("_at"))
    times = last.select(F.col("race_id").alias("_race"), "_at").distinct()
    return docs.join(F.broadcast(times), F.expr("race_id <=> _race AND captured_at <=> _at"), "left_semi")


def backfill_results(feeds: DataFrame) -> DataFrame:
    """Result rows rebuilt from each race's documents, one per race and driver seen live.

    qual, car number, make and sponsor come from the latest live document holding
    the driver; stageK from the latest stage-K document; finish and laps led from
    the latest checkered live document.
    """
    live = usable_live(feeds)
    c = cars(_last_with_driver(live), "race_id", "captured_at", "landed_at")
    c = c.where(F.col("v.driver.driver_id").isNotNull())
    entry = c.groupBy("race_id", F.col("v.driver.driver_id").alias("driver_id")).agg(
        F.max_by(F.struct(F.col("v.starting_position").alias("qual"),
                          F.col("v.vehicle_number").alias("vehicle_number"),
                          F.col("v.vehicle_manufacturer").alias("manufacturer"),
                          F.col("v.sponsor_name").alias("sponsor"),
                          F.col("v.driver.full_name").alias("full_name")), doc_key()).alias("_e"))
    entry = entry.select("race_id", "driver_id", "_e.*")
    entry = entry.select("race_id", "driver_id", "qual", pole_flag(F.col("qual")).alias("pole"),
                         ineligible_flag(F.col("full_name")).alias("ineligible"),
                         car_number(F.col("vehicle_number")).alias("car_number"), "manufacturer", "sponsor")
    stages = apply_stage_positions(
        entry.select("race_id", "driver_id", *[F.lit(None).cast("int").alias(f"stage{k}") for k in (1, 2, 3)]),
        feeds)
    checkered = latest_doc(live.where(F.col("flag_state") == 4), ["race_id"], ["vehicles"])
    fin = cars(checkered, "race_id").select(
        "race_id", F.col("v.driver.driver_id").alias("driver_id"),
        F.col("v.running_position").alias("finish"), laps_led_from_spans(F.col("v.laps_led")).alias("laps_led"))
    fin = fin.groupBy("race_id", "driver_id").agg(F.min_by(
        F.struct("finish", "laps_led"), F.struct(F.col("finish").isNull(), "finish", "laps_led")).alias("_f"))
    fin = fin.select("race_id", "driver_id", "_f.*")
    out = entry.join(stages, ["race_id", "driver_id"], "left").join(fin, ["race_id", "driver_id"], "left")
    return out.select("race_id", "driver_id", "qual", "pole", "stage1", "stage2", "stage3", "finish", "laps_led",
                      "ineligible", "car_number", "manufacturer", "sponsor")


def merge_results(stored: DataFrame, rebuilt: DataFrame, calendar: DataFrame) -> DataFrame:
    """Merge rebuilt rows into stored results on (race_id, driver_id); drivers that no document has keep their rows.

    Columns the feeds do not carry (penalty, encumbered) are kept from the stored row. All rows of
    a rebuilt race go to the season that the calendar gives it.
    """
    s = distinct_results(stored)
    key = ["race_id", "driver_id"]
    new = rebuilt.join(s.select(*key, "penalty", "encumbered"), key, "left")
    rows = s.drop("series_id", "year").join(rebuilt.select(key), key, "left_anti").unionByName(new)
    # A race whose latest document names no series stays in the season it is stored under.
    old = s.groupBy("race_id").agg(F.max("series_id").alias("_series_id"), F.max("year").alias("_year"))
    given = calendar.select("race_id", "series_id", "year").join(rebuilt.select("race_id").distinct(), "race_id", "left_semi")
    out = rows.join(given, "race_id", "left").join(old, "race_id", "left")
    return out.withColumns({c: F.coalesce(c, f"_{c}") for c in ("series_id", "year")}).select(*RESULT_SCHEMA_COLS)
