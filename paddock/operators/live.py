"""Live-race operators over timing documents, in batch form.

The stream job in ``paddock.streaming.live`` recomputes these for the races a
micro-batch touched, from an append-only log, so the streamed result always
equals the batch result however documents are split, repeated or delayed.

Order within a race is ``(captured_at, landed_at)``. Exact repeats count once:
the narrow status projection of a document is deduplicated instead of the whole
document, which is equivalent here and far cheaper to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.feed import FLAG_CHECKERED, FLAG_GREEN, laps_led_from_spans
from paddock.operators.feed import cars, doc_key, usable, usable_live
from paddock.session import materialize

STATUS_COLS = ("series_id", "race_id", "captured_at", "landed_at", "lap_number", "flag_state", "stage_end",
               "laps_in_race")
ORDER = ("captured_at", "landed_at", "lap_number", "flag_state", "stage_end", "laps_in_race")

# Width of the time slices a race's sequence is cut into, so that one race polled
# by many collectors is spread over many tasks instead of one.
SLICE_SECONDS = 600


def status_rows(feeds: DataFrame) -> DataFrame:
    """One row per distinct usable live document: its race, times, lap, flag and stage end."""
    docs = usable_live(feeds)
    return docs.select("series_id", "race_id", "captured_at", "landed_at", "lap_number", "flag_state",
                       F.col("stage.finish_at_lap").alias("stage_end"), "laps_in_race").distinct()


def car_rows(feeds: DataFrame) -> DataFrame:
    """One row per car of every usable document, with the fields the live jobs keep.

    Repeated documents are not removed here: every consumer reduces with
    min/max-style aggregates, which repeats do not change.
    """
    fields = {"driver_id": "driver.driver_id", "running_position": "running_position", "starting_position": "starting_position", "spans": "laps_led"}
    # Zipped from single fields, so that the others of a car aren't read.
    c = usable(feeds).select("series_id", "race_id", "feed_type", "captured_at", "landed_at", "lap_number", F.inline(
        F.arrays_zip(*[F.col(f"vehicles.{path}").alias(name) for name, path in fields.items()])))
    return c.withColumn("laps_led", laps_led_from_spans(F.col("spans"))).drop("spans")


def key_docs(feeds: DataFrame) -> DataFrame:
    """The documents the table merges read: per race its earliest usable live document and its
    latest usable one of each kind, with and without the checkered flag, and per driver the
    earliest usable document listing the driver.

    Every merge picks one document per key (race, track or driver) by capture and landing
    time, so merging over the key documents of every micro-batch gives the same tables as
    merging over all documents, while a batch keeps only a few documents per race and driver.
    Documents sharing a picked key (same race, kind and times) are all kept, so ties resolve
    as they would over all documents. The keys are broadcast, a few narrow rows per race and driver,
    so that the other documents aren't shuffled.
    """
    ok = usable(feeds)
    live_docs = ok.where(F.col("feed_type") == 0)
    doc_id = ["race_id", "feed_type", "captured_at", "landed_at"]
    ident = F.struct(*[F.col(c) for c in doc_id])
    picks = [
        live_docs.groupBy("race_id").agg(F.min_by(ident, doc_key()).alias("_k")),
        ok.groupBy("race_id", "feed_type", F.col("flag_state").eqNullSafe(F.lit(FLAG_CHECKERED)))
        .agg(F.max_by(ident, doc_key()).alias("_k")),
        cars(ok, *doc_id).groupBy(F.col("v.driver.driver_id")).agg(F.min_by(ident, doc_key()).alias("_k")),
    ]
    keys = picks[0].select("_k.*")
    for p in picks[1:]:
        keys = keys.unionByName(p.select("_k.*"))
    return ok.join(F.broadcast(keys.distinct()), doc_id, "left_semi")


def _slice() -> Column:
    return F.floor(F.unix_seconds("captured_at") / F.lit(SLICE_SECONDS)).cast("bigint")


def with_previous(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Attach ``prev_<field>`` from the race's preceding row, and ``is_first``.

    Two levels keep a hot race from landing in one task: ``lag`` runs inside
    (race, time slice) windows, and each slice's first row takes the last row of
    the race's previous non-empty slice, found from a one-row-per-slice summary.
    """
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    r = rows.withColumn("_slice", _slice())
    w = Window.partitionBy("race_id", "_slice").orderBy(*order)
    r = r.withColumn("_k", F.row_number().over(w))
    r = r.withColumns({f"prev_{f}": F.lag(f).over(w) for f in fields})
    last = r.groupBy("race_id", "_slice").agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), F.struct(*[F.col(c) for c in ORDER])).alias("_last"))
    last = last.withColumn("_before", F.lag("_last").over(Window.partitionBy("race_id").orderBy("_slice")))
    last = last.withColumn("_has_before", F.lag(F.lit(True)).over(Window.partitionBy("race_id").orderBy("_slice")))
    r = r.join(last.select("race_id", "_slice", "_before", "_has_before"), ["race_id", "_slice"], "left")
    first_in_slice = F.col("_k") == 1
    r = r.withColumns({f"prev_{f}": F.when(first_in_slice, F.col(f"_before.{f}")).otherwise(F.col(f"prev_{f}"))
                       for f in fields})
    r = r.withColumn("is_first", first_in_slice & F.col("_has_before").isNull())
    return r.drop("_slice", "_k", "_before", "_has_before")


def lap_changes(status: DataFrame) -> DataFrame:
    """Documents whose (lap, flag) differs from the race's preceding document, and each race's first."""
    p = with_previous(status, ["lap_number", "flag_state"])
    changed = (~F.col("lap_number").eqNullSafe(F.col("prev_lap_number"))
               | ~F.col("flag_state").eqNullSafe(F.col("prev_flag_state")))
    return p.where(F.col("is_first") | changed).select("race_id", "captured_at", "lap_number", "flag_state")


def stage_transitions(status: DataFrame) -> DataFrame:
    """Documents announcing a stage end different from the preceding document's (both known)."""
    p = with_previous(status, ["stage_end"])
    t = p.where(~F.col("is_first") & F.col("stage_end").isNotNull() & F.col("prev_stage_end").isNotNull()
                & (F.col("stage_end") != F.col("prev_stage_end")))
    return t.select("race_id", "captured_at", F.col("prev_stage_end").alias("previous_end"),
                    F.col("stage_end").alias("new_end"))


def _doc_key(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ORDER])


def stage_ends(status: DataFrame) -> DataFrame:
    """Per race and announced stage end E: the first document at or after E's first
    announcement with lap >= E and a flag other than green.

    The announcements (a few per race) are broadcast to the race's documents and the
    first match is a partial ``min_by``, so a hot race is pre-aggregated per task.
    """
    ann = status.where(F.col("stage_end").isNotNull()).groupBy("race_id", "stage_end").agg(
        F.min(_doc_key()).alias("_first"))
    ann = ann.select(F.col("race_id").alias("_race"), F.col("stage_end").alias("stage_end_lap"), "_first")
    j = status.join(F.broadcast(ann), (status.race_id == ann._race) & (status.lap_number >= ann.stage_end_lap))
    j = j.where((_doc_key() >= F.col("_first")) & ~F.col("flag_state").eqNullSafe(F.lit(FLAG_GREEN)))
    end = j.groupBy("race_id", "stage_end_lap").agg(
        F.min_by(F.struct("captured_at", "landed_at", "lap_number", "flag_state", "laps_in_race"), _doc_key())
        .alias("_e"))
    return end.select("race_id", "stage_end_lap",
                      (F.col("stage_end_lap") >= F.col("_e.laps_in_race")).alias("is_finish"),
                      F.col("_e.captured_at").alias("ended_at"), F.col("_e.landed_at").alias("ended_landed_at"),
                      F.col("_e.lap_number").alias("lap_number"), F.col("_e.flag_state").alias("flag_state"))


# Pause after a stage ends before its result is taken, and the longer pause at the finish.
STAGE_PAUSE_SECONDS = 15
FINISH_PAUSE_SECONDS = 60


def settled_snapshots(status: DataFrame, ends: DataFrame) -> DataFrame:
    """Per stage end: the first document captured at least one pause after it."""
    pause = F.when(F.col("is_finish"), F.lit(FINISH_PAUSE_SECONDS)).otherwise(F.lit(STAGE_PAUSE_SECONDS))
    e = ends.select(F.col("race_id").alias("_race"), "stage_end_lap", "is_finish",
                    (F.col("ended_at") + F.make_interval(secs=pause)).alias("_due"))
    j = status.join(F.broadcast(e), (status.race_id == e._race) & (status.captured_at >= e._due))
    s = j.groupBy("race_id", "stage_end_lap", "is_finish").agg(
        F.min_by(F.struct("captured_at", "landed_at"), _doc_key()).alias("_s"))
    return s.select("race_id", "stage_end_lap", "is_finish", F.col("_s.captured_at").alias("settled_at"),
                    F.col("_s.landed_at").alias("settled_landed_at"))


def stage_corrections(staged: DataFrame, car: DataFrame) -> DataFrame:
    """Stage positions captured live (see :func:`stage_results`), and the stage feed's positions.

    The official stage feed (feed_type K, latest document) wins over the position
    captured live; ``corrected`` marks where it changed the live value.
    """
    live = staged.where("stage BETWEEN 1 AND 3").select("race_id", "stage", "driver_id", F.col("position").alias("live_position"))
    official = car.where(F.col("feed_type").isin(1, 2, 3) & F.col("driver_id").isNotNull())
    latest = official.groupBy("race_id", "feed_type").agg(F.max(F.struct("captured_at", "landed_at")).alias("_k"))
    official = official.join(F.broadcast(latest), ["race_id", "feed_type"]).where(
        F.struct("captured_at", "landed_at") == F.col("_k"))
    official = official.groupBy("race_id", F.col("feed_type").alias("stage"), "driver_id").agg(
        F.max("running_position").alias("official_position"))
    j = live.join(official, ["race_id", "stage", "driver_id"], "full")
    return j.select("race_id", F.col("stage").cast("int"), "driver_id", "live_position", "official_position",
                    F.coalesce("official_position", "live_position").alias("position"),
                    F.when(F.col("official_position").isNotNull(), F.lit("stage feed")).otherwise(F.lit("live"))
                    .alias("source"),
                    (F.col("official_position").isNotNull() & F.col("live_position").isNotNull()
                     & (F.col("official_position") != F.col("live_position"))).alias("corrected"))


def lap_parts(car: DataFrame) -> DataFrame:
    """Each driver's latest position on each lap, and the grid of the race's first document as lap NULL."""
    live = car.where(F.col("feed_type") == 0)
    at = ["race_id", "driver_id", "captured_at", "landed_at"]
    return merge_lap_parts(live.where(F.col("driver_id").isNotNull() & F.col("lap_number").isNotNull()).select(
        *at, F.col("lap_number").alias("lap"), F.col("running_position").alias("position")).union(
        live.select(*at, F.lit(None).cast("int"), "starting_position")))


def merge_lap_parts(parts: DataFrame) -> DataFrame:
    """The parts of several sets of documents as those of all of them together."""
    latest = F.max(F.struct("captured_at", "landed_at", "position")).alias("_l")
    laps = parts.where(F.col("lap").isNotNull()).groupBy("race_id", "driver_id", "lap").agg(latest).select(
        "race_id", "driver_id", "_l.captured_at", "_l.landed_at", "lap", "_l.position")
    grid = parts.where(F.col("lap").isNull())
    first = grid.groupBy("race_id").agg(F.min(F.struct("captured_at", "landed_at")).alias("_f"))
    grid = grid.join(F.broadcast(first), "race_id").where(F.struct("captured_at", "landed_at").eqNullSafe(F.col("_f")))
    return laps.union(grid.groupBy("race_id", "driver_id", "captured_at", "landed_at", "lap").agg(
        F.min("position").alias("position")))


def lap_positions(parts: DataFrame) -> DataFrame:
    """Position of each tracked driver at each lap seen; the race's first document seeds lap 0.

    ``parts`` are read several times. Few drivers join a race after its first document, so these are looked up
    in the laps instead of all tracked ones. They are stored first, which tells the optimizer whether they are few.
    """
    key = ["race_id", "driver_id"]
    seed = parts.where(F.col("lap").isNull() & F.col("driver_id").isNotNull()).select(*key, F.lit(0).alias("lap"), "position")
    laps = parts.where("lap IS NOT NULL AND race_id IS NOT NULL AND driver_id IS NOT NULL").select(*key, F.col("lap").cast("int"), "position")
    untracked = materialize(laps.select(*key).distinct().join(seed, key, "left_anti"))
    unseen = seed.join(laps.where("lap = 0"), [*key, "lap"], "left_anti")
    return laps.join(untracked, key, "left_anti").unionByName(unseen)


def lap_history(car: DataFrame) -> DataFrame:
    """Lap by lap positions from car rows; see :func:`lap_positions`."""
    return lap_positions(materialize(lap_parts(car)))


def stage_results(settled: DataFrame, car: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Position and laps led of every car in the document that settles each stage (0: the finish).

    The stage number is the stage's last lap over the race's stage length, rounded, so a capture
    that starts late still numbers its stages right. Of several ends with one number the latest
    lap counts. Ends that have no place in the results (another number than 1 to 3, or no stage
    length in the calendar) are returned as rejects.
    """
    length = calendar.select("race_id", "stage_length")
    known = F.coalesce(F.col("stage_length") >= 1, F.lit(False))
    ends = settled.join(length, "race_id", "left").withColumn("stage", F.when(known, F.when(
        F.col("is_finish"), F.lit(0)).otherwise(F.expr("(2 * stage_end_lap + stage_length) div (2 * stage_length)")))
        .cast("int"))
    placed = F.coalesce(F.col("stage").between(1, 3) | F.col("is_finish") & known, F.lit(False))
    rejects = ends.where(~placed).select(
        "race_id", "stage_end_lap", "stage", "settled_at",
        F.when(known, F.lit("no such stage")).otherwise(F.lit("no stage length in the calendar")).alias("reason"))
    one = ends.where(placed).groupBy("race_id", "stage").agg(F.max_by(
        F.struct(F.col("settled_at").alias("captured_at"), F.col("settled_landed_at").alias("landed_at")),
        "stage_end_lap").alias("_d")).select("race_id", "stage", "_d.*")
    c = car.where((F.col("feed_type") == 0) & F.col("driver_id").isNotNull()).join(
        F.broadcast(one), ["race_id", "captured_at", "landed_at"])
    rows = c.groupBy("race_id", "stage", "driver_id", F.col("captured_at").alias("settled_at")).agg(F.min_by(
        F.struct("running_position", "laps_led"),
        F.struct(F.col("running_position").isNull(), "running_position", "laps_led")).alias("_c"))
    return rows.select("race_id", "stage", "driver_id", F.col("_c.running_position").alias("position"),
                       F.col("_c.laps_led").alias("laps_led"), "settled_at"), rejects


def store_stage_results(results: DataFrame, staged: DataFrame) -> DataFrame:
    """Write the rows of :func:`stage_results` into stored rows; laps led come from the latest stage settled."""
    columns = {1: "stage1", 2: "stage2", 3: "stage3", 0: "finish"}
    seen = F.struct(F.lit(True).alias("seen"), F.col("position").alias("p"))
    latest = F.when(F.col("stage") == 0, F.lit(4)).otherwise(F.col("stage"))
    wide = staged.groupBy("race_id", "driver_id").agg(
        *[F.max(F.when(F.col("stage") == k, seen)).alias(f"_{c}") for k, c in columns.items()],
        F.max_by(F.struct("laps_led"), latest).alias("_led"))
    j = results.join(wide, ["race_id", "driver_id"], "left").withColumns({
        c: F.when(F.col(f"_{c}.seen"), F.col(f"_{c}.p")).otherwise(F.col(c)) for c in columns.values()})
    return j.withColumn("laps_led", F.when(F.col("_led").isNotNull(), F.col("_led.laps_led")).otherwise(
        F.col("laps_led"))).select(*results.columns)
