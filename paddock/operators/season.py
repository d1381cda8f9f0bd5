"""Per-season facts derived from result rows: statistics, attendance, winners, rosters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.results import SEASON, is_eligible, with_season_n
from paddock.functions.feed import STAGE_COLUMNS


def round_half_even_tenths(total: Column, count: Column) -> Column:
    """total / count rounded to one decimal, exact halves to even, in integer arithmetic.

    Working on the integer numerator and denominator avoids binary floating-point
    surprises: 47/20 = 2.35 is an exact half and rounds to 2.4, 9/4 = 2.25 to 2.2.
    """
    q = total * 10
    r = F.floor(q / count).cast("bigint")
    rem = q - r * count
    up = F.when(rem * 2 > count, r + 1).when((rem * 2 == count) & (r % 2 != 0), r + 1).otherwise(r)
    return F.when(count > 0, up / F.lit(10.0))


def driver_stats(scored: DataFrame) -> DataFrame:
    """Wins, stage wins, poles, average finish, top fives and laps led over eligible rows of races 1..N.

    One conditional aggregate replaces a query per statistic.
    """
    rows = scored.where(is_eligible() & (F.col("race_number") >= 1))
    return rows.groupBy(*SEASON, "driver_id").agg(
        F.count_if(F.col("finish") == 1).cast("int").alias("wins"),
        F.sum("stage_wins").cast("int").alias("stage_wins"),
        F.count_if(F.col("qual") == 1).cast("int").alias("poles"),
        round_half_even_tenths(F.sum("finish"), F.count("finish")).alias("avg_finish"),
        F.count_if(F.col("finish") <= 5).cast("int").alias("top_fives"),
        F.coalesce(F.sum("laps_led"), F.lit(0)).cast("bigint").alias("laps_led"))


FINISHES = "array<struct<race_id:bigint,finish:int>>"


def race_finishes(rows: DataFrame) -> DataFrame:
    """Every driver's known finishes in eligible rows of races 1..N, in race order."""
    r = rows.where(is_eligible() & (F.col("race_number") >= 1) & F.col("finish").isNotNull())
    agg = r.groupBy(*SEASON, "driver_id").agg(
        F.sort_array(F.collect_list(F.struct("race_number", "race_id", "finish"))).alias("_f"))
    return agg.select(*SEASON, "driver_id", F.transform(
        "_f", lambda f: F.struct(f["race_id"].alias("race_id"), f["finish"].alias("finish")))
        .cast(FINISHES).alias("finishes"))


def finish_cells(rows: DataFrame) -> DataFrame:
    """Every driver's finishes in eligible rows as a map from race number to the best finish there."""
    r = rows.where(is_eligible() & F.col("finish").isNotNull()).groupBy(*SEASON, "driver_id", "race_number").agg(F.min("finish").alias("finish"))
    return r.groupBy(*SEASON, "driver_id").agg(F.map_from_entries(F.collect_list(
        F.struct("race_number", F.col("finish").cast("bigint")))).alias("finish_cells"))


def full_attendance(rows: DataFrame) -> DataFrame:
    """Drivers with a row in every race number 1..N of their season (N >= 1)."""
    r = with_season_n(rows).where(F.col("race_number") >= 1)
    agg = r.groupBy(*SEASON, "driver_id").agg(
        F.count_distinct("race_number").cast("int").alias("races"), F.max("n").alias("n"))
    return agg.where(F.col("races") == F.col("n")).select(*SEASON, "driver_id", "races")


def race_winners(rows: DataFrame) -> DataFrame:
    w = rows.where((F.col("race_number") >= 1) & (F.col("finish") == 1))
    return w.groupBy(*SEASON, "driver_id").agg(F.count(F.lit(1)).cast("int").alias("wins"))


def laps_led_totals(rows: DataFrame) -> DataFrame:
    r = rows.where(F.col("race_number") > 0)
    return r.groupBy(*SEASON, "driver_id", "driver_name").agg(
        F.sum("laps_led").cast("bigint").alias("laps_led"))


def driver_roster(rows: DataFrame) -> DataFrame:
    """Car number and make from each driver's latest race (highest number, then race id)."""
    pick = F.max_by(F.struct("car_number", "manufacturer"), F.struct("race_number", "race_id"))
    agg = rows.groupBy(*SEASON, "driver_id", "driver_name").agg(pick.alias("_c"))
    return agg.select(*SEASON, "driver_id", "driver_name", F.col("_c.car_number").alias("car_number"),
                      F.col("_c.manufacturer").alias("manufacturer"))


def ineligible_drivers(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("ineligible") == 1).select(*SEASON, "driver_id", "driver_name").distinct()


def race_finished(calendar: DataFrame, results: DataFrame) -> DataFrame:
    """Whether each calendar race has a finishing position yet (false without rows)."""
    done = results.groupBy("race_id").agg(F.max(F.col("finish") > 0).alias("_done"))
    out = calendar.join(done, "race_id", "left")
    return out.select("race_id", "series_id", "year", "race_number",
                      F.coalesce(F.col("_done"), F.lit(False)).alias("finished"))


def penalty_list(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Comma-joined '<driver>-<race number>' per season, or 'None'; one row per calendar season."""
    pen = rows.where((F.col("race_number") >= 1) & F.col("penalty").isNotNull())
    items = pen.groupBy(*SEASON).agg(F.sort_array(F.collect_list(F.struct(
        "race_number", "driver_name", "driver_id",
        F.concat_ws("-", "driver_name", F.col("race_number").cast("string")).alias("item")))).alias("_l"))
    items = items.select(*SEASON, F.array_join(F.transform("_l", lambda x: x["item"]), ",").alias("penalties"))
    seasons = calendar.select(*SEASON).distinct()
    out = seasons.join(items, list(SEASON), "left")
    return out.select(*SEASON, F.coalesce("penalties", F.lit("None")).alias("penalties"))


def lap_results(rows: DataFrame, circuits: DataFrame) -> DataFrame:
    r = rows.where((F.col("race_number") > 0) & F.col("laps_led").isNotNull())
    r = r.join(circuits.select("track_id", "length"), "track_id")
    return r.select(*SEASON, "driver_name", "driver_id", "race_id", "laps_led", "length")


def race_recap(calendar: DataFrame, circuits: DataFrame, rows: DataFrame, status: DataFrame, finished: DataFrame) -> DataFrame:
    """One row for each race of the calendar; of several drivers who qualify for a place the least name counts."""
    first = {"winner": "finish", "pole_sitter": "qual", "stage1_winner": "stage1", "stage2_winner": "stage2", "stage3_winner": "stage3"}
    leader = F.min(F.when(F.col("laps_led") > 0, F.struct((-F.col("laps_led")).alias("less"), "driver_name")))
    won = rows.groupBy("race_id").agg(
        F.count("*").cast("int").alias("starters"),
        *[F.min(F.when(F.col(place) == 1, F.col("driver_name"))).alias(name) for name, place in first.items()], leader.alias("_led"))
    won = won.select("race_id", "starters", *first, F.col("_led.driver_name").alias("lap_leader"), (-F.col("_led.less")).alias("most_laps_led"))
    status = status.select("race_id", F.col("lap_number").alias("laps_run"), "elapsed_time", "cautions", "caution_laps", "lead_changes", "leaders")
    out = calendar.join(circuits.select("track_id", "track_name"), "track_id", "left").join(
        finished.select("race_id", "finished"), "race_id").join(won, "race_id", "left").join(status, "race_id", "left")
    return out.select("race_id", *SEASON, "race_number", "race_name", "track_name", "finished", F.coalesce("starters", F.lit(0)).alias("starters"),
                      *first, "lap_leader", "most_laps_led", *status.columns[1:])


def track_history(rows: DataFrame, circuits: DataFrame) -> DataFrame:
    """Starts, wins, finishes, laps and miles led of each driver at each track of a series, races from number 1 on."""
    led = F.coalesce(F.sum("laps_led"), F.lit(0))
    record = rows.where("race_number >= 1").groupBy("series_id", "track_id", "driver_id", "driver_name").agg(
        F.count("*").cast("int").alias("starts"), F.count_if(F.col("finish") == 1).cast("int").alias("wins"),
        F.count_if(F.col("finish") <= 5).cast("int").alias("top_fives"), F.min("finish").alias("best_finish"),
        F.avg("finish").alias("avg_finish"), led.cast("bigint").alias("laps_led"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))
    return record.join(circuits.select("track_id", "track_name", "length"), "track_id").select(
        "series_id", "track_id", "track_name", "driver_id", "driver_name", "starts", "wins", "top_fives", "best_finish",
        "avg_finish", "laps_led", (F.col("laps_led") * F.col("length")).alias("miles_led"), "first_year", "last_year")


def season_calendar(calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    c = calendar.join(circuits.select("track_id", "nickname"), "track_id")
    return c.select(*SEASON, "race_number", "race_id", "track_id", "nickname")


def race_track_handle(calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    c = calendar.join(circuits.select("track_id", "handle"), "track_id", "left")
    return c.select("race_id", "track_id", "handle")


def stage_results(rows: DataFrame) -> DataFrame:
    """Each race's driver names in the order of every stage column; NULL positions first."""
    codes = [F.struct(F.lit(code).alias("stage"), F.col(col).alias("position"))
             for code, col in STAGE_COLUMNS.items()]
    long = rows.select("race_id", "driver_id", "driver_name", F.explode(F.array(*codes)).alias("s"))
    long = long.select("race_id", F.col("s.stage").alias("stage"), "driver_id", "driver_name",
                       F.col("s.position").alias("position"))
    w = Window.partitionBy("race_id", "stage").orderBy(
        F.col("position").asc_nulls_first(), "driver_name", "driver_id")
    return long.withColumn("line", F.row_number().over(w).cast("int")).select(
        "race_id", "stage", "line", "driver_name", "position")
