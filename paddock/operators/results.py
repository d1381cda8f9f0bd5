"""Stored result rows joined to their race and driver, with the points each row earns.

Every season of every series is processed at once: ``series_id`` and ``year``
are ordinary columns, and a season's current race ``N`` is its highest race
number with a result row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_COLS = ("qual", "pole", "stage1", "stage2", "stage3", "finish", "laps_led", "ineligible",
               "penalty", "car_number", "manufacturer", "sponsor")

SEASON = ("series_id", "year")


def distinct_results(results: DataFrame) -> DataFrame:
    """One row per (race_id, driver_id); rows equal on that key are stored copies."""
    return results.dropDuplicates(["race_id", "driver_id"])


def result_rows(results: DataFrame, calendar: DataFrame, racers: DataFrame | None) -> DataFrame:
    """Distinct result rows joined to the calendar (season, race number) and the driver's name.

    Rows whose race or driver is unknown drop out, as in an inner join. The season
    is the calendar's, the authority on which series and year a race belongs to.
    Without ``racers`` no name is attached and no row drops for an unknown driver.
    """
    r = distinct_results(results).select("race_id", "driver_id", *RESULT_COLS)
    cal = calendar.select("race_id", "series_id", "year", "race_number", "track_id")
    out = r.join(cal, "race_id")
    if racers is None:
        out = out.withColumn("driver_name", F.lit(None).cast("string"))
    else:
        out = out.join(racers.select("driver_id", "driver_name"), "driver_id")
    return out.select("series_id", "year", "race_id", "race_number", "driver_id", "driver_name",
                      "track_id", *RESULT_COLS)


def is_eligible() -> Column:
    return F.col("ineligible").isNull()


def _scale(points_scale: DataFrame, tag: str) -> DataFrame:
    """The points scale (one row per finishing position, bounded by the field size)."""
    return F.broadcast(points_scale.select(
        F.col("position").alias(f"{tag}_pos"),
        *[F.col(c).alias(f"{tag}_{c}") for c in ("stage", "finish", "truck_finish",
                                                   "playoff_stage", "playoff_finish")]))


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def with_points(rows: DataFrame, points_scale: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the row's season points, playoff points and the lookups they come from.

    points: the three stage awards plus the finish award (race 0 on the stage
    scale, else the series' finish scale), less the penalty; missing counts 0.
    playoff_points: playoff_stage at each stage plus playoff_finish; no penalty.
    race_points: stages 1 and 2 plus the finish award on the 'finish' scale, less
    the penalty; this is what a playoff race scores.
    make_points: the finish award on the 'finish' scale, used by manufacturers.
    The scale and the rules are broadcast: both hold one row per position or series.
    """
    out = rows
    for tag, col in (("s1", "stage1"), ("s2", "stage2"), ("s3", "stage3"), ("f", "finish")):
        s = _scale(points_scale, tag)
        out = out.join(s, out[col] == s[f"{tag}_pos"], "left")
    rule_cols = rules.select("series_id", "finish_scale", "fold_preliminary")
    out = out.join(F.broadcast(rule_cols), "series_id", "left")
    finish_award = (F.when(F.col("race_number") == 0, F.col("f_stage"))
                    .when(F.col("finish_scale") == "truck_finish", F.col("f_truck_finish"))
                    .otherwise(F.col("f_finish")))
    stages = _z("s1_stage") + _z("s2_stage") + _z("s3_stage")
    out = out.withColumns({
        "points": stages + F.coalesce(finish_award, F.lit(0)) - _z("penalty"),
        "playoff_points": _z("s1_playoff_stage") + _z("s2_playoff_stage") + _z("s3_playoff_stage")
        + _z("f_playoff_finish"),
        "stage_wins": _z("s1_playoff_stage") + _z("s2_playoff_stage") + _z("s3_playoff_stage"),
        "race_points": _z("s1_stage") + _z("s2_stage") + _z("f_finish") - _z("penalty"),
        "make_points": _z("f_finish"),
    })
    drop = [c for c in out.columns if c[:3] in ("s1_", "s2_", "s3_") or c.startswith("f_")]
    return out.drop(*drop)


def scored_rows(results: DataFrame, calendar: DataFrame, racers: DataFrame, points_scale: DataFrame,
                rules: DataFrame) -> DataFrame:
    return with_points(result_rows(results, calendar, racers), points_scale, rules)


def with_season_n(rows: DataFrame, name: str = "n") -> DataFrame:
    """Add each season's current race N (its highest race number with a result row)."""
    return rows.withColumn(name, F.max("race_number").over(Window.partitionBy(*SEASON)))


def season_n(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SEASON).agg(F.max("race_number").alias("n"))
