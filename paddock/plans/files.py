"""Per-race and per-season CSV files: stage results, laps led, ineligible drivers, rosters, lap charts.

Each file is one partition folder of a text write, its lines sorted within the
partition, so files are written in parallel without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.feed import STAGE_COLUMNS
from paddock.operators import live as live_ops, season
from paddock.operators.results import SEASON, distinct_results, result_rows
from paddock.session import fresh_path, materialize
from paddock.sources.sinks import csv_line, write_lines
from paddock.sources.tables import Tables


def _indexed(df: DataFrame, keys: list[str], order: list, cols: list[str], header: list[str]) -> DataFrame:
    """A header line, then rows numbered from 0 in ``order`` within each key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    body = df.withColumn("_i", F.row_number().over(w) - 1).select(
        *keys, (F.col("_i") + 1).alias("line"), csv_line(F.col("_i"), *[F.col(c) for c in cols]).alias("text"))
    head = df.select(*keys).distinct().select(*keys, F.lit(0).alias("line"),
                                              F.lit(",".join(["", *header])).alias("text"))
    return head.unionByName(body)


def stage_lines(stages: DataFrame) -> DataFrame:
    """A label line and the drivers' names for each race and stage of ``season.stage_results``."""
    label = F.create_map(*[x for k, v in STAGE_COLUMNS.items() for x in (F.lit(k), F.lit(v))])
    return stages.select("race_id", "stage", "line", F.col("driver_name").alias("text")).unionByName(
        stages.select("race_id", "stage").distinct().select(
            "race_id", "stage", F.lit(0).alias("line"), F.try_element_at(label, F.col("stage")).alias("text")))


def laps_led_lines(led: DataFrame) -> DataFrame:
    """Each season's laps led, most first, with a header."""
    return _indexed(led, list(SEASON), [F.desc_nulls_last("laps_led"), "driver_name", "driver_id"],
                    ["driver_name", "laps_led"], ["driver_name", "laps_led"])


def lap_chart_lines(chart: DataFrame) -> DataFrame:
    """Each race's drivers with a column for every lap that has a position, under a header."""
    laps = chart.groupBy("race_id").agg(F.sort_array(F.collect_set("lap")).alias("_laps"))
    grid = chart.groupBy("race_id", "driver_id", "driver_name").agg(
        F.map_from_entries(F.collect_list(F.struct("lap", "position"))).alias("_pos")).join(laps, "race_id")
    w = Window.partitionBy("race_id").orderBy("driver_name", "driver_id")
    body = grid.withColumn("_i", F.row_number().over(w) - 1).select(
        "race_id", (F.col("_i") + 1).alias("line"), F.concat_ws(",", csv_line(F.col("_i"), F.col("driver_name")),
        F.array_join(F.transform("_laps", lambda k: F.coalesce(F.try_element_at("_pos", k).cast("string"),
                                                               F.lit(""))), ",")).alias("text"))
    head = laps.select("race_id", F.lit(0).alias("line"), F.concat(
        F.lit(",driver_name,"), F.array_join(F.transform("_laps", lambda k: k.cast("string")), ",")).alias("text"))
    return head.unionByName(body)


def race_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file, keyed (file, series_id, year, race_id, stage)."""
    t = Tables(spark, root)
    rows = result_rows(t.race_results, t.race_calendar, t.racers)
    # Races that the calendar lacks have stage files too.
    stages = season.stage_results(distinct_results(t.race_results).join(t.racers, "driver_id"))
    out = stage_lines(stages).select(F.lit("stage_results").alias("file"), F.lit(None).cast("bigint").alias("series_id"),
                             F.lit(None).cast("int").alias("year"), "race_id", "stage", "line", "text")

    def per_season(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("file"), *SEASON, F.lit(None).cast("bigint").alias("race_id"),
                         F.lit(None).cast("int").alias("stage"), "line", "text")

    out = out.unionByName(per_season("laps_led", laps_led_lines(season.laps_led_totals(rows))))
    inel = season.ineligible_drivers(rows)
    out = out.unionByName(per_season("ineligible", _indexed(
        inel, list(SEASON), ["driver_name", "driver_id"], ["driver_name"], ["driver_name"])))
    roster = season.driver_roster(rows)
    out = out.unionByName(per_season("roster", roster.select(
        *SEASON, F.row_number().over(Window.partitionBy(*SEASON).orderBy("driver_name", "driver_id")).alias("line"),
        csv_line(F.col("driver_name"), F.col("car_number"), F.col("manufacturer")).alias("text"))))
    chart = live_ops.lap_history(live_ops.car_rows(t.race_feeds)).join(t.racers, "driver_id")
    out = out.unionByName(lap_chart_lines(chart).select(
        F.lit("lap_chart").alias("file"), F.lit(None).cast("bigint").alias("series_id"),
        F.lit(None).cast("int").alias("year"), "race_id", F.lit(None).cast("int").alias("stage"), "line", "text"))
    return out


def write_race_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    lines = materialize(race_file_lines(spark, root))
    write_lines(lines, out, ["file", "series_id", "year", "race_id", "stage"])
    return lines


def race_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-race and per-season CSV files; returns their lines as written."""
    return write_race_files(spark, root, fresh_path(spark, "files"))
