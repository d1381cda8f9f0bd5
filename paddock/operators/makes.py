"""Manufacturer standings: each make scores the finish points of its best car in each race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.results import SEASON
from paddock.operators.standings import VIEW, in_views


def make_race_points(scored: DataFrame) -> DataFrame:
    """Best make points per race and manufacturer (NULL is a make of its own), races 1..N."""
    r = scored.where(F.col("race_number") >= 1)
    return r.groupBy(*SEASON, "race_id", "race_number", "manufacturer").agg(
        F.max("make_points").cast("int").alias("points"))


def make_standings(race_points: DataFrame, views: DataFrame) -> DataFrame:
    """Totals per view and make; ordinal by total, then name in code-point order, NULL last."""
    rows = in_views(race_points, views)
    agg = rows.groupBy(*VIEW, "manufacturer").agg(F.sum("points").cast("bigint").alias("total"))
    w = Window.partitionBy(*VIEW).orderBy(F.desc("total"), F.col("manufacturer").asc_nulls_last())
    return agg.withColumn("ordinal", F.row_number().over(w).cast("int"))
