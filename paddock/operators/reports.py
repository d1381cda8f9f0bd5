"""Standings reports assembled from the scoring operators, and their text forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators import field, standings as st
from paddock.operators.results import SEASON, is_eligible
from paddock.sources.sinks import csv_field, csv_line


def grid_points(scored: DataFrame) -> DataFrame:
    """Points per driver and race number as a map; the preliminary race folded where the series folds it."""
    fold = F.coalesce(F.col("fold_preliminary"), F.lit(False)) & (F.col("race_number") == 0)
    s = scored.where(is_eligible()).withColumn("race_number", F.when(fold, F.lit(1)).otherwise(F.col("race_number")))
    per = s.groupBy(*SEASON, "driver_id", "race_number").agg(F.sum("points").cast("bigint").alias("p"))
    return per.groupBy(*SEASON, "driver_id").agg(
        F.map_from_entries(F.collect_list(F.struct("race_number", "p"))).alias("race_points"))


def points_table(scored: DataFrame, current: DataFrame, previous: DataFrame, has_previous: DataFrame,
                 members: DataFrame, info: DataFrame) -> DataFrame:
    """Points table per season at its current race: label, delta, total, behind, cutoff, points per race.

    ``current`` and ``previous`` are the standings at N and N-1, ``members`` the
    playoff field (with candidates) at min(N, R), ``info`` the season facts.
    """
    cur = st.with_behind(st.with_tie_labels(current))
    cur = st.movement(cur, previous, list(SEASON), "driver_id", has_previous)
    margin = field.cutoff_margin(cur.select(*SEASON, "driver_id", "total"), members, info).select(
        *SEASON, "driver_id", F.col("margin").alias("cutoff"), F.col("margin_text").alias("cutoff_text"), "in_field")
    out = cur.join(margin, [*SEASON, "driver_id"], "left").join(grid_points(scored), [*SEASON, "driver_id"], "left")
    return out.select(*SEASON, "as_of", "ordinal", F.col("label").alias("position"), "delta", "driver_id",
                      "driver_name", "total", "behind", "cutoff", "cutoff_text", "in_field", "race_points")


def race_cells(cells: Column, first: Column, last: Column) -> Column:
    """CSV cells of races first..last from a race -> value map; missing values and zeros are blank."""
    return F.array_join(F.transform(
        F.sequence(first, F.greatest(first, last)),
        lambda k: csv_field(F.nullif(F.try_element_at(cells, k), F.lit(0)))), ",")


def blank_zero(c: Column) -> Column:
    return F.nullif(c, F.lit(0))


def first_race(cells: str) -> Column:
    """The season's first race column: 0 where any driver has a value for an unfolded preliminary race, else 1."""
    known = F.coalesce(F.map_contains_key(cells, F.lit(0)), F.lit(False))
    return F.when(F.max(known).over(Window.partitionBy(*SEASON)), F.lit(0)).otherwise(F.lit(1))


def points_lines(table: DataFrame) -> DataFrame:
    return table.withColumn("_first", first_race("race_points")).select(*SEASON, F.col("ordinal").alias("line"), F.concat_ws(
        ",", csv_line(F.col("position"), F.col("delta"), F.col("driver_name"), blank_zero(F.col("total")),
                      F.coalesce(F.col("behind").cast("string"), F.lit("-")), F.col("cutoff_text")),
        race_cells(F.col("race_points"), F.col("_first"), F.col("as_of"))).alias("text"))


def summary_lines(items: list[Column]) -> Column:
    """Lines of a summary file as an array (one entry per line)."""
    return F.array(*[F.coalesce(i.cast("string"), F.lit("None")) for i in items])
