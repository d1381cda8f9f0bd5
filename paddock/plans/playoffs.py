"""Playoff queries: race points after the regular season, rounds, resets, finale and the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import playoffs as po
from paddock.operators.results import SEASON, is_eligible
from paddock.operators.standings import VIEW
from paddock.plans.context import SeasonContext
from paddock.sources.tables import Tables


class PlayoffRun:
    """The playoff table of every season at its current race and at the race before."""

    def __init__(self, spark: SparkSession, root: str, context: SeasonContext | None = None):
        t = Tables(spark, root)
        self.context = context or SeasonContext(t)
        self.max_rounds = po.max_three_race_rounds(t.series_rules)
        self.info = self.context.info
        self.field = self.context.field
        self.current = self.context.playoffs_now

    def with_delta(self) -> DataFrame:
        return self.context.playoffs_with_delta()


def playoff_race_points(spark: SparkSession, root: str) -> DataFrame:
    """Points each playoff driver earns per race after the regular season (stages 1, 2, finish, less penalty)."""
    ctx = SeasonContext(Tables(spark, root))
    scored, info = ctx.scored, ctx.info
    members = ctx.field.where("in_field").select(*SEASON, "driver_id")
    rows = scored.where(is_eligible()).join(info.select(*SEASON, "r"), list(SEASON))
    rows = rows.where(F.col("race_number") > F.col("r")).join(members, [*SEASON, "driver_id"], "left_semi")
    return rows.groupBy(*SEASON, "driver_id", "race_number").agg(
        F.sum("race_points").cast("bigint").alias("points"))


def round_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Seed of each playoff driver at each round reached: bonus plus playoff points before the round."""
    run = PlayoffRun(spark, root)
    rows = po.round_rows(run.current, run.max_rounds)
    return rows.select(*SEASON, "round", "driver_id", "seed")


def round_winners(spark: SparkSession, root: str) -> DataFrame:
    """Surviving playoff drivers who won a race of the current round (the finale's winner in the finale)."""
    run = PlayoffRun(spark, root)
    c = run.current
    in_round = c.where((F.col("round") < F.col("rounds")) & F.col("win"))
    finale = c.where(F.col("finalist") & (F.col("finale_finish") == 1))
    return in_round.unionByName(finale).select(*SEASON, "round", "driver_id", "driver_name")


def round_rank(spark: SparkSession, root: str) -> DataFrame:
    """The current three-race round in order: winners, total, best finish, earlier race with it."""
    run = PlayoffRun(spark, root)
    rows = po.round_rows(run.current, run.max_rounds)
    last = rows.groupBy(*VIEW).agg(F.max("round").alias("_last"))
    rows = rows.join(last, list(VIEW)).where(F.col("round") == F.col("_last"))
    return rows.select(*SEASON, "round", "driver_id", "rank", "win", "total",
                       F.col("best.finish").alias("best_finish"), F.col("best.race").alias("best_race"))


def playoff_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Every round played so far: points, seed, total, rank and whether the driver advanced."""
    run = PlayoffRun(spark, root)
    rows = po.round_rows(run.current, run.max_rounds)
    return rows.select(*SEASON, "round", "driver_id", "driver_name", "base", "race_points", "seed", "total",
                       "win", "rank", "advanced")


def round_reset(spark: SparkSession, root: str) -> DataFrame:
    """Survivors of a round that has just ended, moved to the next base with updated seeds."""
    run = PlayoffRun(spark, root)
    r = run.current.where("reset")
    return r.select(*SEASON, F.col("reported_round").alias("round"), "driver_id", "points", "seed", "total",
                    "ordinal")


def championship(spark: SparkSession, root: str) -> DataFrame:
    """The finalists scored on the final race's finish points; the top row is champion once it is run."""
    run = PlayoffRun(spark, root)
    f = run.current.where("finalist")
    return f.select(*SEASON, "driver_id", "driver_name", F.col("finale_finish").alias("finish"),
                    F.when(F.col("finale_done"), F.col("finale_points")).alias("finish_points"),
                    "total", "ordinal", "champion")


def playoff_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Points above or below the next elimination line for every playoff driver."""
    run = PlayoffRun(spark, root)
    return run.current.select(*SEASON, "driver_id", "ordinal", "total", "cutoff", "cutoff_text")


def playoff_delta(spark: SparkSession, root: str) -> DataFrame:
    """Places gained in the playoff table since the previous race."""
    return PlayoffRun(spark, root).with_delta().select(*SEASON, "driver_id", "delta")


def playoff_standings(spark: SparkSession, root: str) -> DataFrame:
    """Playoff table: position, delta, driver, total, cutoff, points, seed and points per playoff race."""
    t = PlayoffRun(spark, root).with_delta()
    return t.select(*SEASON, "as_of", F.col("reported_round").alias("round"), "ordinal", "position", "delta",
                    "driver_id", "driver_name", "total", "cutoff", "cutoff_text", "points", "seed", "race_points",
                    "eliminated", "champion")
