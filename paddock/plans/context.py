"""The shared state of a season report: scored rows, season facts, standings of every
view a report needs, the playoff field, the bonus, playoff points and the playoff table.

Each piece is computed once, on first use, and stored in the shared checkpoint
folder, so a report that derives many tables from them plans and runs each
piece once instead of once per table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators import field, playoffs as po, reports, standings as st
from paddock.operators.results import SEASON, scored_rows
from paddock.session import materialize
from paddock.sources.tables import Tables


class SeasonContext:
    """Views of every season at N, N-1, min(N, R) and R (once started), and what derives from them."""

    def __init__(self, t: Tables, scored: DataFrame | None = None):
        self.t = t
        if scored is None:
            scored = scored_rows(t.race_results, t.race_calendar, t.racers, t.points_scale, t.series_rules)
        self.scored = materialize(scored)

    @cached_property
    def info(self) -> DataFrame:
        return materialize(field.season_info(self.scored, self.t.series_rules))

    @cached_property
    def standings(self) -> DataFrame:
        """Standings of every distinct view the reports read, in one pass."""
        i = self.info
        views = (i.select(*SEASON, F.col("n").alias("as_of"))
                 .unionByName(i.select(*SEASON, (F.col("n") - 1).alias("as_of")))
                 .unionByName(i.select(*SEASON, F.col("m").alias("as_of")))
                 .unionByName(i.where("started").select(*SEASON, F.col("r").alias("as_of")))
                 .distinct())
        return materialize(st.standings(self.scored, views))

    def at(self, as_of) -> DataFrame:
        """Standings at the view given by an expression over the season facts (n, m, r ...)."""
        v = self.info.select(*SEASON, as_of.alias("_at"), "started")
        out = self.standings.join(v, list(SEASON)).where(F.col("as_of") == F.col("_at"))
        return out.drop("_at", "started")

    @property
    def current(self) -> DataFrame:
        return self.at(F.col("n"))

    @property
    def previous(self) -> DataFrame:
        return self.at(F.col("n") - 1)

    @cached_property
    def has_previous(self) -> DataFrame:
        return st.seasons_with_previous(self.scored)

    @cached_property
    def field(self) -> DataFrame:
        return materialize(field.playoff_field(self.scored, self.t.series_rules, self.t.waivers, self.info,
                                               self.at(F.col("m"))))

    @cached_property
    def bonus(self) -> DataFrame:
        at_r = self.at(F.col("r")).join(self.info.where("started").select(*SEASON), list(SEASON), "left_semi")
        return materialize(field.regular_season_bonus(self.scored, self.info, at_r))

    @cached_property
    def points_table(self) -> DataFrame:
        return materialize(reports.points_table(self.scored, self.current, self.previous, self.has_previous,
                                                self.field, self.info))

    @cached_property
    def playoff_points(self) -> DataFrame:
        """Playoff-points tables at N and N-1, with the season's N."""
        views = self.info.select(*SEASON, F.col("n").alias("as_of")).unionByName(
            self.info.select(*SEASON, (F.col("n") - 1).alias("as_of")))
        table = field.playoff_points_table(self.scored, self.info, views, self.bonus, self.standings)
        return materialize(table.join(self.info.select(*SEASON, "n"), list(SEASON)))

    def playoff_points_now(self) -> DataFrame:
        """The current playoff-points table with labels and movement; ``delta_text`` is 'New' for who had earned none before."""
        key = [*SEASON, "driver_id"]
        table = st.with_tie_labels(self.playoff_points.where("as_of = n").drop("n"))
        previous = self.playoff_points.where("as_of = n - 1")
        table = st.movement(table, previous.drop("as_of", "n"), list(SEASON), "driver_id", self.has_previous)
        earlier = previous.where("earned > 0").select(*key, F.lit(True).alias("_before"))
        new = (F.col("earned") > 0) & F.col("_before").isNull()
        return table.join(earlier, key, "left").withColumn(
            "delta_text", F.when(new, F.lit("New")).otherwise(F.col("delta").cast("string"))).drop("_before")

    @cached_property
    def playoffs(self) -> DataFrame:
        """Playoff tables at N and N-1, with the season's N."""
        views = self.info.select(*SEASON, F.col("n").alias("as_of")).unionByName(
            self.info.select(*SEASON, (F.col("n") - 1).alias("as_of")))
        table = po.playoffs(self.scored, self.info, self.field, self.bonus, views,
                            po.max_three_race_rounds(self.t.series_rules))
        return materialize(table.join(self.info.select(*SEASON, "n"), list(SEASON)))

    @property
    def playoffs_now(self) -> DataFrame:
        return self.playoffs.where(F.col("as_of") == F.col("n")).drop("n")

    def playoffs_with_delta(self) -> DataFrame:
        prev = self.playoffs.where(F.col("as_of") == F.col("n") - 1)
        has_prev = prev.select(*SEASON).distinct()
        return st.movement(self.playoffs_now, prev.select(*SEASON, "driver_id", "ordinal"), list(SEASON),
                           "driver_id", has_prev)
