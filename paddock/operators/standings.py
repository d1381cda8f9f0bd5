"""Points standings as of any race: totals, countback order, tie labels and movement.

A *view* is a season seen after race M, keyed ``(series_id, year, as_of)``.
Several views (the current race, the race before, the end of the regular
season, or every race) are computed by one plan: result rows are joined to a
table of views on the season and ``race_number <= as_of``, so no Python loop
runs over seasons or races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.results import SEASON, is_eligible

VIEW = (*SEASON, "as_of")


def driver_races(scored: DataFrame) -> DataFrame:
    """One row per season, driver and race number.

    points sums the eligible rows (NULL when the driver was ineligible in all of
    them); finishes lists the known finishes of all rows, eligible or not, which
    is what the countback compares. Distinct races sharing a number add up.
    """
    return scored.groupBy(*SEASON, "driver_id", "driver_name", "race_number").agg(
        F.max(is_eligible()).alias("eligible"),
        F.sum(F.when(is_eligible(), F.col("points"))).alias("points"),
        F.collect_list("finish").alias("finishes"))


def current_views(scored: DataFrame) -> DataFrame:
    """Each season's current view: as_of is its highest race number with a result row."""
    return scored.groupBy(*SEASON).agg(F.max("race_number").alias("as_of"))


def views_at(scored: DataFrame, offset: int = 0, cap_with_rules: DataFrame | None = None) -> DataFrame:
    """Views at N + offset, optionally capped at the series' regular-season length."""
    v = current_views(scored).withColumn("as_of", F.col("as_of") + F.lit(offset))
    if cap_with_rules is not None:
        v = (v.join(F.broadcast(cap_with_rules.select("series_id", "regular_races")), "series_id", "left")
             .withColumn("as_of", F.least("as_of", F.coalesce("regular_races", "as_of")))
             .drop("regular_races"))
    return v


def every_view(scored: DataFrame) -> DataFrame:
    """Views after every race 0..N of every season."""
    return (current_views(scored)
            .select(*SEASON, F.explode(F.sequence(F.lit(0), F.greatest("as_of", F.lit(0)))).alias("as_of")))


def in_views(per_race: DataFrame, views: DataFrame) -> DataFrame:
    """Rows of each view: the season's rows with race_number <= as_of.

    The join is an equi-join on the season; each row meets only its own
    season's views, so the output is bounded by rows times views per season.
    """
    return per_race.join(views, list(SEASON)).where(F.col("race_number") <= F.col("as_of"))


def _countback(race_number: str = "race_number", finishes: str = "finishes") -> Column:
    return F.sort_array(F.flatten(F.collect_list(F.when(F.col(race_number) >= 1, F.col(finishes)))))


def standings(scored: DataFrame, views: DataFrame, countback_scope: str = "view") -> DataFrame:
    """Ranked standings of each view.

    Drivers are those with an eligible row in races 0..as_of; total sums their
    eligible points. Order: total descending, then the countback (ascending
    lists of finishes in races 1..as_of compared element by element, lower
    first, a prefix winning), then driver name and id. ordinal is 1, 2, 3 ...

    ``countback_scope="season"`` compares the finishes of the whole season in
    every view instead, so races after a view can reorder its ties; at a
    season's current race both scopes agree.
    """
    if countback_scope not in ("view", "season"):
        raise ValueError(f"countback_scope must be 'view' or 'season', not {countback_scope!r}")
    per_race = driver_races(scored)
    rows = in_views(per_race, views)
    aggs = [F.max("eligible").alias("_in"), F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("total")]
    if countback_scope == "view":
        aggs.append(_countback().alias("countback"))
    agg = rows.groupBy(*VIEW, "driver_id", "driver_name").agg(*aggs)
    if countback_scope == "season":
        whole = per_race.groupBy(*SEASON, "driver_id").agg(_countback().alias("countback"))
        agg = agg.join(whole, [*SEASON, "driver_id"], "left")
    ranked = agg.where(F.col("_in")).drop("_in")
    return ranked.withColumn("ordinal", F.row_number().over(
        Window.partitionBy(*VIEW).orderBy(F.desc("total"), F.asc("countback"), F.asc("driver_name"),
                                          F.asc("driver_id"))).cast("int"))


def with_tie_labels(st: DataFrame) -> DataFrame:
    """label is 'T-<best ordinal>' for a total shared by two or more drivers, else the ordinal."""
    w = Window.partitionBy(*VIEW, "total")
    return st.withColumn("label", F.when(
        F.count(F.lit(1)).over(w) >= 2,
        F.concat(F.lit("T-"), F.min("ordinal").over(w).cast("string"))).otherwise(F.col("ordinal").cast("string")))


def with_behind(st: DataFrame) -> DataFrame:
    """Points behind the leader (ordinal 1); NULL for the leader, shown as '-'."""
    lead = F.max(F.when(F.col("ordinal") == 1, F.col("total"))).over(Window.partitionBy(*VIEW))
    return st.withColumn("behind", F.when(F.col("ordinal") != 1, F.col("total") - lead))


def movement(current: DataFrame, previous: DataFrame, season_cols: list[str], entity: str,
             prev_exists: DataFrame | None = None) -> DataFrame:
    """Places gained since the previous view: previous ordinal minus current ordinal.

    An entity new to the table starts behind the whole previous field, in
    current order. A zero change, or a season without a previous view, gives NULL.
    ``prev_exists`` lists the seasons (``season_cols``) whose previous view exists.
    """
    prev = previous.select(*[F.col(c).alias(f"_p_{c}") for c in (*season_cols, entity)],
                           F.col("ordinal").alias("_prev"))
    size = previous.groupBy(*season_cols).agg(F.count(F.lit(1)).alias("_size"))
    # NULL is a value of its own here (a make without a name), so the key matches null-safely.
    cond = [current[c] == prev[f"_p_{c}"] for c in season_cols]
    cond.append(current[entity].eqNullSafe(prev[f"_p_{entity}"]))
    j = current.join(prev, cond, "left").drop(*[f"_p_{c}" for c in (*season_cols, entity)])
    j = j.join(size, season_cols, "left")
    newcomer_rank = F.row_number().over(
        Window.partitionBy(*season_cols, F.col("_prev").isNull()).orderBy("ordinal"))
    j = j.withColumn("_prev", F.coalesce("_prev", F.coalesce("_size", F.lit(0)) + newcomer_rank))
    change = (F.col("_prev") - F.col("ordinal")).cast("int")
    if prev_exists is not None:
        j = j.join(prev_exists.select(*season_cols, F.lit(True).alias("_has_prev")), season_cols, "left")
        change = F.when(F.col("_has_prev"), change)
    return j.withColumn("delta", F.nullif(change, F.lit(0))).drop("_prev", "_size", "_has_prev")


def seasons_with_previous(scored: DataFrame) -> DataFrame:
    """Seasons that have a result row in a race before their current one."""
    s = scored.groupBy(*SEASON).agg(F.min("race_number").alias("_lo"), F.max("race_number").alias("_n"))
    return s.where(F.col("_lo") <= F.col("_n") - 1).select(*SEASON)
