"""Elimination rounds, resets, the championship finale and the playoff table.

After the regular season (R races) the field plays three-race rounds. In round
r (races R+3r-2 .. R+3r) a driver scores ``points = 1000(r+1) + race points in the
round`` and carries ``seed = bonus + playoff points earned through race
R+3(r-1)``; ``total = points + seed``. Round winners rank first, then total, then
the best finish in the round and the earlier race with it. The top drivers of
the ladder's next entry advance; the others keep their last round's figures.
When a round has just ended, survivors show the next base plus their updated
seed (after the last round, the finale's base alone). The finale is one race:
finalists add that race's finish points to the base and the top row is champion.

Everything is computed for any number of views ``(series_id, year, as_of)`` at
once: one aggregate gives each driver a column per round, and the rounds are
then chained as ``row_number`` windows that all share the partitioning by view,
so the chain adds sorts but no shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.field import finished_at, finished_races, phase_at
from paddock.operators.results import SEASON, is_eligible
from paddock.operators.standings import VIEW
from paddock.session import materialize


def max_three_race_rounds(rules: DataFrame) -> int:
    """Largest number of three-race rounds over all series (ladder length less the finale).

    A scalar read of the rules table (one row per series); it fixes how many
    round columns the plan carries.
    """
    row = rules.agg(F.max(F.size("ladder")).alias("l")).first()
    return max(int(row["l"] or 1) - 1, 0)


def per_driver_race(scored: DataFrame) -> DataFrame:
    """Per season, driver and race number: the figures the playoffs read.

    rp: playoff race points of eligible rows; pp: playoff points earned in
    eligible rows; fp: finish points of eligible rows (the finale's score);
    win and best: a win and the best finish in any row, eligible or not.
    """
    e = is_eligible()
    return scored.groupBy(*SEASON, "driver_id", "race_number").agg(
        F.sum(F.when(e, F.col("race_points"))).alias("rp"),
        F.sum(F.when(e, F.col("playoff_points"))).alias("pp"),
        F.sum(F.when(e, F.col("make_points"))).alias("fp"),
        F.max(F.col("finish") == 1).alias("win"),
        F.min("finish").alias("best"))


def _pick(r_col: Column, values: dict[int, Column]) -> Column:
    out = None
    for r, v in values.items():
        out = F.when(r_col == r, v) if out is None else out.when(r_col == r, v)
    return out if out is not None else F.lit(None)


def _total_at(k: Column, view_w) -> Column:
    return F.max(F.when(F.col("ordinal") == k, F.col("total"))).over(view_w)


def playoff_views(scored: DataFrame, info: DataFrame, views: DataFrame) -> DataFrame:
    """Views where the playoffs have started, with the rules and the phase at that view."""
    rule_cols = info.select(*SEASON, "r", "rounds", "ladder", "final_base")
    v = views.join(rule_cols, list(SEASON))
    return phase_at(v, finished_races(scored)).where("started")


def playoffs(scored: DataFrame, info: DataFrame, field: DataFrame, bonus: DataFrame,
             views: DataFrame, max_rounds: int) -> DataFrame:
    """One row per view and field driver with every round's figures and the final table."""
    pv = playoff_views(scored, info, views)
    members = field.where("in_field").select(*SEASON, "driver_id", "driver_name")
    base = (members.join(pv, list(SEASON))
            .join(bonus.withColumnRenamed("bonus", "_bonus"), [*SEASON, "driver_id"], "left")
            .withColumn("_bonus", F.coalesce("_bonus", F.lit(0))))

    races = per_driver_race(scored).join(members.select(*SEASON, "driver_id"), [*SEASON, "driver_id"], "left_semi")
    rv = races.join(pv.select(*VIEW, "r", "rounds"), list(SEASON)).where(F.col("race_number") <= F.col("as_of"))
    R, L = F.col("r"), F.col("rounds")
    rn = F.col("race_number")
    finale_race = R + 3 * (L - 1) + 1
    aggs = []
    for r in range(1, max_rounds + 1):
        in_round = rn.between(R + 3 * r - 2, R + 3 * r)
        aggs += [
            F.coalesce(F.sum(F.when(in_round, F.col("rp"))), F.lit(0)).alias(f"pts_{r}"),
            F.coalesce(F.max(F.when(in_round, F.col("win"))), F.lit(False)).alias(f"win_{r}"),
            F.min(F.when(in_round & F.col("best").isNotNull(),
                         F.struct(F.col("best").alias("finish"), rn.alias("race")))).alias(f"best_{r}"),
        ]
    for r in range(1, max_rounds + 2):
        aggs.append(F.coalesce(F.sum(F.when(rn.between(1, R + 3 * (r - 1)), F.col("pp"))), F.lit(0))
                    .alias(f"earned_{r}"))
    aggs += [
        F.coalesce(F.sum(F.when(rn == finale_race, F.col("fp"))), F.lit(0)).alias("finale_points"),
        F.min(F.when(rn == finale_race, F.col("best"))).alias("finale_finish"),
        F.map_from_entries(F.collect_list(F.when(rn > R, F.struct(rn, F.coalesce(F.col("rp"), F.lit(0))
                                                                 .cast("bigint"))))).alias("race_points"),
    ]
    per = rv.groupBy(*VIEW, "driver_id").agg(*aggs)
    t = base.join(per, [*VIEW, "driver_id"], "left")
    fill = {f"pts_{r}": 0 for r in range(1, max_rounds + 1)}
    fill.update({f"earned_{r}": 0 for r in range(1, max_rounds + 2)})
    fill["finale_points"] = 0
    t = t.fillna(fill)
    t = t.withColumns({f"win_{r}": F.coalesce(F.col(f"win_{r}"), F.lit(False)) for r in range(1, max_rounds + 1)})
    t = t.withColumn("race_points", F.coalesce("race_points", F.create_map().cast("map<int,bigint>")))
    t = materialize(t)

    c = F.col("round")
    ended = F.col("round_ended")
    view_w = Window.partitionBy(*VIEW)
    t = t.withColumn("alive_1", F.lit(True))
    for r in range(1, max_rounds + 1):
        active = F.col(f"alive_{r}") & (F.lit(r) <= L - 1) & (c >= r)
        t = t.withColumns({
            f"active_{r}": active,
            f"seed_{r}": F.col("_bonus") + F.col(f"earned_{r}"),
        })
        t = t.withColumn(f"total_{r}", F.lit(1000 * (r + 1)) + F.col(f"pts_{r}") + F.col(f"seed_{r}"))
        order = [F.col(f"win_{r}").desc(), F.col(f"total_{r}").desc(),
                 F.col(f"best_{r}.finish").asc_nulls_last(), F.col(f"best_{r}.race").asc_nulls_last()]
        if r > 1:
            order.append(F.col(f"rank_{r - 1}").asc_nulls_last())
        order += [F.col("driver_name").asc(), F.col("driver_id").asc()]
        rank = F.row_number().over(Window.partitionBy(*VIEW, F.col(f"active_{r}")).orderBy(*order))
        t = t.withColumn(f"rank_{r}", F.when(F.col(f"active_{r}"), rank))
        passed = (c > r) | ((c == r) & ended)
        t = t.withColumn(f"alive_{r + 1}", F.col(f"active_{r}") & passed
                         & (F.col(f"rank_{r}") <= F.element_at("ladder", F.lit(r + 1))))
    seed_last = F.col("_bonus") + _pick(L, {lv: F.col(f"earned_{lv}") for lv in range(1, max_rounds + 2)})
    last_r = F.lit(None).cast("int")
    for r in range(1, max_rounds + 1):
        last_r = F.when(F.col(f"active_{r}"), F.lit(r)).otherwise(last_r)
    t = t.withColumn("last_round", last_r)
    alive_next = _pick(c + 1, {r: F.col(f"alive_{r}") for r in range(2, max_rounds + 2)})
    t = t.withColumns({
        "finalist": (c == L) & F.coalesce(_pick(L, {r: F.col(f"alive_{r}") for r in range(1, max_rounds + 2)}),
                                          F.lit(False)),
        "reset": ended & (c < L) & F.coalesce(alive_next, F.lit(False)),
    })
    # The finale is finished when any row of its race has a finishing position.
    t = t.withColumn("_finale_race", finale_race)
    t = finished_at(t, finished_races(scored), "_finale_race", "_fdone")
    t = t.withColumn("finale_done", (c == L) & F.col("_fdone")).drop("_fdone", "_finale_race")

    lr = F.col("last_round")
    pts_last = _pick(lr, {r: F.col(f"pts_{r}") for r in range(1, max_rounds + 1)})
    rank_last = _pick(lr, {r: F.col(f"rank_{r}") for r in range(1, max_rounds + 1)})
    seed_next = F.col("_bonus") + _pick(c + 1, {r: F.col(f"earned_{r}") for r in range(1, max_rounds + 2)})
    base_final = F.col("final_base")
    last_three = c == L - 1
    t = t.withColumns({
        "points": (F.when(F.col("finalist"), base_final + F.when(F.col("finale_done"), F.col("finale_points"))
                          .otherwise(F.lit(0)))
                   .when(F.col("reset") & ~last_three, 1000 * (c + 2))
                   .when(F.col("reset"), base_final)
                   .otherwise(1000 * (lr + 1) + pts_last)).cast("bigint"),
        "seed": (F.when(F.col("finalist"), seed_last)
                 .when(F.col("reset"), seed_next)
                 .otherwise(_pick(lr, {r: F.col(f"seed_{r}") for r in range(1, max_rounds + 1)}))).cast("bigint"),
        "prior_rank": rank_last,
        "stage": F.when(F.col("finalist"), L).when(F.col("reset"), c + 1).otherwise(lr),
    })
    t = t.withColumn("total", (F.when(F.col("finalist") | (F.col("reset") & last_three), F.col("points"))
                               .otherwise(F.col("points") + F.col("seed"))).cast("bigint"))
    t = materialize(t)
    special = F.col("finalist") | F.col("reset")
    order = [F.col("stage").desc(), F.when(special, F.col("total")).desc_nulls_last(),
             F.when(F.col("finalist") & F.col("finale_done"), F.col("finale_finish")).asc_nulls_last(),
             F.col("prior_rank").asc_nulls_last(), F.col("driver_name").asc(), F.col("driver_id").asc()]
    t = t.withColumn("ordinal", F.row_number().over(view_w.orderBy(*order)).cast("int"))

    cur_three = F.least(c, L - 1)
    win_cur = _pick(cur_three, {r: F.col(f"win_{r}") & F.col(f"active_{r}") for r in range(1, max_rounds + 1)})
    t = t.withColumns({
        "win": F.coalesce(win_cur, F.lit(False)),
        "open_round": (c < L) & ~ended,
        "reported_round": F.when(c == L, L).when(ended, c + 1).otherwise(c).cast("int"),
        "eliminated": ~F.col("finalist") & ~F.col("reset")
        & ~(((c < L) & ~ended) & F.coalesce(_pick(c, {r: F.col(f"active_{r}") for r in range(1, max_rounds + 1)}),
                                            F.lit(False))),
        "champion": F.col("finalist") & F.col("finale_done"),
    })
    t = t.withColumn("champion", F.col("champion") & (F.col("ordinal") == 1))
    # Cutoff: the elimination line of the round being played (or, after a reset, of the next one).
    line_round = F.when(F.col("open_round"), c).when(ended & (c < L - 1), c + 1)
    adv = F.element_at("ladder", line_round + 1)
    size = F.element_at("ladder", line_round)
    dash_final = line_round.isNull() & (F.col("ordinal") <= F.element_at("ladder", L))
    dash_winner = F.col("open_round") & F.col("win")
    margin = (F.when(line_round.isNull(), F.lit(None))
              .when(F.col("ordinal") <= adv, F.col("total") - _total_at(adv + 1, view_w))
              .when(F.col("ordinal") <= size, F.col("total") - _total_at(adv, view_w)))
    t = t.withColumns({
        "cutoff": F.when(dash_final | dash_winner, F.lit(None)).otherwise(margin).cast("bigint"),
        "_dash": dash_final | dash_winner,
    })
    t = t.withColumn("cutoff_text", F.when(F.col("_dash"), F.lit("-")).otherwise(F.col("cutoff").cast("string")))
    # Playoff race cells: the finale's column is blank while it runs; once finished the
    # finalists' cells hold their finish points.
    fr = finale_race
    t = t.withColumn("race_points", F.map_filter(
        "race_points", lambda k, v: ~((k == fr) & (c == L) & ~F.col("finale_done"))))
    t = t.withColumn("race_points", F.transform_values(
        "race_points", lambda k, v: F.when((k == fr) & F.col("finalist") & F.col("finale_done"),
                                           F.col("finale_points").cast("bigint")).otherwise(v)))
    nonwin = F.count(F.when(~F.col("win"), F.lit(1))).over(Window.partitionBy(*VIEW, "total"))
    t = t.withColumn("position", F.when(
        nonwin >= 2, F.concat(F.lit("T-"), F.min("ordinal").over(Window.partitionBy(*VIEW, "total")).cast("string")))
        .otherwise(F.col("ordinal").cast("string")))
    return t.drop("_dash")


def round_rows(table: DataFrame, max_rounds: int) -> DataFrame:
    """Long form: one row per view, round and driver who played it."""
    items = [F.struct(F.lit(r).alias("round"), F.col(f"active_{r}").alias("active"),
                      F.col(f"pts_{r}").cast("bigint").alias("race_points"),
                      F.lit(1000 * (r + 1)).cast("bigint").alias("base"),
                      F.col(f"seed_{r}").cast("bigint").alias("seed"),
                      F.col(f"total_{r}").cast("bigint").alias("total"),
                      F.col(f"win_{r}").alias("win"), F.col(f"best_{r}").alias("best"),
                      F.col(f"rank_{r}").cast("int").alias("rank"),
                      F.coalesce(F.col(f"alive_{r + 1}"), F.lit(False)).alias("advanced"))
             for r in range(1, max_rounds + 1)]
    if not items:
        return table.select(*VIEW, "driver_id").where(F.lit(False))
    x = table.select(*VIEW, "driver_id", "driver_name", "round_ended", F.col("round").alias("current_round"),
                     F.explode(F.array(*items)).alias("x"))
    return x.where("x.active").select(*VIEW, "driver_id", "driver_name", "current_round", "round_ended", "x.*").drop("active")
