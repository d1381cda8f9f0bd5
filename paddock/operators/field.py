"""Playoff qualification: attendance, the field, the cut line and playoff points.

The field is taken at M = min(N, R): the current race, capped at the end of the
regular season. Candidates rank within the series' qualifying rank and either
started every race 1..M or hold a waiver. Candidates with a win enter first (at
most the field size, in points order), and the open places go to the other
candidates in points order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.results import SEASON, is_eligible
from paddock.operators.standings import VIEW, current_views, standings

RULE_COLS = ("series_id", "regular_races", "field_size", "total_races", "qualifying_rank", "ladder",
             "final_base", "bonus")


def finished_races(rows: DataFrame) -> DataFrame:
    """(season, race_number, finished): whether the race has any finishing position."""
    return rows.groupBy(*SEASON, "race_number").agg(F.max(F.col("finish") > 0).alias("finished"))


def finished_at(df: DataFrame, finished: DataFrame, race_col: str, alias: str) -> DataFrame:
    f = finished.select(*[F.col(c).alias(f"_f_{c}") for c in SEASON],
                        F.col("race_number").alias("_f_race"), F.col("finished").alias(alias))
    cond = [df[c] == f[f"_f_{c}"] for c in SEASON] + [df[race_col] == f["_f_race"]]
    out = df.join(f, cond, "left").drop(*[f"_f_{c}" for c in SEASON], "_f_race")
    return out.withColumn(alias, F.coalesce(F.col(alias), F.lit(False)))


def season_info(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per season with results: N, the series rules and where the playoffs stand at N."""
    info = current_views(rows).withColumnRenamed("as_of", "n")
    info = info.join(F.broadcast(rules.select(*RULE_COLS)), "series_id")
    info = info.withColumns({"r": F.col("regular_races"), "rounds": F.size("ladder"),
                             "m": F.least("n", "regular_races")})
    return phase_at(info.withColumn("as_of", F.col("n")), finished_races(rows)).drop("as_of")


def phase_at(views: DataFrame, finished: DataFrame) -> DataFrame:
    """Add where the playoffs stand at each view's race ``as_of``.

    ``views`` carries the season, ``as_of``, ``r`` (regular-season length) and
    ``rounds`` (ladder length; the last entry is the finale). started: as_of > R,
    or as_of = R and race R is finished. round: ceil((as_of - R) / 3), at least 1;
    past the last three-race round it is the finale. round_ended: the round's
    third race is within the view and finished.
    """
    v = finished_at(views, finished, "r", "_r_done")
    v = v.withColumn("started", (F.col("as_of") > F.col("r")) | ((F.col("as_of") == F.col("r")) & F.col("_r_done")))
    raw_round = F.greatest(F.lit(1), F.ceil((F.col("as_of") - F.col("r")) / F.lit(3.0)).cast("int"))
    v = v.withColumn("round", F.when(raw_round > F.col("rounds") - 1, F.col("rounds")).otherwise(raw_round))
    v = v.withColumn("_end_race", F.col("r") + F.col("round") * 3)
    v = finished_at(v, finished, "_end_race", "_end_done")
    v = v.withColumns({
        "race_in_round": F.when(F.col("started") & (F.col("round") < F.col("rounds")),
                                F.col("as_of") - F.col("r") - (F.col("round") - 1) * 3),
        "round_ended": F.col("started") & (F.col("round") < F.col("rounds")) & F.col("_end_done")
        & (F.col("_end_race") <= F.col("as_of")),
        "finale": F.col("round") == F.col("rounds"),
    })
    return v.drop("_r_done", "_end_race", "_end_done")


def attendance(rows: DataFrame, views: DataFrame) -> DataFrame:
    """Drivers with a row in every race number 1..as_of of each view (eligible or not)."""
    r = rows.select(*SEASON, "driver_id", "race_number").join(views, list(SEASON))
    r = r.where((F.col("race_number") >= 1) & (F.col("race_number") <= F.col("as_of")))
    agg = r.groupBy(*VIEW, "driver_id").agg(F.count_distinct("race_number").alias("_k"))
    full = agg.where(F.col("_k") == F.col("as_of")).select(*VIEW, "driver_id")
    # With no race to attend yet (as_of below 1) every driver of the season has attended all.
    empty = (rows.select(*SEASON, "driver_id").distinct().join(views.where(F.col("as_of") < 1), list(SEASON))
             .select(*VIEW, "driver_id"))
    return full.unionByName(empty)


def attendance_or_waiver(rows: DataFrame, rules: DataFrame, waivers: DataFrame) -> DataFrame:
    """Drivers who may enter the playoffs: every race 1..min(N, R) started, or a waiver."""
    info = season_info(rows, rules)
    views = info.select(*SEASON, F.col("m").alias("as_of"))
    full = attendance(rows, views).select(*SEASON, "driver_id")
    in_season = rows.select(*SEASON, "driver_id").distinct()
    waived = waivers.select("driver_id", *SEASON).distinct().join(in_season, ["driver_id", *SEASON])
    return full.unionByName(waived.select(*SEASON, "driver_id")).distinct()


def playoff_field(scored: DataFrame, rules: DataFrame, waivers: DataFrame, info: DataFrame | None = None,
                  at_m: DataFrame | None = None) -> DataFrame:
    """Every driver of the standings at M with candidate and field flags.

    Columns: season, as_of (M), driver_id, driver_name, total, ordinal,
    candidate, won, in_field, via ('win' or 'points'), plus the season's
    field_size and qualifying_rank.
    """
    info = season_info(scored, rules) if info is None else info
    views = info.select(*SEASON, F.col("m").alias("as_of"))
    st = standings(scored, views) if at_m is None else at_m
    st = st.join(F.broadcast(rules.select("series_id", "field_size", "qualifying_rank")), "series_id")
    full = attendance(scored, views).withColumn("_full", F.lit(True))
    waived = waivers.select("driver_id", *SEASON).distinct().withColumn("_waived", F.lit(True))
    won = (scored.join(views, list(SEASON))
           .where((F.col("finish") == 1) & (F.col("race_number") >= 1) & (F.col("race_number") <= F.col("as_of")))
           .select(*SEASON, "driver_id").distinct().withColumn("won", F.lit(True)))
    st = (st.join(full, [*VIEW, "driver_id"], "left").join(waived, [*SEASON, "driver_id"], "left")
          .join(won, [*SEASON, "driver_id"], "left"))
    st = st.withColumns({
        "candidate": (F.col("ordinal") <= F.col("qualifying_rank"))
        & (F.coalesce("_full", F.lit(False)) | F.coalesce("_waived", F.lit(False))),
        "won": F.coalesce("won", F.lit(False)),
    }).drop("_full", "_waived")
    winner = F.col("candidate") & F.col("won")
    w_rank = F.row_number().over(Window.partitionBy(*VIEW, winner).orderBy("ordinal"))
    st = st.withColumn("_win_in", winner & (w_rank <= F.col("field_size")))
    st = st.withColumn("_n_win", F.sum(F.col("_win_in").cast("int")).over(Window.partitionBy(*VIEW)))
    other = F.col("candidate") & ~F.col("_win_in")
    p_rank = F.row_number().over(Window.partitionBy(*VIEW, other).orderBy("ordinal"))
    st = st.withColumn("_pts_in", other & (p_rank <= F.col("field_size") - F.col("_n_win")))
    st = st.withColumns({
        "in_field": F.col("_win_in") | F.col("_pts_in"),
        "via": F.when(F.col("_win_in"), F.lit("win")).when(F.col("_pts_in"), F.lit("points")),
    })
    return st.drop("_win_in", "_n_win", "_pts_in", "countback")


def cut_line(field: DataFrame) -> DataFrame:
    """Per season: the last driver in on points, the first candidate out and the cut ordinal."""
    pts = F.col("via") == "points"
    out = F.col("candidate") & ~F.col("in_field")
    return field.groupBy(*SEASON).agg(
        F.max_by(F.when(pts, F.col("driver_id")), F.when(pts, F.col("ordinal"))).alias("last_in"),
        F.min_by(F.when(out, F.col("driver_id")), F.when(out, F.col("ordinal"))).alias("first_out"),
        F.max(F.when(pts, F.col("ordinal"))).alias("cut_ordinal"))


def cutoff_margin(current: DataFrame, field: DataFrame, info: DataFrame) -> DataFrame:
    """Points above or below the playoff cut for every driver of the current standings.

    A driver outside the field is measured against the last one in; a driver in on
    points against the first one out. Winners in the field show '-', as does
    everyone once the regular season has passed (N > R). in_field tells the two
    apart where an attendance miss leaves a driver out with a positive margin.
    """
    line = cut_line(field)
    tot = field.select(*SEASON, "driver_id", "total")
    line = (line.join(tot.select(*SEASON, F.col("driver_id").alias("last_in"), F.col("total").alias("_in_total")),
                      [*SEASON, "last_in"], "left")
            .join(tot.select(*SEASON, F.col("driver_id").alias("first_out"), F.col("total").alias("_out_total")),
                  [*SEASON, "first_out"], "left"))
    flags = field.select(*SEASON, "driver_id", "in_field", "via")
    j = (current.join(flags, [*SEASON, "driver_id"], "left").join(line, list(SEASON), "left")
         .join(info.select(*SEASON, "n", "r"), list(SEASON), "left"))
    in_field = F.coalesce(F.col("in_field"), F.lit(False))
    dash = (F.col("n") > F.col("r")) | (F.col("via") == "win")
    margin = (F.when(dash, F.lit(None))
              .when(F.col("via") == "points", F.col("total") - F.col("_out_total"))
              .otherwise(F.col("total") - F.col("_in_total")))
    j = j.withColumns({"in_field": in_field, "margin": margin.cast("bigint")})
    return j.withColumn("margin_text", F.when(dash, F.lit("-")).otherwise(F.col("margin").cast("string")))


def regular_season_bonus(scored: DataFrame, info: DataFrame, at_r: DataFrame | None = None) -> DataFrame:
    """Bonus playoff points by regular-season position, once the regular season is over.

    ``at_r`` may hold standings at race R of the seasons that have started.
    """
    views = info.where(F.col("started")).select(*SEASON, F.col("r").alias("as_of"))
    st = (standings(scored, views) if at_r is None else at_r).join(info.select(*SEASON, F.col("bonus").alias("_scale")), list(SEASON))
    st = st.where(F.col("ordinal") <= F.size("_scale"))
    return st.select(*SEASON, "driver_id", F.element_at("_scale", F.col("ordinal")).alias("bonus"))


def over_at(info: DataFrame, finished: DataFrame, views: DataFrame) -> DataFrame:
    """Whether the regular season is over at each view: as_of > R, or = R with race R finished."""
    v = views.join(info.select(*SEASON, "r"), list(SEASON))
    v = finished_at(v, finished, "r", "_r_done")
    return v.withColumn("over", (F.col("as_of") > F.col("r"))
                        | ((F.col("as_of") == F.col("r")) & F.col("_r_done"))).drop("_r_done", "r")


def earned_playoff_points(scored: DataFrame, views: DataFrame) -> DataFrame:
    """Playoff points earned in eligible rows of races 1..as_of, with the per-race figures."""
    r = scored.where(is_eligible() & (F.col("race_number") >= 1)).join(views, list(SEASON))
    r = r.where(F.col("race_number") <= F.col("as_of"))
    per_race = r.groupBy(*VIEW, "driver_id", "race_number").agg(F.sum("playoff_points").alias("_p"))
    return per_race.groupBy(*VIEW, "driver_id").agg(
        F.sum("_p").cast("bigint").alias("earned"),
        F.map_from_entries(F.collect_list(F.struct("race_number", F.col("_p").cast("bigint")))).alias("race_playoff_points"))


def playoff_points_table(scored: DataFrame, info: DataFrame, views: DataFrame,
                         bonus: DataFrame, points_standings: DataFrame | None = None) -> DataFrame:
    """Playoff points per view: earned plus the regular-season bonus once it is over.

    Only positive totals stay. Ranked by total, ties to the better points position
    at the same view, then name and id.
    """
    finished = finished_races(scored)
    earned = earned_playoff_points(scored, views)
    over = over_at(info, finished, views)
    drivers = earned.select(*VIEW, "driver_id").unionByName(
        bonus.join(over.where("over"), list(SEASON)).select(*VIEW, "driver_id")).distinct()
    t = (drivers.join(earned, [*VIEW, "driver_id"], "left")
         .join(over, list(VIEW), "left")
         .join(bonus.withColumnRenamed("bonus", "_b"), [*SEASON, "driver_id"], "left"))
    t = t.withColumns({
        "earned": F.coalesce("earned", F.lit(0)).cast("bigint"),
        "bonus": F.when(F.col("over"), F.coalesce("_b", F.lit(0))).otherwise(F.lit(0)).cast("bigint"),
    }).withColumn("total", F.col("earned") + F.col("bonus")).where(F.col("total") > 0)
    pts = (standings(scored, views) if points_standings is None else points_standings).select(
        *VIEW, "driver_id", "driver_name", F.col("ordinal").alias("points_ordinal"))
    t = t.join(pts, [*VIEW, "driver_id"], "left")
    w = Window.partitionBy(*VIEW).orderBy(F.desc("total"), F.col("points_ordinal").asc_nulls_last(),
                                          "driver_name", "driver_id")
    return t.withColumn("ordinal", F.row_number().over(w).cast("int")).drop("_b", "over")


def round_calendar(rules: DataFrame) -> DataFrame:
    """Playoff rounds per series: three-race rounds, then the one-race finale."""
    r = rules.select("series_id", F.col("regular_races").alias("R"), "ladder", "final_base",
                     F.posexplode("ladder").alias("_i", "field"))
    r = r.withColumn("round", (F.col("_i") + 1).cast("int")).withColumn("_L", F.size("ladder"))
    finale = F.col("round") == F.col("_L")
    return r.select(
        "series_id", "round",
        F.when(finale, F.col("R") + 3 * (F.col("_L") - 1) + 1).otherwise(F.col("R") + 3 * F.col("round") - 2)
        .cast("int").alias("first_race"),
        F.when(finale, F.col("R") + 3 * (F.col("_L") - 1) + 1).otherwise(F.col("R") + 3 * F.col("round"))
        .cast("int").alias("last_race"),
        F.col("field").cast("int").alias("field"),
        F.when(finale, F.lit(1)).otherwise(F.element_at("ladder", F.col("round") + 1)).cast("int").alias("advancing"),
        F.when(finale, F.col("final_base")).otherwise(1000 * (F.col("round") + 1)).cast("int").alias("base_points"))
