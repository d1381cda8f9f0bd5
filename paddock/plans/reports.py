"""Season reports: the points table, every standings table of every season, and their export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import field, makes, reports, season, standings as st
from paddock.operators.results import SEASON
from paddock.plans.context import SeasonContext
from paddock.plans.playoffs import PlayoffRun
from paddock.plans.scoring import _make_rows
from paddock.session import fresh_path
from paddock.sources.sinks import csv_line, write_lines
from paddock.sources.tables import Tables


def points_standings(spark: SparkSession, root: str) -> DataFrame:
    """Points table per season: position label, delta, driver, total, behind leader, cutoff, points per race."""
    return SeasonContext(Tables(spark, root)).points_table


def _long(df: DataFrame, report: str, entity_id: str | None, entity: str) -> DataFrame:
    """A standings table in the form that all have in common; ``figures`` holds its other columns as text."""
    common = {*SEASON, "as_of", "ordinal", "position", "total", entity_id, entity}
    kinds = dict(df.dtypes)
    rest = [c for c in df.columns if c not in common]
    figures = F.create_map(*[x for c in rest for x in (
        F.lit(c), F.to_json(c) if kinds[c].startswith(("map", "array", "struct")) else F.col(c).cast("string"))])
    return df.select(*SEASON, F.col("as_of").cast("int"), F.lit(report).alias("report"), F.col("ordinal").cast("int"),
                     F.col("position").cast("string"),
                     (F.col(entity_id) if entity_id else F.lit(None)).cast("bigint").alias("entity_id"),
                     F.col(entity).cast("string").alias("entity"), F.col("total").cast("bigint"), figures.alias("figures"))


def season_report(spark: SparkSession, root: str) -> DataFrame:
    """Every standings report of every season, derived from the current, previous-race and
    regular-season views: points, playoff points, statistics, playoffs and manufacturers,
    in one long table (report, ordinal, position label, entity, total). ``figures`` maps the names of
    all other columns of a report to their values: movement, margins, counts and the cells of each race."""
    t = Tables(spark, root)
    ctx = SeasonContext(t)
    playoff = ctx.playoffs_with_delta()
    stats = _statistics(ctx).withColumnsRenamed({"pos": "position", "points": "total"})
    return (_long(ctx.points_table, "points", "driver_id", "driver_name")
            .unionByName(_long(ctx.playoff_points_now().withColumnRenamed("label", "position"), "playoff_points", "driver_id", "driver_name"))
            .unionByName(_long(stats, "stats", "driver_id", "driver_name"))
            .unionByName(_long(playoff, "playoffs", "driver_id", "driver_name"))
            .unionByName(_long(_makes_now(t), "manufacturers", None, "manufacturer")))


def _makes_now(t: Tables) -> DataFrame:
    """The manufacturers' table with movement and the points of each race as ``race_points``."""
    rows = _make_rows(t)
    per_race, views = makes.make_race_points(rows), st.current_views(rows)
    table = st.movement(makes.make_standings(per_race, views), makes.make_standings(per_race, views.withColumn("as_of", F.col("as_of") - 1)),
                        list(SEASON), "manufacturer", views.where(F.col("as_of") >= 2).select(*SEASON))
    by_number = per_race.groupBy(*SEASON, "manufacturer", "race_number").agg(F.sum("points").cast("bigint").alias("points"))
    cells = by_number.groupBy(*SEASON, "manufacturer").agg(
        F.map_from_entries(F.collect_list(F.struct("race_number", "points"))).alias("race_points"))
    cells = cells.withColumnsRenamed({c: f"_c_{c}" for c in (*SEASON, "manufacturer")})
    same = [table[c] == F.col(f"_c_{c}") for c in SEASON] + [table["manufacturer"].eqNullSafe(F.col("_c_manufacturer"))]
    return table.join(cells, same, "left").drop(*[f"_c_{c}" for c in (*SEASON, "manufacturer")]).withColumn(
        "position", F.col("ordinal").cast("string"))


def _statistics(ctx: SeasonContext) -> DataFrame:
    """The statistics table, with the finishes also as a map from race number."""
    key = [*SEASON, "driver_id"]
    table = st.movement(st.with_tie_labels(ctx.current), ctx.previous, list(SEASON), "driver_id", ctx.has_previous)
    playoff = ctx.playoff_points.where("as_of = n").select(*key, F.col("total").alias("playoff_points"))
    out = (table.join(playoff, key, "left").join(season.driver_stats(ctx.scored), key, "left")
           .join(season.race_finishes(ctx.scored), key, "left").join(season.finish_cells(ctx.scored), key, "left"))
    counts = ("playoff_points", "wins", "stage_wins", "poles", "top_fives", "laps_led")
    out = out.withColumns({c: F.coalesce(c, F.lit(0)) for c in counts})
    none = F.array().cast(season.FINISHES)
    return out.select(*SEASON, "as_of", "ordinal", F.col("label").alias("pos"), "delta", "driver_id", "driver_name",
                      F.col("total").alias("points"), "playoff_points", "wins", "stage_wins", "poles", "avg_finish",
                      "top_fives", "laps_led", F.coalesce("finishes", none).alias("finishes"), "finish_cells")


def stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Full statistics table of every season: place, movement, points, averages and the finish in every race."""
    return _statistics(SeasonContext(Tables(spark, root))).drop("as_of", "finish_cells")


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines of every season's export files: five standings tables and two summaries."""
    t = Tables(spark, root)
    ctx = SeasonContext(t)
    scored = ctx.scored
    pts = ctx.points_table
    out = reports.points_lines(pts).withColumn("report", F.lit("points"))

    pp = ctx.playoff_points_now().withColumn("_first", reports.first_race("race_playoff_points"))
    out = out.unionByName(pp.select(*SEASON, F.col("ordinal").alias("line"), F.concat_ws(
        ",", csv_line(F.col("label"), F.col("delta_text"), F.col("driver_name"), F.col("total"), reports.blank_zero(F.col("earned")),
                      reports.blank_zero(F.col("bonus"))),
        reports.race_cells(F.col("race_playoff_points"), F.col("_first"), F.col("as_of"))).alias("text"),
        F.lit("playoff_points").alias("report")))

    counts = ("points", "playoff_points", "wins", "stage_wins", "poles")
    stats = _statistics(ctx).withColumn("_first", reports.first_race("finish_cells"))
    out = out.unionByName(stats.select(*SEASON, F.col("ordinal").alias("line"), F.concat_ws(",", csv_line(
        F.col("pos"), F.col("delta"), F.col("driver_name"), *[reports.blank_zero(F.col(c)) for c in counts], F.col("avg_finish"),
        reports.blank_zero(F.col("top_fives")), reports.blank_zero(F.col("laps_led"))),
        reports.race_cells(F.col("finish_cells"), F.col("_first"), F.col("as_of"))).alias("text"), F.lit("stats").alias("report")))

    run = PlayoffRun(spark, root, ctx)
    pl = run.with_delta()
    out = out.unionByName(pl.select(*SEASON, F.col("ordinal").alias("line"), F.concat_ws(
        ",", csv_line(F.col("position"), F.col("delta"), F.col("driver_name"), F.col("total"), F.col("cutoff_text"),
                      F.col("points"), reports.blank_zero(F.col("seed"))),
        reports.race_cells(F.col("race_points"), F.col("r") + 1, F.col("as_of"))).alias("text"),
        F.lit("playoffs").alias("report")))

    mk = _makes_now(t).withColumn("_first", reports.first_race("race_points"))
    out = out.unionByName(mk.select(*SEASON, F.col("ordinal").alias("line"), F.concat_ws(
        ",", csv_line(F.col("ordinal"), F.col("delta"), F.col("manufacturer"), F.col("total")),
        reports.race_cells(F.col("race_points"), F.col("_first"), F.col("as_of"))).alias("text"),
        F.lit("manufacturers").alias("report")))

    out = out.unionByName(_summaries(spark, t, scored, run))
    return out


def _summaries(spark: SparkSession, t: Tables, scored: DataFrame, run: PlayoffRun) -> DataFrame:
    """Points summary (eligible winners, cut line, N, penalties, race N finished) and playoff summary."""
    f = run.field
    winners = f.where(F.col("candidate") & F.col("won")).groupBy(*SEASON).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "driver_name"))),
                                 lambda x: x["driver_name"]), ",").alias("winners"))
    cut = field.cut_line(f).select(*SEASON, "cut_ordinal")
    pen = season.penalty_list(scored, t.race_calendar)
    info = run.info
    fin = field.finished_races(scored).withColumnRenamed("race_number", "n")
    s = (info.select(*SEASON, "n").join(winners, list(SEASON), "left").join(cut, list(SEASON), "left")
         .join(pen, list(SEASON), "left").join(fin, [*SEASON, "n"], "left"))
    s = s.withColumn("_lines", reports.summary_lines([
        F.col("winners"), F.col("cut_ordinal"), F.col("n"), F.col("penalties"),
        F.when(F.coalesce("finished", F.lit(False)), F.lit("True")).otherwise(F.lit("False"))]))
    points = s.select(*SEASON, F.posexplode("_lines").alias("line", "text"), F.lit("points_summary").alias("report"))
    cur = run.current
    pw = cur.groupBy(*SEASON).agg(
        F.first("reported_round").alias("round"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.when(
            (F.col("open_round") & F.col("win")) | F.col("champion"), F.struct("ordinal", "driver_name")))),
            lambda x: x["driver_name"]), ",").alias("winners"))
    ps = info.select(*SEASON).join(pw, list(SEASON), "left").withColumn("_lines", F.when(
        F.col("round").isNull(), F.array(F.lit("False"))).otherwise(F.array(
            F.lit("True"), F.coalesce(F.nullif(F.col("winners"), F.lit("")), F.lit("None")),
            F.col("round").cast("string"))))
    playoff = ps.select(*SEASON, F.posexplode("_lines").alias("line", "text"), F.lit("playoff_summary").alias("report"))
    return points.unionByName(playoff).select(*SEASON, F.col("line").cast("int"), "text", "report")


def write_exports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write each season's standings tables and summaries as headerless text files, one folder per report."""
    lines = export_lines(spark, root).select(*SEASON, "report", F.col("line").cast("int"), "text")
    write_lines(lines, out, [*SEASON, "report"])
    return lines


def standings_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the standings tables and summaries of every season; returns the lines read back from the files."""
    out = fresh_path(spark, "export")
    write_exports(spark, root, out)
    files = spark.read.text(out, wholetext=True)  # one file for each report of a season
    lines = F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n"))
    return files.select(*SEASON, "report", lines.alias("line", "text")).withColumn("line", F.col("line") + 1)
