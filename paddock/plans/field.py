"""Playoff qualification and playoff-points queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import field, standings as st
from paddock.operators.results import SEASON, result_rows
from paddock.plans.scoring import SCORED_ROWS_SQL_BASE, _MAKE_ROWS, _scored, standings_sql
from paddock.plans.context import SeasonContext
from paddock.sources.tables import Tables


def _field(t: Tables) -> DataFrame:
    return SeasonContext(t).field


def attendance_or_waiver(spark: SparkSession, root: str) -> DataFrame:
    """Drivers who may enter the playoffs: full attendance through min(N, R), or a waiver."""
    t = Tables(spark, root)
    rows = result_rows(t.race_results, t.race_calendar, None)
    return field.attendance_or_waiver(rows, t.series_rules, t.waivers)


ATTENDANCE_OR_WAIVER_SQL = _MAKE_ROWS + """,
v AS (SELECT s.series_id, s.year, least(s.n, sr.regular_races) AS m
      FROM seasons s JOIN series_rules sr ON sr.series_id = s.series_id),
att AS (
  SELECT r.series_id, r.year, r.driver_id FROM rows r JOIN v ON v.series_id = r.series_id AND v.year = r.year
  GROUP BY r.series_id, r.year, r.driver_id, v.m
  HAVING count(DISTINCT r.race_number) FILTER (WHERE r.race_number BETWEEN 1 AND v.m) = v.m
),
wv AS (SELECT DISTINCT w.series_id, w.year, w.driver_id FROM waivers w
       JOIN (SELECT DISTINCT series_id, year, driver_id FROM rows) r
         ON r.series_id = w.series_id AND r.year = w.year AND r.driver_id = w.driver_id
       JOIN v ON v.series_id = w.series_id AND v.year = w.year)
SELECT series_id, year, driver_id FROM att UNION SELECT series_id, year, driver_id FROM wv
"""

_FIELD = standings_sql(
    "SELECT s.series_id, s.year, least(s.n, sr.regular_races) AS as_of "
    "FROM seasons s JOIN series_rules sr ON sr.series_id = s.series_id") + """,
att AS (
  SELECT r.series_id, r.year, r.driver_id FROM rows r JOIN views v ON v.series_id = r.series_id AND v.year = r.year
  GROUP BY r.series_id, r.year, r.driver_id, v.as_of
  HAVING count(DISTINCT r.race_number) FILTER (WHERE r.race_number BETWEEN 1 AND v.as_of) = v.as_of
),
wv AS (SELECT DISTINCT driver_id, series_id, year FROM waivers),
won AS (SELECT DISTINCT r.series_id, r.year, r.driver_id FROM rows r
        JOIN views v ON v.series_id = r.series_id AND v.year = r.year
        WHERE r.finish = 1 AND r.race_number BETWEEN 1 AND v.as_of),
c AS (
  SELECT st.*, sr.field_size, sr.qualifying_rank,
         st.ordinal <= sr.qualifying_rank AND (a.driver_id IS NOT NULL OR w.driver_id IS NOT NULL) AS candidate,
         won.driver_id IS NOT NULL AS won
  FROM st JOIN series_rules sr ON sr.series_id = st.series_id
  LEFT JOIN att a ON a.series_id = st.series_id AND a.year = st.year AND a.driver_id = st.driver_id
  LEFT JOIN wv w ON w.series_id = st.series_id AND w.year = st.year AND w.driver_id = st.driver_id
  LEFT JOIN won ON won.series_id = st.series_id AND won.year = st.year AND won.driver_id = st.driver_id
),
c2 AS (SELECT *, candidate AND won AND row_number() OVER (PARTITION BY series_id, year, candidate AND won
                 ORDER BY ordinal) <= field_size AS win_in FROM c),
c3 AS (SELECT *, sum(CAST(win_in AS INTEGER)) OVER (PARTITION BY series_id, year) AS n_win FROM c2),
f AS (SELECT *, candidate AND NOT win_in AND row_number() OVER (PARTITION BY series_id, year,
                 candidate AND NOT win_in ORDER BY ordinal) <= field_size - n_win AS pts_in FROM c3)
"""


def top_in_points(spark: SparkSession, root: str) -> DataFrame:
    """Drivers ranked within the series' qualifying rank at min(N, R)."""
    f = _field(Tables(spark, root))
    return f.where(F.col("ordinal") <= F.col("qualifying_rank")).select(*SEASON, "driver_id", "ordinal")


TOP_IN_POINTS_SQL = _FIELD + """
SELECT series_id, year, driver_id, ordinal FROM f WHERE ordinal <= qualifying_rank
"""


def playoff_field(spark: SparkSession, root: str) -> DataFrame:
    """The playoff field of every season: eligible winners plus the best contenders on points."""
    f = _field(Tables(spark, root))
    return f.where("in_field").select(*SEASON, "driver_id", "via", "ordinal")


PLAYOFF_FIELD_SQL = _FIELD + """
SELECT series_id, year, driver_id, CASE WHEN win_in THEN 'win' ELSE 'points' END AS via, ordinal
FROM f WHERE win_in OR pts_in
"""


def cut_line(spark: SparkSession, root: str) -> DataFrame:
    """Last driver in on points and first candidate out, per season."""
    return field.cut_line(_field(Tables(spark, root)))


CUT_LINE_SQL = _FIELD + """
SELECT series_id, year,
       arg_max(driver_id, ordinal) FILTER (WHERE pts_in) AS last_in,
       arg_min(driver_id, ordinal) FILTER (WHERE candidate AND NOT (win_in OR pts_in)) AS first_out,
       max(ordinal) FILTER (WHERE pts_in) AS cut_ordinal
FROM f GROUP BY ALL
"""


def cutoff_margin(spark: SparkSession, root: str) -> DataFrame:
    """Points above or below the regular-season playoff cut for every driver in the standings."""
    ctx = SeasonContext(Tables(spark, root))
    out = field.cutoff_margin(ctx.current, ctx.field, ctx.info)
    return out.select(*SEASON, "driver_id", "ordinal", "in_field", "via", "margin", "margin_text")


def regular_season_bonus(spark: SparkSession, root: str) -> DataFrame:
    """Bonus playoff points for the regular season's top finishers once it is over."""
    t = Tables(spark, root)
    scored = _scored(t)
    return field.regular_season_bonus(scored, field.season_info(scored, t.series_rules))


REGULAR_SEASON_BONUS_SQL = standings_sql("""
  SELECT s.series_id, s.year, sr.regular_races AS as_of
  FROM seasons s JOIN series_rules sr ON sr.series_id = s.series_id
  WHERE s.n > sr.regular_races
     OR (s.n = sr.regular_races AND EXISTS (SELECT 1 FROM rows r WHERE r.series_id = s.series_id
           AND r.year = s.year AND r.race_number = sr.regular_races AND r.finish > 0))""") + """
SELECT st.series_id, st.year, st.driver_id, sr.bonus[st.ordinal] AS bonus
FROM st JOIN series_rules sr ON sr.series_id = st.series_id
WHERE st.ordinal <= len(sr.bonus)
"""


def _points_views(scored: DataFrame) -> DataFrame:
    cur = st.current_views(scored)
    return cur.unionByName(cur.withColumn("as_of", F.col("as_of") - 1))


def _tables_now_and_before(t: Tables):
    ctx = SeasonContext(t)
    table = ctx.playoff_points
    cur = table.where(F.col("as_of") == F.col("n"))
    prev = table.where(F.col("as_of") == F.col("n") - 1)
    return ctx.scored, ctx.info, cur, prev


def playoff_point_totals(spark: SparkSession, root: str) -> DataFrame:
    """Earned playoff points plus the regular-season bonus per driver; positive totals only."""
    _, _, cur, _ = _tables_now_and_before(Tables(spark, root))
    return cur.select(*SEASON, "driver_id", "earned", "bonus", "total")


def playoff_points_rank(spark: SparkSession, root: str) -> DataFrame:
    """Drivers ranked by playoff points, ties to the better points position."""
    _, _, cur, _ = _tables_now_and_before(Tables(spark, root))
    return cur.select(*SEASON, "driver_id", "total", "points_ordinal", "ordinal")


def new_playoff_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers with playoff points now and none one race earlier (bonus not counted)."""
    scored = _scored(Tables(spark, root))
    views = _points_views(scored)
    earned = field.earned_playoff_points(scored, views).join(
        st.current_views(scored).withColumnRenamed("as_of", "n"), list(SEASON))
    now = earned.where((F.col("as_of") == F.col("n")) & (F.col("earned") > 0)).select(*SEASON, "driver_id")
    before = earned.where((F.col("as_of") == F.col("n") - 1) & (F.col("earned") > 0)).select(*SEASON, "driver_id")
    return now.join(before, [*SEASON, "driver_id"], "left_anti")


NEW_PLAYOFF_SCORERS_SQL = SCORED_ROWS_SQL_BASE + """,
e AS (
  SELECT s.series_id, s.year, x.driver_id,
         sum(x.playoff_points) FILTER (WHERE x.race_number <= s.n) AS now_pts,
         sum(x.playoff_points) FILTER (WHERE x.race_number <= s.n - 1) AS before_pts
  FROM scored x JOIN seasons s ON s.series_id = x.series_id AND s.year = x.year
  WHERE x.ineligible IS NULL AND x.race_number >= 1 GROUP BY ALL
)
SELECT series_id, year, driver_id FROM e WHERE now_pts > 0 AND coalesce(before_pts, 0) = 0
"""


def playoff_points_delta(spark: SparkSession, root: str) -> DataFrame:
    """Places gained in the playoff-points table since the previous race; 'New' for new scorers."""
    t = Tables(spark, root)
    scored, info, cur, prev = _tables_now_and_before(t)
    has_prev = st.seasons_with_previous(scored)
    moved = st.movement(cur.drop("as_of", "n"), prev.drop("as_of", "n"), list(SEASON), "driver_id", has_prev)
    newcomers = new_playoff_scorers(spark, root).withColumn("_new", F.lit(True))
    moved = moved.join(newcomers, [*SEASON, "driver_id"], "left")
    return moved.select(*SEASON, "driver_id", "delta",
                        F.when(F.col("_new"), F.lit("New")).otherwise(F.col("delta").cast("string")).alias("delta_text"))


def playoff_points_standings(spark: SparkSession, root: str) -> DataFrame:
    """Playoff points table: position label, delta, driver, total, earned, bonus, points per race."""
    t = Tables(spark, root)
    _, _, cur, _ = _tables_now_and_before(t)
    cur = cur.drop("n")
    labels = st.with_tie_labels(cur)
    delta = playoff_points_delta(spark, root)
    out = labels.join(delta, [*SEASON, "driver_id"], "left")
    return out.select(*SEASON, "as_of", "ordinal", F.col("label").alias("position"), "delta", "delta_text",
                      "driver_id", "driver_name", "total", "earned", "bonus", "race_playoff_points")


def playoff_phase(spark: SparkSession, root: str) -> DataFrame:
    """Where each season stands: playoffs begun, round, race within it, round ended, finale."""
    t = Tables(spark, root)
    info = field.season_info(result_rows(t.race_results, t.race_calendar, None), t.series_rules)
    return info.select(*SEASON, "started", "round", "race_in_round", "round_ended", "finale")


PLAYOFF_PHASE_SQL = _MAKE_ROWS + """,
fin AS (SELECT series_id, year, race_number, bool_or(finish > 0) AS done FROM rows GROUP BY ALL),
a AS (
  SELECT s.series_id, s.year, s.n, sr.regular_races AS r, len(sr.ladder) AS l,
         coalesce(f.done, false) AS r_done
  FROM seasons s JOIN series_rules sr ON sr.series_id = s.series_id
  LEFT JOIN fin f ON f.series_id = s.series_id AND f.year = s.year AND f.race_number = sr.regular_races
),
b AS (
  SELECT *, n > r OR (n = r AND r_done) AS started,
         CASE WHEN greatest(1, CAST(ceil((n - r) / 3.0) AS INTEGER)) > l - 1 THEN l
              ELSE greatest(1, CAST(ceil((n - r) / 3.0) AS INTEGER)) END AS round
  FROM a
)
SELECT b.series_id, b.year, b.started, CAST(b.round AS INTEGER) AS round,
       CAST(CASE WHEN b.started AND b.round < b.l THEN b.n - b.r - 3 * (b.round - 1) END AS INTEGER)
         AS race_in_round,
       b.started AND b.round < b.l AND coalesce(f.done, false) AS round_ended,
       b.round = b.l AS finale
FROM b LEFT JOIN fin f ON f.series_id = b.series_id AND f.year = b.year AND f.race_number = b.r + 3 * b.round
"""


def round_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The playoff rounds of every series: race range, field, advancing count, base points."""
    return field.round_calendar(Tables(spark, root).series_rules)


ROUND_CALENDAR_SQL = """
WITH x AS (SELECT series_id, regular_races AS r, ladder, final_base, len(ladder) AS l,
                  unnest(range(1, len(ladder) + 1)) AS round FROM series_rules)
SELECT series_id, CAST(round AS INTEGER) AS round,
       CAST(CASE WHEN round = l THEN r + 3 * (l - 1) + 1 ELSE r + 3 * round - 2 END AS INTEGER) AS first_race,
       CAST(CASE WHEN round = l THEN r + 3 * (l - 1) + 1 ELSE r + 3 * round END AS INTEGER) AS last_race,
       CAST(ladder[round] AS INTEGER) AS field,
       CAST(CASE WHEN round = l THEN 1 ELSE ladder[round + 1] END AS INTEGER) AS advancing,
       CAST(CASE WHEN round = l THEN final_base ELSE 1000 * (round + 1) END AS INTEGER) AS base_points
FROM x
"""
