"""Season scoring queries: points per race, standings, statistics and season facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import feed, makes, season, standings as st
from paddock.operators.results import SEASON, distinct_results, is_eligible, result_rows, scored_rows
from paddock.plans import files
from paddock.session import fresh_path, materialize
from paddock.sources.sinks import write_lines
from paddock.sources.tables import Tables


def _scored(t: Tables, names: bool = True, keep: bool = False) -> DataFrame:
    """Scored result rows; ``keep`` stores them once for plans that branch from them many times."""
    s = scored_rows(t.race_results, t.race_calendar, t.racers if names else None, t.points_scale, t.series_rules)
    return materialize(s) if keep else s


def _current(scored: DataFrame) -> DataFrame:
    return st.standings(scored, st.current_views(scored))


# Shared reference SQL: distinct result rows with their season, name and points.
_ROWS = """
WITH rr AS (SELECT DISTINCT ON (race_id, driver_id) * FROM race_results),
rows AS (
  SELECT c.series_id, c.year, rr.race_id, c.race_number, rr.driver_id, {name} AS driver_name,
         c.track_id, rr.qual, rr.pole, rr.stage1, rr.stage2, rr.stage3, rr.finish, rr.laps_led,
         rr.ineligible, rr.penalty, rr.car_number, rr.manufacturer, rr.sponsor
  FROM rr JOIN race_calendar c ON c.race_id = rr.race_id {join}
),
scored AS (
  SELECT rows.*,
    coalesce(s1.stage, 0) + coalesce(s2.stage, 0) + coalesce(s3.stage, 0)
      + coalesce(CASE WHEN race_number = 0 THEN f.stage
                      WHEN sr.finish_scale = 'truck_finish' THEN f.truck_finish
                      ELSE f.finish END, 0) - coalesce(rows.penalty, 0) AS points,
    coalesce(s1.playoff_stage, 0) + coalesce(s2.playoff_stage, 0) + coalesce(s3.playoff_stage, 0)
      + coalesce(f.playoff_finish, 0) AS playoff_points,
    coalesce(s1.playoff_stage, 0) + coalesce(s2.playoff_stage, 0)
      + coalesce(s3.playoff_stage, 0) AS stage_wins,
    coalesce(s1.stage, 0) + coalesce(s2.stage, 0) + coalesce(f.finish, 0)
      - coalesce(rows.penalty, 0) AS race_points,
    coalesce(f.finish, 0) AS make_points,
    sr.fold_preliminary, sr.regular_races
  FROM rows
  LEFT JOIN points_scale s1 ON s1.position = rows.stage1
  LEFT JOIN points_scale s2 ON s2.position = rows.stage2
  LEFT JOIN points_scale s3 ON s3.position = rows.stage3
  LEFT JOIN points_scale f ON f.position = rows.finish
  LEFT JOIN series_rules sr ON sr.series_id = rows.series_id
),
seasons AS (SELECT series_id, year, max(race_number) AS n FROM scored GROUP BY ALL)
"""
SCORED_ROWS_SQL_BASE = _ROWS.format(name="d.driver_name",
                                    join="JOIN racers d ON d.driver_id = rr.driver_id")
_MAKE_ROWS = _ROWS.format(name="CAST(NULL AS VARCHAR)", join="")


def standings_sql(views: str, prefix: str = "") -> str:
    """Reference SQL CTEs ranking drivers in every view of ``views`` (series_id, year, as_of)."""
    return f"""
{SCORED_ROWS_SQL_BASE}, views AS ({views}),
dr AS (
  SELECT series_id, year, driver_id, driver_name, race_number,
         bool_or(ineligible IS NULL) AS eligible,
         sum(points) FILTER (WHERE ineligible IS NULL) AS points,
         coalesce(list(finish) FILTER (WHERE finish IS NOT NULL), []::INTEGER[]) AS finishes
  FROM scored GROUP BY ALL
),
vr AS (SELECT dr.*, v.as_of FROM dr JOIN views v
         ON v.series_id = dr.series_id AND v.year = dr.year WHERE dr.race_number <= v.as_of),
agg AS (
  SELECT series_id, year, as_of, driver_id, driver_name,
         CAST(coalesce(sum(points), 0) AS BIGINT) AS total,
         list_sort(flatten(coalesce(list(finishes) FILTER (WHERE race_number >= 1),
                                    []::INTEGER[][]))) AS countback
  FROM vr GROUP BY ALL HAVING bool_or(eligible)
),
st AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id, year, as_of
      ORDER BY total DESC, countback ASC, driver_name ASC, driver_id ASC) AS INTEGER) AS ordinal
  FROM agg
){prefix}
"""


_CURRENT = standings_sql("SELECT series_id, year, n AS as_of FROM seasons")


def race_points(spark: SparkSession, root: str) -> DataFrame:
    """Season points of each eligible driver in each race: stage and finish awards less penalty."""
    s = _scored(Tables(spark, root)).where(is_eligible())
    return s.select(*SEASON, "race_id", "race_number", "driver_id", F.col("points").cast("int"))


RACE_POINTS_SQL = SCORED_ROWS_SQL_BASE + """
SELECT series_id, year, race_id, race_number, driver_id, CAST(points AS INTEGER) AS points
FROM scored WHERE ineligible IS NULL
"""


def race_playoff_points(spark: SparkSession, root: str) -> DataFrame:
    """Playoff points of each eligible driver in each season race (race 1 on)."""
    s = _scored(Tables(spark, root)).where(is_eligible() & (F.col("race_number") >= 1))
    return s.select(*SEASON, "race_id", "race_number", "driver_id", F.col("playoff_points").cast("int"))


RACE_PLAYOFF_POINTS_SQL = SCORED_ROWS_SQL_BASE + """
SELECT series_id, year, race_id, race_number, driver_id, CAST(playoff_points AS INTEGER) AS playoff_points
FROM scored WHERE ineligible IS NULL AND race_number >= 1
"""


def season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total season points per driver through the current race."""
    s = _scored(Tables(spark, root)).where(is_eligible())
    return s.groupBy(*SEASON, "driver_id").agg(F.sum("points").cast("bigint").alias("total"))


SEASON_TOTALS_SQL = SCORED_ROWS_SQL_BASE + """
SELECT series_id, year, driver_id, CAST(sum(points) AS BIGINT) AS total
FROM scored WHERE ineligible IS NULL GROUP BY ALL
"""


def _grid_race(fold_col: str = "fold_preliminary"):
    return (F.when(F.coalesce(F.col(fold_col), F.lit(False)) & (F.col("race_number") == 0), F.lit(1))
            .otherwise(F.col("race_number")))


def race_grids(spark: SparkSession, root: str) -> DataFrame:
    """Points per driver and race number (the standings grid in long form), preliminary race folded."""
    s = _scored(Tables(spark, root)).where(is_eligible())
    s = s.withColumn("race_number", _grid_race())
    return s.groupBy(*SEASON, "driver_id", "race_number").agg(F.sum("points").cast("bigint").alias("points"))


RACE_GRIDS_SQL = SCORED_ROWS_SQL_BASE + """
SELECT series_id, year, driver_id,
       CASE WHEN coalesce(fold_preliminary, false) AND race_number = 0 THEN 1 ELSE race_number END
         AS race_number,
       CAST(sum(points) AS BIGINT) AS points
FROM scored WHERE ineligible IS NULL GROUP BY ALL
"""


def fold_preliminary(spark: SparkSession, root: str) -> DataFrame:
    """Race 1 points including the preliminary race, for series that fold it."""
    s = _scored(Tables(spark, root)).where(
        is_eligible() & F.coalesce(F.col("fold_preliminary"), F.lit(False))
        & F.col("race_number").isin(0, 1))
    return s.groupBy(*SEASON, "driver_id").agg(F.sum("points").cast("bigint").alias("race1_points"))


FOLD_PRELIMINARY_SQL = SCORED_ROWS_SQL_BASE + """
SELECT series_id, year, driver_id, CAST(sum(points) AS BIGINT) AS race1_points
FROM scored WHERE ineligible IS NULL AND coalesce(fold_preliminary, false) AND race_number IN (0, 1)
GROUP BY ALL
"""


def countback_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each season's standings order: total, then countback of finishes, then name."""
    return _current(_scored(Tables(spark, root))).select(*SEASON, "driver_id", "total", "ordinal")


COUNTBACK_RANK_SQL = _CURRENT + "SELECT series_id, year, driver_id, total, ordinal FROM st"


def tie_labels(spark: SparkSession, root: str) -> DataFrame:
    """Position labels showing shared totals as T-<best position>."""
    cur = st.with_tie_labels(_current(_scored(Tables(spark, root))))
    return cur.select(*SEASON, "driver_id", "ordinal", "label")


TIE_LABELS_SQL = _CURRENT + """
SELECT series_id, year, driver_id, ordinal,
       CASE WHEN count(*) OVER w >= 2 THEN 'T-' || min(ordinal) OVER w
            ELSE CAST(ordinal AS VARCHAR) END AS label
FROM st WINDOW w AS (PARTITION BY series_id, year, as_of, total)
"""


def behind_leader(spark: SparkSession, root: str) -> DataFrame:
    """Points behind the season leader."""
    cur = st.with_behind(_current(_scored(Tables(spark, root))))
    return cur.select(*SEASON, "driver_id", "behind")


BEHIND_LEADER_SQL = _CURRENT + """
SELECT series_id, year, driver_id,
       CASE WHEN ordinal <> 1 THEN total - max(total) FILTER (WHERE ordinal = 1)
         OVER (PARTITION BY series_id, year, as_of) END AS behind
FROM st
"""


def points_delta(spark: SparkSession, root: str) -> DataFrame:
    """Places each driver gained in the standings since the previous race."""
    scored = _scored(Tables(spark, root))
    cur = _current(scored)
    prev = st.standings(scored, st.views_at(scored, -1))
    moved = st.movement(cur, prev, list(SEASON), "driver_id", st.seasons_with_previous(scored))
    return moved.select(*SEASON, "driver_id", "delta")


_DELTA_VIEWS = standings_sql(
    "SELECT series_id, year, n AS as_of FROM seasons UNION ALL "
    "SELECT series_id, year, n - 1 AS as_of FROM seasons")

POINTS_DELTA_SQL = _DELTA_VIEWS + """,
cur AS (SELECT st.* FROM st JOIN seasons s USING (series_id, year) WHERE st.as_of = s.n),
prev AS (SELECT st.* FROM st JOIN seasons s USING (series_id, year) WHERE st.as_of = s.n - 1),
psize AS (SELECT series_id, year, count(*) AS size FROM prev GROUP BY ALL),
haspr AS (SELECT series_id, year FROM scored GROUP BY ALL HAVING min(race_number) <= max(race_number) - 1),
j AS (
  SELECT c.series_id, c.year, c.driver_id, c.ordinal, p.ordinal AS pord,
         coalesce(z.size, 0) + row_number() OVER (PARTITION BY c.series_id, c.year, p.ordinal IS NULL
                                                  ORDER BY c.ordinal) AS nord,
         h.series_id IS NOT NULL AS has_prev
  FROM cur c LEFT JOIN prev p ON p.series_id = c.series_id AND p.year = c.year AND p.driver_id = c.driver_id
  LEFT JOIN psize z ON z.series_id = c.series_id AND z.year = c.year
  LEFT JOIN haspr h ON h.series_id = c.series_id AND h.year = c.year
)
SELECT series_id, year, driver_id,
       CASE WHEN has_prev THEN CAST(nullif(coalesce(pord, nord) - ordinal, 0) AS INTEGER) END AS delta
FROM j
"""


def standings_history(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's total and position after every race of every season."""
    scored = _scored(Tables(spark, root))
    return st.standings(scored, st.every_view(scored)).select(
        *SEASON, "as_of", "driver_id", "total", "ordinal")


STANDINGS_HISTORY_SQL = standings_sql(
    "SELECT series_id, year, unnest(range(0, greatest(n, 0) + 1)) AS as_of FROM seasons") + """
SELECT series_id, year, CAST(as_of AS INTEGER) AS as_of, driver_id, total, ordinal FROM st
"""


def season_results(spark: SparkSession, root: str) -> DataFrame:
    """Result rows of every season with race number and stored driver name."""
    t = Tables(spark, root)
    r = result_rows(t.race_results, t.race_calendar, t.racers)
    return r.select(*SEASON, "race_id", "race_number", "driver_id", "driver_name", "finish", "ineligible")


SEASON_RESULTS_SQL = SCORED_ROWS_SQL_BASE + """
SELECT series_id, year, race_id, race_number, driver_id, driver_name, finish, ineligible FROM rows
"""


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every season's races with the track nickname."""
    t = Tables(spark, root)
    return season.season_calendar(t.race_calendar, t.circuits)


SEASON_CALENDAR_SQL = """
SELECT c.series_id, c.year, c.race_number, c.race_id, c.track_id, t.nickname
FROM race_calendar c JOIN circuits t ON t.track_id = c.track_id
"""


def race_track_handle(spark: SparkSession, root: str) -> DataFrame:
    """Each race's track and the track's social handle."""
    t = Tables(spark, root)
    return season.race_track_handle(t.race_calendar, t.circuits)


RACE_TRACK_HANDLE_SQL = """
SELECT c.race_id, c.track_id, t.handle
FROM race_calendar c LEFT JOIN circuits t ON t.track_id = c.track_id
"""


def _rows(t: Tables) -> DataFrame:
    return result_rows(t.race_results, t.race_calendar, t.racers)


def laps_led_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season laps led per driver, ineligible drivers included; also written as one CSV per season."""
    led = materialize(season.laps_led_totals(_rows(Tables(spark, root))))
    write_lines(files.laps_led_lines(led), fresh_path(spark, "laps-led"), list(SEASON))
    return led


LAPS_LED_TOTALS_SQL = SCORED_ROWS_SQL_BASE + """
SELECT series_id, year, driver_id, driver_name, CAST(sum(laps_led) AS BIGINT) AS laps_led
FROM rows WHERE race_number > 0 GROUP BY ALL
"""


def driver_roster(spark: SparkSession, root: str) -> DataFrame:
    """One car number and make per driver and season, from the driver's latest race."""
    return season.driver_roster(_rows(Tables(spark, root)))


DRIVER_ROSTER_SQL = SCORED_ROWS_SQL_BASE + """
SELECT series_id, year, driver_id, driver_name,
       arg_max_null(car_number, (race_number, race_id)) AS car_number,
       arg_max_null(manufacturer, (race_number, race_id)) AS manufacturer
FROM rows GROUP BY ALL
"""


def ineligible_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers flagged ineligible for points in any race of a season."""
    return season.ineligible_drivers(_rows(Tables(spark, root)))


INELIGIBLE_DRIVERS_SQL = SCORED_ROWS_SQL_BASE + """
SELECT DISTINCT series_id, year, driver_id, driver_name FROM rows WHERE ineligible = 1
"""


def full_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Drivers who started every season race so far."""
    return season.full_attendance(_rows(Tables(spark, root)))


FULL_ATTENDANCE_SQL = SCORED_ROWS_SQL_BASE + """
SELECT r.series_id, r.year, r.driver_id, CAST(count(DISTINCT r.race_number) AS INTEGER) AS races
FROM rows r JOIN seasons s ON s.series_id = r.series_id AND s.year = r.year
WHERE r.race_number >= 1
GROUP BY r.series_id, r.year, r.driver_id, s.n
HAVING count(DISTINCT r.race_number) = s.n
"""


def race_winners(spark: SparkSession, root: str) -> DataFrame:
    """Drivers who won at least one season race so far."""
    return season.race_winners(_rows(Tables(spark, root)))


RACE_WINNERS_SQL = SCORED_ROWS_SQL_BASE + """
SELECT series_id, year, driver_id, CAST(count(*) AS INTEGER) AS wins
FROM rows WHERE race_number >= 1 AND finish = 1 GROUP BY ALL
"""


def driver_stats(spark: SparkSession, root: str) -> DataFrame:
    """Season statistics per driver: wins, stage wins, poles, average finish, top fives, laps led."""
    return season.driver_stats(_scored(Tables(spark, root)))


DRIVER_STATS_SQL = SCORED_ROWS_SQL_BASE + """,
a AS (
  SELECT series_id, year, driver_id,
         CAST(count(*) FILTER (WHERE finish = 1) AS INTEGER) AS wins,
         CAST(sum(stage_wins) AS INTEGER) AS stage_wins,
         CAST(count(*) FILTER (WHERE qual = 1) AS INTEGER) AS poles,
         sum(finish) * 10 AS q, count(finish) AS c,
         CAST(count(*) FILTER (WHERE finish <= 5) AS INTEGER) AS top_fives,
         CAST(coalesce(sum(laps_led), 0) AS BIGINT) AS laps_led
  FROM scored WHERE ineligible IS NULL AND race_number >= 1 GROUP BY ALL
), b AS (SELECT *, CASE WHEN c > 0 THEN CAST(floor(q / c) AS BIGINT) END AS r FROM a)
SELECT series_id, year, driver_id, wins, stage_wins, poles,
       CASE WHEN c > 0 THEN (CASE WHEN (q - r * c) * 2 > c THEN r + 1
                                  WHEN (q - r * c) * 2 = c AND r % 2 <> 0 THEN r + 1
                                  ELSE r END) / 10.0 END AS avg_finish,
       top_fives, laps_led
FROM b
"""


def race_finished(spark: SparkSession, root: str) -> DataFrame:
    """Whether each calendar race has finishing positions yet."""
    t = Tables(spark, root)
    return season.race_finished(t.race_calendar, t.race_results)


RACE_FINISHED_SQL = """
SELECT c.race_id, c.series_id, c.year, c.race_number,
       coalesce((SELECT bool_or(r.finish > 0) FROM race_results r WHERE r.race_id = c.race_id), false)
         AS finished
FROM race_calendar c
"""


def penalty_list(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the penalised drivers and race numbers as one comma-joined text."""
    t = Tables(spark, root)
    return season.penalty_list(_rows(t), t.race_calendar)


PENALTY_LIST_SQL = SCORED_ROWS_SQL_BASE + """,
p AS (
  SELECT series_id, year,
         string_agg(driver_name || '-' || race_number, ',' ORDER BY race_number, driver_name, driver_id)
           AS penalties
  FROM rows WHERE race_number >= 1 AND penalty IS NOT NULL GROUP BY ALL
)
SELECT s.series_id, s.year, coalesce(p.penalties, 'None') AS penalties
FROM (SELECT DISTINCT series_id, year FROM race_calendar) s
LEFT JOIN p ON p.series_id = s.series_id AND p.year = s.year
"""


def race_recap(spark: SparkSession, root: str) -> DataFrame:
    """Every race in one row: winners, pole, top lap leader, cautions, lead changes and time."""
    t = Tables(spark, root)
    status = feed.race_status(feed.latest_doc(feed.usable_live(t.race_feeds), ["race_id"], [
        c for c in t.race_feeds.columns if c not in ("race_id", "vehicles")]))
    finished = season.race_finished(t.race_calendar, t.race_results)
    return season.race_recap(t.race_calendar, t.circuits, _rows(t), status, finished)


RACE_RECAP_SQL = SCORED_ROWS_SQL_BASE + """,
w AS (SELECT race_id, CAST(count(*) AS INTEGER) AS starters,
        min(driver_name) FILTER (finish = 1) AS winner, min(driver_name) FILTER (qual = 1) AS pole_sitter,
        min(driver_name) FILTER (stage1 = 1) AS stage1_winner, min(driver_name) FILTER (stage2 = 1) AS stage2_winner,
        min(driver_name) FILTER (stage3 = 1) AS stage3_winner, max(laps_led) FILTER (laps_led > 0) AS most
      FROM rows GROUP BY 1),
led AS (SELECT r.race_id, min(r.driver_name) AS lap_leader FROM rows r JOIN w ON w.race_id = r.race_id AND w.most = r.laps_led GROUP BY 1),
cur AS (SELECT * FROM race_feeds
        WHERE vehicles IS NOT NULL AND len(vehicles) > 0 AND flag_state IS DISTINCT FROM 9 AND feed_type = 0
        QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY captured_at DESC, landed_at DESC) = 1)
SELECT c.race_id, c.series_id, c.year, c.race_number, c.race_name, t.track_name,
       coalesce((SELECT bool_or(x.finish > 0) FROM race_results x WHERE x.race_id = c.race_id), false) AS finished,
       coalesce(w.starters, 0) AS starters, w.winner, w.pole_sitter, w.stage1_winner, w.stage2_winner, w.stage3_winner,
       led.lap_leader, w.most AS most_laps_led, f.lap_number AS laps_run, f.elapsed_time,
       f.number_of_caution_segments AS cautions, f.number_of_caution_laps AS caution_laps,
       f.number_of_lead_changes AS lead_changes, f.number_of_leaders AS leaders
FROM race_calendar c LEFT JOIN circuits t ON t.track_id = c.track_id LEFT JOIN w ON w.race_id = c.race_id
LEFT JOIN led ON led.race_id = c.race_id LEFT JOIN cur f ON f.race_id = c.race_id
"""


def track_history(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's record at each track over all seasons of a series."""
    t = Tables(spark, root)
    return season.track_history(_rows(t), t.circuits)


TRACK_HISTORY_SQL = SCORED_ROWS_SQL_BASE + """
SELECT r.series_id, r.track_id, t.track_name, r.driver_id, r.driver_name, CAST(count(*) AS INTEGER) AS starts,
       CAST(count(*) FILTER (r.finish = 1) AS INTEGER) AS wins, CAST(count(*) FILTER (r.finish <= 5) AS INTEGER) AS top_fives,
       min(r.finish) AS best_finish, avg(r.finish) AS avg_finish, CAST(coalesce(sum(r.laps_led), 0) AS BIGINT) AS laps_led,
       coalesce(sum(r.laps_led), 0) * t.length AS miles_led, min(r.year) AS first_year, max(r.year) AS last_year
FROM rows r JOIN circuits t ON t.track_id = r.track_id WHERE r.race_number >= 1
GROUP BY r.series_id, r.track_id, t.track_name, r.driver_id, r.driver_name, t.length
"""


def lap_results(spark: SparkSession, root: str) -> DataFrame:
    """Laps led per driver and race with the track length."""
    t = Tables(spark, root)
    return season.lap_results(_rows(t), t.circuits)


LAP_RESULTS_SQL = SCORED_ROWS_SQL_BASE + """
SELECT r.series_id, r.year, r.driver_name, r.driver_id, r.race_id, r.laps_led, t.length
FROM rows r JOIN circuits t ON t.track_id = r.track_id
WHERE r.race_number > 0 AND r.laps_led IS NOT NULL
"""


def stage_results(spark: SparkSession, root: str) -> DataFrame:
    """Each race's driver names in the order of every stage code (-1 qual, 1-3 stages, 0 finish).

    They are also written as one CSV per race and stage, under a label line.
    """
    t = Tables(spark, root)
    stages = materialize(season.stage_results(distinct_results(t.race_results).join(t.racers.select("driver_id", "driver_name"), "driver_id")))
    write_lines(files.stage_lines(stages), fresh_path(spark, "stages"), ["race_id", "stage"])
    return stages


STAGE_RESULTS_SQL = """
WITH rr AS (SELECT DISTINCT ON (race_id, driver_id) * FROM race_results),
n AS (SELECT rr.*, d.driver_name FROM rr JOIN racers d ON d.driver_id = rr.driver_id),
l AS (
  SELECT race_id, -1 AS stage, driver_id, driver_name, qual AS position FROM n UNION ALL
  SELECT race_id, 1, driver_id, driver_name, stage1 FROM n UNION ALL
  SELECT race_id, 2, driver_id, driver_name, stage2 FROM n UNION ALL
  SELECT race_id, 3, driver_id, driver_name, stage3 FROM n UNION ALL
  SELECT race_id, 0, driver_id, driver_name, finish FROM n
)
SELECT race_id, CAST(stage AS INTEGER) AS stage,
       CAST(row_number() OVER (PARTITION BY race_id, stage
            ORDER BY position ASC NULLS FIRST, driver_name, driver_id) AS INTEGER) AS line,
       driver_name, position
FROM l
"""


def _make_rows(t: Tables) -> DataFrame:
    return _scored(t, names=False)


def manufacturer_race_points(spark: SparkSession, root: str) -> DataFrame:
    """Finish points of each make's best car in each race."""
    return makes.make_race_points(_make_rows(Tables(spark, root))).select(
        *SEASON, "race_id", "race_number", "manufacturer", "points")


MANUFACTURER_RACE_POINTS_SQL = _MAKE_ROWS + """
SELECT series_id, year, race_id, race_number, manufacturer, CAST(max(make_points) AS INTEGER) AS points
FROM scored WHERE race_number >= 1 GROUP BY ALL
"""


def manufacturer_standings(spark: SparkSession, root: str) -> DataFrame:
    """Manufacturer standings per season from each race's best car."""
    scored = _make_rows(Tables(spark, root))
    table = makes.make_standings(makes.make_race_points(scored), st.current_views(scored))
    return table.select(*SEASON, "manufacturer", "total", "ordinal")


_MAKE_VIEWS = _MAKE_ROWS + """,
mr AS (SELECT series_id, year, race_id, race_number, manufacturer, max(make_points) AS points
       FROM scored WHERE race_number >= 1 GROUP BY ALL),
views AS (SELECT series_id, year, n AS as_of FROM seasons UNION ALL
          SELECT series_id, year, n - 1 FROM seasons),
ms AS (
  SELECT m.series_id, m.year, v.as_of, m.manufacturer, CAST(sum(m.points) AS BIGINT) AS total
  FROM mr m JOIN views v ON v.series_id = m.series_id AND v.year = m.year
  WHERE m.race_number <= v.as_of GROUP BY ALL
),
mo AS (SELECT *, CAST(row_number() OVER (PARTITION BY series_id, year, as_of
                  ORDER BY total DESC, manufacturer ASC NULLS LAST) AS INTEGER) AS ordinal FROM ms),
cur AS (SELECT mo.* FROM mo JOIN seasons s USING (series_id, year) WHERE mo.as_of = s.n),
prev AS (SELECT mo.* FROM mo JOIN seasons s USING (series_id, year) WHERE mo.as_of = s.n - 1)
"""

MANUFACTURER_STANDINGS_SQL = _MAKE_VIEWS + """
SELECT series_id, year, manufacturer, total, ordinal FROM cur
"""


def manufacturer_delta(spark: SparkSession, root: str) -> DataFrame:
    """Places each make gained since the previous race."""
    scored = _make_rows(Tables(spark, root))
    per_race = makes.make_race_points(scored)
    views = st.current_views(scored)
    cur = makes.make_standings(per_race, views)
    prev = makes.make_standings(per_race, views.withColumn("as_of", F.col("as_of") - 1))
    has_prev = views.where(F.col("as_of") - 1 >= 1).select(*SEASON)
    moved = st.movement(cur, prev, list(SEASON), "manufacturer", has_prev)
    return moved.select(*SEASON, "manufacturer", "delta")


MANUFACTURER_DELTA_SQL = _MAKE_VIEWS + """,
psize AS (SELECT series_id, year, count(*) AS size FROM prev GROUP BY ALL),
j AS (
  SELECT c.series_id, c.year, c.manufacturer, c.ordinal, p.ordinal AS pord, s.n,
         coalesce(z.size, 0) + row_number() OVER (PARTITION BY c.series_id, c.year, p.ordinal IS NULL
                                                  ORDER BY c.ordinal) AS nord
  FROM cur c
  LEFT JOIN prev p ON p.series_id = c.series_id AND p.year = c.year
                  AND p.manufacturer IS NOT DISTINCT FROM c.manufacturer
  LEFT JOIN psize z ON z.series_id = c.series_id AND z.year = c.year
  JOIN seasons s ON s.series_id = c.series_id AND s.year = c.year
)
SELECT series_id, year, manufacturer,
       CASE WHEN n - 1 >= 1 THEN CAST(nullif(coalesce(pord, nord) - ordinal, 0) AS INTEGER) END AS delta
FROM j
"""
