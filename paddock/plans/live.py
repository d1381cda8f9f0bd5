"""Live-race queries. Each runs the stream job over the landed feed table into a
fresh folder under the session's checkpoint folder and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import live as live_ops, merge
from paddock.operators.results import SEASON, scored_rows
from paddock.plans import files, jobs
from paddock.plans.context import SeasonContext
from paddock.session import fresh_path, materialize
from paddock.sources.sinks import write_lines
from paddock.sources.tables import Tables, table_path
from paddock.streaming import ingest, live


def _follow(spark: SparkSession, root: str, name: str) -> DataFrame:
    out = fresh_path(spark, f"live-{name}")
    live.follow_races(spark, table_path(root, "race_feeds"), out, outputs=(name,), calendar=Tables(spark, root).race_calendar)
    return live.read_output(spark, out, name)


def lap_changes(spark: SparkSession, root: str) -> DataFrame:
    """Live documents whose lap or flag differs from the race's previous document."""
    return _follow(spark, root, "lap_changes")


_STATUS = """
WITH s AS (
  SELECT DISTINCT series_id, race_id, captured_at, landed_at, lap_number, flag_state,
         stage.finish_at_lap AS stage_end, laps_in_race
  FROM race_feeds
  WHERE vehicles IS NOT NULL AND len(vehicles) > 0 AND flag_state IS DISTINCT FROM 9 AND feed_type = 0
), o AS (
  SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY captured_at NULLS FIRST, landed_at NULLS FIRST,
           lap_number NULLS FIRST, flag_state NULLS FIRST, stage_end NULLS FIRST, laps_in_race NULLS FIRST) AS k
  FROM s
), p AS (
  SELECT *, lag(lap_number) OVER w AS pl, lag(flag_state) OVER w AS pf, lag(stage_end) OVER w AS pe
  FROM o WINDOW w AS (PARTITION BY race_id ORDER BY k)
)
"""

LAP_CHANGES_SQL = _STATUS + """
SELECT race_id, captured_at, lap_number, flag_state FROM p
WHERE k = 1 OR lap_number IS DISTINCT FROM pl OR flag_state IS DISTINCT FROM pf
"""


def stage_transition(spark: SparkSession, root: str) -> DataFrame:
    """Documents where a race's feed announces a new last lap for the running stage."""
    return _follow(spark, root, "stage_transitions")


STAGE_TRANSITION_SQL = _STATUS + """
SELECT race_id, captured_at, pe AS previous_end, stage_end AS new_end FROM p
WHERE k > 1 AND stage_end IS NOT NULL AND pe IS NOT NULL AND stage_end <> pe
"""


def stage_end(spark: SparkSession, root: str) -> DataFrame:
    """When each announced stage of each race ended."""
    out = _follow(spark, root, "stage_ends")
    return out.select("race_id", "stage_end_lap", "is_finish", "ended_at", "lap_number", "flag_state")


_ENDS = _STATUS + """,
ann AS (SELECT race_id, stage_end AS e, min((captured_at, landed_at, lap_number, flag_state, stage_end, laps_in_race))
          AS first FROM s WHERE stage_end IS NOT NULL GROUP BY ALL),
ends AS (
  SELECT a.race_id, a.e AS stage_end_lap,
         arg_min({'captured_at': o.captured_at, 'landed_at': o.landed_at, 'lap_number': o.lap_number,
                  'flag_state': o.flag_state, 'laps_in_race': o.laps_in_race}, o.k) AS x
  FROM ann a JOIN o ON o.race_id = a.race_id AND o.lap_number >= a.e
  WHERE (o.captured_at, o.landed_at, o.lap_number, o.flag_state, o.stage_end, o.laps_in_race) >= a.first
    AND o.flag_state IS DISTINCT FROM 1
  GROUP BY ALL
)
"""

STAGE_END_SQL = _ENDS + """
SELECT race_id, stage_end_lap, stage_end_lap >= x.laps_in_race AS is_finish, x.captured_at AS ended_at,
       x.lap_number AS lap_number, x.flag_state AS flag_state
FROM ends
"""


def settled_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The document that settles each stage: the first one pause (15 s, 60 s at the finish) after its end."""
    return _follow(spark, root, "settled").select("race_id", "stage_end_lap", "settled_at")


SETTLED_SNAPSHOT_SQL = _ENDS + """,
due AS (SELECT race_id, stage_end_lap, x.captured_at + CASE WHEN stage_end_lap >= x.laps_in_race
          THEN INTERVAL 60 SECOND ELSE INTERVAL 15 SECOND END AS due FROM ends)
SELECT d.race_id, d.stage_end_lap, arg_min(o.captured_at, o.k) AS settled_at
FROM due d JOIN o ON o.race_id = d.race_id AND o.captured_at >= d.due
GROUP BY ALL
"""


def stage_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Stage positions captured live at each settled stage, overwritten by the stage's own feed."""
    return _follow(spark, root, "stage_corrections")


STAGE_CORRECTIONS_SQL = _ENDS + """,
due AS (SELECT race_id, stage_end_lap, stage_end_lap >= x.laps_in_race AS is_finish,
               x.captured_at + CASE WHEN stage_end_lap >= x.laps_in_race
                 THEN INTERVAL 60 SECOND ELSE INTERVAL 15 SECOND END AS due FROM ends),
settled AS (
  SELECT d.race_id, d.stage_end_lap, d.is_finish, arg_min({'c': o.captured_at, 'l': o.landed_at}, o.k) AS doc
  FROM due d JOIN o ON o.race_id = d.race_id AND o.captured_at >= d.due
  GROUP BY ALL
),
numbered AS (
  SELECT s.race_id, s.doc, CAST(floor(s.stage_end_lap / c.stage_length + 0.5) AS INTEGER) AS stage
  FROM settled s JOIN race_calendar c ON c.race_id = s.race_id AND c.stage_length >= 1
  WHERE s.is_finish IS DISTINCT FROM true
  QUALIFY row_number() OVER (PARTITION BY s.race_id, stage ORDER BY s.stage_end_lap DESC) = 1
),
car AS (
  SELECT race_id, feed_type, captured_at, landed_at, v.driver.driver_id AS driver_id, v.running_position AS pos
  FROM (SELECT race_id, feed_type, captured_at, landed_at, unnest(vehicles) AS v FROM race_feeds
        WHERE vehicles IS NOT NULL AND len(vehicles) > 0 AND flag_state IS DISTINCT FROM 9)
  WHERE v.driver.driver_id IS NOT NULL
),
live AS (
  SELECT c.race_id, n.stage, c.driver_id, min(c.pos) AS live_position
  FROM car c JOIN numbered n ON n.race_id = c.race_id AND c.captured_at = n.doc.c AND c.landed_at = n.doc.l
  WHERE c.feed_type = 0 AND n.stage BETWEEN 1 AND 3
  GROUP BY ALL
),
latest AS (SELECT race_id, feed_type, max((captured_at, landed_at)) AS k FROM car
           WHERE feed_type IN (1, 2, 3) GROUP BY ALL),
official AS (
  SELECT c.race_id, c.feed_type AS stage, c.driver_id, max(c.pos) AS official_position
  FROM car c JOIN latest t ON t.race_id = c.race_id AND t.feed_type = c.feed_type
    AND (c.captured_at, c.landed_at) = t.k
  GROUP BY ALL
)
SELECT coalesce(l.race_id, f.race_id) AS race_id, CAST(coalesce(l.stage, f.stage) AS INTEGER) AS stage,
       coalesce(l.driver_id, f.driver_id) AS driver_id, l.live_position, f.official_position,
       coalesce(f.official_position, l.live_position) AS position,
       CASE WHEN f.official_position IS NOT NULL THEN 'stage feed' ELSE 'live' END AS source,
       (f.official_position IS NOT NULL AND l.live_position IS NOT NULL
        AND f.official_position <> l.live_position) AS corrected
FROM live l FULL JOIN official f ON f.race_id = l.race_id AND f.stage = l.stage AND f.driver_id = l.driver_id
"""


def live_lap_chart(spark: SparkSession, root: str) -> DataFrame:
    """Each race's lap-by-lap position history kept from the live stream, seeded from the grid."""
    return _follow(spark, root, "lap_history")


LIVE_LAP_CHART_SQL = """
WITH c AS (
  SELECT DISTINCT race_id, captured_at, landed_at, lap_number, v.driver.driver_id AS driver_id,
         v.running_position AS running_position, v.starting_position AS starting_position
  FROM (SELECT race_id, captured_at, landed_at, lap_number, unnest(vehicles) AS v FROM race_feeds
        WHERE vehicles IS NOT NULL AND len(vehicles) > 0 AND flag_state IS DISTINCT FROM 9 AND feed_type = 0)
),
seedkey AS (SELECT race_id, min((captured_at, landed_at)) AS k FROM c GROUP BY 1),
seed AS (SELECT c.race_id, c.driver_id, min(c.starting_position) AS pos FROM c JOIN seedkey s
         ON s.race_id = c.race_id AND (c.captured_at, c.landed_at) = s.k
         WHERE c.driver_id IS NOT NULL GROUP BY ALL),
e AS (SELECT race_id, driver_id, lap_number AS lap,
             arg_max(running_position, (captured_at, landed_at, running_position)) AS pos,
             max((captured_at, landed_at, running_position)) AS kk
      FROM c WHERE driver_id IS NOT NULL AND lap_number IS NOT NULL GROUP BY ALL),
t AS (SELECT e.* FROM e JOIN seed ON seed.race_id = e.race_id AND seed.driver_id = e.driver_id)
SELECT coalesce(t.race_id, s.race_id) AS race_id, coalesce(t.driver_id, s.driver_id) AS driver_id,
       CAST(coalesce(t.lap, 0) AS INTEGER) AS lap,
       CASE WHEN t.race_id IS NOT NULL THEN t.pos ELSE s.pos END AS position
FROM t FULL JOIN (SELECT race_id, driver_id, 0 AS lap, pos FROM seed) s
  ON s.race_id = t.race_id AND s.driver_id = t.driver_id AND s.lap = t.lap
"""


def lap_chart(spark: SparkSession, root: str) -> DataFrame:
    """Driver name and position at each recorded lap, for tracked drivers found in the drivers table.

    Each race's chart is also written as a CSV with a column for every lap.
    """
    t = Tables(spark, root)
    hist = live_ops.lap_history(live_ops.car_rows(t.race_feeds))
    chart = materialize(hist.join(t.racers, "driver_id").select("race_id", "driver_id", "driver_name", "lap", "position"))
    write_lines(files.lap_chart_lines(chart), fresh_path(spark, "lap-chart"), ["race_id"])
    return chart


LAP_CHART_SQL = LIVE_LAP_CHART_SQL.replace(
    "SELECT coalesce(t.race_id", "SELECT h.race_id, h.driver_id, r.driver_name, h.lap, h.position FROM (\n"
    "SELECT coalesce(t.race_id") + ") h JOIN racers r ON r.driver_id = h.driver_id\n"


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Timing documents landed as typed snapshots: each usable document once, the rest quarantined."""
    out = fresh_path(spark, "ingest")
    ingest.ingest(spark, table_path(root, "race_feeds"), out)
    snaps = ingest.read_snapshots(spark, out)
    return snaps.select("race_id", "feed_type", "captured_at", "lap_number", "flag_state",
                        F.size("vehicles").cast("int").alias("n_vehicles"))


FEED_INGEST_SQL = """
SELECT race_id, feed_type, captured_at, lap_number, flag_state, CAST(len(vehicles) AS INTEGER) AS n_vehicles
FROM (SELECT DISTINCT * FROM race_feeds)
WHERE vehicles IS NOT NULL AND len(vehicles) > 0 AND flag_state IS DISTINCT FROM 9
"""


def _update_races(spark: SparkSession, root: str) -> str:
    """Follow the races as a stream that keeps the tables and standings current; returns the folder of its results.

    After each micro-batch: add unseen drivers, upsert the tracks and races of the touched races, seed
    their new entrants (existing rows get qualifying refreshed), store positions and laps led of every settled
    stage (the official stage feed winning over live capture), and rescore the touched seasons.
    ``standings`` holds the points tables of these seasons; entrants and stages without a place
    in the results are kept as the tables ``entrants`` and ``stages`` of the stream.
    """
    t = Tables(spark, root)
    base = fresh_path(spark, "live-updates")
    wh = jobs.load_warehouse(spark, root, f"{base}/warehouse")

    def on_batch(status: DataFrame, cars: DataFrame, docs: DataFrame, touched: DataFrame, epoch: int) -> dict[str, DataFrame]:
        settled = materialize(live_ops.settled_snapshots(status, live_ops.stage_ends(status)))
        drivers, _ = merge.insert_drivers(wh.read("drivers"), docs)
        tracks = merge.upsert_tracks(wh.read("tracks"), docs)
        races = materialize(merge.upsert_races(wh.read("races"), docs))
        staged, stages = live_ops.stage_results(settled, cars, races)
        entrants = materialize(merge.unstorable_entrants(wh.read("results"), docs, races))
        seasons = races.join(touched, "race_id", "left_semi").select(*SEASON).distinct()
        rows = wh.read("results").join(seasons, list(SEASON), "left_semi")
        seeded = merge.seed_results(rows, docs, races).where(F.col("series_id").isNotNull())
        wh.write("results", merge.apply_stage_positions(live_ops.store_stage_results(seeded, staged), docs))
        wh.write("races", races)
        wh.write("tracks", tracks)
        wh.write("drivers", drivers)
        results = wh.read("results").join(seasons, list(SEASON), "left_semi")
        scored = scored_rows(results, wh.read("races"), wh.read("drivers"), t.points_scale, t.series_rules)
        table = SeasonContext(t, scored).points_table
        (table.hint("rebalance", *SEASON).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*SEASON).parquet(f"{base}/standings"))
        return {"stages": stages, "entrants": entrants}

    live.follow_races(spark, table_path(root, "race_feeds"), f"{base}/live", outputs=(), on_batch=on_batch)
    return base


def live_race_updates(spark: SparkSession, root: str) -> DataFrame:
    """Points tables of all seasons that the stream of timing documents touched, as it left them."""
    return spark.read.parquet(f"{_update_races(spark, root)}/standings")


def live_update_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Entrants and settled stages that the stream of timing documents had no place for in the results."""
    base = _update_races(spark, root)
    entrants = live.read_output(spark, f"{base}/live", "entrants", "race_id BIGINT, driver_id BIGINT, name STRING, seen_at TIMESTAMP, reason STRING")
    stages = live.read_output(spark, f"{base}/live", "stages", "race_id BIGINT, stage_end_lap INT, settled_at TIMESTAMP, reason STRING")
    return entrants.withColumn("kind", F.lit("entrant")).unionByName(
        stages.withColumnRenamed("settled_at", "seen_at").withColumn("kind", F.lit("stage")), allowMissingColumns=True).select(
        "kind", "race_id", "driver_id", "name", "stage_end_lap", "seen_at", "reason")


def live_stage_results(spark: SparkSession, root: str) -> DataFrame:
    """Positions and laps led after each settled stage and the finish, recorded while following the races.

    Every micro-batch also stores them in the results of the touched seasons and keeps the
    stages without a place there as ``rejects``. A replayed batch overwrites what it wrote.
    """
    t = Tables(spark, root)
    base = fresh_path(spark, "stage-results")
    wh = jobs.load_warehouse(spark, root, f"{base}/warehouse")
    calendar = materialize(t.race_calendar.select("race_id", *SEASON, "stage_length"))

    def on_batch(status: DataFrame, cars: DataFrame, docs: None, touched: DataFrame, epoch: int) -> dict[str, DataFrame]:
        settled = materialize(live_ops.settled_snapshots(status, live_ops.stage_ends(status)))
        rows, rejects = live_ops.stage_results(settled, cars, calendar)
        rows = materialize(rows)
        seasons = calendar.join(touched, "race_id", "left_semi").select(*SEASON).distinct()
        stored = wh.read("results").join(seasons, list(SEASON), "left_semi")
        wh.write("results", live_ops.store_stage_results(stored, rows))
        return {"rows": rows, "rejects": rejects}

    live.follow_races(spark, table_path(root, "race_feeds"), f"{base}/live", outputs=(), on_batch=on_batch,
                      keep_docs=False)
    schema = "race_id BIGINT, stage INT, driver_id BIGINT, position INT, laps_led INT, settled_at TIMESTAMP"
    return live.read_output(spark, f"{base}/live", "rows", schema)


LIVE_STAGE_RESULTS_SQL = _ENDS + """,
due AS (SELECT race_id, stage_end_lap, stage_end_lap >= x.laps_in_race AS fin,
               x.captured_at + CASE WHEN stage_end_lap >= x.laps_in_race
                 THEN INTERVAL 60 SECOND ELSE INTERVAL 15 SECOND END AS due FROM ends),
settled AS (SELECT d.race_id, d.stage_end_lap, coalesce(d.fin, false) AS fin,
                   arg_min({'c': o.captured_at, 'l': o.landed_at}, o.k) AS d
            FROM due d JOIN o ON o.race_id = d.race_id AND o.captured_at >= d.due GROUP BY ALL),
numbered AS (SELECT s.race_id, s.d, s.stage_end_lap,
                    CASE WHEN s.fin THEN 0 ELSE CAST(floor(s.stage_end_lap / c.stage_length + 0.5) AS INTEGER) END AS stage
             FROM settled s JOIN race_calendar c ON c.race_id = s.race_id AND c.stage_length >= 1
             WHERE s.fin OR floor(s.stage_end_lap / c.stage_length + 0.5) BETWEEN 1 AND 3),
one AS (SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY race_id, stage ORDER BY stage_end_lap DESC) = 1),
v AS (SELECT DISTINCT one.race_id, one.stage, one.d.c AS settled_at, f.vehicles
      FROM one JOIN race_feeds f ON f.race_id = one.race_id AND f.captured_at = one.d.c AND f.landed_at = one.d.l
      WHERE f.feed_type = 0 AND f.vehicles IS NOT NULL AND f.flag_state IS DISTINCT FROM 9)
SELECT race_id, stage, c.driver.driver_id AS driver_id, c.running_position AS position,
       CAST(nullif(coalesce(list_sum([s.end_lap - greatest(s.start_lap, 1) + 1 FOR s IN c.laps_led
         IF s.start_lap IS NOT NULL AND s.end_lap IS NOT NULL]), 0), 0) AS INTEGER) AS laps_led, settled_at
FROM (SELECT race_id, stage, settled_at, unnest(vehicles) AS c FROM v)
"""
