"""Table maintenance queries: merges of feed data and penalty notices into the stored tables.

Each query copies the stored tables that it changes into a fresh warehouse, merges and writes there
with the jobs of ``paddock.plans.jobs``, and returns what it wrote. Run the jobs on a
warehouse of your own to keep the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import merge
from paddock.plans import jobs
from paddock.session import fresh_path
from paddock.sources.tables import Tables
from paddock.sources.warehouse import Warehouse


def _stored(spark: SparkSession, root: str, *tables: str) -> Warehouse:
    return jobs.load_warehouse(spark, root, fresh_path(spark, "maintenance"), tables)


def insert_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The drivers table with every unseen feed driver added under a cleaned name."""
    wh = _stored(spark, root, "drivers")
    wh.write("drivers", merge.insert_drivers(wh.read("drivers"), Tables(spark, root).race_feeds)[0])
    return wh.read("drivers")


def new_driver_rejects(spark: SparkSession, root: str) -> DataFrame:
    """New feed drivers whose cleaned name clashes with a stored or another new name."""
    t = Tables(spark, root)
    return merge.insert_drivers(t.racers, t.race_feeds)[1]


_USABLE = "vehicles IS NOT NULL AND len(vehicles) > 0 AND flag_state IS DISTINCT FROM 9"
_CLEAN = "replace(replace(replace(replace({0}, ' #', ''), '(i)', ''), '* ', ''), ' (P)', '')"

INSERT_DRIVERS_SQL = f"""
WITH c AS (
  SELECT captured_at, landed_at, v.driver.driver_id AS driver_id, {_CLEAN.format('v.driver.full_name')} AS name
  FROM (SELECT captured_at, landed_at, unnest(vehicles) AS v FROM race_feeds WHERE {_USABLE})
  WHERE v.driver.driver_id IS NOT NULL AND v.driver.full_name IS NOT NULL
),
f AS (SELECT driver_id, arg_min(name, (captured_at, landed_at, name)) AS driver_name FROM c GROUP BY 1),
n AS (SELECT * FROM f WHERE driver_id NOT IN (SELECT driver_id FROM racers)),
k AS (SELECT driver_name, count(*) AS k FROM n GROUP BY 1),
acc AS (SELECT n.driver_id, n.driver_name FROM n JOIN k ON k.driver_name = n.driver_name
        WHERE k.k = 1 AND n.driver_name NOT IN (SELECT driver_name FROM racers))
SELECT driver_id, driver_name FROM racers UNION ALL SELECT driver_id, driver_name FROM acc
"""


def upsert_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The tracks table with names and lengths overwritten from the feeds."""
    wh = _stored(spark, root, "tracks")
    wh.write("tracks", merge.upsert_tracks(wh.read("tracks"), Tables(spark, root).race_feeds))
    return wh.read("tracks")


UPSERT_TRACKS_SQL = f"""
WITH l AS (
  SELECT track_id, track_name, track_length FROM race_feeds WHERE {_USABLE} AND track_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY captured_at DESC, landed_at DESC) = 1
)
SELECT coalesce(c.track_id, l.track_id) AS track_id,
       CASE WHEN l.track_id IS NOT NULL THEN l.track_name ELSE c.track_name END AS track_name,
       CASE WHEN l.track_id IS NOT NULL THEN l.track_length ELSE c.length END AS length,
       c.nickname, c.type, c.handle
FROM circuits c FULL JOIN l ON l.track_id = c.track_id
"""


def upsert_races(spark: SparkSession, root: str) -> DataFrame:
    """The races table with feed attributes written over scheduled races."""
    wh = _stored(spark, root, "races")
    wh.write("races", merge.upsert_races(wh.read("races"), Tables(spark, root).race_feeds), whole=True)
    return wh.read("races").select("race_id", "series_id", "year", "start_time", "track_id", "race_name", "race_number",
                                   "stage_length", "total_laps")


UPSERT_RACES_SQL = f"""
WITH l AS (
  SELECT race_id, series_id, track_id, run_name, laps_in_race FROM race_feeds
  WHERE {_USABLE} AND feed_type = 0
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY captured_at DESC, landed_at DESC) = 1
)
SELECT c.race_id,
       CASE WHEN l.race_id IS NOT NULL THEN l.series_id ELSE c.series_id END AS series_id,
       c.year, c.start_time,
       CASE WHEN l.race_id IS NOT NULL THEN l.track_id ELSE c.track_id END AS track_id,
       CASE WHEN l.race_id IS NOT NULL THEN l.run_name ELSE c.race_name END AS race_name,
       c.race_number, c.stage_length,
       CASE WHEN l.race_id IS NOT NULL THEN l.laps_in_race ELSE c.total_laps END AS total_laps
FROM race_calendar c LEFT JOIN l ON l.race_id = c.race_id
"""


def seed_results(spark: SparkSession, root: str) -> DataFrame:
    """Results after seeding each race's entrants from its first live document."""
    wh = _stored(spark, root, "races", "results")
    jobs.seeding_job(spark, root, wh)
    return wh.read("results").select("race_id", "driver_id", "qual", "pole", "ineligible", "car_number", "manufacturer",
                                     "sponsor", "finish")


_STORED = "(SELECT DISTINCT ON (race_id, driver_id) * FROM race_results)"

SEED_RESULTS_SQL = f"""
WITH seed AS (
  SELECT race_id, vehicles FROM race_feeds WHERE {_USABLE} AND feed_type = 0
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY captured_at, landed_at) = 1
),
c AS (SELECT race_id, v.driver.driver_id AS driver_id, v.starting_position AS qual, v.driver.full_name AS full_name,
             v.vehicle_number AS vehicle_number, v.vehicle_manufacturer AS manufacturer, v.sponsor_name AS sponsor
      FROM (SELECT race_id, unnest(vehicles) AS v FROM seed) WHERE v.driver.driver_id IS NOT NULL),
one AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY race_id, driver_id
          ORDER BY qual NULLS LAST, vehicle_number NULLS LAST) = 1),
s AS {_STORED}
SELECT s.race_id, s.driver_id, CASE WHEN o.race_id IS NOT NULL THEN o.qual ELSE s.qual END AS qual,
       s.pole, s.ineligible, s.car_number, s.manufacturer, s.sponsor, s.finish
FROM s LEFT JOIN one o ON o.race_id = s.race_id AND o.driver_id = s.driver_id
UNION ALL
SELECT o.race_id, o.driver_id, o.qual, CASE WHEN o.qual = 1 THEN 1 END,
       CASE WHEN contains(o.full_name, '(i)') THEN 1 END, TRY_CAST(o.vehicle_number AS INTEGER),
       o.manufacturer, o.sponsor, CAST(NULL AS INTEGER)
FROM one o WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.race_id = o.race_id AND s.driver_id = o.driver_id)
"""


def apply_stage_positions(spark: SparkSession, root: str) -> DataFrame:
    """Results with stage positions written from each race's latest stage feeds."""
    wh = _stored(spark, root, "results")
    jobs.stage_positions_job(spark, root, wh)
    return wh.read("results").select("race_id", "driver_id", "stage1", "stage2", "stage3")


APPLY_STAGE_POSITIONS_SQL = f"""
WITH l AS (
  SELECT race_id, feed_type, vehicles FROM race_feeds WHERE {_USABLE} AND feed_type IN (1, 2, 3)
  QUALIFY row_number() OVER (PARTITION BY race_id, feed_type ORDER BY captured_at DESC, landed_at DESC) = 1
),
p AS (SELECT race_id, feed_type, v.driver.driver_id AS driver_id, max(v.running_position) AS pos
      FROM (SELECT race_id, feed_type, unnest(vehicles) AS v FROM l)
      WHERE v.driver.driver_id IS NOT NULL GROUP BY ALL),
s AS {_STORED}
SELECT s.race_id, s.driver_id,
       CASE WHEN p1.driver_id IS NOT NULL THEN p1.pos ELSE s.stage1 END AS stage1,
       CASE WHEN p2.driver_id IS NOT NULL THEN p2.pos ELSE s.stage2 END AS stage2,
       CASE WHEN p3.driver_id IS NOT NULL THEN p3.pos ELSE s.stage3 END AS stage3
FROM s
LEFT JOIN p p1 ON p1.race_id = s.race_id AND p1.driver_id = s.driver_id AND p1.feed_type = 1
LEFT JOIN p p2 ON p2.race_id = s.race_id AND p2.driver_id = s.driver_id AND p2.feed_type = 2
LEFT JOIN p p3 ON p3.race_id = s.race_id AND p3.driver_id = s.driver_id AND p3.feed_type = 3
"""


def replace_laps_led(spark: SparkSession, root: str) -> DataFrame:
    """Results with laps led replaced from each race's latest live document."""
    wh = _stored(spark, root, "results")
    jobs.laps_led_job(spark, root, wh)
    return wh.read("results").select("race_id", "driver_id", "laps_led")


_SPANS = """CAST(nullif(coalesce(list_sum(list_transform(
    list_filter(v.laps_led, lambda s: s.start_lap IS NOT NULL AND s.end_lap IS NOT NULL),
    lambda s: s.end_lap - greatest(s.start_lap, 1) + 1)), 0), 0) AS INTEGER)"""

REPLACE_LAPS_LED_SQL = f"""
WITH l AS (
  SELECT race_id, vehicles FROM race_feeds WHERE {_USABLE} AND feed_type = 0
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY captured_at DESC, landed_at DESC) = 1
),
p AS (SELECT race_id, v.driver.driver_id AS driver_id, max({_SPANS}) AS led
      FROM (SELECT race_id, unnest(vehicles) AS v FROM l) GROUP BY ALL),
s AS {_STORED}
SELECT s.race_id, s.driver_id,
       CASE WHEN s.race_id IN (SELECT race_id FROM l) THEN p.led ELSE s.laps_led END AS laps_led
FROM s LEFT JOIN p ON p.race_id = s.race_id AND p.driver_id = s.driver_id
"""


def apply_penalties(spark: SparkSession, root: str) -> DataFrame:
    """Results with each driver's latest penalty notice per race applied."""
    wh = _stored(spark, root, "drivers", "results")
    jobs.penalties_job(spark, root, wh)
    return wh.read("results").select("race_id", "driver_id", "penalty")


def penalty_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Penalty notices naming no known driver."""
    t = Tables(spark, root)
    return merge.apply_penalties(t.race_results, t.racers, t.penalty_notices)[1]


APPLY_PENALTIES_SQL = f"""
WITH n AS (SELECT r.driver_id, p.race_id, arg_max(p.points, (p.issued_at, p.points)) AS pen
           FROM penalty_notices p JOIN racers r ON r.driver_name = p.driver_name GROUP BY ALL),
s AS {_STORED}
SELECT s.race_id, s.driver_id, CASE WHEN n.pen IS NOT NULL THEN n.pen ELSE s.penalty END AS penalty
FROM s LEFT JOIN n ON n.race_id = s.race_id AND n.driver_id = s.driver_id
"""


def backfill_races(spark: SparkSession, root: str) -> DataFrame:
    """Result rows of every race in the feeds, rebuilt from its live and stage documents and merged into the tables."""
    wh = _stored(spark, root, "drivers", "tracks", "races", "results")
    rebuilt = jobs.backfill_job(spark, root, wh)["rebuilt"]
    return wh.read("results").join(rebuilt.select("race_id", "driver_id"), ["race_id", "driver_id"], "left_semi").select(rebuilt.columns)


BACKFILL_RACES_SQL = f"""
WITH live AS (SELECT * FROM race_feeds WHERE {_USABLE} AND feed_type = 0),
c AS (SELECT race_id, captured_at, landed_at, unnest(vehicles) AS v FROM live),
e AS (
  SELECT race_id, v.driver.driver_id AS driver_id,
         arg_max({{'qual': v.starting_position, 'num': v.vehicle_number, 'make': v.vehicle_manufacturer,
                  'sponsor': v.sponsor_name, 'name': v.driver.full_name}}, (captured_at, landed_at)) AS x
  FROM c WHERE v.driver.driver_id IS NOT NULL GROUP BY ALL
),
st AS (
  SELECT race_id, feed_type, vehicles FROM race_feeds WHERE {_USABLE} AND feed_type IN (1, 2, 3)
  QUALIFY row_number() OVER (PARTITION BY race_id, feed_type ORDER BY captured_at DESC, landed_at DESC) = 1
),
sp AS (SELECT race_id, feed_type, v.driver.driver_id AS driver_id, max(v.running_position) AS pos
       FROM (SELECT race_id, feed_type, unnest(vehicles) AS v FROM st) GROUP BY ALL),
ck AS (
  SELECT race_id, vehicles FROM live WHERE flag_state = 4
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY captured_at DESC, landed_at DESC) = 1
),
fp AS (SELECT race_id, v.driver.driver_id AS driver_id, arg_min({_SPANS}, v.running_position) AS led,
              min(v.running_position) AS finish
       FROM (SELECT race_id, unnest(vehicles) AS v FROM ck) GROUP BY ALL)
SELECT e.race_id, e.driver_id, e.x.qual AS qual, CASE WHEN e.x.qual = 1 THEN 1 END AS pole,
       s1.pos AS stage1, s2.pos AS stage2, s3.pos AS stage3, fp.finish, fp.led AS laps_led,
       CASE WHEN contains(e.x.name, '(i)') THEN 1 END AS ineligible,
       TRY_CAST(e.x.num AS INTEGER) AS car_number, e.x.make AS manufacturer, e.x.sponsor AS sponsor
FROM e
LEFT JOIN sp s1 ON s1.race_id = e.race_id AND s1.driver_id = e.driver_id AND s1.feed_type = 1
LEFT JOIN sp s2 ON s2.race_id = e.race_id AND s2.driver_id = e.driver_id AND s2.feed_type = 2
LEFT JOIN sp s3 ON s3.race_id = e.race_id AND s3.driver_id = e.driver_id AND s3.feed_type = 3
LEFT JOIN fp ON fp.race_id = e.race_id AND fp.driver_id = e.driver_id
"""
