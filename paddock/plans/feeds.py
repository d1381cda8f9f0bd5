"""Queries over the timing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import feed
from paddock.sources.tables import Tables


def vehicle_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every document flattened to one row per car with its raw fields."""
    return feed.vehicle_rows(Tables(spark, root).race_feeds)


VEHICLE_ROWS_SQL = """
SELECT race_id, feed_type, captured_at, v.running_position, v.starting_position,
       v.vehicle_number, v.vehicle_manufacturer, v.sponsor_name, v.delta, v.last_lap_time,
       v.last_lap_speed, v.driver.driver_id AS driver_id, v.driver.full_name AS full_name
FROM (SELECT race_id, feed_type, captured_at, unnest(vehicles) AS v FROM race_feeds)
"""


def race_info(spark: SparkSession, root: str) -> DataFrame:
    """Distinct race identity fields seen in the documents."""
    return feed.race_info(Tables(spark, root).race_feeds)


RACE_INFO_SQL = """
SELECT DISTINCT race_id, series_id, track_id, run_name AS race_name, track_name, track_length
FROM race_feeds
"""


def race_status(spark: SparkSession, root: str) -> DataFrame:
    """Lap, flag, clocks, cautions, lead counts and stage end of every document."""
    return feed.race_status(Tables(spark, root).race_feeds)


RACE_STATUS_SQL = """
SELECT race_id, captured_at, lap_number, laps_in_race AS total_laps, laps_to_go, flag_state,
       elapsed_time, time_of_day, number_of_caution_segments AS cautions,
       number_of_caution_laps AS caution_laps, number_of_lead_changes AS lead_changes,
       number_of_leaders AS leaders, stage.finish_at_lap AS stage_end
FROM race_feeds
"""

_CARS = "(SELECT race_id, feed_type, captured_at, landed_at, unnest(vehicles) AS v FROM race_feeds)"


def entry_flags(spark: SparkSession, root: str) -> DataFrame:
    """Ineligible-for-points and pole flags of every car in every document."""
    return feed.entry_flags(Tables(spark, root).race_feeds)


ENTRY_FLAGS_SQL = f"""
SELECT race_id, captured_at, v.driver.driver_id AS driver_id,
       CASE WHEN contains(v.driver.full_name, '(i)') THEN 1 END AS ineligible,
       CASE WHEN v.starting_position = 1 THEN 1 END AS pole
FROM {_CARS}
"""

_CLEAN = "replace(replace(replace(replace({0}, ' #', ''), '(i)', ''), '* ', ''), ' (P)', '')"


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed names with their decorations stripped."""
    return feed.clean_names(Tables(spark, root).race_feeds)


CLEAN_NAMES_SQL = f"""
SELECT v.driver.driver_id AS driver_id, v.driver.full_name AS full_name,
       {_CLEAN.format('v.driver.full_name')} AS clean_name
FROM {_CARS}
"""


def laps_led_from_spans(spark: SparkSession, root: str) -> DataFrame:
    """Laps led per car and document, lap 0 not counted."""
    return feed.laps_led(Tables(spark, root).race_feeds)


LAPS_LED_FROM_SPANS_SQL = f"""
SELECT race_id, captured_at, v.driver.driver_id AS driver_id,
       CAST(nullif(coalesce(list_sum(list_transform(
           list_filter(v.laps_led, lambda s: s.start_lap IS NOT NULL AND s.end_lap IS NOT NULL),
           lambda s: s.end_lap - greatest(s.start_lap, 1) + 1)), 0), 0) AS INTEGER) AS laps_led
FROM {_CARS}
"""


def laps_led_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Laps led per car and document by the older rule that skips spans ending at 0."""
    return feed.laps_led(Tables(spark, root).race_feeds, legacy=True)


LAPS_LED_LEGACY_SQL = f"""
SELECT race_id, captured_at, v.driver.driver_id AS driver_id,
       CAST(nullif(coalesce(list_sum(list_transform(
           list_filter(v.laps_led, lambda s: s.start_lap IS NOT NULL AND s.end_lap IS NOT NULL
                                        AND s.end_lap <> 0),
           lambda s: s.end_lap - s.start_lap + 1)), 0), 0) AS INTEGER) AS laps_led
FROM {_CARS}
"""


def last_pit(spark: SparkSession, root: str) -> DataFrame:
    """Lap of each car's last listed pit stop."""
    return feed.last_pit(Tables(spark, root).race_feeds)


LAST_PIT_SQL = f"""
SELECT race_id, captured_at, v.driver.driver_id AS driver_id,
       nullif(v.pit_stops[-1].pit_in_lap_count, 0) AS last_pit
FROM {_CARS}
"""


def gap_text(spark: SparkSession, root: str) -> DataFrame:
    """Each car's gap as shown on a leaderboard."""
    return feed.gap_text(Tables(spark, root).race_feeds)


_GAP = """CASE WHEN v.delta < 0 THEN CAST(CAST(trunc(v.delta) AS BIGINT) AS VARCHAR)
            WHEN v.running_position = 1 THEN printf('%.3f', v.last_lap_time)
            ELSE printf('%.3f', v.delta) END"""

GAP_TEXT_SQL = f"""
SELECT race_id, captured_at, v.driver.driver_id AS driver_id, {_GAP} AS gap
FROM {_CARS}
"""


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    """Flag and feed labels of every document."""
    return feed.decode_codes(Tables(spark, root).race_feeds)


DECODE_CODES_SQL = """
SELECT race_id, captured_at, flag_state,
       CASE WHEN flag_state IS NULL THEN NULL
            WHEN flag_state = 1 THEN 'Green' WHEN flag_state = 2 THEN 'Yellow'
            WHEN flag_state = 3 THEN 'Red' WHEN flag_state = 4 THEN 'Checkered'
            WHEN flag_state = 8 THEN 'Warm Up' WHEN flag_state = 9 THEN 'Not Active'
            ELSE 'Flag ' || flag_state || ' not defined' END AS flag_label,
       feed_type,
       CASE feed_type WHEN 0 THEN 'live-feed' WHEN 1 THEN 'stage1-feed'
            WHEN 2 THEN 'stage2-feed' WHEN 3 THEN 'stage3-feed'
            WHEN 10 THEN 'live-qualifying-data' END AS feed_label
FROM race_feeds
"""


def stage_progress(spark: SparkSession, root: str) -> DataFrame:
    """Target lap and laps to go for the running stage, or for the race."""
    return feed.stage_progress(Tables(spark, root).race_feeds)


STAGE_PROGRESS_SQL = """
SELECT race_id, captured_at, lap_number,
       CASE WHEN coalesce(stage.finish_at_lap, 0) <> 0 THEN stage.finish_at_lap
            ELSE laps_in_race END AS target_lap,
       CASE WHEN coalesce(stage.finish_at_lap, 0) <> 0 THEN stage.finish_at_lap - lap_number
            ELSE laps_to_go END AS to_go
FROM race_feeds
"""


def elapsed_text(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed race time as clock text."""
    return feed.elapsed_text(Tables(spark, root).race_feeds)


ELAPSED_TEXT_SQL = """
WITH t AS (
  SELECT race_id, captured_at, elapsed_time,
         CAST(floor(elapsed_time / 86400.0) AS BIGINT) AS d
  FROM race_feeds
), u AS (SELECT *, elapsed_time - d * 86400 AS r FROM t)
SELECT race_id, captured_at, elapsed_time,
       CASE WHEN elapsed_time IS NULL THEN NULL ELSE
         (CASE WHEN d = 0 THEN '' WHEN abs(d) = 1 THEN d || ' day, ' ELSE d || ' days, ' END)
         || printf('%d:%02d:%02d', r // 3600, (r % 3600) // 60, r % 60) END AS elapsed
FROM u
"""


def running_order(spark: SparkSession, root: str) -> DataFrame:
    """Each usable document's cars numbered by running position."""
    return feed.running_order(Tables(spark, root).race_feeds)


_USABLE = "vehicles IS NOT NULL AND len(vehicles) > 0 AND flag_state IS DISTINCT FROM 9"

RUNNING_ORDER_SQL = f"""
WITH d AS (SELECT *, row_number() OVER () AS doc_no FROM race_feeds WHERE {_USABLE}),
c AS (SELECT doc_no, race_id, feed_type, captured_at, unnest(vehicles) AS v FROM d)
SELECT race_id, feed_type, captured_at,
       CAST(row_number() OVER (PARTITION BY doc_no ORDER BY v.running_position NULLS LAST,
                                 v.driver.driver_id NULLS LAST) AS INTEGER) AS ordinal,
       v.driver.driver_id AS driver_id, v.running_position AS running_position
FROM c
"""


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Current running order of every race: car, name, gap, speed, last pit lap."""
    t = Tables(spark, root)
    return feed.leaderboard(t.race_feeds, t.racers)


_NAME_OR_MSG = """coalesce(r.driver_name,
    'ID ' || CAST({0} AS VARCHAR) || ' not in database. Run "Database.update_drivers"')"""

LEADERBOARD_SQL = f"""
WITH cur AS (
  SELECT * FROM race_feeds WHERE {_USABLE} AND feed_type = 0
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY captured_at DESC, landed_at DESC) = 1
), c AS (SELECT race_id, lap_number, flag_state, unnest(vehicles) AS v FROM cur)
SELECT c.race_id, v.driver.driver_id AS driver_id, v.running_position AS pos,
       v.vehicle_number AS car, {_NAME_OR_MSG.format('v.driver.driver_id')} AS driver,
       {_GAP} AS gap, v.last_lap_speed AS speed,
       nullif(v.pit_stops[-1].pit_in_lap_count, 0) AS last_pitted, lap_number, flag_state
FROM c LEFT JOIN racers r ON r.driver_id = v.driver.driver_id
"""


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    """Stored name of every driver id in the feeds, or a message when unknown."""
    t = Tables(spark, root)
    return feed.resolve_names(t.race_feeds, t.racers)


RESOLVE_NAMES_SQL = f"""
WITH ids AS (SELECT DISTINCT v.driver.driver_id AS driver_id FROM {_CARS}
             WHERE v.driver.driver_id IS NOT NULL)
SELECT ids.driver_id, {_NAME_OR_MSG.format('ids.driver_id')} AS driver,
       r.driver_id IS NOT NULL AS known
FROM ids LEFT JOIN racers r ON r.driver_id = ids.driver_id
"""


def ineligible_in_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Drivers marked ineligible for points in any document of a race."""
    return feed.ineligible_in_feeds(Tables(spark, root).race_feeds)


INELIGIBLE_IN_FEEDS_SQL = f"""
SELECT DISTINCT race_id, v.driver.driver_id AS driver_id FROM {_CARS}
WHERE contains(v.driver.full_name, '(i)')
"""


def qualifying_order(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying results per race in position order with stored names and round."""
    t = Tables(spark, root)
    return feed.qualifying_order(t.qualifying_entries, t.racers)


QUALIFYING_ORDER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM qualifying_entries),
o AS (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY position NULLS LAST,
          driver_id NULLS LAST, qualifying_round NULLS LAST, captured_at NULLS LAST) AS ordinal FROM d)
SELECT o.race_id, CAST(o.ordinal AS INTEGER) AS ordinal, o.position, o.driver_id,
       {_NAME_OR_MSG.format('o.driver_id')} AS driver,
       first(o.qualifying_round) OVER (PARTITION BY o.race_id ORDER BY o.ordinal
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS round
FROM o LEFT JOIN racers r ON r.driver_id = o.driver_id
"""
