"""Declared schemas of the stored tables and the timing feeds.

Every reader applies these instead of inferring types, so a drifted file fails
loudly rather than silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

FEED_DDL = """
race_id BIGINT, feed_type INT, series_id BIGINT, track_id BIGINT, run_name STRING,
track_name STRING, track_length DOUBLE, lap_number INT, laps_in_race INT, laps_to_go INT,
flag_state INT, elapsed_time BIGINT, time_of_day BIGINT, number_of_caution_segments INT,
number_of_caution_laps INT, number_of_lead_changes INT, number_of_leaders INT,
stage STRUCT<finish_at_lap: INT>,
vehicles ARRAY<STRUCT<
  running_position: INT, starting_position: INT, vehicle_number: STRING,
  vehicle_manufacturer: STRING, sponsor_name: STRING,
  delta: DOUBLE, last_lap_time: DOUBLE, last_lap_speed: DOUBLE,
  driver: STRUCT<driver_id: BIGINT, full_name: STRING>,
  laps_led: ARRAY<STRUCT<start_lap: INT, end_lap: INT>>,
  pit_stops: ARRAY<STRUCT<pit_in_lap_count: INT>>>>,
captured_at TIMESTAMP, landed_at TIMESTAMP
"""

TABLE_DDL = {
    "race_feeds": FEED_DDL,
    "race_results": """
        driver_id BIGINT, race_id BIGINT, qual INT, pole INT, stage1 INT, stage2 INT, stage3 INT,
        finish INT, laps_led INT, ineligible INT, encumbered INT, penalty INT, car_number INT,
        manufacturer STRING, sponsor STRING, series_id BIGINT, year INT""",
    "race_calendar": """
        race_id BIGINT, series_id BIGINT, year INT, start_time BIGINT, track_id BIGINT,
        race_name STRING, race_number INT, stage_length INT, total_laps INT""",
    "circuits": """
        track_id BIGINT, track_name STRING, length DOUBLE, nickname STRING, type STRING,
        handle STRING""",
    "racers": "driver_id BIGINT, driver_name STRING",
    "points_scale": """
        position INT, stage INT, finish INT, truck_finish INT, playoff_stage INT,
        playoff_finish INT""",
    "series_rules": """
        series_id BIGINT, series_name STRING, regular_races INT, field_size INT,
        total_races INT, qualifying_rank INT, ladder ARRAY<INT>, final_base INT,
        finish_scale STRING, fold_preliminary BOOLEAN, bonus ARRAY<INT>""",
    "penalty_notices": "driver_name STRING, race_id BIGINT, points INT, issued_at TIMESTAMP",
    "waivers": "driver_id BIGINT, series_id BIGINT, year INT",
    "qualifying_entries": """
        race_id BIGINT, position INT, driver_id BIGINT, qualifying_round INT,
        captured_at TIMESTAMP""",
    "practice_laps": """
        race_id BIGINT, series_id BIGINT, year INT, session INT, best_lap_rank INT,
        full_name STRING, best_lap_time DOUBLE, con5_lap DOUBLE, con10_lap DOUBLE,
        con15_lap DOUBLE, con20_lap DOUBLE, con25_lap DOUBLE, con30_lap DOUBLE,
        captured_at TIMESTAMP""",
    "session_documents": """
        race_id BIGINT, series_id BIGINT, year INT, kind STRING, session INT, body STRING,
        published_at TIMESTAMP""",
}


def ddl(name: str) -> str:
    return " ".join(TABLE_DDL[name].split())


def schema(name: str) -> StructType:
    return StructType.fromDDL(ddl(name))
