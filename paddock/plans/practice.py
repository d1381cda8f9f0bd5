"""Qualifying and practice documents, practice-session queries and the job that writes their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import practice, sessions
from paddock.session import fresh_path, materialize
from paddock.sources.sinks import csv_line, write_lines
from paddock.sources.tables import Tables


def practice_session_report(spark: SparkSession, root: str) -> DataFrame:
    """Ranked session tables with clean names and missing values for the 999 sentinel.

    Each session is also written as a titled CSV, with a digest of its top ten beside it.
    """
    r = materialize(practice.ranked_sessions(Tables(spark, root).practice_laps))
    write_sessions(r, Tables(spark, root), fresh_path(spark, "practice"))
    return r.select("race_id", "session", "position", "driver_name", *practice.LAP_COLS)


_CLEAN = "replace(replace(replace(replace(full_name, ' #', ''), '(i)', ''), '* ', ''), ' (P)', '')"

_RANKED = f"""
WITH d AS (SELECT DISTINCT * FROM practice_laps),
r AS (SELECT *, {_CLEAN} AS driver_name,
             CAST(row_number() OVER (PARTITION BY race_id, session
                  ORDER BY best_lap_rank NULLS LAST, full_name, {_CLEAN}, best_lap_time NULLS LAST,
                  con5_lap NULLS LAST, con10_lap NULLS LAST, con15_lap NULLS LAST, con20_lap NULLS LAST,
                  con25_lap NULLS LAST, con30_lap NULLS LAST, captured_at) AS INTEGER) AS position
      FROM d)
"""

PRACTICE_SESSION_REPORT_SQL = _RANKED + """
SELECT race_id, session, position, driver_name, nullif(best_lap_time, 999) AS best_lap_time,
       nullif(con5_lap, 999) AS con5_lap, nullif(con10_lap, 999) AS con10_lap, nullif(con15_lap, 999) AS con15_lap,
       nullif(con20_lap, 999) AS con20_lap, nullif(con25_lap, 999) AS con25_lap, nullif(con30_lap, 999) AS con30_lap
FROM r
"""


def practice_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten fastest drivers of each practice session."""
    r = practice.ranked_sessions(Tables(spark, root).practice_laps)
    return r.where(F.col("position") <= 10).select("race_id", "session", "position", "driver_name", "best_lap_time")


PRACTICE_TOP10_SQL = _RANKED + """
SELECT race_id, session, position, driver_name, nullif(best_lap_time, 999) AS best_lap_time
FROM r WHERE position <= 10
"""


def practice_digest(spark: SparkSession, root: str) -> DataFrame:
    """One text digest per practice session: a heading and the numbered top ten."""
    t = Tables(spark, root)
    return practice.digests(practice.ranked_sessions(t.practice_laps), t.race_calendar, t.circuits)


PRACTICE_DIGEST_SQL = _RANKED + """
SELECT r.race_id, r.session,
       'Fastest from ' || CASE r.session WHEN 1 THEN '1st' WHEN 2 THEN '2nd' WHEN 3 THEN 'final' END
         || ' practice at ' || t.track_name || ':' || chr(10)
         || string_agg(chr(10) || r.position || ') ' || r.driver_name, '' ORDER BY r.position) AS digest
FROM r LEFT JOIN race_calendar c ON c.race_id = r.race_id LEFT JOIN circuits t ON t.track_id = c.track_id
WHERE r.position <= 10
GROUP BY r.race_id, r.session, t.track_name
"""


def write_practice_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Rank the practice sessions and write their files."""
    t = Tables(spark, root)
    return write_sessions(materialize(practice.ranked_sessions(t.practice_laps)), t, out)


def write_sessions(ranked: DataFrame, t: Tables, out: str) -> DataFrame:
    """Write one titled CSV per session (title line, then headerless rows) and one digest file per session."""
    rows = ranked.select("race_id", "session", F.col("position").alias("line"),
                         csv_line(F.col("position"), F.col("driver_name"),
                                  *[F.col(c) for c in practice.LAP_COLS]).alias("text"))
    titles = ranked.select("race_id", "session").distinct().select(
        "race_id", "session", F.lit(0).alias("line"), practice.session_title(F.col("session")).alias("text"))
    lines = titles.unionByName(rows)
    write_lines(lines, f"{out}/sessions", ["race_id", "session"])
    dig = practice.digests(ranked, t.race_calendar, t.circuits)
    write_lines(dig.select("race_id", "session", F.lit(0).alias("line"), F.col("digest").alias("text")),
                f"{out}/digests", ["race_id", "session"])
    return lines


def practice_files(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every session's titled practice CSV, as written."""
    return write_practice_reports(spark, root, fresh_path(spark, "practice"))


def land_sessions(docs: DataFrame, out: str) -> None:
    """Write typed ``qualifying`` and ``practice`` rows of each session's newest usable document under
    ``out``, and the unusable documents with their reason under ``quarantine``."""
    checked = materialize(sessions.check_documents(docs))
    checked.where("reason IS NOT NULL").write.parquet(f"{out}/quarantine")
    newest = materialize(sessions.newest_documents(checked.where("reason IS NULL")))
    sessions.qualifying_rows(newest).write.parquet(f"{out}/qualifying")
    sessions.practice_rows(newest).write.parquet(f"{out}/practice")


def session_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every session's newest usable qualifying or practice document, as landed."""
    out = fresh_path(spark, "sessions")
    land_sessions(Tables(spark, root).session_documents, out)
    grid = spark.read.parquet(f"{out}/qualifying").select(
        "race_id", F.lit("qualifying").alias("kind"), "session", "item", "position", "driver_id",
        F.col("qualifying_round").alias("round"), F.lit(None).cast("string").alias("driver_name"),
        F.lit(None).cast("double").alias("best_lap_time"))
    laps = spark.read.parquet(f"{out}/practice").select(
        "race_id", F.lit("practice").alias("kind"), "session", "item", F.col("best_lap_rank").alias("position"),
        F.lit(None).cast("bigint").alias("driver_id"), F.lit(None).cast("int").alias("round"), "driver_name",
        "best_lap_time")
    return grid.unionByName(laps)


SESSION_INGEST_SQL = f"""
WITH ok AS (SELECT * FROM session_documents
            WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0
              AND len(list_filter(json_extract(body, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0 END),
d AS (SELECT DISTINCT race_id, kind, session, body FROM ok QUALIFY rank() OVER (
        PARTITION BY race_id, kind, session ORDER BY published_at DESC, body DESC) = 1),
i AS (SELECT race_id, kind, session, unnest(json_extract(body, '$[*]')) AS car,
             unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS item FROM d),
n AS (SELECT *, kind = 'qualifying' AS q, kind = 'practice' AS p, car->>'FullName' AS full_name FROM i)
SELECT race_id, kind, session, CAST(item AS INTEGER) AS item,
       CAST(CASE WHEN q THEN car->>'position' WHEN p THEN car->>'BestLapRank' END AS INTEGER) AS position,
       CAST(CASE WHEN q THEN car->>'driver_id' END AS BIGINT) AS driver_id,
       CAST(CASE WHEN q THEN car->>'qualifying_round' END AS INTEGER) AS round,
       CASE WHEN p THEN {_CLEAN} END AS driver_name,
       CASE WHEN p THEN nullif(CAST(car->>'BestLapTime' AS DOUBLE), 999) END AS best_lap_time
FROM n
"""
