"""Practice sessions: ranked tables, top tens and text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import functions as PF

LAP_COLS = ("best_lap_time", "con5_lap", "con10_lap", "con15_lap", "con20_lap", "con25_lap", "con30_lap")

# The feed's marker for a missing lap figure.
NO_VALUE = 999.0

# Heading word and title word of each practice session code.
SESSION_HEADING = {1: "1st", 2: "2nd", 3: "final"}
SESSION_TITLE = {1: "1st", 2: "2nd", 3: "Final"}


def ranked_sessions(laps: DataFrame) -> DataFrame:
    """Distinct practice rows ranked within each (race, session) by best-lap rank, NULLs last.

    A session holds one row per driver (about forty), so the window per session is small.
    """
    rows = laps.distinct().withColumn("driver_name", PF.clean_name(F.col("full_name")))
    w = Window.partitionBy("race_id", "session").orderBy(
        F.col("best_lap_rank").asc_nulls_last(), F.col("full_name"), F.col("driver_name"),
        *[F.col(c).asc_nulls_last() for c in LAP_COLS], F.col("captured_at"))
    rows = rows.withColumn("position", F.row_number().over(w).cast("int"))
    return rows.select("race_id", "series_id", "year", "session", "position", "driver_name",
                       *[F.nullif(F.col(c), F.lit(NO_VALUE)).alias(c) for c in LAP_COLS])


def _label(mapping: dict, code) -> F.Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, code)


def digests(ranked: DataFrame, calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    """One digest per session: 'Fastest from <1st|2nd|final> practice at <track>:' and the numbered top ten."""
    top = ranked.where(F.col("position") <= 10)
    lists = top.groupBy("race_id", "session").agg(
        F.sort_array(F.collect_list(F.struct("position", "driver_name"))).alias("_top"))
    track = calendar.select("race_id", "track_id").join(circuits.select("track_id", "track_name"), "track_id", "left")
    lists = lists.join(track, "race_id", "left")
    heading = F.concat(F.lit("Fastest from "), _label(SESSION_HEADING, F.col("session")), F.lit(" practice at "),
                       F.col("track_name"), F.lit(":"))
    body = F.array_join(F.transform("_top", lambda x: F.concat(
        F.lit("\n"), x["position"].cast("string"), F.lit(") "), x["driver_name"])), "")
    return lists.select("race_id", "session", F.concat(heading, F.lit("\n"), body).alias("digest"))


def session_title(session) -> F.Column:
    return F.concat(_label(SESSION_TITLE, session), F.lit(" Practice Results"))
