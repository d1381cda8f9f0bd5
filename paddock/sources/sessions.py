"""Qualifying and practice documents as they are published: one JSON array per file.

A qualifying document lists ``position``, ``driver_id`` and ``qualifying_round``
for every car; a practice document lists each car's ``BestLapRank``,
``FullName``, ``BestLapTime`` and ``Con5Lap`` ... ``Con30Lap``. Files are laid
out in key folders (``race_id=<id>/`` for qualifying,
``year=<y>/series_id=<s>/race_id=<r>/session=<k>/`` for practice), so the
keys come from partition discovery and a read of one race or season prunes to
its folders. The reader yields one row per array element, typed like the
stored ``qualifying_entries`` and ``practice_laps`` tables; a file's
modification time is the row's ``captured_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUALIFYING_DOC = "position INT, driver_id BIGINT, qualifying_round INT"

# Field names of a practice document, in document order, and the stored column each becomes.
PRACTICE_FIELDS = {
    "BestLapRank": "best_lap_rank", "FullName": "full_name", "BestLapTime": "best_lap_time",
    "Con5Lap": "con5_lap", "Con10Lap": "con10_lap", "Con15Lap": "con15_lap",
    "Con20Lap": "con20_lap", "Con25Lap": "con25_lap", "Con30Lap": "con30_lap",
}
PRACTICE_DOC = ("BestLapRank INT, FullName STRING, BestLapTime DOUBLE, Con5Lap DOUBLE, Con10Lap DOUBLE, "
                "Con15Lap DOUBLE, Con20Lap DOUBLE, Con25Lap DOUBLE, Con30Lap DOUBLE")


def _read_arrays(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return (spark.read.schema(ddl).option("multiLine", True).option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", False).json(path))


def read_qualifying(spark: SparkSession, path: str) -> DataFrame:
    """Qualifying documents under ``path`` as ``qualifying_entries`` rows."""
    df = _read_arrays(spark, path, QUALIFYING_DOC + ", race_id BIGINT")
    return df.select("race_id", "position", "driver_id", "qualifying_round",
                     F.col("_metadata.file_modification_time").alias("captured_at"))


def read_practice(spark: SparkSession, path: str) -> DataFrame:
    """Practice documents under ``path`` as ``practice_laps`` rows."""
    df = _read_arrays(spark, path, PRACTICE_DOC + ", year INT, series_id BIGINT, race_id BIGINT, session INT")
    return df.select("race_id", "series_id", "year", "session",
                     *[F.col(src).alias(dst) for src, dst in PRACTICE_FIELDS.items()],
                     F.col("_metadata.file_modification_time").alias("captured_at"))
