"""Published qualifying and practice documents: which are usable, and their typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock import functions as PF
from paddock.operators.practice import NO_VALUE
from paddock.sources.sessions import PRACTICE_FIELDS

SESSION = ("race_id", "kind", "session")
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _cars(body: Column) -> Column:
    """The elements of a document's array, or NULL when the text is anything else.

    Text behind an array's end is ignored when it is read alone. So the array is read as the value of a key, and the text
    must also be the only element of a list: no text but a whole JSON value fits into both places.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<variant>", STRICT)) == 1
    return F.when(alone, F.from_json(F.concat(F.lit('{"cars":'), body, F.lit("}")), "cars array<variant>", STRICT)["cars"])


def check_documents(docs: DataFrame) -> DataFrame:
    """Add ``reason``: why a document can't be used, NULL for a list of one or more objects."""
    checked = docs.withColumn("_cars", _cars(F.col("body")))
    objects = F.forall("_cars", lambda c: F.schema_of_variant(c).startswith("OBJECT"))
    return checked.withColumn("reason", F.when(F.col("body").isNull(), F.lit("no text"))
                              .when(F.col("_cars").isNull(), F.lit("not a JSON list"))
                              .when(F.size("_cars") == 0, F.lit("empty list"))
                              .when(~objects, F.lit("not a list of cars"))).drop("_cars")


def newest_documents(usable: DataFrame) -> DataFrame:
    """The newest document of every session; of several published at once, the greatest text."""
    newest = F.max(F.struct("published_at", "body", "series_id", "year")).alias("_d")
    return usable.groupBy(*SESSION).agg(newest).select(*SESSION, "_d.*")


def _items(docs: DataFrame, kind: str) -> DataFrame:
    rows = docs.where(F.col("kind") == kind).select("*", F.posexplode(_cars(F.col("body"))).alias("_i", "_car"))
    return rows.withColumn("item", F.col("_i") + 1)


def _field(name: str, kind: str) -> Column:
    return F.try_variant_get("_car", f"$.{name}", kind)


def qualifying_rows(docs: DataFrame) -> DataFrame:
    """One row per car of the qualifying documents, with the columns of the stored qualifying entries."""
    return _items(docs, "qualifying").select(
        "race_id", "session", "item", _field("position", "int").alias("position"),
        _field("driver_id", "bigint").alias("driver_id"), _field("qualifying_round", "int").alias("qualifying_round"),
        F.col("published_at").alias("captured_at"))


def practice_rows(docs: DataFrame) -> DataFrame:
    """One row per car of the practice documents: clean name, and all lap figures with 999 as missing."""
    laps = {src: dst for src, dst in PRACTICE_FIELDS.items() if src not in ("BestLapRank", "FullName")}
    return _items(docs, "practice").select(
        "race_id", "series_id", "year", "session", "item", _field("BestLapRank", "int").alias("best_lap_rank"),
        PF.clean_name(_field("FullName", "string")).alias("driver_name"),
        *[F.nullif(_field(src, "double"), F.lit(NO_VALUE)).alias(dst) for src, dst in laps.items()],
        F.col("published_at").alias("captured_at"))
