"""The typed warehouse: results, races, tracks and drivers as Parquet tables.

Tables are declared with Spark SQL DDL at a location of the caller's choosing.
Facts (results, races) are partitioned by ``series_id, year``, so a season's
queries prune to its folder and a merge rewrites only the seasons it touched.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from paddock.session import materialize

WAREHOUSE_DDL = {
    "results": ("""driver_id BIGINT, race_id BIGINT, qual INT, pole INT, stage1 INT, stage2 INT, stage3 INT,
                   finish INT, laps_led INT, ineligible INT, encumbered INT, penalty INT, car_number INT,
                   manufacturer STRING, sponsor STRING, series_id BIGINT, year INT""", ("series_id", "year")),
    "races": ("""race_id BIGINT, start_time BIGINT, track_id BIGINT, race_name STRING, race_number INT,
                 stage_length INT, total_laps INT, series_id BIGINT, year INT""", ("series_id", "year")),
    "tracks": ("""track_id BIGINT, track_name STRING, length DOUBLE, nickname STRING, type STRING,
                  handle STRING""", ()),
    "drivers": ("driver_id BIGINT, driver_name STRING", ()),
}


class Warehouse:
    """The four stored tables under ``root``, registered in a database of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db = "paddock_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]

    def name(self, table: str) -> str:
        return f"{self.db}.{table}"

    def init(self) -> list[str]:
        """Create the database and any absent table; existing tables and data are left as they are."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db}")
        for table, (cols, parts) in WAREHOUSE_DDL.items():
            part = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({' '.join(cols.split())}) USING parquet"
                f"{part} LOCATION '{self.root}/{table}'")
        return [self.name(t) for t in WAREHOUSE_DDL]

    def read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def write(self, table: str, df: DataFrame, whole: bool = False) -> None:
        """Replace the table's contents with ``df``: only touched partitions for facts, unless ``df`` is the ``whole`` table.

        The new rows are first stored in the shared checkpoint folder, which cuts
        their lineage from the table being replaced; the overwrite then reads only
        that copy. Partitioned tables use dynamic partition overwrite, so
        seasons absent from ``df`` stay as they are. A whole table leaves no season behind that all rows have moved out of.
        """
        target = self.spark.table(self.name(table))
        frozen = materialize(df.select(*target.columns))
        if WAREHOUSE_DDL[table][1]:  # about one file for each season, not one from every task
            frozen = frozen.hint("rebalance", *WAREHOUSE_DDL[table][1])
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static" if whole else "dynamic")
        frozen.write.mode("overwrite").insertInto(self.name(table), overwrite=True)
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        self.spark.catalog.refreshTable(self.name(table))
