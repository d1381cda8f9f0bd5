"""Read the stored racing tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table (a file or a directory of files).
Tables are read with their declared schema, so Parquet column pruning and filter
pushdown reach the scan for every projection and predicate downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table with its declared schema."""
    return spark.read.schema(schemas.schema(name)).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).race_results`` reads that table on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLE_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
