"""Session defaults and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every paddock job relies on: UTC timestamps (feeds carry instants),
# adaptive execution (runtime broadcast decisions, skew splitting, partition
# coalescing) and ANSI semantics made explicit.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "paddock",
                  extra: dict | None = None) -> SparkSession:
    """A session with paddock's defaults; on a cluster pass the master of the cluster."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither
    is set and the session runs in local mode, a fresh local folder is created and
    registered; on a cluster an unset folder is an error, because a machine-local
    folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="paddock-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from it.

    Used where one intermediate feeds many branches of a plan: the branches then
    start from stored files instead of re-deriving (and re-planning) it, an
    executor lost later does not force recomputation from the source tables, and
    the optimizer sees the table's real size. Unlike ``checkpoint()``, the rows are
    computed once, by the write itself.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made, wherever the cluster keeps it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def mounted(spark: SparkSession, path: str) -> str | None:
    """The plain folder that ``path`` means to every machine, or None where only Hadoop can reach it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def local_path(path: str) -> str:
    """Strip a file: scheme so a path can be used by local file APIs."""
    return path[5:] if path.startswith("file:") else path


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))
