"""What a stream job keeps of each race between its micro-batches.

A batch reads the state of the races it touches, merges its own documents into it and
writes the result as a segment of its own. An index says which segments hold a race's current
state. The index of a batch is written last and names only finished segments, so a batch that
fails and runs again starts from the same state and replaces what it had written.

A segment deals its races out to a fixed number of folders, so the number of files follows from the
amount of rows and not from the number of races, and a race with very many rows is written by several tasks.
A batch lists no other segments than those of its own races, whatever the number of batches before it,
and reads only the folders that they are dealt to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import remove

INDEX = "name STRING, race_id BIGINT, segment BIGINT"
MOST_SEGMENTS = 8  # of one race, for state that grows by appending
BUCKETS = 32  # folders of a segment


def _stored(spark: SparkSession, root: str, name: str, schema: str, segments: list[int]) -> DataFrame:
    return (spark.read.schema(f"{schema}, segment BIGINT, bucket INT").option("basePath", f"{root}/{name}")
            .parquet(*[f"{root}/{name}/segment={n}" for n in segments]))


def start(spark: SparkSession, root: str) -> None:
    """Make the state under ``root`` readable before its first batch."""
    spark.createDataFrame([], INDEX).write.mode("ignore").parquet(f"{root}/_index/epoch=-1")


def current(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows of every race as the last finished batch left them."""
    index = spark.read.schema(f"{INDEX}, epoch BIGINT").parquet(f"{root}/_index")
    last = index.agg(F.max("epoch")).first()[0]
    own = index.where((F.col("epoch") == last) & (F.col("name") == name)).select("segment", "race_id")
    segments = [r[0] for r in own.select("segment").distinct().collect()]
    empty = spark.createDataFrame([], schema)
    if not segments:
        return empty
    rows = _stored(spark, root, name, schema, segments)
    if len(segments) > 1:  # the only segment has no outdated rows
        rows = rows.join(F.broadcast(own), ["segment", "race_id"], "left_semi")
    return rows.select(*empty.columns)


class RaceState:
    """State under ``root`` as batch ``epoch`` finds and leaves it, for the races it touches.

    ``schemas`` names the kinds of state that are read back. ``made`` collects the segments written by this run; those
    that no index needs any more are removed.
    """

    def __init__(self, spark: SparkSession, root: str, epoch: int, races: list[int], schemas: dict[str, str], made: set[str]):
        self.spark, self.root, self.epoch, self.races, self.schemas, self.made = spark, root, epoch, races, schemas, made
        self.touched = spark.createDataFrame([(race,) for race in races], "race_id BIGINT")
        self.before = spark.read.schema(INDEX).parquet(f"{root}/_index/epoch={epoch - 1}") if epoch else None
        self.segments: dict[tuple[str, int], list[int]] = {}  # at most MOST_SEGMENTS for each touched race
        for name, race, segment in self.before.join(F.broadcast(self.touched), "race_id", "left_semi").select(
                "name", "race_id", "segment").collect() if epoch else []:
            self.segments.setdefault((name, race), []).append(segment)

    def _read(self, name: str, races: list[int]) -> DataFrame:
        """The current rows of these races; only the folders of their segments are listed, and only their own are read."""
        held = [(segment, race) for race in races for segment in self.segments.get((name, race), [])]
        empty = self.spark.createDataFrame([], self.schemas[name])
        if not held:
            return empty
        segments = sorted({segment for segment, _ in held})
        rows = _stored(self.spark, self.root, name, self.schemas[name], segments)
        if segments != [self.epoch]:  # this batch has written rows of its own races alone
            rows = rows.where(F.col("bucket").isin(sorted({race % BUCKETS for race in races}))
                              & F.col("race_id").between(min(races), max(races)))
            rows = rows.join(F.broadcast(self.spark.createDataFrame(held, "segment BIGINT, race_id BIGINT")),
                             ["segment", "race_id"], "left_semi")
        return rows.select(*empty.columns)

    def _write(self, name: str, rows: DataFrame, replaced: list[int], by_race: bool = True) -> None:
        path = f"{self.root}/{name}/segment={self.epoch}"
        rows = rows.where("race_id IS NOT NULL")
        if by_race:
            dealt = rows.withColumn("bucket", F.pmod("race_id", F.lit(BUCKETS)).cast("int"))
            # Rebalancing splits a bucket too large for one task. In the order of races, a reader can skip parts of a file.
            (dealt.hint("rebalance", "bucket").sortWithinPartitions("bucket", "race_id")
             .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path))
        else:
            rows.write.mode("overwrite").parquet(f"{path}/bucket=0")
        self.made.add(path)
        gone = set(replaced)
        for race in self.races:
            old = [] if race in gone else self.segments.get((name, race), [])
            self.segments[name, race] = [*old, self.epoch]

    def replace(self, name: str, rows: DataFrame, by_race: bool = True) -> None:
        """Store ``rows`` in place of all that was known of the touched races.

        Without ``by_race`` they go to one folder as they come, neither shuffled nor sorted. That suits large tables that
        no batch reads again.
        """
        self._write(name, rows, self.races, by_race)

    def merge(self, name: str, new: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the state by ``combine`` of itself and the new rows, which are combined already, and return it."""
        if any((name, race) in self.segments for race in self.races):
            new = combine(self._read(name, self.races).unionByName(new))
        self.replace(name, new)
        return self._read(name, self.races)

    def append(self, name: str, new: DataFrame) -> DataFrame:
        """Add the new rows to the state, and return it. A race's segments are put together when there are many."""
        crowded = [race for race in self.races if len(self.segments.get((name, race), [])) >= MOST_SEGMENTS]
        self._write(name, self._read(name, crowded).unionByName(new), crowded)
        return self._read(name, self.races)

    def commit(self) -> None:
        """Make what this batch wrote the current state."""
        index = f"{self.root}/_index/epoch={self.epoch}"
        rows = self.spark.createDataFrame([(*key, n) for key, held in self.segments.items() for n in held], INDEX)
        if self.before is not None:
            rows = rows.union(self.before.join(F.broadcast(self.touched), "race_id", "left_anti").select(*rows.columns))
        rows.coalesce(1).write.mode("overwrite").parquet(index)  # a few numbers for each race
        old = [path for path in self.made if not path.endswith(f"/segment={self.epoch}")]
        if old:  # a repeated batch needs the state before it, so that stays as well
            needed = self.spark.read.schema(INDEX).parquet(index).union(self.before).select("name", "segment").distinct().collect()
            for path in set(old) - {f"{self.root}/{r.name}/segment={r.segment}" for r in needed}:
                remove(self.spark, path)
                self.made.discard(path)
