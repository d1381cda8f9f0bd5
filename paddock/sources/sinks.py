"""Report writers: headerless standings files, titled CSVs and text summaries.

Every writer partitions the output by its report key (season, race, session)
and sorts within partitions by the line number, so each key becomes one small
file in order without a global sort or a single-task write.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paddock.session import mounted


def csv_field(c) -> F.Column:
    """A value as a CSV field: NULL is empty, text with a comma, quote or line break is quoted."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.rlike('[",\\n\\r]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def csv_line(*cols) -> F.Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def _save(root: str, keys: list[str]) -> Callable[[Iterator[Row]], None]:
    """Writes each row's text into its partition folder, named as Spark names it; a task that runs again replaces
    what it had written. The function needs nothing of this package, so executors needn't have it."""
    special = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

    def save(files: Iterator[Row]) -> None:
        for *values, text in files:
            names = [re.sub(special, lambda c: f"%{ord(c[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__" for v in values]
            folder = "/".join([root, *[f"{key}={name}" for key, name in zip(keys, names)]])
            os.makedirs(folder, exist_ok=True)
            part = f"{folder}/.{uuid.uuid4().hex}"
            with open(part, "wb") as out:
                out.write(text + b"\n")
            os.replace(part, f"{folder}/lines.txt")
    return save


def write_lines(lines: DataFrame, path: str, keys: list[str], order: str = "line") -> None:
    """Write ``text`` lines into one file per key value, in ``order``.

    A file is written as one value: the lines of a report are few, and a partitioned write may sort rows anew by their keys alone.
    In a mounted folder the tasks write the files themselves. Spark's own writer starts a process or two for every
    file there and moves the folders one by one in the end, which takes far longer than writing short files.
    """
    rows = F.sort_array(F.collect_list(F.struct(order, "text")))
    files = lines.groupBy(*keys).agg(F.array_join(F.transform(rows, lambda r: r["text"]), "\n").alias("text"))
    root = mounted(lines.sparkSession, path)
    if root is None:
        files.write.mode("overwrite").partitionBy(*keys).text(path)
        return
    # Makes the folder, and clears it where an overwrite would.
    (lines.sparkSession.createDataFrame([], files.schema).write.mode("overwrite").partitionBy(*keys)
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(path))
    files.select(*[F.col(key).cast("string") for key in keys], F.col("text").cast("binary")).foreachPartition(_save(root, keys))
    Path(root, "_SUCCESS").touch()
