"""Run one query over a folder of tables and write its result as Parquet.

    python -m paddock <module>.<query> <tables folder> <output folder> [--master local[8]]

for example ``python -m paddock reports.points_standings /data/racing /out/points``.
"""

from __future__ import annotations

import argparse
import importlib

from paddock.session import build_session


def main() -> None:
    ap = argparse.ArgumentParser(prog="paddock")
    ap.add_argument("query", help="module.function under paddock.plans, e.g. reports.points_standings")
    ap.add_argument("root", help="folder holding the tables as <name>.parquet")
    ap.add_argument("out", help="folder to write the result to")
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--partitions", type=int, default=200)
    args = ap.parse_args()
    module, name = args.query.rsplit(".", 1)
    fn = getattr(importlib.import_module(f"paddock.plans.{module}"), name)
    spark = build_session(args.master, args.partitions)
    fn(spark, args.root).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
