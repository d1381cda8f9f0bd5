"""Compare a Spark query with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import importlib
import math
import os
import pkgutil

import duckdb
import pandas as pd

import paddock.plans

TABLES = ("race_feeds", "race_results", "race_calendar", "circuits", "racers", "points_scale",
          "series_rules", "penalty_notices", "waivers", "qualifying_entries", "practice_laps",
          "session_documents")


def query_pairs() -> dict:
    """Every query function that has reference SQL beside it: name -> (function, sql)."""
    pairs = {}
    for info in pkgutil.iter_modules(paddock.plans.__path__):
        mod = importlib.import_module(f"paddock.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    pairs[name] = (fn, getattr(mod, attr))
    return pairs


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NA:
        return None
    return v


def rows(df: pd.DataFrame) -> list:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list]:
    pdf = df.toPandas()
    return list(pdf.columns), rows(pdf)


def compare(spark, root: str, fn, sql: str) -> None:
    got_df = fn(spark, root)
    cols, got = spark_rows(got_df)
    want_df = duck(root, sql)
    assert list(want_df.columns) == cols, (cols, list(want_df.columns))
    want = rows(want_df)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}")
