"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ("telemetry", "lap_timing", "sector_passings", "weather", "race_sessions", "lap_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _is_missing(x) -> bool:
    if x is None:
        return True
    if isinstance(x, (list, tuple, np.ndarray, dict)):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def duck_rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns]
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if _is_missing(x) else x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql: str, folder: str, tol: float = 1e-6) -> None:
    columns = spark_df.columns
    left = sorted(spark_rows(spark_df), key=_key)
    right = sorted(duck_rows(duckdb_frame(sql, folder), columns), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for col, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{col}: {x} vs {y}\n{a}\n{b}"
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"{col}: {x} vs {y}\n{a}\n{b}"
            else:
                assert x == y, f"{col}: {x!r} vs {y!r}\n{a}\n{b}"
