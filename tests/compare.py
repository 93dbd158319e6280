"""Helpers that compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("reports", "revisions", "establishments", "countries", "areas")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: v.date() if hasattr(v, "date") and hasattr(v, "hour") and v.hour == 0 else v)
    return out


def _missing(v) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _same(a, b, rel: float, abs_: float) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-9):
    """Same columns, same row count and, after sorting on ``key``, the same values."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    a = _normalise(spark_pdf).sort_values(key, na_position="last").reset_index(drop=True)
    b = _normalise(duck_pdf).sort_values(key, na_position="last").reset_index(drop=True)
    bad = []
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            if not _same(x, y, rel, abs_):
                bad.append((c, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]
