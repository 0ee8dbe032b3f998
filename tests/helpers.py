"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("campaigns", "campaigns_open", "campaign_lines", "model_scores", "model_scores_2017", "documents", "labels")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.datetime) and v == dt.datetime(v.year, v.month, v.day):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if c is None else (1, round(c, 4)) if isinstance(c, float) else (2, str(c)) for c in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in pdf.itertuples(index=False)), key=_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    a, b = rows_of(spark_df.toPandas()), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
