"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

TABLES = ("ais_reports", "feed_files", "watch_areas", "chart_areas", "incident_reports", "weather_observations")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def spark_frame(df: DataFrame) -> pd.DataFrame:
    """Collect with times as epoch seconds and dates as text, so no zone is involved."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append((F.unix_micros(F.col(f.name).cast("timestamp")) / 1e6).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    # Collected row by row: pandas would turn NULL numbers into NaN.
    return pd.DataFrame([tuple(r) for r in df.select(*cols).collect()], columns=df.columns, dtype=object)


def duck_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) / 1e6 AS {q}")
        elif t == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            exprs.append(q)
    return pd.DataFrame(con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) s").fetchall(), columns=rel.columns, dtype=object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer, int, bool, np.bool_)):
        return int(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, round(v, 3)) if isinstance(
        v, (int, float)) else (3, str(v)) for v in row)


def assert_same_rows(a: pd.DataFrame, b: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> None:
    """Equal column names and equal multisets of rows, floats within tolerance."""
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    ra = sorted([tuple(_norm(v) for v in r) for r in a.itertuples(index=False)], key=_sort_key)
    rb = sorted([tuple(_norm(v) for v in r) for r in b.itertuples(index=False)], key=_sort_key)
    assert len(ra) == len(rb), f"{len(ra)} rows against {len(rb)}"
    for x, y in zip(ra, rb):
        for c, u, v in zip(a.columns, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rtol, abs_tol=atol), (c, x, y)
            else:
                assert u == v, (c, x, y)
