"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["installments", "balances", "positions", "prices", "param_docs", "run_reports", "run_timings",
          "flow_history", "legacy_flows"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    df = df[list(columns)]
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def assert_same(spark_df, ref: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert set(columns) <= set(ref.columns), (columns, list(ref.columns))
    a, b = rows_of(got, columns), rows_of(ref, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} reference {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert str(x) == str(y), (c, ra, rb)
