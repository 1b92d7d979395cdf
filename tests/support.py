"""Helpers shared by the tests: data folders, DuckDB statements and frame comparison."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quotes", "universe_lines", "trade_ticks", "ledger", "model_scores", "training_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            t = pd.to_datetime(s, utc=True)
            whole_days = bool((t.dropna().dt.normalize() == t.dropna()).all())
            out[c] = t.dt.strftime("%Y-%m-%d" if whole_days else "%Y-%m-%d %H:%M:%S.%f")
        elif s.dtype == object and len(s.dropna()) and not isinstance(s.dropna().iloc[0], (str, bytes)):
            first = s.dropna().iloc[0]
            if hasattr(first, "isoformat"):
                t = pd.to_datetime(s, utc=True)
                whole_days = bool((t.dropna().dt.normalize() == t.dropna()).all())
                out[c] = t.dt.strftime("%Y-%m-%d" if whole_days else "%Y-%m-%d %H:%M:%S.%f")
            else:
                out[c] = pd.to_numeric(s.map(lambda v: None if v is None else float(v)), errors="coerce")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, rtol=1e-9, atol=1e-9,
                        columns=None):
    columns = list(columns or expected.columns)
    assert list(actual.columns[: len(columns)]) == columns or set(columns) <= set(actual.columns), (
        f"columns differ: {list(actual.columns)} vs {columns}")
    a = _normalise(actual[columns]).sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    e = _normalise(expected[columns]).sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for c in columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.flatnonzero(~same)
            assert not len(bad), f"{c}: {len(bad)} differ, first rows {a.iloc[bad[:3]].to_dict('records')} vs {y.iloc[bad[:3]].tolist()}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"{c}: {len(bad)} differ, first {[(xs[i], ys[i]) for i in bad[:3]]}"
