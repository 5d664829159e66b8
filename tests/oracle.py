"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["listings", "daily_bars", "price_files", "agent_runs", "agent_actions",
          "model_runs", "forecasts", "batch_losses", "value_networks"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        # A null inside an array reads back as None or, through Arrow, as NaN.
        return tuple(None if x is None or (isinstance(x, float) and math.isnan(x))
                     else _norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if not isinstance(v, (list, tuple)) and not hasattr(v, "tolist"):
                try:
                    if pd.isna(v):
                        v = None
                except (TypeError, ValueError):
                    pass
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def assert_same(spark_df, folder: str, sql: str, key: list[str], rel: float = 1e-6) -> int:
    """Assert the Spark DataFrame and the DuckDB query hold the same rows."""
    got = spark_df.toPandas()
    want = duckdb_frame(folder, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = sorted(rows_of(got, cols), key=lambda r: tuple(str(x) for x in r[: len(key)]))
    w = sorted(rows_of(want, cols), key=lambda r: tuple(str(x) for x in r[: len(key)]))
    kidx = [cols.index(k) for k in key]
    gk = {tuple(r[i] for i in kidx): r for r in g}
    wk = {tuple(r[i] for i in kidx): r for r in w}
    assert len(gk) == len(g), "duplicate keys in the Spark result"
    assert set(gk) == set(wk), (sorted(set(gk) - set(wk), key=str)[:5],
                                sorted(set(wk) - set(gk), key=str)[:5])
    for k, gr in gk.items():
        wr = wk[k]
        for c, a, b in zip(cols, gr, wr):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)
    return len(g)
