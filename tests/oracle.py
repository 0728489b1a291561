"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _close(a, b, rel, abs_tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    import datetime as _dt
    if isinstance(a, _dt.date) and isinstance(b, _dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] and (
            not isinstance(a, _dt.datetime) or a.time() == _dt.time(0)) and (
            not isinstance(b, _dt.datetime) or b.time() == _dt.time(0))
    return a == b


def rows_equal(left: pd.DataFrame, right: pd.DataFrame, key, rel=1e-6, abs_tol=1e-9):
    key = list(key) if key else list(left.columns)
    cols = list(left.columns)
    right = right[cols]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"

    def sort(df):
        tmp = df.copy()
        for k in key:
            tmp["_s_" + k] = tmp[k].map(lambda v: (v is None or (isinstance(v, float) and math.isnan(v)), str(_norm(v))))
        return tmp.sort_values(["_s_" + k for k in key]).reset_index(drop=True)[cols]

    a, b = sort(left), sort(right)
    for i in range(len(a)):
        for c in cols:
            assert _close(a.at[i, c], b.at[i, c], rel, abs_tol), f"row {i} col {c}: {a.at[i, c]!r} vs {b.at[i, c]!r}"


def assert_matches_sql(spark_df, sql: str, root: str, key=None, rel=1e-6, abs_tol=1e-9):
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    rows_equal(got, want, key, rel, abs_tol)
    return got
