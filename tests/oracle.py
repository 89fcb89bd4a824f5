"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quote_history", "feed_messages", "api_responses", "watchlists", "current_quotes", "asset_details")


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return "NaN" if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime

        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(None if (isinstance(x, float) and pd.isna(x) and not math.isnan(x)) else _norm(x) for x in rec))
    return out


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for rec in res.fetchall():
        d = dict(zip(names, rec))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, key_columns, columns, rel=1e-9):
    """Rows must match one to one; rows are paired by their key columns (or all columns)."""
    idx = [columns.index(k) for k in key_columns] if key_columns else list(range(len(columns)))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=lambda r: _key(tuple(r[i] for i in idx)) + _key(r))
    w = sorted(want, key=lambda r: _key(tuple(r[i] for i in idx)) + _key(r))
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
