"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["price_loads", "api_responses", "coin_registry", "daily_runs", "quality_rules", "search_grid"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, kind: str):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if kind == "date":
        return str(v)[:10]
    if kind == "timestamp":
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, "") for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str], kinds: list[str]) -> list[tuple]:
    return [tuple(_norm(v, k) for v, k in zip(rec, kinds)) for rec in df[columns].itertuples(index=False, name=None)]


def close(a, b, rel: float = 1e-6, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-6) -> None:
    """Same columns, same multiset of rows (floats compared with a tolerance)."""
    kinds = [f.dataType.typeName() for f in spark_df.schema.fields]
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = rows(got, cols, kinds)
    e = rows(expected, cols, kinds)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    sort_cols = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sk(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in sort_cols))

    g.sort(key=sk)
    e.sort(key=sk)
    for a, b in zip(g, e):
        if not all(close(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"row differs:\n spark  {a}\n oracle {b}")


def plan_text(df, mode: str = "simple") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
