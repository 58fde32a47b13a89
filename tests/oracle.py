"""Compare a Spark query with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "starloom" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def diff(spark_df, sql: str, root: str, ordered: bool = False) -> str | None:
    """None when the rows agree (as multisets, or in order), else a short description."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    cols = list(got.columns)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
        w = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False, name=None)]
    else:
        g, w = _rows(got, cols), _rows(want, cols)
    if len(g) != len(w):
        return f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing row: spark {a} vs duckdb {b}"
    return None
