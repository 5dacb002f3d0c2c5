"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

from shoplake.sources.tables import INPUT_TABLES, table_path


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(source_dir, name)}'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return json.dumps(value, sort_keys=True, default=str)
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    if type(value).__name__ == "Decimal":
        return round(float(value), 6) + 0.0
    return value


def rows_differ(spark_df, source_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duckdb_rows(source_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != list(cols):
        return f"columns differ: {spark_df.columns} vs {cols}"
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        if g != e:
            bad = next(i for i, (a, b) in enumerate(zip(g + [None] * len(e), e + [None] * len(g))) if a != b)
            return f"row {bad}: {g[bad] if bad < len(g) else None} vs {e[bad] if bad < len(e) else None}"
        return None
    cg, ce = Counter(g), Counter(e)
    if cg == ce:
        return None
    extra = list((cg - ce).elements())[:3]
    missing = list((ce - cg).elements())[:3]
    return f"{len(g)} vs {len(e)} rows; only in spark {extra}; only in duckdb {missing}"
