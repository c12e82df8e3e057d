"""Comparison of a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb

SQL_ROOT = Path(__file__).resolve().parent.parent / "dealerpulse"
TABLES = ("invoice_lines", "purchase_orders", "dealer_month", "dealer_master", "categories", "visit_changes",
          "model_replies", "kpi_metadata", "brief_store")


def reference_sql(name: str) -> str:
    matches = list(SQL_ROOT.rglob(f"{name}.sql"))
    assert len(matches) == 1, f"reference SQL for {name}: {matches}"
    return matches[0].read_text(encoding="utf-8")


def run_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), str(x)) for x in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c]) for c in cols))
    return cols, out


def assert_same(df, name: str, folder: str) -> None:
    """Same columns (by name, in order) and the same multiset of rows, values compared exactly."""
    spark_cols, spark_rows = rows_of(df)
    duck_cols, duck_rows = run_duckdb(reference_sql(name), folder)
    assert spark_cols == duck_cols, f"{name}: columns differ\n{spark_cols}\n{duck_cols}"
    duck_rows = [tuple(_norm(v) for v in r) for r in duck_rows]
    a, b = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
    assert len(a) == len(b), f"{name}: {len(a)} Spark rows against {len(b)} reference rows"
    for x, y in zip(a, b):
        assert x == y, f"{name}: first differing row\nspark: {x}\nref:   {y}"
