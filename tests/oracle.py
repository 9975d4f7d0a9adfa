"""Compares a Spark query with its DuckDB reference SQL over the same raw
Parquet tables: same row count, same columns, same values as multisets
(exact decimals and dates, doubles to a relative 1e-9)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "ledgerloom" / "plans" / "sql"
RAW_TABLES = ("mara", "marc", "mard", "mchb", "mbew", "ekko", "ekpo", "ekbe", "eket", "qals", "qave",
              "demand_actual", "demand_forecast")


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        return ("f", v)
    return ("s", v)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v[1])) if v[0] != "f" else (1, f"{v[1]:.6f}") for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def compare(spark_cols: list[str], spark_rows: list[tuple], ref_cols: list[str], ref_rows: list[tuple]) -> list[str]:
    """Differences between two results, empty when they agree."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}")
    a = sorted(([None if v is None else _norm(v) for v in r] for r in spark_rows), key=_sort_key)
    b = sorted(([None if v is None else _norm(v) for v in r] for r in ref_rows), key=_sort_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row {i} differs: {ra} vs {rb}")
            if len(problems) > 5:
                break
    return problems
