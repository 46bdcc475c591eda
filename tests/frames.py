"""Helpers for tests: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("dvf_lines", "raw_files", "communes", "ingest_runs", "market_slices")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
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
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return ("f", round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return ("s", bytes(v).hex())
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", round(float(v), 6))
    return ("s", str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_cols, spark_rows, ref_cols, ref_rows, ordered: bool = False) -> str | None:
    """None when equal as multisets (or sequences when ``ordered``), else a short reason."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {spark_cols} vs {ref_cols}"
    if len(spark_rows) != len(ref_rows):
        return f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in spark_rows]
        b = [tuple(_norm(v) for v in r) for r in ref_rows]
    else:
        a, b = normalized(spark_rows), normalized(ref_rows)
    for x, y in zip(a, b):
        if x != y:
            return f"first difference: {x} vs {y}"
    return None
