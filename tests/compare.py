"""Row normalisation shared by tests: Spark and DuckDB results compared as sorted tuples."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

TABLES = ["award_actions", "legacy_actions", "extract_files", "signature_injections"]


def _norm(value, places):
    if isinstance(value, float):
        if value != value:
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, places=6):
    out = [tuple(_norm(v, places) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df, places=6):
    return normalise([tuple(r) for r in df.collect()], places)


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sql: str, source_dir: str, places=6):
    con = duck_connection(source_dir)
    try:
        return normalise(con.execute(sql).fetchall(), places)
    finally:
        con.close()
