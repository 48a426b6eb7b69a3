"""Order-insensitive comparison of Spark results with DuckDB or plain-Python results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "recordlake" / "plans" / "sql"
TABLES = ("key_lines", "fetch_runs", "api_responses", "filing_records", "serving_filings")


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _order(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def canon(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_order)


def sql_expected(tables_dir: str, name: str, folder: Path = SQL_DIR):
    """(columns, rows) of the SQL statement ``name`` over the folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql((folder / f"{name}.sql").read_text())
    return rel.columns, canon(rel.fetchall())


def assert_same(df, expected_cols, expected_rows):
    assert df.columns == list(expected_cols)
    got = canon(df.collect())
    assert len(got) == len(expected_rows)
    assert got == expected_rows
