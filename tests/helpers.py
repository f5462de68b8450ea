"""Comparison helpers for Spark results against reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    relation = con.sql(sql)
    return relation.columns, sorted((tuple(normalise(v) for v in r) for r in relation.fetchall()), key=_key)


def assert_matches_sql(df: DataFrame, con, sql: str) -> None:
    columns, expected = sql_rows(con, sql)
    assert df.columns == columns
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected


def tables(scale: str) -> str:
    """Folder of the landed tables at one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    return os.path.join(DATA_ROOT, scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every landed table of ``tables_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con
