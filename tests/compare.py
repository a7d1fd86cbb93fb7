"""Helpers to compare Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from tablespoon.schema import ALL_TABLES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6) if value.as_tuple().exponent < -2 else str(value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (datetime, date, str, int, bool)):
        return value
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    names, expected = rows_of_duckdb(con, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    actual = rows_of_spark(spark_df)
    if ordered:
        assert actual == expected
    else:
        missing = Counter(expected) - Counter(actual)
        extra = Counter(actual) - Counter(expected)
        assert not missing and not extra, (
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
        )
