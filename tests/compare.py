"""Helpers that run DuckDB SQL over the Parquet tables and compare results as bags of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("source_files", "timesheet_rows", "budget_rows", "ledger_bookings", "ledger_tickets")


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    out = rel.select(*[f'"{c}"' for c in columns]).fetchall()
    con.close()
    return out


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()[:10]
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def bag_difference(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = as_bag(spark_rows), as_bag(sql_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; "
            f"only in spark: {only_spark}; only in sql: {only_sql}")
