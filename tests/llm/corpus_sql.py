"""Rows of SQL statements over corpus tables, as DuckDB gives them."""

from __future__ import annotations

import os

import duckdb


def sql_rows(folder: str, sql: str, *tables: str) -> list[tuple]:
    con = duckdb.connect()
    for table in tables:
        path = f"{folder}/{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}{'/*.parquet' if os.path.isdir(path) else ''}')")
    return sorted(con.sql(sql).fetchall(), key=repr)
