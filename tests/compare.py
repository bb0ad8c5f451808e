"""Helpers that compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("patients", "identifiants_ipp", "adresses", "opposition_recherche")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the four extracts as views."""
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def canon(value):
    """A hashable, order-stable form of a nested value from either engine."""
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value.asDict(recursive=False).values())
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return ("L",) + tuple(canon(v) for v in value)
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time(0) else value
    return value


def spark_rows(df) -> list:
    return sorted((tuple(canon(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(canon(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def diff(left: list, right: list, limit: int = 5) -> str:
    """A short description of the multiset difference, empty when equal."""
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    if not only_a and not only_b:
        return ""
    return (
        f"{len(left)} vs {len(right)} rows; only in first ({len(only_a)}): {only_a[:limit]}; "
        f"only in second ({len(only_b)}): {only_b[:limit]}"
    )
