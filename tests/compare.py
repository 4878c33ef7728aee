"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "departments",
    "aisles",
    "products",
    "shop_orders",
    "order_products_prior",
    "order_products_train",
    "catalog_csv",
    "order_times",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return str(value.normalize()) if value == value else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(left: list[tuple], right: list[tuple], ordered: bool = False) -> bool:
    if ordered:
        return left == right
    return sorted(left, key=_key) == sorted(right, key=_key)


def first_difference(left: list[tuple], right: list[tuple]) -> str:
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    extra = [r for r in a if r not in b][:5]
    missing = [r for r in b if r not in a][:5]
    return f"rows {len(a)} vs {len(b)}; only in spark {extra}; only in sql {missing}"
