"""Helpers that compare a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "order_details", "pizza_orders", "pizza_types", "pizzas", "detail_csv_lines", "price_lists", "till_lines", "recipes",
    "ingredient_costs",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    """A hashable, comparable form: floats rounded, timestamps naive UTC, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def normalize_rows(rows) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in rows]


def close_rows(a: tuple, b: tuple, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """Same columns, and the same rows as a multiset (or as a sequence when ``ordered``)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalize_rows(spark_df.collect())
    want = normalize_rows(expected)
    if ordered:
        assert len(got) == len(want), (len(got), len(want))
        for g, w in zip(got, want):
            assert close_rows(g, w), (g, w)
        return
    if Counter(got) == Counter(want):
        return
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert close_rows(g, w), (g, w)
