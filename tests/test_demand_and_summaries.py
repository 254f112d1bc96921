"""Change points of demand against all possible cuts, and order summaries against exact counts."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ovenworks.operators import demand, order_summaries, till_gaps
from ovenworks.operators.fact import SALES_FACT_SQL_CTES, fact_from_raw
from ovenworks.plans import jobs
from ovenworks.sources.raw import read_raw_tables
from tests.compare import duckdb_rows


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=13), st.sampled_from([0.01, 0.05, 0.3]), st.sampled_from([1, 2, 4]))
def test_cheapest_cut_equals_a_search_over_all(units, gain, min_days):
    x = np.array(units, float)
    whole = ((x - x.mean()) ** 2).sum()
    cuts = []
    for count in range(len(x)):
        for inner in combinations(range(1, len(x)), count):
            edges = [0, *inner, len(x)]
            parts = [x[a:b] for a, b in zip(edges, edges[1:])]
            if count == 0 or min(map(len, parts)) >= min_days:
                cuts.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + count * gain * whole, count, inner))
    least = min(c[0] for c in cuts)
    best = min((c for c in cuts if c[0] <= least + whole / 1e9), key=lambda c: c[1:])
    assert demand.best_periods(np.array(units), gain, min_days) == [0, *best[2]]


def test_planted_shifts_are_found(spark):
    start = dt.date(2015, 1, 1)
    rows = [(t, start + dt.timedelta(days=d), int(5 + 9 * (d >= shift)) + d % 2) for t, shift in (("a", 60), ("b", 100), ("c", 999)) for d in range(150)]
    fact = spark.createDataFrame(rows, "pizza_type_id string, order_date date, quantity int")
    found = {}
    for r in demand.demand_periods(fact).orderBy("first_date").collect():
        found.setdefault(r.pizza_type_id, []).append(((r.first_date - start).days, r.daily_units, r.previous_units))
    assert found == {"a": [(0, 5.5, None), (60, 14.5, 5.5)], "b": [(0, 5.5, None), (100, 14.5, 5.5)], "c": [(0, 5.5, None)]}


def test_periods_cover_the_calendar(spark, any_data_dir):
    span = fact_from_raw(read_raw_tables(spark, any_data_dir)).agg(F.min("order_date"), F.max("order_date"), F.sum("quantity")).first()
    rows = jobs.demand_change_points(spark, any_data_dir).orderBy("pizza_type_id", "first_date").collect()
    for before, row in zip([None, *rows], rows):
        if before is None or before.pizza_type_id != row.pizza_type_id:
            assert row.first_date == span[0] and row.previous_units is None
            assert before is None or before.last_date == span[1]
        else:
            assert row.first_date == before.last_date + dt.timedelta(days=1) and row.previous_units == before.daily_units
    assert round(sum(r.daily_units * ((r.last_date - r.first_date).days + 1) for r in rows)) == span[2]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, table_set):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    _, rows = duckdb_rows(folder, "WITH" + SALES_FACT_SQL_CTES + order_summaries.EXACT_ORDERS_BY_CATEGORY_MONTH_SQL)
    exact = {row[:3]: row[3] for row in rows}
    got = {tuple(r)[:3]: r.orders_estimate for r in jobs.distinct_orders_any_range(spark, folder).collect()}
    assert got.keys() == exact.keys() and len(exact) > 50
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_new_days_leave_earlier_ones_alone(spark, data_dir, scratch_dir):
    fact = fact_from_raw(read_raw_tables(spark, data_dir)).cache()
    path, middle, types = f"{scratch_dir}/summaries", dt.date(2015, 6, 30), {"smoky_bbq", "harbor_pep"}
    order_summaries.store_summaries(order_summaries.summarise_orders(fact.where(F.col("order_date") <= middle)), path)
    files = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    asked = (dt.date(2015, 5, 20), middle, types)
    before = order_summaries.distinct_orders(order_summaries.read_summaries(spark, path), *asked)
    order_summaries.store_summaries(order_summaries.summarise_orders(fact.where(F.col("order_date") > middle)), path)
    now = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    assert files.items() < now.items()
    stored = order_summaries.read_summaries(spark, path)
    assert order_summaries.distinct_orders(stored, *asked) == before > 0
    exact = fact.where(F.col("pizza_type_id").isin(types)).select("order_id").distinct().count()
    assert abs(order_summaries.distinct_orders(stored, dt.date(2015, 1, 1), dt.date(2015, 12, 31), types) - exact) <= 0.05 * exact
    assert order_summaries.distinct_orders(stored, dt.date(2014, 1, 1), dt.date(2014, 1, 2), types) == 0
    fact.unpersist()


def test_python_functions_need_no_copy_of_the_library_on_executors(tmp_path):
    packed = cloudpickle.dumps([demand.best_periods, till_gaps.expected_shares])
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = "import pickle, sys, numpy; print(pickle.load(sys.stdin.buffer)[0](numpy.array([1, 1, 9, 9]), 0.1, 1))"
    done = subprocess.run([sys.executable, "-c", code], input=packed, capture_output=True, cwd=tmp_path, env=environment, timeout=60)
    assert done.stdout.split() == b"[0, 2]".split(), done.stderr
