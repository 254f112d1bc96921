"""Approximate quantiles, the repeatable sample and the analysis table."""

from __future__ import annotations

import math

from ovenworks.operators import reports
from ovenworks.plans import etl, jobs
from tests.compare import assert_same_rows


def test_quantiles_are_values_of_the_month_within_rank_tolerance(spark, data_dir):
    orders = jobs.order_revenue(spark, data_dir)
    by_month = {}
    for r in orders.collect():
        by_month.setdefault((r.order_timestamp.year, r.order_timestamp.month), []).append(r.revenue)
    got = reports.approx_order_value_quantiles(orders).collect()
    assert {(r.year, r.month) for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[(r.year, r.month)])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_repeatable_unchanged_and_near_its_rate(spark, data_dir):
    orders = jobs.order_revenue(spark, data_dir)
    first = sorted(reports.stratified_order_sample(orders, 0.1, seed=7).collect())
    again = sorted(reports.stratified_order_sample(orders.repartition(3), 0.1, seed=7).collect())
    other = sorted(reports.stratified_order_sample(orders, 0.1, seed=8).collect())
    assert first == again
    assert first != other
    all_rows = set(orders.collect())
    assert set(first) <= all_rows and len(set(first)) == len(first)
    n = len(all_rows)
    assert abs(len(first) - 0.1 * n) < 4 * math.sqrt(n * 0.1 * 0.9)


def test_analysis_table_matches_reference_sql(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/stored"
    etl.run_sales_etl(spark, jobs.read_raw_tables(spark, data_dir), out)
    assert_same_rows(etl.run_sales_analysis(spark, out), data_dir, etl.SALES_ANALYSIS_SQL)


def test_distinct_orders_sketch_option_is_close_to_exact(spark, data_dir):
    fact = jobs._fact(spark, data_dir)
    exact = {r.order_date: r.orders_estimate for r in reports.approx_distinct_orders_by_day(fact).collect()}
    sketch = {r.order_date: r.orders_estimate for r in reports.approx_distinct_orders_by_day(fact, 0.01).collect()}
    assert exact.keys() == sketch.keys()
    assert all(abs(sketch[d] - exact[d]) <= 0.1 * exact[d] for d in exact)
