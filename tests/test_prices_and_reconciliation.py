"""Price history, feed reconciliation, month closes and SQL over the stored fact."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ovenworks.operators import baskets, fact, prices, reports, settled
from ovenworks.plans import jobs
from ovenworks.sources.raw import read_raw_tables
from tests.compare import assert_same_rows


def test_price_history(spark, any_data_dir):
    assert_same_rows(jobs.price_history(spark, any_data_dir), any_data_dir, prices.PRICE_HISTORY_SQL)


def test_settled_fact_and_price_effects(spark, any_data_dir):
    stored = jobs.settled_sales_fact(spark, any_data_dir)
    assert_same_rows(stored, any_data_dir, settled.SETTLED_SALES_FACT_SQL)
    assert stored.count() == stored.select("order_details_id").distinct().count() > 0
    assert_same_rows(jobs.price_change_effect(spark, any_data_dir), any_data_dir, settled.PRICE_CHANGE_EFFECT_SQL)


def test_month_close_equals_the_fact_built_at_that_time(spark, any_data_dir):
    rows = {(r.year, r.month): r for r in jobs.month_close_restatement(spark, any_data_dir).collect()}
    raw = read_raw_tables(spark, any_data_dir)
    for month in (1, 6, 12):
        close = dt.datetime(2015 + month // 12, month % 12 + 1, 2, tzinfo=dt.timezone.utc)
        landed = F.col("received_at") < F.lit(close)
        then = fact.fact_from_raw(raw._replace(order_lines=raw.order_lines.where(landed), orders=raw.orders.where(landed)))
        own = then.where(F.month("order_timestamp") == month).agg(F.count("*").alias("n"), F.sum("total_price").alias("s")).first()
        assert rows[2015, month].lines_at_close == own.n <= rows[2015, month].lines_now
        assert rows[2015, month].revenue_at_close == pytest.approx(own.s or 0)


def test_month_close_groups_raw_lines_once(spark, data_dir):
    plan = jobs.month_close_restatement(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    # In the tasks that read them, then over all.
    assert plan.count("HashAggregate(keys=[order_details_id") == 2


def test_basket_sizes_hold_no_orders_in_memory(spark, data_dir):
    plan = jobs.basket_size_by_hour(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "basket_size" in plan and not re.search(r"Aggregate\(keys=\[[^\]]*order_timestamp", plan)


def test_sql_over_the_stored_fact(spark, data_dir):
    sold = {r.pizza_type_id: r for r in jobs.stored_fact_sql(spark, data_dir).collect()}
    rows = [r for r in jobs.build_sales_fact(spark, data_dir).collect() if "mozzarella" in r.ingredient_list]
    assert sold.keys() == {r.pizza_type_id for r in rows} and sold
    for key, r in sold.items():
        own = [x for x in rows if x.pizza_type_id == key]
        assert (r.orders, r.units) == (len({x.order_id for x in own}), sum(x.quantity for x in own))
        assert (r.first_sold, r.last_sold) == (min(x.order_date for x in own), max(x.order_date for x in own))
    assert jobs.stored_fact_sql(spark, data_dir, ingredient="' OR 1=1 --").count() == 0


def test_sample_keeps_its_bound_for_every_seed(spark):
    orders = spark.range(24_000).selectExpr(
        "id AS order_id", "timestamp'2015-01-05 12:00:00' + make_interval(0, id % 2) AS order_timestamp"
    ).cache()
    for seed in range(12):
        sample = reports.stratified_order_sample(orders, seed=seed)
        counts = [r["count"] for r in sample.groupBy(F.month("order_timestamp")).count().collect()]
        assert len(counts) == 2 and all(96 <= n <= 144 for n in counts)
        assert sample.exceptAll(reports.stratified_order_sample(orders.repartition(3), seed=seed)).count() == 0


@pytest.mark.parametrize(
    "report", [baskets.product_type_pairs, reports.month_over_month_growth, reports.cumulative_daily_revenue]
)
def test_reports_join_lines_and_orders_once(spark, data_dir, report):
    plan = report(jobs.build_sales_fact(spark, data_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("order_details_id") and plan.count("Join Inner") == 3
