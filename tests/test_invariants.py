"""Laws the reports obey: totals agree, shares sum to one, results ignore partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ovenworks.operators import cleaning, reports
from ovenworks.operators.fact import fact_from_raw
from ovenworks.sources.raw import read_raw_tables


def test_report_totals_agree(spark, any_data_dir):
    fact = fact_from_raw(read_raw_tables(spark, any_data_dir))
    total_units = fact.agg(F.sum("quantity")).first()[0]
    total_revenue = fact.agg(F.sum(F.col("total_price").cast("decimal(38,12)"))).first()[0]
    by_category = sum(r.revenue for r in reports.revenue_by_category(fact).collect())
    by_month = sum(r.monthly_revenue for r in reports.monthly_revenue(fact).collect())
    assert math.isclose(by_category, float(total_revenue), abs_tol=1e-4)
    assert math.isclose(by_month, float(total_revenue), abs_tol=1e-4)
    assert sum(r.total_sold for r in reports.units_by_product(fact).collect()) == total_units
    rollup = reports.revenue_rollup(fact).collect()
    grand = [r for r in rollup if r.level == "total"]
    assert len(grand) == 1 and grand[0].units == total_units
    for cat in {r.category for r in rollup if r.level == "category"}:
        detail = [r for r in rollup if r.level == "category_size" and r.category == cat]
        sub = [r for r in rollup if r.level == "category" and r.category == cat][0]
        assert sub.units == sum(r.units for r in detail)
        assert math.isclose(sub.revenue, sum(r.revenue for r in detail), abs_tol=1e-4)


def test_shares_sum_to_one(spark, data_dir):
    fact = fact_from_raw(read_raw_tables(spark, data_dir))
    orders = reports.order_revenue(fact)
    assert math.isclose(sum(r.share for r in reports.order_size_distribution(orders).collect()), 1.0)
    per_type = {}
    for r in reports.size_mix_by_type(fact).collect():
        per_type[r.pizza_type_id] = per_type.get(r.pizza_type_id, 0.0) + r.share
    assert all(math.isclose(v, 1.0) for v in per_type.values())
    per_category = {}
    for r in reports.product_share_of_category(fact).collect():
        per_category[r.category] = per_category.get(r.category, 0.0) + r.share
    assert all(math.isclose(v, 1.0) for v in per_category.values())


def test_money_totals_do_not_depend_on_partitioning(spark, data_dir):
    raw = read_raw_tables(spark, data_dir)
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        shuffled = raw._replace(order_lines=raw.order_lines.repartition(int(partitions) + 2))
        results.append(sorted(reports.revenue_by_category(fact_from_raw(shuffled)).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]


def test_cleaning_counts_only_shrink(spark, any_data_dir):
    for r in cleaning.cleaning_summary(read_raw_tables(spark, any_data_dir)).collect():
        assert r.raw_rows >= r.distinct_rows >= r.complete_rows >= r.clean_rows >= 0


def test_zero_totals_give_undefined_ratios_not_errors(spark):
    # Made-up fact rows: category "free" sells only zero-priced items; January earns nothing.
    import datetime as dt

    rows = [
        (1, dt.date(2015, 1, 5), "free", "f_s", 0.0, 2),
        (2, dt.date(2015, 1, 12), "free", "f_s", 0.0, 1),
        (3, dt.date(2015, 2, 2), "paid", "p_s", 10.0, 1),
        (4, dt.date(2015, 2, 9), "paid", "p_s", 10.0, 1),
    ]
    fact = spark.createDataFrame(rows, "order_id long, order_date date, category string, pizza_id string, price double, quantity int")
    fact = fact.withColumn("total_price", F.col("price") * F.col("quantity"))
    shares = {r.pizza_id: r.share for r in reports.product_share_of_category(fact).collect()}
    assert shares == {"f_s": None, "p_s": 1.0}
    growth = {(r.year, r.month): r.growth for r in reports.month_over_month_growth(fact).collect()}
    assert growth == {(2015, 1): None, (2015, 2): None}
    assert reports.revenue_anomaly_days(fact).count() == 0
    months = {(r.month, r.category): r.share for r in reports.category_share_by_month(fact).collect()}
    assert months == {(1, "free"): None, (2, "paid"): 1.0}


def test_running_total_carries_over_years(spark):
    # Made-up daily sales across three years, with several rows on one day.
    import datetime as dt

    rows = [
        (dt.date(2014, 12, 30), 1.25), (dt.date(2014, 12, 31), 2.5), (dt.date(2015, 1, 1), 10.0),
        (dt.date(2015, 1, 1), 0.75), (dt.date(2015, 6, 1), 3.0), (dt.date(2016, 1, 2), 4.0),
    ]
    fact = spark.createDataFrame(rows, "order_date date, total_price double")
    got = [(r.order_date, r.revenue, r.cumulative_revenue) for r in reports.cumulative_daily_revenue(fact).orderBy("order_date").collect()]
    assert got == [
        (dt.date(2014, 12, 30), 1.25, 1.25),
        (dt.date(2014, 12, 31), 2.5, 3.75),
        (dt.date(2015, 1, 1), 10.75, 14.5),
        (dt.date(2015, 6, 1), 3.0, 17.5),
        (dt.date(2016, 1, 2), 4.0, 21.5),
    ]
