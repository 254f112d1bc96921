"""Plan shapes: pushed filters, pruned scans, broadcast catalogue joins, top-k without a sort,
and no Python functions or Cartesian products anywhere."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from ovenworks.operators import generic
from ovenworks.plans import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    ["build_sales_fact", "units_by_product", "revenue_by_category", "top_ingredients", "order_revenue",
     "late_arrivals", "product_type_pairs", "cleaning_summary", "parse_till_csv", "profile_sales_fact"],
)
def test_no_python_or_cartesian(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_filters_reach_the_scan_and_catalogue_is_broadcast(spark, data_dir):
    text = plan_text(jobs.build_sales_fact(spark, data_dir))
    assert "PushedFilters: [IsNotNull(order_details_id), IsNotNull(order_id), IsNotNull(pizza_id), IsNotNull(quantity), GreaterThanOrEqual(quantity,1), LessThanOrEqual(quantity,100)]" in text
    assert text.count("BroadcastHashJoin") >= 2


def test_stored_fact_reports_read_only_needed_columns(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/stored"
    jobs.etl.run_sales_etl(spark, jobs.read_raw_tables(spark, data_dir), out)
    stored = jobs.etl.read_stored_fact(spark, out)
    text = plan_text(jobs.reports.revenue_by_category(stored))
    assert "ReadSchema: struct<category:string,total_price:double>" in text


def test_top_k_is_not_a_full_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_ingredients(spark, data_dir))


def test_month_read_prunes_partitions(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/stored"
    jobs.etl.run_sales_etl(spark, jobs.read_raw_tables(spark, data_dir), out)
    text = plan_text(jobs.read_fact_month(spark, out, 2015, 12))
    assert "PartitionFilters: [isnotnull(year" in text and "(month" in text


def test_sql_over_view_binds_parameters(spark):
    df = spark.createDataFrame([("a", 1), ("b", 5)], "label string, n int")
    out = generic.sql_over_view(spark, df, "sales_fact_view", "SELECT label FROM sales_fact_view WHERE n > :m", m=2)
    assert [r.label for r in out.collect()] == ["b"]


def test_hot_order_is_split_by_adaptive_skew_join(spark):
    # Made-up feed: order 1 holds a third of all lines; two products, two line copies of each
    # hundredth line (re-deliveries).
    import datetime as dt

    from ovenworks.operators.fact import fact_from_raw
    from ovenworks.sources.raw import RawTables

    n = 3000
    landed = dt.datetime(2015, 1, 2, 12)
    line_rows = [(i, 1 if i % 3 == 0 else i + 1, "p_s" if i % 2 else " P_M ", 1, landed) for i in range(n)]
    line_rows += line_rows[::100]
    lines = spark.createDataFrame(line_rows, "order_details_id long, order_id long, pizza_id string, quantity int, received_at timestamp")
    order_rows = [(i, "2015-01-02", "12:00:00", landed) for i in range(1, n + 1)]
    orders = spark.createDataFrame(order_rows, "order_id long, date string, time string, received_at timestamp")
    types = spark.createDataFrame([("p", "the p pizza", "classic", "a, b")], "pizza_type_id string, name string, category string, ingredients string")
    products = spark.createDataFrame(
        [("p_s", "p", "s", "10"), ("p_m", "p", "m", "12")], "pizza_id string, pizza_type_id string, size string, price string"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        # At these toy sizes coalescing would merge every partition before skew is judged.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        per_order = fact_from_raw(RawTables(lines, orders, types, products)).groupBy("order_id").count()
        rows = {r.order_id: r["count"] for r in per_order.collect()}
        assert rows[1] == n // 3 and sum(rows.values()) == n
        text = plan_text(per_order)
        assert "CartesianProduct" not in text
        assert "SortMergeJoin(skew=true)" in text
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
