"""Each report, the cleaning and the fact against its reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from ovenworks.operators import cleaning, fact, reports
from ovenworks.plans import jobs
from tests.compare import assert_same_rows

UNORDERED = [
    (jobs.clean_order_details, cleaning.CLEAN_ORDER_DETAILS_SQL),
    (jobs.clean_orders, cleaning.CLEAN_ORDERS_SQL),
    (jobs.clean_product_types, cleaning.CLEAN_PRODUCT_TYPES_SQL),
    (jobs.clean_products, cleaning.CLEAN_PRODUCTS_SQL),
    (jobs.cleaning_summary, cleaning.CLEANING_SUMMARY_SQL),
    (jobs.build_sales_fact, fact.BUILD_SALES_FACT_SQL),
    (jobs.product_catalog, fact.PRODUCT_CATALOG_SQL),
    (jobs.unmatched_order_lines, fact.UNMATCHED_ORDER_LINES_SQL),
    (jobs.products_never_sold, reports.PRODUCTS_NEVER_SOLD_SQL),
    (jobs.ingredient_units, reports.INGREDIENT_UNITS_SQL),
    (jobs.revenue_by_size, reports.REVENUE_BY_SIZE_SQL),
    (jobs.revenue_by_pizza_type, reports.REVENUE_BY_PIZZA_TYPE_SQL),
    (jobs.revenue_by_category_month, reports.REVENUE_BY_CATEGORY_MONTH_SQL),
    (jobs.category_size_pivot, reports.CATEGORY_SIZE_PIVOT_SQL),
    (jobs.revenue_rollup, reports.REVENUE_ROLLUP_SQL),
    (jobs.size_mix_by_type, reports.SIZE_MIX_BY_TYPE_SQL),
    (jobs.best_seller_per_category, reports.BEST_SELLER_PER_CATEGORY_SQL),
    (jobs.product_share_of_category, reports.PRODUCT_SHARE_OF_CATEGORY_SQL),
    (jobs.top_products_per_month, reports.TOP_PRODUCTS_PER_MONTH_SQL),
    (jobs.approx_heavy_products, reports.APPROX_HEAVY_PRODUCTS_SQL),
    (jobs.daily_revenue, reports.DAILY_REVENUE_SQL),
    (jobs.approx_distinct_orders_by_day, reports.APPROX_DISTINCT_ORDERS_BY_DAY_SQL),
    (jobs.hourly_sales_profile, reports.HOURLY_SALES_PROFILE_SQL),
    (jobs.weekday_hour_heatmap, reports.WEEKDAY_HOUR_HEATMAP_SQL),
    (jobs.average_order_value_by_month, reports.AVERAGE_ORDER_VALUE_BY_MONTH_SQL),
    (jobs.cumulative_daily_revenue, reports.CUMULATIVE_DAILY_REVENUE_SQL),
    (jobs.month_over_month_growth, reports.MONTH_OVER_MONTH_GROWTH_SQL),
    (jobs.revenue_anomaly_days, reports.REVENUE_ANOMALY_DAYS_SQL),
    (jobs.order_revenue, reports.ORDER_REVENUE_SQL),
    (jobs.order_size_distribution, reports.ORDER_SIZE_DISTRIBUTION_SQL),
    (jobs.catering_orders, reports.CATERING_ORDERS_SQL),
    (jobs.peak_hour_per_weekday, reports.PEAK_HOUR_PER_WEEKDAY_SQL),
    (jobs.category_share_by_month, reports.CATEGORY_SHARE_BY_MONTH_SQL),
    (jobs.basket_size_by_hour, reports.BASKET_SIZE_BY_HOUR_SQL),
]

ORDERED = [
    (jobs.units_by_product, reports.UNITS_BY_PRODUCT_SQL),
    (jobs.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    (jobs.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    (jobs.top_ingredients, reports.TOP_INGREDIENTS_SQL),
    (jobs.busiest_days, reports.BUSIEST_DAYS_SQL),
]


@pytest.mark.parametrize("query,sql", UNORDERED, ids=[q.__name__ for q, _ in UNORDERED])
def test_matches_reference_sql(spark, any_data_dir, query, sql):
    assert_same_rows(query(spark, any_data_dir), any_data_dir, sql)


@pytest.mark.parametrize("query,sql", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_matches_reference_sql_in_order(spark, any_data_dir, query, sql):
    assert_same_rows(query(spark, any_data_dir), any_data_dir, sql, ordered=True)
