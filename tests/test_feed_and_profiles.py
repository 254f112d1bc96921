"""Feed checks, profiles, quarantine tables and the preview against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ovenworks.operators import cleaning, feed, profiling
from ovenworks.plans import jobs, tables
from tests.compare import assert_same_rows

CASES = [
    (jobs.duplicate_order_lines, feed.DUPLICATE_ORDER_LINES_SQL),
    (jobs.conflicting_order_headers, feed.CONFLICTING_ORDER_HEADERS_SQL),
    (jobs.latest_order_lines, feed.LATEST_ORDER_LINES_SQL),
    (jobs.latest_orders, feed.LATEST_ORDERS_SQL),
    (jobs.late_arrivals, feed.LATE_ARRIVALS_SQL),
    (jobs.arrival_lag_by_day, feed.ARRIVAL_LAG_BY_DAY_SQL),
    (jobs.unknown_product_ids, feed.UNKNOWN_PRODUCT_IDS_SQL),
    (jobs.orders_without_lines, feed.ORDERS_WITHOUT_LINES_SQL),
    (jobs.catalog_price_conflicts, feed.CATALOG_PRICE_CONFLICTS_SQL),
    (jobs.ingredient_vocabulary, feed.INGREDIENT_VOCABULARY_SQL),
    (jobs.name_collisions, feed.NAME_COLLISIONS_SQL),
    (jobs.quarantine_order_lines, cleaning.QUARANTINE_ORDER_LINES_SQL),
    (jobs.quarantine_orders, cleaning.QUARANTINE_ORDERS_SQL),
    (jobs.quarantine_products, cleaning.QUARANTINE_PRODUCTS_SQL),
    (jobs.profile_raw_order_lines, profiling.PROFILE_RAW_ORDER_LINES_SQL),
    (jobs.profile_sales_fact, profiling.PROFILE_SALES_FACT_SQL),
    (jobs.preview_fact_rows, profiling.PREVIEW_FACT_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, any_data_dir, query, sql):
    assert_same_rows(query(spark, any_data_dir), any_data_dir, sql)


def test_quarantine_and_clean_rows_partition_distinct_rows(spark, data_dir):
    raw = jobs.read_raw_tables(spark, data_dir)
    for table, frame, clean in [
        ("order_details", raw.order_lines, cleaning.clean_order_details(raw.order_lines)),
        ("pizza_orders", raw.orders, cleaning.clean_orders(raw.orders)),
        ("pizzas", raw.products, cleaning.clean_products(raw.products)),
    ]:
        spec = cleaning.TABLE_RULES[table]
        distinct = frame.select(*spec.columns).distinct().count()
        rejected = cleaning.rejected_rows(frame, table).count()
        assert rejected + clean.count() == distinct


def test_upsert_is_idempotent_and_order_independent(spark, data_dir, scratch_dir):
    raw = jobs.read_raw_tables(spark, data_dir).order_lines
    values = ["order_id", "pizza_id", "quantity"]
    once = feed.merge_latest(None, raw, "order_details_id", values)
    late, early = raw.where("received_at >= '2015-07-01'"), raw.where("received_at < '2015-07-01'")
    in_batches = feed.merge_latest(feed.merge_latest(None, late, "order_details_id", values), early, "order_details_id", values)
    again = feed.merge_latest(once, raw, "order_details_id", values)
    assert sorted(once.collect()) == sorted(in_batches.collect()) == sorted(again.collect())


def test_validate_raw_schemas_reports_declared_columns(spark, data_dir):
    rows = {(r.table_name, r.column_name): r for r in jobs.validate_raw_schemas(spark, data_dir).collect()}
    assert len(rows) == 15
    assert all(r.ok for r in rows.values())
    assert rows[("order_details", "order_details_id")].null_count == 0


def test_validate_reports_missing_and_mistyped_columns(spark):
    from ovenworks.operators.validation import validate_table

    df = spark.createDataFrame([(1, None), (2, "x")], "order_id int, date string")
    got = {
        r.column_name: r
        for r in validate_table(df, "pizza_orders", [("order_id", "bigint"), ("date", "string"), ("time", "string")]).collect()
    }
    assert got["order_id"].found_type == "int" and got["order_id"].ok is False
    assert got["date"].null_count == 1 and got["date"].ok is True
    assert got["time"].found_type is None and got["time"].null_count is None and got["time"].ok is False


def test_keyed_table_merges_in_any_batches(spark, data_dir, scratch_dir):
    lines = jobs.read_raw_tables(spark, data_dir).order_lines
    values = ["order_id", "pizza_id", "quantity"]
    expected = sorted(feed.merge_latest(None, lines, "order_details_id", values).collect())
    stored = None
    for n, part in enumerate((2, 0, 1, 0)):
        batch = lines.where(F.pmod(F.xxhash64("received_at", "quantity"), F.lit(3)) == part)
        result = tables.upsert_latest(spark, stored, batch, "order_details_id", values, f"{scratch_dir}/table-{n}")
        stored = f"{scratch_dir}/table-{n}"
    assert sorted(result.collect()) == expected
    with pytest.raises(AnalysisException):
        tables.upsert_latest(spark, None, lines, "order_details_id", values, stored)
