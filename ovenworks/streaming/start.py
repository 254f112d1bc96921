"""Starts a streaming query by name on folders where raw rows land."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ovenworks.model import (
    ORDER_HEADERS,
    ORDER_HEADERS_SCHEMA,
    ORDER_LINES,
    ORDER_LINES_SCHEMA,
    PRODUCT_TYPES,
    PRODUCTS,
    TILL_CSV_LINES,
    TILL_CSV_LINES_SCHEMA,
)
from ovenworks.sources.raw import read_table
from ovenworks.streaming import pipelines as sp
from ovenworks.streaming.bounded import append_bounded_fact

#: What each stream maintains.
STREAMS = {
    "sales-fact": "the sales fact, partitioned by year and month",
    "bounded-sales-fact": "the same with state for the last seven days only, and a mark on later matches",
    "unit-totals": "units sold per product display name",
    "first-versions": "the first received version of each order line",
    "late-lines": "order lines that land more than a day after their order",
    "hourly-revenue": "revenue per hour of order time",
    "till-lines": "typed order lines of till CSV files",
}


def start_stream(
    spark: SparkSession, name: str, landing: str, catalog_dir: str, output: str, trigger: dict | None = None
):
    """Starts one of ``STREAMS`` and returns Spark's query object.

    ``landing`` holds one folder of Parquet files per raw table (``order_details``, ``pizza_orders``,
    ``detail_csv_lines``), ``catalog_dir`` the catalogue tables.  Results go to ``output/table`` and
    progress to ``output/checkpoint``, from which a later start goes on.  Hourly revenue keeps its
    finished and open windows in ``output/final`` and ``output/open``.
    """
    table, checkpoint = f"{output}/table", f"{output}/checkpoint"
    if name == "till-lines":
        files = sp.stream_table(spark, f"{landing}/{TILL_CSV_LINES}", TILL_CSV_LINES_SCHEMA)
        return sp.append_parsed(sp.till_csv_stream(files), table, checkpoint, trigger)
    lines = sp.stream_table(spark, f"{landing}/{ORDER_LINES}", ORDER_LINES_SCHEMA)
    if name == "first-versions":
        return sp.write_first_versions(sp.first_line_versions_stream(lines), table, checkpoint, trigger)
    orders = sp.stream_table(spark, f"{landing}/{ORDER_HEADERS}", ORDER_HEADERS_SCHEMA)
    if name == "late-lines":
        return sp.append_alerts(sp.late_line_alerts_stream(lines, orders), table, checkpoint, trigger)
    catalog = [read_table(spark, catalog_dir, table_name) for table_name in (PRODUCT_TYPES, PRODUCTS)]
    if name == "hourly-revenue":
        return sp.hourly_revenue_batches(sp.fact_with_arrival_stream(lines, orders, *catalog), output, trigger=trigger)
    if name == "bounded-sales-fact":
        return append_bounded_fact(lines, orders, *catalog, output, trigger=trigger)
    fact = sp.sales_fact_stream(lines, orders, *catalog)
    if name == "unit-totals":
        return sp.write_unit_totals(fact, table, checkpoint, trigger=trigger)
    if name == "sales-fact":
        return sp.append_fact(fact, table, checkpoint, trigger)
    raise ValueError(f"unknown stream {name}: {', '.join(STREAMS)}")
