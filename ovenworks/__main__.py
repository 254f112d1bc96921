"""Command line for the shop's jobs.

    python -m ovenworks etl --input RAW_DIR --output STORED_DIR [--format parquet|csv] [--option NAME=TEXT ...]
    python -m ovenworks analysis --input STORED_DIR
    python -m ovenworks incremental --input RAW_DIR --root LOAD_DIR
    python -m ovenworks stream NAME --landing DIR --catalog RAW_DIR --output DIR [--every "1 minute"]
    python -m ovenworks query NAME --input RAW_DIR [--limit 20]
    python -m ovenworks query NAME --stored STORED_DIR [--limit 20]

A report over ``--stored`` reads the fact that the ETL job stored (only the columns the report
needs, and only the partitions it filters on) instead of cleaning and joining the raw tables
again.  ``RAW_DIR`` holds the raw tables as ``<table>.parquet`` (or ``<table>.csv`` with a
header line for ``--format csv``).  The session is taken from ``spark-submit`` when run there,
or built locally with the recommended settings.
"""

from __future__ import annotations

import argparse
import sys

from ovenworks.operators import reports
from ovenworks.plans import etl, incremental, jobs
from ovenworks.session import build_session
from ovenworks.sources.raw import read_raw_tables
from ovenworks.sources.stored_fact import read_stored_fact
from ovenworks.streaming.start import STREAMS, start_stream

# Reports that take the sales fact, so they can run over a stored fact directly.
FACT_REPORTS = {
    name: getattr(reports, name)
    for name in (
        "units_by_product", "revenue_by_category", "monthly_revenue", "top_ingredients", "ingredient_units",
        "revenue_by_size", "revenue_by_pizza_type", "revenue_by_category_month", "category_size_pivot",
        "revenue_rollup", "size_mix_by_type", "best_seller_per_category", "product_share_of_category",
        "top_products_per_month", "approx_heavy_products", "daily_revenue", "hourly_sales_profile",
        "weekday_hour_heatmap", "average_order_value_by_month", "busiest_days", "cumulative_daily_revenue",
        "month_over_month_growth", "revenue_anomaly_days", "order_revenue", "approx_distinct_orders_by_day",
        "peak_hour_per_weekday", "category_share_by_month", "basket_size_by_hour",
    )
}


def main(argv: list[str] | None = None) -> int:
    """Parses the command line and runs one job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="ovenworks")
    sub = parser.add_subparsers(dest="command", required=True)
    p_etl = sub.add_parser("etl", help="clean the raw tables and store the sales fact")
    p_etl.add_argument("--input", required=True)
    p_etl.add_argument("--output", required=True)
    p_etl.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p_etl.add_argument("--option", action="append", default=[], metavar="NAME=TEXT", help="CSV reader option, such as encoding=latin1")
    p_an = sub.add_parser("analysis", help="the four reports of a stored fact")
    p_an.add_argument("--input", required=True)
    p_inc = sub.add_parser("incremental", help="load newly landed raw rows into a stored fact")
    p_inc.add_argument("--input", required=True)
    p_inc.add_argument("--root", required=True)
    p_str = sub.add_parser("stream", help="maintain a table as raw rows land")
    p_str.add_argument("name", choices=STREAMS)
    p_str.add_argument("--landing", required=True)
    p_str.add_argument("--catalog", required=True)
    p_str.add_argument("--output", required=True)
    p_str.add_argument("--every", metavar="INTERVAL", help="run until stopped, looking for new rows this often")
    p_sql = sub.add_parser("sql", help="run SQL over a stored fact, which it sees as sales_fact, and show the result")
    p_sql.add_argument("sql")
    p_sql.add_argument("--stored", required=True)
    p_sql.add_argument("--value", action="append", default=[], metavar="NAME=TEXT", help="bind a value to :NAME")
    p_q = sub.add_parser("query", help="run one named report over raw tables or a stored fact and show it")
    p_q.add_argument("name")
    source = p_q.add_mutually_exclusive_group(required=True)
    source.add_argument("--input")
    source.add_argument("--stored")
    p_q.add_argument("--limit", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"ovenworks-{args.command}")
    if args.command == "etl":
        if args.format == "csv":
            options = dict(o.split("=", 1) for o in args.option)
            result = etl.run_sales_etl_from_csv(spark, args.input, args.output, **options)
        else:
            result = etl.run_sales_etl(spark, read_raw_tables(spark, args.input), args.output)
        for title, rows in (("raw order lines", result.raw_profile), ("stored fact", result.fact_profile)):
            print(f"profile of the {title}:")
            for row in rows:
                print("  ", row.asDict())
        print("preview:")
        for row in result.preview:
            print("  ", row.asDict())
    elif args.command == "analysis":
        reports = etl.run_sales_analysis(spark, args.input).orderBy("report", "position").cache()
        reports.show(reports.count(), truncate=False)
    elif args.command == "incremental":
        stored = incremental.run_incremental_load(spark, read_raw_tables(spark, args.input), args.root)
        print("stored rows:", stored.count())
    elif args.command == "stream":
        trigger = {"processingTime": args.every} if args.every else None
        start_stream(spark, args.name, args.landing, args.catalog, args.output, trigger).awaitTermination()
    elif args.command == "sql":
        values = dict(v.split("=", 1) for v in args.value)
        result = etl.query_stored_fact(spark, args.stored, args.sql, **values).cache()
        result.show(result.count(), truncate=False)
    elif args.stored:
        report = FACT_REPORTS.get(args.name)
        if report is None:
            parser.error(f"{args.name} is not a report over the sales fact: {', '.join(sorted(FACT_REPORTS))}")
        report(read_stored_fact(spark, args.stored)).show(args.limit, truncate=False)
    else:
        query = getattr(jobs, args.name, None)
        if query is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name}")
        query(spark, args.input).show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
