"""One entry point per job or report: ``fn(spark, base_dir) -> DataFrame``.

``base_dir`` holds the raw tables as ``<base_dir>/<table>.parquet``.  Each entry point reads
what it needs with the declared schemas, runs the library's operators and returns a lazy
DataFrame; jobs that store tables (ETL runs, quarantine, upserts) write under the session's
shared checkpoint folder and return the stored table read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ovenworks.model import DEFAULT_RULES, ORDER_HEADERS, ORDER_LINES, PRODUCTS
from ovenworks.operators import (
    baskets,
    cleaning,
    demand,
    fact,
    feed,
    forecast,
    graph,
    margins,
    order_sequences,
    order_summaries,
    prices,
    profiling,
    reconciliation,
    reports,
    rule_trial,
    rush,
    settled,
    suggestions,
    till_gaps,
    validation,
)
from ovenworks.plans import etl, tables
from ovenworks.session import checkpoint_root, work_dir
from ovenworks.sources import till_csv, till_files
from ovenworks.sources.raw import read_raw_tables, read_table, read_till_csv_lines
from ovenworks.sources.stored_fact import read_fact_month, write_by_month
from ovenworks.streaming.pipelines import fact_with_arrival


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact.fact_from_raw(read_raw_tables(spark, base_dir))


def _clean(spark: SparkSession, base_dir: str) -> cleaning.CleanTables:
    return cleaning.clean_all_tables(read_raw_tables(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Cleaning and the fact


def clean_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean order lines (``order_details_id, order_id, pizza_id, quantity``) from the raw
    tables."""
    return cleaning.clean_order_details(read_raw_tables(spark, base_dir).order_lines)


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean order headers (``order_id, order_date, order_time, order_timestamp``) from the raw
    tables."""
    return cleaning.clean_orders(read_raw_tables(spark, base_dir).orders)


def clean_product_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: clean product types: ``pizza_type_id, name,
    category, ingredient_list``."""
    return cleaning.clean_product_types(read_raw_tables(spark, base_dir).product_types)


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: clean products: ``pizza_id, pizza_type_id, size,
    price`` with allowed sizes and prices."""
    return cleaning.clean_products(read_raw_tables(spark, base_dir).products)


def cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: row counts per raw table and cleaning stage, one
    row per table."""
    return cleaning.cleaning_summary(read_raw_tables(spark, base_dir))


def build_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The denormalised sales fact: clean order lines joined to their orders, products and
    product types."""
    return _fact(spark, base_dir)


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: clean products with their type's name, category
    and ingredients (inner join)."""
    clean = _clean(spark, base_dir)
    return fact.product_catalog(clean.products, clean.product_types)


def unmatched_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: clean order lines that produce no fact row, with
    the first join that loses them."""
    return fact.unmatched_order_lines(_clean(spark, base_dir))


def products_never_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue products (clean products with a clean type) whose product id is on no sales
    fact row."""
    clean = _clean(spark, base_dir)
    catalog = fact.product_catalog(clean.products, clean.product_types)
    return reports.products_never_sold(catalog, fact.fact_from_clean(clean))


# ---------------------------------------------------------------------------------------------
# Reports over the fact


def units_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: units per display name across sizes (names equal
    after stripping merge), fewest first."""
    return reports.units_by_product(_fact(spark, base_dir))


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: revenue per category, largest first, ties by
    category."""
    return reports.revenue_by_category(_fact(spark, base_dir))


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: revenue per month of the year (years merged) in
    calendar order, as ``Jan`` ... ``Dec``."""
    return reports.monthly_revenue(_fact(spark, base_dir))


def top_ingredients(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: the ``k`` most frequent ingredients over fact
    rows, not weighted by quantity."""
    return reports.top_ingredients(_fact(spark, base_dir))


def ingredient_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: units sold per ingredient, each occurrence
    weighted by its line's quantity."""
    return reports.ingredient_units(_fact(spark, base_dir))


def revenue_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: lines, units and revenue per product size."""
    return reports.revenue_by_size(_fact(spark, base_dir))


def revenue_by_pizza_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: lines, units and revenue per product type with
    its name and category."""
    return reports.revenue_by_pizza_type(_fact(spark, base_dir))


def revenue_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: units and revenue per category and calendar
    month."""
    return reports.revenue_by_category_month(_fact(spark, base_dir))


def category_size_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: revenue per category with one column per size
    (0.0 where none) and the total."""
    return reports.category_size_pivot(_fact(spark, base_dir))


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: revenue and units by category and size, with
    category subtotals and a grand total."""
    return reports.revenue_rollup(_fact(spark, base_dir))


def size_mix_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: each product type's units per size and the
    size's share of the type's units."""
    return reports.size_mix_by_type(_fact(spark, base_dir))


def best_seller_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: the type with the most units in each category
    (ties by type id) and its unit share."""
    return reports.best_seller_per_category(_fact(spark, base_dir))


def product_share_of_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: products ranked by revenue within their
    category, with their share of it."""
    return reports.product_share_of_category(_fact(spark, base_dir))


def top_products_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: the ``k`` products with the highest revenue in
    each month (ties by product id)."""
    return reports.top_products_per_month(_fact(spark, base_dir))


def approx_heavy_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: products holding at least ``min_share`` of all
    fact rows, with their line counts."""
    return reports.approx_heavy_products(_fact(spark, base_dir))


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: distinct orders, units and revenue per order
    date (dates without sales are absent)."""
    return reports.daily_revenue(_fact(spark, base_dir))


def hourly_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: distinct orders, units and revenue per hour of
    the day, all dates together."""
    return reports.hourly_sales_profile(_fact(spark, base_dir))


def weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: distinct orders and revenue per weekday (1 =
    Monday) and hour of the day."""
    return reports.weekday_hour_heatmap(_fact(spark, base_dir))


def average_order_value_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: distinct orders, revenue and revenue per order
    for each calendar month."""
    return reports.average_order_value_by_month(_fact(spark, base_dir))


def busiest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: the ``k`` dates with the most orders (ties by
    date), ranked 1 to ``k``."""
    return reports.busiest_days(_fact(spark, base_dir))


def cumulative_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: each date's revenue and the running total since
    the first sales day."""
    return reports.cumulative_daily_revenue(_fact(spark, base_dir))


def month_over_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: each month's revenue against the immediately
    preceding calendar month."""
    return reports.month_over_month_growth(_fact(spark, base_dir))


def revenue_anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: dates whose revenue lies more than ``threshold``
    population deviations from their weekday's mean daily revenue."""
    return reports.revenue_anomaly_days(_fact(spark, base_dir))


def approx_distinct_orders_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: distinct orders per date: exact by default, or a
    HyperLogLog++ estimate."""
    return reports.approx_distinct_orders_by_day(_fact(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Order-level reports


def order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: one row per (order_id, order_timestamp): lines,
    units and revenue."""
    return reports.order_revenue(_fact(spark, base_dir))


def order_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: how many orders hold each number of units, and
    their share of all orders."""
    return reports.order_size_distribution(order_revenue(spark, base_dir))


def catering_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: orders of at least ``min_units`` units, with
    their lines, units and revenue."""
    return reports.catering_orders(order_revenue(spark, base_dir))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: per calendar month: order count and approximate
    revenue quantiles of its orders."""
    return reports.approx_order_value_quantiles(order_revenue(spark, base_dir))


def stratified_order_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: a repeatable Bernoulli sample of orders: each
    row is kept with probability ``fraction``."""
    return reports.stratified_order_sample(order_revenue(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Profiles and preview


def profile_raw_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: profile of the uncleaned order lines, duplicates
    included (landing time not profiled)."""
    return profiling.profile_raw_order_lines(read_raw_tables(spark, base_dir).order_lines)


def profile_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: profile of the fact's numeric and text columns
    (dates, times and lists are skipped)."""
    return profiling.profile_sales_fact(_fact(spark, base_dir))


def preview_fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: the first ``n`` rows in a repeatable order (a
    top-n, not a full sort)."""
    return profiling.preview_rows(_fact(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Feed checks


def duplicate_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: line ids delivered more than once; ``versions =
    1`` is a pure re-delivery."""
    return feed.duplicate_order_lines(read_raw_tables(spark, base_dir).order_lines)


def conflicting_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: order ids delivered with two or more different
    (date, time) pairs, as read."""
    return feed.conflicting_order_headers(read_raw_tables(spark, base_dir).orders)


def latest_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts all raw order lines into a new keyed table by line id and returns it: each id
    keeps its latest received version."""
    raw = read_raw_tables(spark, base_dir).order_lines
    values = ["order_id", "pizza_id", "quantity"]
    return tables.upsert_latest(spark, None, raw, "order_details_id", values, work_dir(spark, "latest_order_lines"))


def latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts all raw order headers into a new keyed table by order id and returns it: each
    order keeps its latest received version."""
    raw = read_raw_tables(spark, base_dir).orders
    return tables.upsert_latest(spark, None, raw, "order_id", ["date", "time"], work_dir(spark, "latest_orders"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: raw order lines that landed more than
    ``max_delay_hours`` after their order (copies kept)."""
    raw = read_raw_tables(spark, base_dir)
    return feed.late_arrivals(raw.order_lines, cleaning.clean_orders(raw.orders))


def arrival_lag_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: per order date: raw lines, late lines and the
    largest delay in hours."""
    raw = read_raw_tables(spark, base_dir)
    return feed.arrival_lag_by_day(raw.order_lines, cleaning.clean_orders(raw.orders))


def unknown_product_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: normalised product ids of raw order lines that
    match no clean product."""
    raw = read_raw_tables(spark, base_dir)
    return feed.unknown_product_ids(raw.order_lines, cleaning.clean_products(raw.products))


def unknown_product_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: which catalogue product was probably meant by each unknown
    product id."""
    return suggestions.product_suggestions(unknown_product_ids(spark, base_dir), read_raw_tables(spark, base_dir).products)


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: clean orders whose id is on no clean order line."""
    raw = read_raw_tables(spark, base_dir)
    return feed.orders_without_lines(cleaning.clean_orders(raw.orders), cleaning.clean_order_details(raw.order_lines))


def catalog_price_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: product ids with two or more distinct clean
    prices (a product's prices are few)."""
    return feed.catalog_price_conflicts(cleaning.clean_products(read_raw_tables(spark, base_dir).products))


def ingredient_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: each distinct ingredient text, the distinct
    types using it and its occurrences."""
    return feed.ingredient_vocabulary(cleaning.clean_product_types(read_raw_tables(spark, base_dir).product_types))


def name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: display names shared by several types once the
    affixes are stripped."""
    return feed.name_collisions(cleaning.clean_product_types(read_raw_tables(spark, base_dir).product_types))


def validate_raw_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: declared versus found column types and NULL
    counts for every raw table."""
    return validation.validate_raw_schemas(spark, base_dir)


# ---------------------------------------------------------------------------------------------
# Quarantine tables


def quarantine_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the distinct raw order lines that cleaning rejects, with the first failing rule,
    to a new quarantine table and returns it."""
    raw = read_raw_tables(spark, base_dir).order_lines
    return tables.write_quarantine(spark, raw, ORDER_LINES, work_dir(spark, "quarantine/order_details"))


def quarantine_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the distinct raw order headers that cleaning rejects, with the first failing
    rule, to a new quarantine table and returns it."""
    raw = read_raw_tables(spark, base_dir).orders
    return tables.write_quarantine(spark, raw, ORDER_HEADERS, work_dir(spark, "quarantine/pizza_orders"))


def quarantine_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the distinct raw products that cleaning rejects, with the first failing rule, to
    a new quarantine table and returns it."""
    raw = read_raw_tables(spark, base_dir).products
    return tables.write_quarantine(spark, raw, PRODUCTS, work_dir(spark, "quarantine/pizzas"))


# ---------------------------------------------------------------------------------------------
# Till CSV exports


def parse_till_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: one typed row per data line of every file of the
    feed."""
    return till_csv.parse_till_csv(read_till_csv_lines(spark, base_dir))


def till_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: per file: physical lines, data lines, data lines
    with an unusable field, BOM and CRLF."""
    return till_csv.till_file_summary(read_till_csv_lines(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# The ETL and analysis jobs


def sales_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the ETL job into a fresh folder and returns the stored table."""
    return etl.run_sales_etl(spark, read_raw_tables(spark, base_dir), work_dir(spark, "sales_etl")).stored


def sales_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the ETL job, then the analysis job over the stored fact."""
    output = work_dir(spark, "sales_etl")
    etl.run_sales_etl(spark, read_raw_tables(spark, base_dir), output)
    return etl.run_sales_analysis(spark, output)


def stored_fact_month(spark: SparkSession, base_dir: str, year: int = 2015, month: int = 12) -> DataFrame:
    """Runs the ETL job, then reads one month of the stored fact."""
    output = work_dir(spark, "sales_etl")
    etl.run_sales_etl(spark, read_raw_tables(spark, base_dir), output)
    return read_fact_month(spark, output, year, month)


# ---------------------------------------------------------------------------------------------
# Baskets, ingredient graph and forecasting


def product_type_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: orders holding both types of each pair ``type_a
    < type_b``, and that count's share of all orders."""
    return baskets.product_type_pairs(_fact(spark, base_dir))


def frequent_type_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: every set of types contained in at least
    ``min_support`` of all baskets."""
    return baskets.frequent_type_sets(_fact(spark, base_dir))


def type_association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: rules 'baskets with the antecedent types also
    hold the consequent type' from the frequent sets, with support of the whole set, confidence
    and lift."""
    return baskets.type_association_rules(_fact(spark, base_dir))


def ingredient_sharing_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean product type with its group of types linked by shared ingredients and the
    group's size."""
    checkpoint_root(spark)
    types = cleaning.clean_product_types(read_raw_tables(spark, base_dir).product_types)
    return graph.ingredient_sharing_components(types)


def daily_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: ``pizza_type_id, order_date, forecast_units,
    actual_units`` for each type seen before ``start`` and each day from ``start`` to ``end``."""
    return forecast.daily_demand_forecast(_fact(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Further reports


def peak_hour_per_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: for each weekday, the hour with the most
    distinct orders (ties by the earlier hour)."""
    return reports.peak_hour_per_weekday(_fact(spark, base_dir))


def category_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: each category's revenue in each calendar month
    and its share of that month's revenue."""
    return reports.category_share_by_month(_fact(spark, base_dir))


def basket_size_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw tables under ``base_dir``: orders per hour of day by basket size (distinct
    product types on the order), for kitchen load planning. An order is an (order_id,
    order_timestamp) pair of the fact."""
    return reports.basket_size_by_hour(_fact(spark, base_dir))


def till_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact of the till CSV exports: their parsed lines cleaned by the order line rules
    and joined to the shop's orders and catalogue like delivered lines."""
    raw = read_raw_tables(spark, base_dir)
    till_lines = till_csv.parse_till_csv(read_till_csv_lines(spark, base_dir))
    return fact.fact_from_raw(raw._replace(order_lines=till_lines))


def stored_fact_sql(spark: SparkSession, base_dir: str, sql: str = etl.RECALLED_INGREDIENT_SQL, **values) -> DataFrame:
    """Runs the ETL job, then any SQL over the stored fact; by default, what was sold with one
    ``ingredient`` (mozzarella)."""
    output = work_dir(spark, "sales_etl")
    etl.run_sales_etl(spark, read_raw_tables(spark, base_dir), output)
    if sql == etl.RECALLED_INGREDIENT_SQL:
        values = {"ingredient": "mozzarella"} | values
    return etl.query_stored_fact(spark, output, sql, **values)


# ---------------------------------------------------------------------------------------------
# Prices and reconciliation


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's prices over the time their lists landed.  Rows with an unusable price are
    written to a new quarantine table."""
    lists = read_table(spark, base_dir, "price_lists")
    prices.unusable_prices(lists).write.parquet(work_dir(spark, "quarantine/price_lists"))
    return prices.price_history(lists)


def settled_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores every sold line once, in its latest version, at the price in force when it was
    ordered, with its till; returns the stored table."""
    raw = read_raw_tables(spark, base_dir)
    output = work_dir(spark, "settled_sales_fact")
    rows = settled.settled_sales_fact(
        raw.order_lines, raw.orders, read_table(spark, base_dir, "price_lists"), read_table(spark, base_dir, "till_lines")
    )
    write_by_month(rows, output)
    return spark.read.schema(settled.SETTLED_FACT_SCHEMA).parquet(output)


def price_change_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether products sold more or less in the four weeks after a price change than before,
    compared with all sales."""
    return settled.price_change_effect(settled_sales_fact(spark, base_dir), read_table(spark, base_dir, "price_lists"))


def product_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each product earned per month after the cost of its ingredients."""
    return margins.product_margins(
        settled_sales_fact(spark, base_dir), read_table(spark, base_dir, "recipes"), read_table(spark, base_dir, "ingredient_costs")
    )


def ingredient_purchasing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kilograms and cost of each ingredient per week of sales.  Sold products that have no recipe are
    written, with their units, to a new table ``products_without_recipe`` in the shared folder."""
    sales, recipes = settled_sales_fact(spark, base_dir), read_table(spark, base_dir, "recipes")
    margins.products_without_recipe(sales, recipes).write.parquet(work_dir(spark, "products_without_recipe"))
    return margins.ingredient_purchasing(sales, recipes, read_table(spark, base_dir, "ingredient_costs"))


def cleaning_rule_trial(spark: SparkSession, base_dir: str, **trial) -> DataFrame:
    """What other cleaning rules would change in the sales fact, per month and category.

    ``trial`` names values of :class:`ovenworks.model.CleaningRules`, such as ``max_quantity=50``;
    others stay as they are.  Without any, size XXL is allowed too.  Nothing is stored.
    """
    trial = trial or {"allowed_sizes": (*DEFAULT_RULES.allowed_sizes, "xxl")}
    return rule_trial.cleaning_rule_trial(read_raw_tables(spark, base_dir), replace(DEFAULT_RULES, **trial))


def till_vs_delivered_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, the lines that the tills exported against those delivered to head office."""
    return reconciliation.till_vs_delivered_lines(
        read_table(spark, base_dir, "till_lines"), read_raw_tables(spark, base_dir).order_lines
    )


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each month's revenue has moved since the month was closed."""
    raw = read_raw_tables(spark, base_dir)
    return reconciliation.month_close_restatement(
        fact_with_arrival(raw.order_lines, raw.orders, raw.product_types, raw.products)
    )


def till_rush_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods in which each till took one order after another."""
    return rush.rush_periods(read_table(spark, base_dir, "till_lines"), read_raw_tables(spark, base_dir).orders)


def distinct_orders_any_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores summaries of the sales fact by date and type, and estimates from them alone how many orders held
    each category in each month."""
    summaries = work_dir(spark, "order_summaries")
    order_summaries.store_summaries(order_summaries.summarise_orders(_fact(spark, base_dir)), summaries)
    return order_summaries.distinct_orders_by_category_month(
        order_summaries.read_summaries(spark, summaries),
        cleaning.clean_product_types(read_raw_tables(spark, base_dir).product_types),
    )


def demand_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods of level demand for each product type."""
    return demand.demand_periods(_fact(spark, base_dir))


def till_order_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which product types tills often sell in directly successive orders."""
    checkpoint_root(spark)
    products = cleaning.clean_products(read_raw_tables(spark, base_dir).products)
    return order_sequences.frequent_sequences(settled_sales_fact(spark, base_dir), products)


def till_csv_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the till CSV lines as files, one for each name, and opens their folder as a table."""
    folder = work_dir(spark, "till_files")
    till_files.write_till_files(read_till_csv_lines(spark, base_dir), folder)
    return till_files.read_till_files(spark, folder)


def till_product_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each till sells of each product type, against what similar tills sell."""
    products = cleaning.clean_products(read_raw_tables(spark, base_dir).products)
    return till_gaps.product_gaps(settled_sales_fact(spark, base_dir), products)
