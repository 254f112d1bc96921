"""Row-level cleaning of the four raw tables, with the reason each rejected row fails.

Every table goes through the same base steps, in this order, and then its own rules:

1. whole-row distinct over the source columns *as read* (so rows that differ only in case or
   padding both survive, and a key delivered with two different values gives two rows);
2. drop rows with a NULL in any source column;
3. trim U+0020 spaces and lower-case the text columns.

The rules of each table are a list of ``(reason, failed)`` checks over the distinct raw rows.
Cleaning keeps the rows that fail none of them; quarantine keeps the others with the first
reason that applies.  Both are one pass over the distinct rows.  The checks are deterministic
column predicates, so Catalyst pushes the NULL and range checks below the distinct and into
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenworks.functions.numeric import parse_unsigned_number
from ovenworks.functions.temporal import (
    parse_date,
    parse_time_seconds,
    time_on_epoch_day,
    wall_clock_timestamp,
    year_of_date_text,
)
from ovenworks.functions.text import (
    UNSIGNED_DECIMAL_PATTERN,
    full_match,
    normalize_text,
    split_list,
    strip_outer_quotes,
)
from ovenworks.model import (
    DEFAULT_RULES,
    ORDER_HEADER_COLUMNS,
    ORDER_HEADERS,
    ORDER_LINE_COLUMNS,
    ORDER_LINES,
    PRODUCT_COLUMNS,
    PRODUCT_TYPE_COLUMNS,
    PRODUCT_TYPES,
    PRODUCTS,
    CleaningRules,
)
from ovenworks.sources.raw import RawTables

Check = tuple[str, Column]


def any_null(columns: list[str]) -> Column:
    """True when any of ``columns`` is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def first_failure(checks: list[Check]) -> Column:
    """The reason of the first failing check, NULL when every check passes."""
    expr: Column | None = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def all_pass(checks: list[Check]) -> Column:
    """True when no check fails.

    A check that evaluates to NULL makes the conjunction NULL or false, which a filter treats
    as failing.  Plain negations let Catalyst rewrite the checks into IS NOT NULL and range
    predicates that reach the Parquet reader.
    """
    cond: Column | None = None
    for _, failed in checks:
        cond = ~failed if cond is None else cond & ~failed
    return cond if cond is not None else F.lit(True)


def distinct_rows(raw: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Whole-row distinct over the source columns, values as read.

    ``keep`` carries further columns (such as the landing time) from one row of each group of
    equal rows; on a stream that is the first row seen.
    """
    if keep:
        return raw.select(*columns, *keep).dropDuplicates(columns)
    return raw.select(*columns).distinct()


# ---------------------------------------------------------------------------------------------
# Order lines


def order_line_checks(rules: CleaningRules = DEFAULT_RULES) -> list[Check]:
    """The order line rules: complete rows, then the quantity range."""
    q = F.col("quantity")
    return [
        ("null_field", any_null(ORDER_LINE_COLUMNS)),
        ("quantity_range", (q < rules.min_quantity) | (q > rules.max_quantity)),
    ]


def normalize_order_lines(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with the product id trimmed and lower-cased (``keep`` columns carried)."""
    return df.select(
        "order_details_id", "order_id", normalize_text("pizza_id").alias("pizza_id"), "quantity", *keep
    )


def clean_order_details(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Clean order lines: ``order_details_id, order_id, pizza_id, quantity`` (and ``keep``)."""
    kept = distinct_rows(raw, ORDER_LINE_COLUMNS, keep).where(all_pass(order_line_checks(rules)))
    return normalize_order_lines(kept, keep)


# ---------------------------------------------------------------------------------------------
# Order headers


def _order_header_parts() -> tuple[Column, Column]:
    return parse_date(normalize_text("date")), parse_time_seconds(normalize_text("time"))


def order_header_checks(rules: CleaningRules = DEFAULT_RULES) -> list[Check]:
    """The order header rules: complete rows, a strict real date, a strict time, the expected year."""
    order_date, seconds = _order_header_parts()
    # Once the date is valid its year is its first four digits; reading them avoids parsing
    # the date a second time per row.
    year = year_of_date_text(normalize_text("date"))
    return [
        ("null_field", any_null(ORDER_HEADER_COLUMNS)),
        ("bad_date", order_date.isNull()),
        ("bad_time", seconds.isNull()),
        ("wrong_year", year != rules.expected_year),
    ]


def clean_orders(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean order headers: ``order_id, order_date, order_time, order_timestamp`` (and ``keep``).

    An order id delivered with two different valid times gives two rows.
    """
    kept = distinct_rows(raw, ORDER_HEADER_COLUMNS, keep).where(all_pass(order_header_checks(rules)))
    return parse_kept_orders(kept, keep)


def parse_kept_orders(kept: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order headers that passed every check, parsed into date, time and timestamp."""
    order_date, seconds = _order_header_parts()
    parsed = kept.select("order_id", order_date.alias("order_date"), seconds.alias("_seconds"), *keep)
    return parsed.select(
        "order_id",
        "order_date",
        time_on_epoch_day(F.col("_seconds")).alias("order_time"),
        wall_clock_timestamp(F.col("order_date"), F.col("_seconds")).alias("order_timestamp"),
        *keep,
    )


# ---------------------------------------------------------------------------------------------
# Product types


def product_type_checks(rules: CleaningRules = DEFAULT_RULES) -> list[Check]:
    """The product type rules: complete rows."""
    return [("null_field", any_null(PRODUCT_TYPE_COLUMNS))]


def clean_product_types(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean product types: ``pizza_type_id, name, category, ingredient_list``.

    Ingredients lose one wrapping quote at each end and are split at a comma plus following
    whitespace; empty items, inner or trailing spaces and repeats are kept in order.
    """
    kept = distinct_rows(raw, PRODUCT_TYPE_COLUMNS).where(all_pass(product_type_checks(rules)))
    return kept.select(
        normalize_text("pizza_type_id").alias("pizza_type_id"),
        normalize_text("name").alias("name"),
        normalize_text("category").alias("category"),
        split_list(strip_outer_quotes(normalize_text("ingredients"))).alias("ingredient_list"),
    )


# ---------------------------------------------------------------------------------------------
# Products


def product_checks(rules: CleaningRules = DEFAULT_RULES) -> list[Check]:
    """The product rules: complete rows, an allowed size, a plain price, a price in range."""
    size = normalize_text("size")
    price_text = normalize_text("price")
    price = parse_unsigned_number(price_text)
    return [
        ("null_field", any_null(PRODUCT_COLUMNS)),
        ("size", ~size.isin(*rules.allowed_sizes)),
        ("price_format", ~full_match(price_text, UNSIGNED_DECIMAL_PATTERN) | price.isNull()),
        ("price_range", (price < rules.min_price) | (price > rules.max_price)),
    ]


def clean_products(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean products: ``pizza_id, pizza_type_id, size, price`` with allowed sizes and prices."""
    kept = distinct_rows(raw, PRODUCT_COLUMNS).where(all_pass(product_checks(rules)))
    return kept.select(
        normalize_text("pizza_id").alias("pizza_id"),
        normalize_text("pizza_type_id").alias("pizza_type_id"),
        normalize_text("size").alias("size"),
        parse_unsigned_number(normalize_text("price")).alias("price"),
    )


# ---------------------------------------------------------------------------------------------
# All tables, quarantine and the per-rule row counts


class CleanTables(NamedTuple):
    order_lines: DataFrame
    orders: DataFrame
    product_types: DataFrame
    products: DataFrame


def clean_all_tables(raw: RawTables, rules: CleaningRules = DEFAULT_RULES) -> CleanTables:
    """Cleans the four tables independently; there are no cross-table checks."""
    return CleanTables(
        clean_order_details(raw.order_lines, rules),
        clean_orders(raw.orders, rules),
        clean_product_types(raw.product_types, rules),
        clean_products(raw.products, rules),
    )


class TableRules(NamedTuple):
    name: str
    columns: list[str]
    checks: Callable[[CleaningRules], list[Check]]


TABLE_RULES = {
    ORDER_LINES: TableRules(ORDER_LINES, ORDER_LINE_COLUMNS, order_line_checks),
    ORDER_HEADERS: TableRules(ORDER_HEADERS, ORDER_HEADER_COLUMNS, order_header_checks),
    PRODUCT_TYPES: TableRules(PRODUCT_TYPES, PRODUCT_TYPE_COLUMNS, product_type_checks),
    PRODUCTS: TableRules(PRODUCTS, PRODUCT_COLUMNS, product_checks),
}


def rejected_rows(raw: DataFrame, table: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Distinct raw rows that cleaning drops, values as read, with the first failing rule.

    Together with the clean rows they partition the distinct raw rows; a copy removed by the
    distinct is not reported.
    """
    spec = TABLE_RULES[table]
    reason = first_failure(spec.checks(rules))
    assessed = distinct_rows(raw, spec.columns).withColumn("reason", reason)
    return assessed.where(F.col("reason").isNotNull())


def cleaning_counts(raw: DataFrame, table: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows of one raw table before and after each cleaning stage, in one aggregation.

    A single group-by over the source columns yields the copies of each distinct raw row, so
    raw, distinct, complete and clean counts all come from one shuffle of the table.
    """
    spec = TABLE_RULES[table]
    checks = spec.checks(rules)
    copies = raw.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(~any_null(spec.columns), 1)).alias("complete_rows"),
        F.count(F.when(all_pass(checks), 1)).alias("clean_rows"),
    )


def cleaning_summary(raw: RawTables, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Row counts per raw table and cleaning stage, one row per table."""
    frames = [
        cleaning_counts(raw.order_lines, ORDER_LINES, rules),
        cleaning_counts(raw.orders, ORDER_HEADERS, rules),
        cleaning_counts(raw.product_types, PRODUCT_TYPES, rules),
        cleaning_counts(raw.products, PRODUCTS, rules),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the cleaning returns, used by the tests.  The
# raw tables are views named after the tables; each clean table is a common table expression.

CLEAN_TABLES_SQL_CTES = r"""
raw_line_rows AS (
  SELECT DISTINCT order_details_id, order_id, pizza_id, quantity FROM order_details
),
clean_order_details AS (
  SELECT order_details_id, order_id, lower(trim(pizza_id, ' ')) AS pizza_id, quantity
  FROM raw_line_rows
  WHERE order_details_id IS NOT NULL AND order_id IS NOT NULL AND pizza_id IS NOT NULL
    AND quantity IS NOT NULL AND quantity BETWEEN 1 AND 100
),
raw_order_rows AS (
  SELECT DISTINCT order_id, date, time FROM pizza_orders
),
order_texts AS (
  SELECT order_id, date, time, lower(trim(date, ' ')) AS d, lower(trim(time, ' ')) AS t
  FROM raw_order_rows
),
order_parts AS (
  SELECT order_id, date, time,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN CAST(substr(t, 1, 2) AS INTEGER) * 3600 + CAST(substr(t, 4, 2) AS INTEGER) * 60
              + CAST(substr(t, 7, 2) AS INTEGER) END AS secs
  FROM order_texts
),
order_verdicts AS (
  SELECT order_id, date, time, order_date, secs,
    CASE WHEN order_id IS NULL OR date IS NULL OR time IS NULL THEN 'null_field'
         WHEN order_date IS NULL THEN 'bad_date'
         WHEN secs IS NULL THEN 'bad_time'
         WHEN year(order_date) <> 2015 THEN 'wrong_year' END AS reason
  FROM order_parts
),
clean_orders AS (
  SELECT order_id, order_date,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(secs) AS order_time,
    CAST(order_date AS TIMESTAMP) + to_seconds(secs) AS order_timestamp
  FROM order_verdicts WHERE reason IS NULL
),
raw_type_rows AS (
  SELECT DISTINCT pizza_type_id, name, category, ingredients FROM pizza_types
),
type_texts AS (
  SELECT lower(trim(pizza_type_id, ' ')) AS pizza_type_id, lower(trim(name, ' ')) AS name,
    lower(trim(category, ' ')) AS category, lower(trim(ingredients, ' ')) AS i
  FROM raw_type_rows
  WHERE pizza_type_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL
    AND ingredients IS NOT NULL
),
type_unquoted AS (
  SELECT pizza_type_id, name, category,
    CASE WHEN starts_with(i, '"') THEN substr(i, 2) ELSE i END AS i1
  FROM type_texts
),
clean_product_types AS (
  SELECT pizza_type_id, name, category,
    regexp_split_to_array(
      CASE WHEN ends_with(i1, '"') THEN substr(i1, 1, length(i1) - 1) ELSE i1 END,
      ',\s*') AS ingredient_list
  FROM type_unquoted
),
raw_product_rows AS (
  SELECT DISTINCT pizza_id, pizza_type_id, size, price FROM pizzas
),
product_parts AS (
  SELECT pizza_id, pizza_type_id, size, price,
    lower(trim(size, ' ')) AS s, lower(trim(price, ' ')) AS p,
    CASE WHEN regexp_full_match(lower(trim(price, ' ')), '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(lower(trim(price, ' ')) AS DOUBLE) END AS price_value
  FROM raw_product_rows
),
product_verdicts AS (
  SELECT pizza_id, pizza_type_id, size, price, price_value,
    CASE WHEN pizza_id IS NULL OR pizza_type_id IS NULL OR size IS NULL OR price IS NULL
              THEN 'null_field'
         WHEN s NOT IN ('s', 'm', 'l', 'xl') THEN 'size'
         WHEN price_value IS NULL THEN 'price_format'
         WHEN price_value < 0 OR price_value > 100 THEN 'price_range' END AS reason
  FROM product_parts
),
clean_products AS (
  SELECT lower(trim(pizza_id, ' ')) AS pizza_id, lower(trim(pizza_type_id, ' ')) AS pizza_type_id,
    lower(trim(size, ' ')) AS size, price_value AS price
  FROM product_verdicts WHERE reason IS NULL
)"""

CLEAN_ORDER_DETAILS_SQL = "WITH" + CLEAN_TABLES_SQL_CTES + "\nSELECT * FROM clean_order_details"
CLEAN_ORDERS_SQL = "WITH" + CLEAN_TABLES_SQL_CTES + "\nSELECT * FROM clean_orders"
CLEAN_PRODUCT_TYPES_SQL = "WITH" + CLEAN_TABLES_SQL_CTES + "\nSELECT * FROM clean_product_types"
CLEAN_PRODUCTS_SQL = "WITH" + CLEAN_TABLES_SQL_CTES + "\nSELECT * FROM clean_products"

QUARANTINE_ORDER_LINES_SQL = r"""
SELECT order_details_id, order_id, pizza_id, quantity,
  CASE WHEN order_details_id IS NULL OR order_id IS NULL OR pizza_id IS NULL OR quantity IS NULL
       THEN 'null_field' ELSE 'quantity_range' END AS reason
FROM (SELECT DISTINCT order_details_id, order_id, pizza_id, quantity FROM order_details)
WHERE order_details_id IS NULL OR order_id IS NULL OR pizza_id IS NULL OR quantity IS NULL
   OR quantity < 1 OR quantity > 100
"""
QUARANTINE_ORDERS_SQL = (
    "WITH" + CLEAN_TABLES_SQL_CTES
    + "\nSELECT order_id, date, time, reason FROM order_verdicts WHERE reason IS NOT NULL"
)
QUARANTINE_PRODUCTS_SQL = (
    "WITH" + CLEAN_TABLES_SQL_CTES
    + "\nSELECT pizza_id, pizza_type_id, size, price, reason FROM product_verdicts"
    + " WHERE reason IS NOT NULL"
)

CLEANING_SUMMARY_SQL = (
    "WITH" + CLEAN_TABLES_SQL_CTES + r""",
counts AS (
  SELECT 'order_details' AS table_name,
    (SELECT count(*) FROM order_details) AS raw_rows,
    (SELECT count(*) FROM raw_line_rows) AS distinct_rows,
    (SELECT count(*) FROM raw_line_rows WHERE order_details_id IS NOT NULL AND order_id IS NOT NULL
       AND pizza_id IS NOT NULL AND quantity IS NOT NULL) AS complete_rows,
    (SELECT count(*) FROM clean_order_details) AS clean_rows
  UNION ALL
  SELECT 'pizza_orders',
    (SELECT count(*) FROM pizza_orders),
    (SELECT count(*) FROM raw_order_rows),
    (SELECT count(*) FROM raw_order_rows WHERE order_id IS NOT NULL AND date IS NOT NULL
       AND time IS NOT NULL),
    (SELECT count(*) FROM clean_orders)
  UNION ALL
  SELECT 'pizza_types',
    (SELECT count(*) FROM pizza_types),
    (SELECT count(*) FROM raw_type_rows),
    (SELECT count(*) FROM raw_type_rows WHERE pizza_type_id IS NOT NULL AND name IS NOT NULL
       AND category IS NOT NULL AND ingredients IS NOT NULL),
    (SELECT count(*) FROM clean_product_types)
  UNION ALL
  SELECT 'pizzas',
    (SELECT count(*) FROM pizzas),
    (SELECT count(*) FROM raw_product_rows),
    (SELECT count(*) FROM raw_product_rows WHERE pizza_id IS NOT NULL AND pizza_type_id IS NOT NULL
       AND size IS NOT NULL AND price IS NOT NULL),
    (SELECT count(*) FROM clean_products)
)
SELECT table_name, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
  CAST(complete_rows AS BIGINT) AS complete_rows, CAST(clean_rows AS BIGINT) AS clean_rows
FROM counts"""
)
