"""The sales fact: clean order lines joined to their orders, products and product types.

All joins are inner equi-joins on one same-named key that appears once in the output;
unmatched rows vanish and repeated keys on either side multiply rows.

Plan shape at scale: order lines and orders are the two growing tables, so their join on
``order_id`` is a shuffle (sort-merge) join that only moves the narrow clean columns.  The
product catalogue (products joined to product types) is attached after that shuffle; its size
is left to the planner, which broadcasts it while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join beyond that, where
adaptive execution splits the partition of a hot product.  The wide catalogue columns
(ingredient lists) therefore never go through the big shuffle, and column pruning drops them
for reports that do not read them.

The whole-row distinct of the order lines shuffles by all four columns before the join shuffles
by ``order_id``.  Pre-partitioning by ``order_id`` would save that exchange but put every line of
a hot order in one task that adaptive execution cannot split; with the default plan the distinct
spreads evenly and the skewed join partition is split at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenworks.functions.numeric import line_total
from ovenworks.model import DEFAULT_RULES, FACT_COLUMNS, CleaningRules
from ovenworks.operators.cleaning import CLEAN_TABLES_SQL_CTES, CleanTables, clean_all_tables
from ovenworks.sources.raw import RawTables

CATALOG_COLUMNS = ["pizza_id", "pizza_type_id", "size", "price", "name", "category", "ingredient_list"]


def product_catalog(products: DataFrame, product_types: DataFrame) -> DataFrame:
    """Clean products with their type's name, category and ingredients (inner join)."""
    return products.join(product_types, "pizza_type_id").select(*CATALOG_COLUMNS)


def join_lines_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Gives each order line its order's date, time and timestamp."""
    return lines.join(orders, "order_id")


def join_catalog(df: DataFrame, products: DataFrame, product_types: DataFrame) -> DataFrame:
    """Adds product type, size and price by ``pizza_id``, then name, category and ingredients.

    Two joins with small tables: Spark would estimate the size of the two joined with each other as
    the product of their sizes, and could then shuffle all lines instead of broadcasting them.
    """
    return df.join(products, "pizza_id").join(product_types, "pizza_type_id")


def project_fact(df: DataFrame) -> DataFrame:
    """Selects the fact columns in order and computes the line total."""
    return df.withColumn("total_price", line_total("price", "quantity")).select(*FACT_COLUMNS)


def build_sales_fact(
    lines: DataFrame, orders: DataFrame, product_types: DataFrame, products: DataFrame
) -> DataFrame:
    """The denormalised sales fact from the four clean tables."""
    return project_fact(join_catalog(join_lines_orders(lines, orders), products, product_types))


def fact_from_clean(clean: CleanTables) -> DataFrame:
    """The sales fact from the four clean tables."""
    return build_sales_fact(clean.order_lines, clean.orders, clean.product_types, clean.products)


def fact_from_raw(raw: RawTables, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleans the four raw tables and builds the fact."""
    return fact_from_clean(clean_all_tables(raw, rules))


def unmatched_order_lines(clean: CleanTables) -> DataFrame:
    """Clean order lines that produce no fact row, with the first join that loses them.

    ``no_order``: no clean order has the line's order id; else ``no_product``: no clean product
    has its product id; else ``no_type``: none of its products has a clean product type.  The
    key sets are distinct projections carrying a marker, left-joined in one pass over the
    lines, so a line row is never multiplied and the lines are scanned once.
    """
    order_keys = clean.orders.select("order_id").distinct().withColumn("_order", F.lit(True))
    product_keys = clean.products.select("pizza_id").distinct().withColumn("_product", F.lit(True))
    typed_keys = (
        product_catalog(clean.products, clean.product_types)
        .select("pizza_id")
        .distinct()
        .withColumn("_typed", F.lit(True))
    )
    marked = (
        clean.order_lines.join(order_keys, "order_id", "left")
        .join(product_keys, "pizza_id", "left")
        .join(typed_keys, "pizza_id", "left")
    )
    reason = (
        F.when(F.col("_order").isNull(), F.lit("no_order"))
        .when(F.col("_product").isNull(), F.lit("no_product"))
        .when(F.col("_typed").isNull(), F.lit("no_type"))
    )
    return (
        marked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("order_details_id", "order_id", "pizza_id", "quantity", "reason")
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the fact, used by the tests.

SALES_FACT_SQL_CTES = CLEAN_TABLES_SQL_CTES + r""",
product_catalog AS (
  SELECT p.pizza_id, p.pizza_type_id, p.size, p.price, t.name, t.category, t.ingredient_list
  FROM clean_products p JOIN clean_product_types t ON p.pizza_type_id = t.pizza_type_id
),
sales_fact AS (
  SELECT l.order_details_id, l.order_id, o.order_date, o.order_time, o.order_timestamp,
    l.pizza_id, c.pizza_type_id, c.name, c.category, c.ingredient_list, c.size, c.price,
    l.quantity, c.price * l.quantity AS total_price
  FROM clean_order_details l
  JOIN clean_orders o ON l.order_id = o.order_id
  JOIN product_catalog c ON l.pizza_id = c.pizza_id
)"""

BUILD_SALES_FACT_SQL = "WITH" + SALES_FACT_SQL_CTES + "\nSELECT * FROM sales_fact"
PRODUCT_CATALOG_SQL = "WITH" + SALES_FACT_SQL_CTES + "\nSELECT * FROM product_catalog"
UNMATCHED_ORDER_LINES_SQL = "WITH" + SALES_FACT_SQL_CTES + r"""
SELECT l.order_details_id, l.order_id, l.pizza_id, l.quantity,
  CASE WHEN NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = l.order_id) THEN 'no_order'
       WHEN NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.pizza_id = l.pizza_id) THEN 'no_product'
       WHEN NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.pizza_id = l.pizza_id) THEN 'no_type'
  END AS reason
FROM clean_order_details l
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = l.order_id)
   OR NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.pizza_id = l.pizza_id)
"""
