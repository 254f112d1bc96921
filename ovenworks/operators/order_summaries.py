"""How many orders held any of some product types between two dates, from small stored summaries.

For each date and type a sketch of the distinct order ids is stored (HyperLogLog, of a size that never grows
beyond a limit).  Sketches are merged in any order, so any dates and types can be asked for without
reading the sales again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's slots: 2^14 give a standard error of about 0.8% and at most 16 KB.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "pizza_type_id string, orders binary, order_date date"


def summarise_orders(fact: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch of the distinct orders for each order date and product type of the sales fact."""
    return fact.groupBy("order_date", "pizza_type_id").agg(F.hll_sketch_agg("order_id", F.lit(size)).alias("orders"))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Adds the summaries to those stored, each date in a folder of its own.  Dates that are given
    again are replaced; all others stay as they are."""
    rows = summaries.select("pizza_type_id", "orders", "order_date").hint("rebalance", "order_date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def merged_estimate() -> F.Column:
    return F.hll_sketch_estimate(F.hll_union_agg("orders"))


def distinct_orders(summaries: DataFrame, first: dt.date, last: dt.date, types: set[str]) -> int:
    """About how many orders held any of ``types`` from ``first`` to ``last``, both included."""
    asked = F.col("order_date").between(first, last) & F.col("pizza_type_id").isin(sorted(types))
    return summaries.where(asked).agg(merged_estimate()).first()[0] or 0


def distinct_orders_by_category_month(summaries: DataFrame, product_types: DataFrame) -> DataFrame:
    """The same for every category in every calendar month: a category's types are those that the clean
    ``product_types`` have in it.  Months without such an order have no row."""
    categories = product_types.select("pizza_type_id", "category").distinct()
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    found = summaries.join(categories, "pizza_type_id").groupBy(*month, "category")
    return found.agg(merged_estimate().alias("orders_estimate"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests: the exact counts.  Follows the CTEs of the sales fact.

EXACT_ORDERS_BY_CATEGORY_MONTH_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, t.category,
  count(DISTINCT order_id) AS orders
FROM sales_fact JOIN clean_product_types t USING (pizza_type_id) GROUP BY ALL
"""
