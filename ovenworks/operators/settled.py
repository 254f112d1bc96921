"""Sales settled to one row per sold line: its latest version, at the price then in force, with its
till; and what price changes did to the units sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenworks.functions.numeric import line_total, ratio
from ovenworks.functions.temporal import utc_date, wall_clock_timestamp, year_and_month
from ovenworks.model import DEFAULT_RULES, ORDER_HEADER_COLUMNS, ORDER_LINE_COLUMNS, CleaningRules
from ovenworks.operators import cleaning
from ovenworks.operators.cleaning import CLEAN_TABLES_SQL_CTES
from ovenworks.operators.feed import latest_versions
from ovenworks.operators.prices import PRICE_HISTORY_SQL, price_history


def credible_price_runs(price_lists: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The runs of the price history without likely typing errors and prices above the shop's range."""
    return price_history(price_lists).where(~F.col("likely_error") & (F.col("price") <= rules.max_price))


def price_periods(price_lists: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """``pizza_id, price, valid_from, valid_to``: periods that follow each other without gaps.  The
    first has no start and the last no end (null)."""
    runs = Window.partitionBy("pizza_id").orderBy("run_no")
    return credible_price_runs(price_lists, rules).select(
        "pizza_id",
        "price",
        F.when(F.row_number().over(runs) > 1, F.col("first_received")).alias("valid_from"),
        F.lead("first_received").over(runs).alias("valid_to"),
    )


SETTLED_FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_details_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("till_id", T.LongType()),
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("pizza_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def settled_sales_fact(
    raw_lines: DataFrame,
    raw_orders: DataFrame,
    price_lists: DataFrame,
    till_lines: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """One row per line id whose latest version, and that of its order, pass cleaning.

    A product without a credible price keeps its rows, with null amounts; a line the tills didn't
    record has no ``till_id``.  The till is looked up while the lines are still spread by line id,
    so only the till's rows move.  A price matches by product and period, hence at most once.
    """
    lines = cleaning.clean_order_details(
        latest_versions(raw_lines, "order_details_id", ORDER_LINE_COLUMNS[1:]), rules
    )
    orders = cleaning.clean_orders(latest_versions(raw_orders, "order_id", ORDER_HEADER_COLUMNS[1:]), rules)
    sold = lines.join(till_lines.select("order_details_id", "till_id"), "order_details_id", "left").join(
        orders, "order_id"
    )
    periods = price_periods(price_lists, rules).withColumnRenamed("pizza_id", "_priced_id")
    ordered = F.col("order_timestamp")
    in_force = (
        (F.col("pizza_id") == F.col("_priced_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= ordered))
        & (F.col("valid_to").isNull() | (ordered < F.col("valid_to")))
    )
    year, month = year_and_month("order_date")
    return sold.join(periods, in_force, "left").select(
        "order_details_id",
        "order_id",
        "till_id",
        "order_timestamp",
        "pizza_id",
        "quantity",
        "price",
        line_total("price", "quantity").alias("total_price"),
        year.alias("year"),
        month.alias("month"),
    )


def units_until(sales: DataFrame, moments: DataFrame, keys: list[str]) -> DataFrame:
    """``moments`` (``keys`` and ``moment``, each once) with the ``units`` sold before each moment.

    Whole days come from a running total over daily sums, which the calendar bounds; only the sales
    of a moment's own day are compared with it.
    """
    moments = moments.withColumn("_day", utc_date("moment"))
    dated = sales.withColumn("_day", utc_date("order_timestamp"))
    daily = dated.groupBy(*keys, "_day").agg(F.sum("quantity").alias("_units"))
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    running = (
        daily.unionByName(moments.select(*keys, "_day", F.lit(0).cast("bigint").alias("_units")))
        .groupBy(*keys, "_day")
        .agg(F.sum("_units").alias("_units"))
        .select(*keys, "_day", F.coalesce(F.sum("_units").over(earlier_days), F.lit(0)).alias("_before"))
    )
    same_day = (
        dated.join(moments, [*keys, "_day"])
        .where(F.col("order_timestamp") < F.col("moment"))
        .groupBy(*keys, "moment")
        .agg(F.sum("quantity").alias("_that_day"))
    )
    return (
        moments.join(running, [*keys, "_day"])
        .join(same_day, [*keys, "moment"], "left")
        .select(*keys, "moment", (F.col("_before") + F.coalesce("_that_day", F.lit(0))).cast("bigint").alias("units"))
    )


def price_change_effect(
    settled: DataFrame, price_lists: DataFrame, window_days: int = 28, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Per price change, units of the product and of all products in equal periods before and after.

    ``effect`` is the product's growth over that of all sales, less one; null if a sum that it
    divides by is zero.  Changes whose periods don't lie wholly in the fact's year are left out.
    """
    window = F.expr(f"INTERVAL {window_days * 24} HOURS")
    changed_at = F.col("first_received")
    year_start, year_end = (
        wall_clock_timestamp(F.make_date(F.lit(rules.expected_year + n), F.lit(1), F.lit(1)), F.lit(0)) for n in (0, 1)
    )
    runs = Window.partitionBy("pizza_id").orderBy("run_no")
    changes = (
        credible_price_runs(price_lists, rules)
        .withColumn("old_price", F.lag("price").over(runs))
        .where(F.col("old_price") != F.col("price"))
        .where((changed_at - window >= year_start) & (changed_at + window <= year_end))
        .select("pizza_id", "run_no", changed_at.alias("changed_at"), "old_price", F.col("price").alias("new_price"))
    )
    at = F.col("changed_at")
    ends = changes.select("*", F.posexplode(F.array(at - window, at, at + window)).alias("_end", "moment"))
    own = units_until(settled, ends.select("pizza_id", "moment").distinct(), ["pizza_id"])
    every = units_until(settled, ends.select("moment").distinct(), [])
    known = ends.join(own.withColumnRenamed("units", "_own"), ["pizza_id", "moment"]).join(
        every.withColumnRenamed("units", "_all"), "moment"
    )

    def between(units: str, first: int) -> F.Column:
        until = [F.max(F.when(F.col("_end") == end, F.col(units))) for end in (first, first + 1)]
        return until[1] - until[0]

    sums = known.groupBy("pizza_id", "run_no", "changed_at", "old_price", "new_price").agg(
        between("_own", 0).alias("units_before"),
        between("_own", 1).alias("units_after"),
        between("_all", 0).alias("all_before"),
        between("_all", 1).alias("all_after"),
    )
    growth = ratio(F.col("units_after"), F.col("units_before")) / F.nullif(
        ratio(F.col("all_after"), F.col("all_before")), F.lit(0.0)
    )
    return sums.withColumn("effect", F.round(growth - 1, 6))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.

# The latest versions take the place of the raw tables, so the usual cleaning applies to them.
LATEST_VERSIONS_SQL_CTES = """
order_details AS (
  SELECT * FROM main.order_details QUALIFY row_number() OVER (PARTITION BY order_details_id ORDER BY received_at DESC,
    order_id DESC NULLS LAST, pizza_id DESC NULLS LAST, quantity DESC NULLS LAST) = 1
),
pizza_orders AS (
  SELECT * FROM main.pizza_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC,
    date DESC NULLS LAST, time DESC NULLS LAST) = 1
),"""
_CREDIBLE_RUNS_SQL = "SELECT * FROM (" + PRICE_HISTORY_SQL + ") WHERE NOT likely_error AND price <= 100"
SETTLED_SQL_CTES = LATEST_VERSIONS_SQL_CTES + CLEAN_TABLES_SQL_CTES + ",\ncredible AS (" + _CREDIBLE_RUNS_SQL + """
),
priced AS (
  SELECT l.*, o.order_timestamp,
    coalesce(
      (SELECT max_by(r.price, r.run_no) FROM credible r WHERE r.pizza_id = l.pizza_id AND r.first_received <= o.order_timestamp),
      (SELECT min_by(r.price, r.run_no) FROM credible r WHERE r.pizza_id = l.pizza_id)
    ) AS price
  FROM clean_order_details l JOIN clean_orders o ON l.order_id = o.order_id
),
settled AS (
  SELECT p.order_details_id, p.order_id, t.till_id, p.order_timestamp, p.pizza_id, p.quantity, p.price,
    p.price * p.quantity AS total_price, CAST(year(p.order_timestamp) AS INTEGER) AS year,
    CAST(month(p.order_timestamp) AS INTEGER) AS month
  FROM priced p LEFT JOIN till_lines t ON p.order_details_id = t.order_details_id
)"""
SETTLED_SALES_FACT_SQL = "WITH" + SETTLED_SQL_CTES + "\nSELECT * FROM settled"
PRICE_CHANGE_EFFECT_SQL = "WITH" + SETTLED_SQL_CTES + """,
changes AS (
  SELECT * FROM (
    SELECT pizza_id, run_no, first_received AS changed_at,
      lag(price) OVER (PARTITION BY pizza_id ORDER BY run_no) AS old_price, price AS new_price
    FROM credible)
  WHERE old_price <> new_price AND changed_at - INTERVAL 28 DAY >= TIMESTAMP '2015-01-01'
    AND changed_at + INTERVAL 28 DAY <= TIMESTAMP '2016-01-01'
),
sums AS (
  SELECT c.*,
    CAST(coalesce(sum(quantity) FILTER (s.pizza_id = c.pizza_id AND order_timestamp < changed_at), 0) AS BIGINT) AS units_before,
    CAST(coalesce(sum(quantity) FILTER (s.pizza_id = c.pizza_id AND order_timestamp >= changed_at), 0) AS BIGINT) AS units_after,
    CAST(coalesce(sum(quantity) FILTER (order_timestamp < changed_at), 0) AS BIGINT) AS all_before,
    CAST(coalesce(sum(quantity) FILTER (order_timestamp >= changed_at), 0) AS BIGINT) AS all_after
  FROM changes c LEFT JOIN settled s
    ON order_timestamp >= changed_at - INTERVAL 28 DAY AND order_timestamp < changed_at + INTERVAL 28 DAY
  GROUP BY ALL
)
SELECT *, CASE WHEN units_before > 0 AND all_before > 0 AND all_after > 0
  THEN round((units_after / units_before) / (all_after / all_before) - 1, 6) END AS effect
FROM sums
"""
