"""What the ingredients of the sold products weigh and cost: margins per product, purchases per week.

Sales are first summed by date and product, which the calendar and the catalogue bound, and only
these sums meet the recipes and costs.  Weights and costs are whole numbers (grams, and grams times
hundredths per kilogram) until the last step, so sums are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenworks.functions.numeric import exact_money_sum, money_value
from ovenworks.functions.temporal import utc_date
from ovenworks.functions.text import normalize_text
from ovenworks.operators.settled import SETTLED_SQL_CTES


def unit_recipes(recipes: DataFrame) -> DataFrame:
    """``pizza_id, ingredient, grams`` of one unit; rows that agree but for case and outer spaces add up."""
    return recipes.groupBy(
        normalize_text("pizza_id").alias("pizza_id"), normalize_text("ingredient").alias("ingredient")
    ).agg(F.sum("grams").alias("grams"))


def cost_periods(ingredient_costs: DataFrame) -> DataFrame:
    """``ingredient, cents_per_kg, valid_from, valid_to``: periods that follow each other without gaps.
    The first has no start and the last no end (null); of two costs from one date the higher counts."""
    dated = ingredient_costs.groupBy(normalize_text("ingredient").alias("ingredient"), "valid_from").agg(
        F.max("cents_per_kg").alias("cents_per_kg")
    )
    in_order = Window.partitionBy("ingredient").orderBy("valid_from")
    return dated.select(
        "ingredient",
        "cents_per_kg",
        F.when(F.row_number().over(in_order) > 1, F.col("valid_from")).alias("valid_from"),
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def with_costs(daily: DataFrame, ingredient_costs: DataFrame) -> DataFrame:
    """Adds ``cents_per_kg`` of each row's ``ingredient`` on its ``order_date``, null if it has no cost."""
    periods = cost_periods(ingredient_costs).withColumnRenamed("ingredient", "_costed")
    day = F.col("order_date")
    in_force = (
        (F.col("ingredient") == F.col("_costed"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= day))
        & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    )
    return daily.join(periods, in_force, "left").drop("_costed", "valid_from", "valid_to")


def whole(col: str) -> Column:
    """A whole number with room for products and sums."""
    return F.col(col).cast("decimal(20,0)")


def product_margins(settled: DataFrame, recipes: DataFrame, ingredient_costs: DataFrame) -> DataFrame:
    """Per month and product: units, revenue, the cost of the ingredients and what remains.

    Sales without a price are left out.  Cost and margin are null for a product without a recipe, or
    with an ingredient whose cost nobody stated.
    """
    product_day = ["year", "month", "order_date", "pizza_id"]
    daily = (
        settled.where(F.col("price").isNotNull())
        .groupBy("year", "month", utc_date("order_timestamp").alias("order_date"), "pizza_id")
        .agg(F.sum("quantity").alias("units"), exact_money_sum("total_price").alias("revenue"))
    )
    cost_known = F.count("cents_per_kg") == F.count(F.lit(1))
    costed = (
        with_costs(daily.join(unit_recipes(recipes), "pizza_id", "left"), ingredient_costs)
        .groupBy(*product_day, "units", "revenue")
        .agg(F.when(cost_known, F.sum(whole("grams") * whole("cents_per_kg"))).cast("decimal(20,0)").alias("unit_cost"))
    )
    revenue = F.sum("revenue")
    cost = F.sum(whole("units") * F.col("unit_cost")) / 100_000
    return costed.groupBy("year", "month", "pizza_id").agg(
        F.sum("units").cast("bigint").alias("units"),
        money_value(revenue).alias("revenue"),
        money_value(cost).alias("ingredient_cost"),
        money_value(revenue - cost).alias("margin"),
    )


def ingredient_purchasing(settled: DataFrame, recipes: DataFrame, ingredient_costs: DataFrame) -> DataFrame:
    """Per week (by its Monday) and ingredient: the kilograms that the sold products took and their cost,
    null if nobody stated one.  :func:`products_without_recipe` names what these amounts leave out."""
    daily = settled.groupBy(utc_date("order_timestamp").alias("order_date"), "pizza_id").agg(F.sum("quantity").alias("units"))
    used = with_costs(daily.join(unit_recipes(recipes), "pizza_id"), ingredient_costs)
    grams = (whole("units") * whole("grams")).cast("decimal(28,0)")
    return used.groupBy(F.date_trunc("week", "order_date").cast("date").alias("week_start"), "ingredient").agg(
        money_value(F.sum(grams) / 1_000).alias("kilograms"),
        money_value(F.sum(grams * F.col("cents_per_kg")) / 100_000).alias("cost"),
    )


def products_without_recipe(settled: DataFrame, recipes: DataFrame) -> DataFrame:
    """``pizza_id, units`` of the sold products that have no recipe."""
    sold = settled.groupBy("pizza_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    return sold.join(unit_recipes(recipes), "pizza_id", "left_anti")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.  It looks up the costs of every single line.

_USED_SQL_CTES = SETTLED_SQL_CTES + """,
amounts AS (
  SELECT lower(trim(pizza_id, ' ')) AS pizza_id, lower(trim(ingredient, ' ')) AS ingredient, sum(grams) AS grams
  FROM recipes GROUP BY ALL
),
costs AS (
  SELECT lower(trim(ingredient, ' ')) AS ingredient, valid_from, max(cents_per_kg) AS cents FROM ingredient_costs GROUP BY ALL
),
used AS (
  SELECT s.order_details_id, CAST(s.order_timestamp AS DATE) AS day, a.ingredient, s.quantity * a.grams AS grams,
    coalesce(
      (SELECT max_by(c.cents, c.valid_from) FROM costs c
       WHERE c.ingredient = a.ingredient AND c.valid_from <= CAST(s.order_timestamp AS DATE)),
      (SELECT min_by(c.cents, c.valid_from) FROM costs c WHERE c.ingredient = a.ingredient)
    ) AS cents
  FROM settled s JOIN amounts a ON s.pizza_id = a.pizza_id
)"""
PRODUCT_MARGINS_SQL = "WITH" + _USED_SQL_CTES + """,
line_costs AS (
  SELECT order_details_id, CASE WHEN count(cents) = count(*) THEN sum(grams * cents) END AS cost FROM used GROUP BY ALL
),
sums AS (
  SELECT year, month, pizza_id, CAST(sum(quantity) AS BIGINT) AS units, sum(CAST(total_price AS DECIMAL(38, 12))) AS revenue,
    CASE WHEN count(cost) = count(*) THEN CAST(sum(cost) AS DECIMAL(30, 0)) * 0.00001 END AS cost
  FROM settled LEFT JOIN line_costs USING (order_details_id) WHERE price IS NOT NULL GROUP BY ALL
)
SELECT year, month, pizza_id, units, CAST(round(revenue, 6) AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS ingredient_cost,
  CAST(round(revenue - cost, 6) AS DOUBLE) AS margin
FROM sums
"""
INGREDIENT_PURCHASING_SQL = "WITH" + _USED_SQL_CTES + """
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, ingredient, CAST(sum(grams) AS DOUBLE) / 1000 AS kilograms,
  CAST(sum(grams * cents) AS DOUBLE) / 100000 AS cost
FROM used GROUP BY ALL
"""
