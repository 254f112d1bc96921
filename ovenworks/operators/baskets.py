"""Market-basket analytics over orders: type pairs, frequent type sets and association rules.

A basket is the set of distinct product types on one order's fact rows.  Baskets are built by
one aggregation by order id (``collect_set`` aggregates partially, and a set never holds more
than the catalogue's number of types, whatever the size of the order).

Pair counting first collapses baskets to distinct type sets with their order counts, so the
pairs of a set are expanded once per distinct set rather than once per order; the expansion is
an array expression inside the task, and the pair counts are one more aggregation.

Frequent sets and rules use Spark's distributed FP-growth (``pyspark.ml.fpm.FPGrowth``), which
finds all sets above a minimum support without enumerating candidates.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenworks.functions.numeric import ratio
from ovenworks.operators.fact import SALES_FACT_SQL_CTES
from ovenworks.session import checkpoint_root


def order_baskets(fact: DataFrame) -> DataFrame:
    """One row per order id: ``items``, its distinct product types in ascending order."""
    return fact.groupBy("order_id").agg(F.array_sort(F.collect_set("pizza_type_id")).alias("items"))


def _basket_count(baskets: DataFrame) -> Column:
    """The number of baskets as a scalar subquery (computed once, no cross join)."""
    return baskets.agg(F.count(F.lit(1))).scalar()


def _pairs_of(items: Column) -> Column:
    """All pairs (a, b) with a before b in a sorted array."""
    return F.flatten(
        F.transform(
            items,
            lambda a, i: F.transform(
                F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("type_a"), b.alias("type_b")),
            ),
        )
    )


def product_type_pairs(fact: DataFrame) -> DataFrame:
    """Orders holding both types of each pair ``type_a < type_b``, and that count's share of all
    orders."""
    baskets = order_baskets(fact)
    signatures = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("_orders"))
    # A pair without types stands for the basket itself, so the number of baskets comes along.
    basket = F.expr("array(struct(cast(null AS string) AS type_a, cast(null AS string) AS type_b))")
    pairs = signatures.select(F.inline(F.concat(basket, _pairs_of(F.col("items")))), "_orders")
    counted = pairs.groupBy("type_a", "type_b").agg(F.sum("_orders").cast("bigint").alias("orders"))
    # This window holds one row for each pair of catalogue types.
    total = F.max(F.when(F.col("type_a").isNull(), F.col("orders"))).over(Window.partitionBy())
    return counted.withColumn("support", ratio(F.col("orders"), total)).where(F.col("type_a").isNotNull())


def _fp_model(baskets: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)


def materialized_baskets(fact: DataFrame) -> DataFrame:
    """Baskets written once to the shared checkpoint folder.

    FP-growth passes over its input several times (item counts, then the conditional trees,
    then the rules); reading checkpointed baskets (one small row per order) keeps the fact's
    joins from running again for every pass.
    """
    checkpoint_root(fact.sparkSession)
    return order_baskets(fact).checkpoint()


def frequent_type_sets(fact: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every set of types contained in at least ``min_support`` of all baskets."""
    baskets = materialized_baskets(fact)
    model = _fp_model(baskets, min_support, 0.0)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
        ratio(F.col("freq"), _basket_count(baskets)).alias("support"),
    )


def type_association_rules(fact: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Rules 'baskets with the antecedent types also hold the consequent type' from the frequent
    sets, with support of the whole set, confidence and lift."""
    model = _fp_model(materialized_baskets(fact), min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the pair counts, used by the tests.

PRODUCT_TYPE_PAIRS_SQL = "WITH" + SALES_FACT_SQL_CTES + r""",
basket_types AS (SELECT DISTINCT order_id, pizza_type_id FROM sales_fact)
SELECT a.pizza_type_id AS type_a, b.pizza_type_id AS type_b, count(*) AS orders,
  count(*) / (SELECT count(DISTINCT order_id) FROM sales_fact) AS support
FROM basket_types a JOIN basket_types b ON a.order_id = b.order_id AND a.pizza_type_id < b.pizza_type_id
GROUP BY 1, 2
"""
