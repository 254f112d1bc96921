"""What changed cleaning rules would do to the sales fact, before anyone adopts them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenworks.functions.numeric import exact_money, money_value
from ovenworks.functions.temporal import year_and_month
from ovenworks.model import DEFAULT_RULES, CleaningRules
from ovenworks.operators.cleaning import clean_all_tables, clean_orders
from ovenworks.operators.fact import SALES_FACT_SQL_CTES, fact_from_clean
from ovenworks.sources.raw import RawTables


def either_rules(a: CleaningRules, b: CleaningRules) -> CleaningRules:
    """Rules that keep every line and product which ``a`` or ``b`` keeps; the year is that of ``a``."""
    return replace(
        a,
        min_quantity=min(a.min_quantity, b.min_quantity),
        max_quantity=max(a.max_quantity, b.max_quantity),
        allowed_sizes=tuple(dict.fromkeys(a.allowed_sizes + b.allowed_sizes)),
        min_price=min(a.min_price, b.min_price),
        max_price=max(a.max_price, b.max_price),
    )


def kept_by(rules: CleaningRules) -> Column:
    """Whether a row of the fact passes the rules."""
    return (
        (F.year("order_date") == rules.expected_year)
        & F.col("quantity").between(rules.min_quantity, rules.max_quantity)
        & F.col("size").isin(*rules.allowed_sizes)
        & F.col("price").between(rules.min_price, rules.max_price)
    )


def cleaning_rule_trial(raw: RawTables, trial: CleaningRules, current: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per month and category: lines and revenue of the sales fact under the current rules and the trial's.

    The rules judge single rows by columns that the fact still has, so one fact of all rows that
    either set keeps serves both, and the large tables are joined once.
    """
    clean = clean_all_tables(raw, either_rules(current, trial))
    if trial.expected_year != current.expected_year:
        clean = clean._replace(orders=clean.orders.unionByName(clean_orders(raw.orders, trial)))
    now, then = kept_by(current), kept_by(trial)
    year, month = year_and_month("order_date")

    def revenue(kept: Column) -> Column:
        return F.sum(F.when(kept, exact_money("total_price")).otherwise(exact_money(F.lit(0))))

    return (
        fact_from_clean(clean)
        .where(now | then)
        .groupBy(year.alias("year"), month.alias("month"), "category")
        .agg(
            F.count_if(now).alias("lines_now"),
            money_value(revenue(now)).alias("revenue_now"),
            F.count_if(then).alias("lines_trial"),
            money_value(revenue(then)).alias("revenue_trial"),
            money_value(revenue(then) - revenue(now)).alias("revenue_change"),
        )
    )


# Reference SQL (DuckDB dialect), used by the tests: two whole facts, the second with size XXL.
_CURRENT_FACT = f"(WITH {SALES_FACT_SQL_CTES} SELECT * FROM sales_fact)"
EXTRA_SIZE_TRIAL_SQL = f"""
WITH both_facts AS (
  SELECT *, 1 AS now, 0 AS trial FROM {_CURRENT_FACT}
  UNION ALL SELECT *, 0, 1 FROM {_CURRENT_FACT.replace("'xl')", "'xl', 'xxl')")}
),
sums AS (
  SELECT CAST(year(order_timestamp) AS INTEGER) AS year, CAST(month(order_timestamp) AS INTEGER) AS month, category,
    CAST(sum(now) AS BIGINT) AS lines_now, sum(CAST(total_price * now AS DECIMAL(38, 12))) AS revenue_now,
    CAST(sum(trial) AS BIGINT) AS lines_trial, sum(CAST(total_price * trial AS DECIMAL(38, 12))) AS revenue_trial
  FROM both_facts GROUP BY 1, 2, 3
)
SELECT year, month, category, lines_now, CAST(round(revenue_now, 6) AS DOUBLE) AS revenue_now, lines_trial,
  CAST(round(revenue_trial, 6) AS DOUBLE) AS revenue_trial, CAST(round(revenue_trial - revenue_now, 6) AS DOUBLE) AS revenue_change
FROM sums
"""
