"""The shop's ETL job and its analysis job.

ETL: read the four raw tables with their declared schemas, profile the raw order lines, clean
the tables, build the fact, store it as Parquet partitioned by year and month (replacing the
whole output), then profile and preview the *stored* table.  Profiling and previewing the
stored files, rather than the in-memory plan, means the joins run once per job instead of once
per action.  Rerunning the job, or running it again after an interrupted run, leaves the same
table because the write replaces the output as a whole.

Analysis: open the stored fact and compute its four reports in a single pass (see
:func:`analysis_reports`).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ovenworks.functions.numeric import EXACT_MONEY_TYPE, money_value
from ovenworks.functions.temporal import month_label
from ovenworks.functions.text import strip_name_affixes
from ovenworks.model import DEFAULT_RULES, FACT_COLUMNS, CleaningRules
from ovenworks.operators.generic import sql_over_view
from ovenworks.operators.fact import SALES_FACT_SQL_CTES, fact_from_raw
from ovenworks.operators.profiling import preview_rows, profile_raw_order_lines, profile_sales_fact
from ovenworks.sources.raw import RawTables, read_raw_csv_tables
from ovenworks.sources.stored_fact import read_stored_fact, write_partitioned_fact

log = logging.getLogger(__name__)


@dataclass
class EtlResult:
    stored: DataFrame
    raw_profile: list[Row]
    fact_profile: list[Row]
    preview: list[Row]


def run_sales_etl(
    spark: SparkSession, raw: RawTables, output_path: str, rules: CleaningRules = DEFAULT_RULES
) -> EtlResult:
    """Runs the ETL job and returns the stored table with the profiles and the preview."""
    raw_profile = profile_raw_order_lines(raw.order_lines).collect()
    log.info("raw order line profile: %s", raw_profile)
    write_partitioned_fact(fact_from_raw(raw, rules), output_path)
    stored = read_stored_fact(spark, output_path)
    fact_profile = profile_sales_fact(stored).collect()
    preview = preview_rows(stored.select(*FACT_COLUMNS), rules.preview_order, rules.preview_rows).collect()
    log.info("stored fact profile: %s", fact_profile)
    log.info("stored fact preview: %s", preview)
    return EtlResult(stored, raw_profile, fact_profile, preview)


def run_sales_etl_from_csv(
    spark: SparkSession, input_dir: str, output_path: str, rules: CleaningRules = DEFAULT_RULES, **options: str
) -> EtlResult:
    """Runs the ETL job on a folder of the four CSV exports; ``options`` go to the CSV reader."""
    return run_sales_etl(spark, read_raw_csv_tables(spark, input_dir, **options), output_path, rules)


# ---------------------------------------------------------------------------------------------
# Analysis

def analysis_reports(stored: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The four reports of the analysis job as one table ``report, label, value, position``.

    One scan for all four: the fact is summed exactly by product type and month, each of these few
    rows emits one contribution per report (its display name and units, its category and revenue,
    its month and revenue, and its lines per ingredient), these are summed by (report, label),
    and a window per report numbers the rows in that report's own order.  The window runs over
    the aggregated rows, whose number is bounded by the catalogue (names, categories, months,
    ingredients), not by the data.
    """
    summed = stored.groupBy("name", "category", F.month("order_date").alias("month"), "ingredient_list").agg(
        F.sum("quantity").cast(EXACT_MONEY_TYPE).alias("units"),
        F.sum(F.col("total_price").cast(EXACT_MONEY_TYPE)).cast(EXACT_MONEY_TYPE).alias("revenue"),
        F.count(F.lit(1)).cast(EXACT_MONEY_TYPE).alias("lines"),
    )
    clean_name = strip_name_affixes(F.col("name"), rules.name_prefix, rules.name_suffix)

    def item(report: str, label, value, order_key) -> F.Column:
        return F.struct(
            F.lit(report).alias("report"),
            label.cast("string").alias("label"),
            value.alias("value"),
            order_key.cast("int").alias("month_key"),
        )

    per_row = F.array(
        item("units_by_product", clean_name, F.col("units"), F.lit(0)),
        item("revenue_by_category", F.col("category"), F.col("revenue"), F.lit(0)),
        item("monthly_revenue", month_label("month"), F.col("revenue"), F.col("month")),
    )
    per_ingredient = F.transform(
        "ingredient_list", lambda i: item("top_ingredients", i, F.col("lines"), F.lit(0))
    )
    contributions = summed.select(F.inline(F.concat(per_row, per_ingredient)))
    totals = contributions.groupBy("report", "label", "month_key").agg(F.sum("value").alias("_exact"))

    sort_key = (
        F.when(F.col("report") == "units_by_product", F.col("_exact"))
        .when(F.col("report") == "monthly_revenue", F.col("month_key").cast(EXACT_MONEY_TYPE))
        .otherwise(-F.col("_exact"))
    )
    position = F.row_number().over(Window.partitionBy("report").orderBy(sort_key, F.col("label")))
    ranked = totals.select(
        "report",
        "label",
        money_value("_exact").alias("value"),
        position.cast("int").alias("position"),
    )
    return ranked.where((F.col("report") != "top_ingredients") | (F.col("position") <= rules.top_k))


def run_sales_analysis(spark: SparkSession, stored_path: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Opens the stored fact (a missing or empty one gives no rows) and returns its reports."""
    return analysis_reports(read_stored_fact(spark, stored_path), rules)


#: Per product type, what was sold with an ingredient that has to be recalled.
RECALLED_INGREDIENT_SQL = """
SELECT pizza_type_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
  CAST(round(sum(CAST(total_price AS DECIMAL(38, 12))), 6) AS DOUBLE) AS revenue,
  min(order_date) AS first_sold, max(order_date) AS last_sold
FROM sales_fact WHERE array_contains(ingredient_list, :ingredient)
GROUP BY pizza_type_id
"""


def query_stored_fact(spark: SparkSession, stored_path: str, sql: str, **values) -> DataFrame:
    """Any SQL text over the stored fact, which it sees as ``sales_fact``.  Values are bound to
    their names (``:name`` in the text), never written into it."""
    return sql_over_view(spark, read_stored_fact(spark, stored_path), "sales_fact", sql, **values)


# Reference SQL (DuckDB dialect) for the analysis table, used by the tests.
SALES_ANALYSIS_SQL = "WITH" + SALES_FACT_SQL_CTES + r""",
named AS (
  SELECT CASE WHEN starts_with(name, 'the ') THEN substr(name, 5) ELSE name END AS n1, quantity
  FROM sales_fact
),
units AS (
  SELECT CASE WHEN ends_with(n1, ' pizza') THEN substr(n1, 1, length(n1) - 6) ELSE n1 END AS label,
    CAST(sum(quantity) AS DOUBLE) AS value
  FROM named GROUP BY 1
),
categories AS (
  SELECT category AS label, CAST(round(sum(CAST(total_price AS DECIMAL(38,12))), 6) AS DOUBLE) AS value
  FROM sales_fact GROUP BY 1
),
months AS (
  SELECT month(order_date) AS m, strftime(make_date(2000, month(order_date), 1), '%b') AS label,
    CAST(round(sum(CAST(total_price AS DECIMAL(38,12))), 6) AS DOUBLE) AS value
  FROM sales_fact GROUP BY 1, 2
),
ingredients AS (
  SELECT ingredient AS label, CAST(count(*) AS DOUBLE) AS value
  FROM (SELECT unnest(ingredient_list) AS ingredient FROM sales_fact) GROUP BY 1
)
SELECT 'units_by_product' AS report, label, value,
  CAST(row_number() OVER (ORDER BY value ASC, label ASC) AS INTEGER) AS position FROM units
UNION ALL
SELECT 'revenue_by_category', label, value,
  CAST(row_number() OVER (ORDER BY value DESC, label ASC) AS INTEGER) FROM categories
UNION ALL
SELECT 'monthly_revenue', label, value, CAST(row_number() OVER (ORDER BY m) AS INTEGER) FROM months
UNION ALL
SELECT * FROM (
  SELECT 'top_ingredients', label, value,
    CAST(row_number() OVER (ORDER BY value DESC, label ASC) AS INTEGER) AS position FROM ingredients)
WHERE position <= 10
"""
