"""The stored sales fact: Parquet partitioned by ``year`` and ``month`` of the order.

Writing rebalances rows by the partition columns first (adaptive execution splits a large
month over several tasks and merges small ones), so each month gets a few well-sized files
instead of one file per task and month.  Reading takes the declared schema, so an empty table
(a folder without data files) still reads as an empty DataFrame with the full schema, and a
filter on ``year`` and ``month`` prunes whole partition folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ovenworks.functions.temporal import year_and_month
from ovenworks.model import FACT_COLUMNS, PARTITION_COLUMNS, STORED_FACT_COLUMNS, STORED_FACT_SCHEMA
from ovenworks.operators.fact import SALES_FACT_SQL_CTES


def with_partition_columns(fact: DataFrame) -> DataFrame:
    """Adds ``year`` and ``month`` (integers) of the order, from the order date."""
    year, month = year_and_month("order_date")
    return fact.select(*FACT_COLUMNS, year.alias("year"), month.alias("month"))


def write_by_month(rows: DataFrame, path: str) -> None:
    """Replaces everything under ``path`` with the rows, partitioned by their year and month.

    The overwrite is static: months absent from the new data disappear too.
    """
    (
        rows.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def write_partitioned_fact(fact: DataFrame, path: str) -> None:
    """Replaces everything under ``path`` with the fact, partitioned by year and month."""
    write_by_month(with_partition_columns(fact), path)


def empty_stored_fact(spark: SparkSession) -> DataFrame:
    """An empty DataFrame with the stored fact schema."""
    return spark.createDataFrame([], STORED_FACT_SCHEMA)


def read_stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its partition columns; a missing table reads as empty."""
    try:
        return spark.read.schema(STORED_FACT_SCHEMA).parquet(path).select(*STORED_FACT_COLUMNS)
    except AnalysisException:
        return empty_stored_fact(spark)


def read_fact_month(spark: SparkSession, path: str, year: int = 2015, month: int = 12) -> DataFrame:
    """One month of the stored fact; only that month's partition folder is read."""
    stored = read_stored_fact(spark, path)
    return stored.where((F.col("year") == year) & (F.col("month") == month))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the stored table, used by the tests.

SALES_ETL_SQL = (
    "WITH" + SALES_FACT_SQL_CTES
    + "\nSELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month"
    + " FROM sales_fact"
)
STORED_FACT_MONTH_SQL = (
    "SELECT * FROM (" + SALES_ETL_SQL + ") WHERE year = 2015 AND month = 12"
)
