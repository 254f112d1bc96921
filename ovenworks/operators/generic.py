"""Small generic DataFrame operators the shop's jobs are composed of.

They take column names and know nothing about the shop's schemas.  Each is a thin, named
use of a built-in Spark operator, so a plan shows exactly the operator it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_list(df: DataFrame, column: str, alias: str, *keep: str) -> DataFrame:
    """One row per element of an array column (repeats and empty strings kept)."""
    return df.select(F.explode(column).alias(alias), *keep)


def sort_by_measure(df: DataFrame, measure: str, label: str, ascending: bool = True) -> DataFrame:
    """Orders a report by its measure, ties broken by its label ascending."""
    order = F.col(measure).asc() if ascending else F.col(measure).desc()
    return df.orderBy(order, F.col(label).asc())


def sort_calendar_order(df: DataFrame, key: str) -> DataFrame:
    """Orders by a calendar key that is not part of the output, then drops it."""
    return df.orderBy(F.col(key).asc()).drop(key)


def top_k(df: DataFrame, measure: str, label: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest measure (ties by label); planned as a top-k, not a sort."""
    return sort_by_measure(df, measure, label, ascending=False).limit(k)


def sql_over_view(spark: SparkSession, df: DataFrame, view_name: str, sql: str, **args) -> DataFrame:
    """Names ``df`` as a temporary view and runs ``sql`` over it.

    Values are bound as named parameters (``:name`` in the text), never formatted into it.
    """
    df.createOrReplaceTempView(view_name)
    return spark.sql(sql, args=args or None)
