"""Column profiles and a repeatable preview.

A profile gives, per column, the non-NULL count, mean, sample standard deviation, minimum and
maximum.  Numeric columns are profiled on their values; text columns on the values that read
as numbers once trimmed of spaces (an optional minus, digits, an optional fraction), plus the
smallest and largest text in code-point order.  All statistics of all columns come from one
global aggregation (partial aggregates per task, one tiny shuffle), and the single result row
is turned into one row per column with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenworks.functions.text import SIGNED_DECIMAL_PATTERN, full_match, trim_spaces
from ovenworks.model import DEFAULT_RULES
from ovenworks.operators.fact import SALES_FACT_SQL_CTES

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name, count, mean, stddev, min_number, max_number,
    min_text, max_text``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    rows = []
    for i, name in enumerate(columns):
        col = F.col(name)
        if isinstance(types[name], NUMERIC_TYPES):
            value = col.cast("double")
            text_min = text_max = F.lit(None).cast("string")
        else:
            trimmed = trim_spaces(col)
            value = F.when(full_match(trimmed, SIGNED_DECIMAL_PATTERN), trimmed.try_cast("double"))
            text_min, text_max = F.min(col), F.max(col)
        aggs += [
            F.count(col).alias(f"c{i}"),
            F.avg(value).alias(f"a{i}"),
            F.stddev_samp(value).alias(f"s{i}"),
            F.min(value).alias(f"lo{i}"),
            F.max(value).alias(f"hi{i}"),
            text_min.alias(f"tlo{i}"),
            text_max.alias(f"thi{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min_number"),
                F.col(f"hi{i}").alias("max_number"),
                F.col(f"tlo{i}").alias("min_text"),
                F.col(f"thi{i}").alias("max_text"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


RAW_ORDER_LINE_PROFILE = ["order_details_id", "order_id", "pizza_id", "quantity"]
FACT_PROFILE = [
    "order_details_id",
    "order_id",
    "pizza_id",
    "pizza_type_id",
    "name",
    "category",
    "size",
    "price",
    "quantity",
    "total_price",
]


def profile_raw_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Profile of the uncleaned order lines, duplicates included (landing time not profiled)."""
    return profile_columns(raw_lines, RAW_ORDER_LINE_PROFILE)


def profile_sales_fact(fact: DataFrame) -> DataFrame:
    """Profile of the fact's numeric and text columns (dates, times and lists are skipped)."""
    return profile_columns(fact, FACT_PROFILE)


def preview_rows(
    df: DataFrame,
    order: tuple[str, ...] = DEFAULT_RULES.preview_order,
    n: int = DEFAULT_RULES.preview_rows,
) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.


def _profile_sql(source: str, numeric: list[str], text: list[str]) -> str:
    parts = []
    for c in numeric:
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,"
            f" stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min_number,"
            f" max(CAST({c} AS DOUBLE)) AS max_number, CAST(NULL AS VARCHAR) AS min_text,"
            f" CAST(NULL AS VARCHAR) AS max_text FROM {source}"
        )
    for c in text:
        v = (
            f"CASE WHEN regexp_full_match(trim({c}, ' '), '-?[0-9]+(\\.[0-9]+)?')"
            f" THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"
        )
        parts.append(
            f"SELECT '{c}', count({c}), avg({v}), stddev_samp({v}), min({v}), max({v}),"
            f" min({c}), max({c}) FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_RAW_ORDER_LINES_SQL = _profile_sql(
    "order_details", ["order_details_id", "order_id", "quantity"], ["pizza_id"]
)

PROFILE_SALES_FACT_SQL = (
    "WITH" + SALES_FACT_SQL_CTES + "\n"
    + _profile_sql(
        "sales_fact",
        ["order_details_id", "order_id", "price", "quantity", "total_price"],
        ["pizza_id", "pizza_type_id", "name", "category", "size"],
    )
)

PREVIEW_FACT_ROWS_SQL = (
    "WITH" + SALES_FACT_SQL_CTES
    + "\nSELECT * FROM sales_fact ORDER BY order_details_id, order_timestamp, pizza_type_id, price LIMIT 10"
)
