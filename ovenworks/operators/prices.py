"""Price lists over time: how long each price held, and which prices were typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenworks.functions.numeric import parse_unsigned_number
from ovenworks.functions.text import normalize_text


def unusable_prices(price_lists: DataFrame) -> DataFrame:
    """The rows of price lists whose price is missing or no plain number."""
    return price_lists.where(parse_unsigned_number(normalize_text("price")).isNull())


def price_history(price_lists: DataFrame) -> DataFrame:
    """One row per run of equal prices that follow each other, per product.

    A price that stands in lists of one moment only, between two equal prices, is a
    ``likely_error``; one that held for longer was a change, even if it was taken back.  Windows
    hold the lists of one product.
    """
    prices = price_lists.select(
        normalize_text("pizza_id").alias("pizza_id"),
        parse_unsigned_number(normalize_text("price")).alias("price"),
        "received_at",
    ).where(F.col("price").isNotNull())
    landed = Window.partitionBy("pizza_id").orderBy("received_at", "price")
    starts = F.coalesce(F.col("price") != F.lag("price").over(landed), F.lit(True)).cast("int")
    numbered = prices.withColumn("_starts", starts).withColumn(
        "run_no", F.sum("_starts").over(landed.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    runs = numbered.groupBy("pizza_id", "run_no").agg(
        F.first("price").alias("price"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    in_order = Window.partitionBy("pizza_id").orderBy("run_no")
    before, after = F.lag("price").over(in_order), F.lead("price").over(in_order)
    one_moment = F.col("first_received") == F.col("last_received")
    return runs.select(
        "*", before.alias("previous_price"), F.coalesce(one_moment & (before == after), F.lit(False)).alias("likely_error")
    )


# Reference SQL (DuckDB dialect), used by the tests.
PRICE_HISTORY_SQL = r"""
WITH prices AS (
  SELECT lower(trim(pizza_id, ' ')) AS pizza_id, CAST(trim(price, ' ') AS DOUBLE) AS price, received_at
  FROM price_lists WHERE regexp_full_match(trim(price, ' '), '[0-9]+(\.[0-9]+)?')
),
marked AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY pizza_id ORDER BY received_at, price) AS starts FROM prices
),
numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY pizza_id ORDER BY received_at, price
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS run_no FROM marked
),
runs AS (
  SELECT pizza_id, run_no, min(price) AS price, min(received_at) AS first_received,
    max(received_at) AS last_received, count(*) AS deliveries
  FROM numbered GROUP BY ALL
)
SELECT *, lag(price) OVER w AS previous_price,
  coalesce(first_received = last_received AND lag(price) OVER w = lead(price) OVER w, false) AS likely_error
FROM runs WINDOW w AS (PARTITION BY pizza_id ORDER BY run_no)
"""
