"""Periods in which a till takes one order after another.

Sessions are formed in two steps: within each day, which a busy till's orders are spread by, and then
from the few periods of each day, which may go on past midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenworks.functions.temporal import utc_date
from ovenworks.model import DEFAULT_RULES, ORDER_HEADER_COLUMNS, CleaningRules
from ovenworks.operators.cleaning import CLEAN_TABLES_SQL_CTES, clean_orders
from ovenworks.operators.feed import latest_versions
from ovenworks.operators.settled import LATEST_VERSIONS_SQL_CTES

QUARTER_HOUR = dt.timedelta(minutes=15)


def till_orders(till_lines: DataFrame) -> DataFrame:
    """The orders of each till with their units; lines without a quantity count as none."""
    known = till_lines.where("till_id IS NOT NULL AND order_id IS NOT NULL")
    return known.groupBy("till_id", "order_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units"))


def rush_periods(
    till_lines: DataFrame, raw_orders: DataFrame, gap: dt.timedelta = QUARTER_HOUR, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Per till and period: first and last order, number of orders and units.  Each order of a period comes at
    most ``gap`` after the one before.

    An order's time is that of its latest version; orders whose latest version fails cleaning have none and
    are left out.  ``raw_orders`` may hold several versions and copies of an order.
    """
    timed = clean_orders(latest_versions(raw_orders, "order_id", ORDER_HEADER_COLUMNS[1:]), rules)
    orders = till_orders(till_lines).join(timed.select("order_id", "order_timestamp"), "order_id")
    # A session window is open at its end, but an order exactly ``gap`` later still belongs to it.
    micros = gap // dt.timedelta(microseconds=1)
    session = F.session_window("order_timestamp", f"{micros + 1} microseconds")
    within_day = orders.groupBy("till_id", utc_date("order_timestamp").alias("day"), session).agg(
        F.min("order_timestamp").alias("started_at"),
        F.max("order_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
    )
    in_time = Window.partitionBy("till_id").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    begins = F.when(pause <= micros, 0).otherwise(1)
    numbered = within_day.withColumn("_begins", begins).withColumn("_period", F.sum("_begins").over(in_time))
    return (
        numbered.groupBy("till_id", "_period")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("units").cast("bigint").alias("units"),
        )
        .drop("_period")
    )


def keep_latest_orders(orders: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Starts a stream that keeps the latest version of each order under ``output``: every batch adds the
    versions that it changed."""
    latest = latest_versions(orders, "order_id", ORDER_HEADER_COLUMNS[1:])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def streamed_rush_periods(spark: SparkSession, till_lines: DataFrame, output: str, gap: dt.timedelta = QUARTER_HOUR) -> DataFrame:
    """The periods by the versions that :func:`keep_latest_orders` has stored so far."""
    return rush_periods(till_lines, spark.read.parquet(output).drop("batch"), gap)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.

TILL_RUSH_PERIODS_SQL = "WITH" + LATEST_VERSIONS_SQL_CTES + CLEAN_TABLES_SQL_CTES + """,
timed AS (
  SELECT till_id, order_id, any_value(order_timestamp) AS sold_at, sum(coalesce(t.quantity, 0)) AS units
  FROM till_lines t JOIN clean_orders USING (order_id) WHERE till_id IS NOT NULL GROUP BY till_id, order_id
),
marked AS (
  SELECT *, CASE WHEN sold_at - lag(sold_at) OVER (PARTITION BY till_id ORDER BY sold_at, order_id) <= INTERVAL 15 MINUTE
    THEN 0 ELSE 1 END AS begins
  FROM timed
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY till_id ORDER BY sold_at, order_id) AS period FROM marked)
SELECT till_id, min(sold_at) AS started_at, max(sold_at) AS ended_at, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units
FROM numbered GROUP BY till_id, period
"""
