"""Checks on the raw feeds: re-deliveries, corrections, upserts, late rows and unknown keys.

The tills deliver rows more than once (exact re-deliveries) and sometimes correct a row by
delivering it again with other values and a later ``received_at``.  These operators make that
visible, keep the latest version of each key, and watch how late rows land.

Grouping is always two-staged where versions are counted: first by the key together with the
compared values (partial aggregation collapses re-deliveries on the map side), then by the key.
A key holding a large share of all rows is thus reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenworks.functions.temporal import hours_between, utc_date
from ovenworks.functions.text import normalize_text, strip_name_affixes
from ovenworks.model import DEFAULT_RULES, CleaningRules
from ovenworks.operators.cleaning import CLEAN_TABLES_SQL_CTES


def versions_by_key(raw: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key: rows (``copies``), distinct value combinations (``versions``, NULL equals NULL)
    and the first and last landing times."""
    per_version = raw.groupBy(key, *values).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    return per_version.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )


def duplicate_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once; ``versions = 1`` is a pure re-delivery."""
    return (
        versions_by_key(raw_lines, "order_details_id", ["order_id", "pizza_id", "quantity"])
        .where(F.col("copies") >= 2)
        .select("order_details_id", "copies", "versions", "first_received", "last_received")
    )


def conflicting_order_headers(raw_orders: DataFrame) -> DataFrame:
    """Order ids delivered with two or more different (date, time) pairs, as read."""
    return (
        versions_by_key(raw_orders, "order_id", ["date", "time"])
        .where(F.col("versions") >= 2)
        .select("order_id", "copies", "versions", "last_received")
    )


def latest_versions(rows: DataFrame, key: str, values: list[str], stamp: str = "received_at") -> DataFrame:
    """One row per key: the greatest ``stamp``, ties by the greatest values (NULLs lowest).

    ``max`` over a struct orders field by field with NULL lowest, so this is a plain
    aggregation with partial aggregation: associative, commutative and idempotent, which is
    what makes merging batches in any order give the same table.
    """
    best = F.max(F.struct(F.col(stamp), *[F.col(v) for v in values])).alias("_best")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in values + [stamp]])


def merge_latest(target: DataFrame | None, updates: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Upserts ``updates`` into ``target`` keyed by ``key``: later versions replace earlier ones."""
    cols = [key, *values, "received_at"]
    combined = updates.select(*cols) if target is None else target.select(*cols).unionByName(updates.select(*cols))
    return latest_versions(combined, key, values)


def order_timestamps(clean_orders: DataFrame) -> DataFrame:
    """The earliest clean order timestamp of each order id."""
    return clean_orders.groupBy("order_id").agg(F.min("order_timestamp").alias("order_timestamp"))


def line_arrivals(raw_lines: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Every raw order line with a clean order, its order's timestamp and its delay in hours."""
    return raw_lines.join(order_timestamps(clean_orders), "order_id").select(
        "order_details_id",
        "order_id",
        "order_timestamp",
        "received_at",
        hours_between("received_at", "order_timestamp").alias("delay_hours"),
    )


def late_arrivals(raw_lines: DataFrame, clean_orders: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Raw order lines that landed more than ``max_delay_hours`` after their order (copies kept)."""
    return line_arrivals(raw_lines, clean_orders).where(F.col("delay_hours") > max_delay_hours)


def arrival_lag_by_day(raw_lines: DataFrame, clean_orders: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Per order date: raw lines, late lines and the largest delay in hours."""
    return (
        line_arrivals(raw_lines, clean_orders)
        .groupBy(utc_date("order_timestamp").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("delay_hours") > max_delay_hours, 1)).alias("late_lines"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )


def unknown_product_ids(raw_lines: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Normalised product ids of raw order lines that match no clean product.

    Free-text notes typed into the product field are reported whole.
    """
    known = clean_products.select("pizza_id").distinct()
    normalised = raw_lines.where(F.col("pizza_id").isNotNull()).select(
        normalize_text("pizza_id").alias("_norm"), F.col("pizza_id").alias("_raw")
    )
    unknown = normalised.join(known, normalised["_norm"] == known["pizza_id"], "left_anti")
    per_spelling = unknown.groupBy("_norm", "_raw").agg(F.count(F.lit(1)).alias("_n"))
    return per_spelling.groupBy(F.col("_norm").alias("pizza_id")).agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("variants")
    )


def orders_without_lines(clean_orders: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Clean orders whose id is on no clean order line."""
    return (
        clean_orders.select("order_id", "order_timestamp")
        .distinct()
        .join(clean_lines.select("order_id"), "order_id", "left_anti")
    )


def catalog_price_conflicts(clean_products: DataFrame) -> DataFrame:
    """Product ids with two or more distinct clean prices (a product's prices are few)."""
    return (
        clean_products.groupBy("pizza_id")
        .agg(F.array_sort(F.collect_set("price")).alias("prices"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("prices") >= 2)
    )


def ingredient_vocabulary(clean_types: DataFrame) -> DataFrame:
    """Each distinct ingredient text, the distinct types using it and its occurrences."""
    per_type = clean_types.select("pizza_type_id", F.explode("ingredient_list").alias("ingredient"))
    per_pair = per_type.groupBy("ingredient", "pizza_type_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("types"), F.sum("_n").cast("bigint").alias("occurrences")
    )


def name_collisions(clean_types: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Display names shared by several types once the affixes are stripped."""
    clean_name = strip_name_affixes(F.col("name"), rules.name_prefix, rules.name_suffix)
    return (
        clean_types.groupBy(clean_name.alias("clean_name"))
        .agg(F.array_sort(F.collect_set("pizza_type_id")).alias("type_ids"))
        .where(F.size("type_ids") >= 2)
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.

DUPLICATE_ORDER_LINES_SQL = r"""
SELECT order_details_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions,
  min(f) AS first_received, max(l) AS last_received
FROM (SELECT order_details_id, order_id, pizza_id, quantity, count(*) AS c,
        min(received_at) AS f, max(received_at) AS l
      FROM order_details GROUP BY ALL)
GROUP BY order_details_id HAVING sum(c) >= 2
"""

CONFLICTING_ORDER_HEADERS_SQL = r"""
SELECT order_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions, max(l) AS last_received
FROM (SELECT order_id, date, time, count(*) AS c, max(received_at) AS l FROM pizza_orders GROUP BY ALL)
GROUP BY order_id HAVING count(*) >= 2
"""

LATEST_ORDER_LINES_SQL = r"""
SELECT order_details_id, order_id, pizza_id, quantity, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_details_id
    ORDER BY received_at DESC, order_id DESC NULLS LAST, pizza_id DESC NULLS LAST,
             quantity DESC NULLS LAST) AS rn
  FROM order_details)
WHERE rn = 1
"""

FIRST_ORDER_LINES_SQL = r"""
SELECT order_details_id, order_id, pizza_id, quantity, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_details_id
    ORDER BY received_at ASC, order_id ASC NULLS FIRST, pizza_id ASC NULLS FIRST,
             quantity ASC NULLS FIRST) AS rn
  FROM order_details)
WHERE rn = 1
"""

LATEST_ORDERS_SQL = r"""
SELECT order_id, date, time, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
    ORDER BY received_at DESC, date DESC NULLS LAST, time DESC NULLS LAST) AS rn
  FROM pizza_orders)
WHERE rn = 1
"""

_WITH_CLEAN = "WITH" + CLEAN_TABLES_SQL_CTES + ",\n"

LATE_ARRIVALS_SQL = _WITH_CLEAN + r"""
first_ts AS (SELECT order_id, min(order_timestamp) AS order_timestamp FROM clean_orders GROUP BY order_id),
arrivals AS (
  SELECT d.order_details_id, d.order_id, f.order_timestamp, d.received_at,
    (epoch_us(d.received_at) - epoch_us(f.order_timestamp)) / 3600000000.0 AS delay_hours
  FROM order_details d JOIN first_ts f ON d.order_id = f.order_id
)
SELECT * FROM arrivals WHERE delay_hours > 24
"""

ARRIVAL_LAG_BY_DAY_SQL = _WITH_CLEAN + r"""
first_ts AS (SELECT order_id, min(order_timestamp) AS order_timestamp FROM clean_orders GROUP BY order_id),
arrivals AS (
  SELECT f.order_timestamp,
    (epoch_us(d.received_at) - epoch_us(f.order_timestamp)) / 3600000000.0 AS delay_hours
  FROM order_details d JOIN first_ts f ON d.order_id = f.order_id
)
SELECT CAST(order_timestamp AS DATE) AS order_date, count(*) AS lines,
  count(*) FILTER (WHERE delay_hours > 24) AS late_lines, max(delay_hours) AS max_delay_hours
FROM arrivals GROUP BY 1
"""

UNKNOWN_PRODUCT_IDS_SQL = _WITH_CLEAN + r"""
ids AS (SELECT lower(trim(pizza_id, ' ')) AS norm, pizza_id AS raw FROM order_details
        WHERE pizza_id IS NOT NULL)
SELECT norm AS pizza_id, count(*) AS lines, count(DISTINCT raw) AS variants FROM ids
WHERE norm NOT IN (SELECT pizza_id FROM clean_products)
GROUP BY norm
"""

ORDERS_WITHOUT_LINES_SQL = _WITH_CLEAN + r"""
dummy AS (SELECT 1)
SELECT DISTINCT order_id, order_timestamp FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_order_details l WHERE l.order_id = o.order_id)
"""

CATALOG_PRICE_CONFLICTS_SQL = _WITH_CLEAN + r"""
dummy AS (SELECT 1)
SELECT pizza_id, list_sort(list_distinct(list(price))) AS prices, count(*) AS rows
FROM clean_products GROUP BY pizza_id HAVING count(DISTINCT price) >= 2
"""

INGREDIENT_VOCABULARY_SQL = _WITH_CLEAN + r"""
items AS (SELECT pizza_type_id, unnest(ingredient_list) AS ingredient FROM clean_product_types)
SELECT ingredient, count(DISTINCT pizza_type_id) AS types, count(*) AS occurrences
FROM items GROUP BY ingredient
"""

NAME_COLLISIONS_SQL = _WITH_CLEAN + r"""
named AS (
  SELECT pizza_type_id, CASE WHEN starts_with(name, 'the ') THEN substr(name, 5) ELSE name END AS n1
  FROM clean_product_types
),
cleaned AS (
  SELECT pizza_type_id,
    CASE WHEN ends_with(n1, ' pizza') THEN substr(n1, 1, length(n1) - 6) ELSE n1 END AS clean_name
  FROM named
)
SELECT clean_name, list_sort(list_distinct(list(pizza_type_id))) AS type_ids
FROM cleaned GROUP BY clean_name HAVING count(DISTINCT pizza_type_id) >= 2
"""
