"""Aggregate reports over the sales fact.

Every report is one hash aggregation (partial aggregation before the shuffle, so the shuffle
carries at most one row per group and map task) plus, where a report ranks or shares within a
group, a window partitioned by that group over the already aggregated rows.  Money is summed
exactly in DECIMAL and rounded to 6 decimals (see ``functions.numeric``).  Calendar keys come
from ``order_date`` and hours from epoch arithmetic, so they do not depend on the session time
zone.

Grand totals come from scalar subqueries over aggregated rows.  Windows without a partition
key appear only over results whose size is bounded by a business dimension rather than by data
volume (the ten rows of a top-k, one row per year), never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenworks.functions.numeric import exact_money_sum, money_sum, money_value, ratio
from ovenworks.functions.temporal import iso_weekday, month_index, month_label, utc_date, utc_hour
from ovenworks.functions.text import strip_name_affixes
from ovenworks.model import DEFAULT_RULES, CleaningRules
from ovenworks.operators.fact import SALES_FACT_SQL_CTES
from ovenworks.operators.generic import explode_list, sort_by_measure, sort_calendar_order, top_k

# ---------------------------------------------------------------------------------------------
# The four reports of the analysis job


def units_by_product(fact: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Units per display name across sizes (names equal after stripping merge), fewest first."""
    clean_name = strip_name_affixes(F.col("name"), rules.name_prefix, rules.name_suffix)
    per_name = fact.groupBy(clean_name.alias("clean_name")).agg(F.sum("quantity").cast("bigint").alias("total_sold"))
    return sort_by_measure(per_name, "total_sold", "clean_name", ascending=True)


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue per category, largest first, ties by category."""
    per_category = fact.groupBy("category").agg(money_sum("total_price").alias("revenue"))
    return sort_by_measure(per_category, "revenue", "category", ascending=False)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per month of the year (years merged) in calendar order, as ``Jan`` ... ``Dec``."""
    per_month = fact.groupBy(F.month("order_date").alias("_month")).agg(
        money_sum("total_price").alias("monthly_revenue")
    )
    labelled = per_month.select(month_label("_month").alias("month_name"), "monthly_revenue", "_month")
    return sort_calendar_order(labelled, "_month")


def ingredient_totals(fact: DataFrame) -> DataFrame:
    """``lines`` and ``units`` of each ingredient (repeats and empty strings count).

    Rows are summed per ingredient list first, so only as many as the catalogue has are exploded.
    """
    per_list = fact.groupBy("ingredient_list").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    return (
        explode_list(per_list, "ingredient_list", "ingredient", "lines", "units")
        .groupBy("ingredient")
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum("lines").cast("bigint").alias("lines"))
    )


def top_ingredients(fact: DataFrame, k: int = DEFAULT_RULES.top_k) -> DataFrame:
    """The ``k`` most frequent ingredients over fact rows, not weighted by quantity."""
    per_ingredient = ingredient_totals(fact).select("ingredient", F.col("lines").alias("freq"))
    return top_k(per_ingredient, "freq", "ingredient", k)


# ---------------------------------------------------------------------------------------------
# Product, category and size reports


def ingredient_units(fact: DataFrame) -> DataFrame:
    """Units sold per ingredient, each occurrence weighted by its line's quantity."""
    return ingredient_totals(fact)


def _lines_units_revenue() -> list:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_price").alias("revenue"),
    ]


def revenue_by_size(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue per product size."""
    return fact.groupBy("size").agg(*_lines_units_revenue())


def revenue_by_pizza_type(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue per product type with its name and category."""
    return fact.groupBy("pizza_type_id", "name", "category").agg(*_lines_units_revenue())


def revenue_by_category_month(fact: DataFrame) -> DataFrame:
    """Units and revenue per category and calendar month."""
    return fact.groupBy(
        "category",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    ).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_price").alias("revenue"),
    )


def category_size_pivot(fact: DataFrame, sizes: tuple[str, ...] = DEFAULT_RULES.allowed_sizes) -> DataFrame:
    """Revenue per category with one column per size (0.0 where none) and the total.

    Written as conditional sums in one aggregation, which is what a pivot over known values
    plans to anyway.
    """
    per_size = [
        F.coalesce(money_value(exact_money_sum(F.when(F.col("size") == s, F.col("total_price")))), F.lit(0.0)).alias(s)
        for s in sizes
    ]
    return fact.groupBy("category").agg(*per_size, money_sum("total_price").alias("total"))


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Revenue and units by category and size, with category subtotals and a grand total."""
    level = (
        F.when(F.col("_gid") == 0, F.lit("category_size"))
        .when(F.col("_gid") == 1, F.lit("category"))
        .otherwise(F.lit("total"))
    )
    return (
        fact.rollup("category", "size")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum("total_price").alias("revenue"),
            F.grouping_id().alias("_gid"),
        )
        .select(level.alias("level"), "category", "size", "units", "revenue")
    )


def size_mix_by_type(fact: DataFrame) -> DataFrame:
    """Each product type's units per size and the size's share of the type's units."""
    per_size = fact.groupBy("pizza_type_id", "size").agg(F.sum("quantity").cast("bigint").alias("units"))
    type_units = F.sum("units").over(Window.partitionBy("pizza_type_id"))
    return per_size.withColumn("share", ratio(F.col("units"), type_units))


def best_seller_per_category(fact: DataFrame) -> DataFrame:
    """The type with the most units in each category (ties by type id) and its unit share."""
    per_type = fact.groupBy("category", "pizza_type_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    by_category = Window.partitionBy("category")
    ranked = per_type.withColumn(
        "_rank",
        F.row_number().over(by_category.orderBy(F.col("units").desc(), F.col("pizza_type_id").asc())),
    ).withColumn("share", ratio(F.col("units"), F.sum("units").over(by_category)))
    return ranked.where(F.col("_rank") == 1).select("category", "pizza_type_id", "units", "share")


def product_share_of_category(fact: DataFrame) -> DataFrame:
    """Products ranked by revenue within their category, with their share of it."""
    per_product = fact.groupBy("category", "pizza_id").agg(exact_money_sum("total_price").alias("_exact"))
    by_category = Window.partitionBy("category")
    return per_product.select(
        "category",
        "pizza_id",
        money_value("_exact").alias("revenue"),
        ratio(F.col("_exact"), F.sum("_exact").over(by_category)).alias("share"),
        F.row_number()
        .over(by_category.orderBy(F.col("_exact").desc(), F.col("pizza_id").asc()))
        .alias("rank"),
    )


def top_products_per_month(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest revenue in each month (ties by product id)."""
    per_product = fact.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "pizza_id"
    ).agg(money_sum("total_price").alias("revenue"))
    rank = F.row_number().over(
        Window.partitionBy("year", "month").orderBy(F.col("revenue").desc(), F.col("pizza_id").asc())
    )
    return (
        per_product.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("year", "month", "rank", "pizza_id", "revenue")
    )


def products_never_sold(catalog: DataFrame, fact: DataFrame) -> DataFrame:
    """Catalogue products whose product id occurs in no fact row."""
    sold = fact.select("pizza_id").distinct()
    return catalog.select("pizza_id", "pizza_type_id", "size").distinct().join(sold, "pizza_id", "left_anti")


def approx_heavy_products(fact: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Products holding at least ``min_share`` of all fact rows, with their line counts.

    The counts are exact: a hash aggregation with partial aggregation sends at most one row
    per product and map task through the shuffle, which is as cheap as a sketch here.  The
    total is a scalar subquery over the per-product rows, which reuses their shuffle.
    """
    per_product = fact.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = per_product.agg(F.sum("lines_estimate")).scalar()
    return per_product.where(F.col("lines_estimate") >= total * min_share).select("pizza_id", "lines_estimate")


# ---------------------------------------------------------------------------------------------
# Calendar reports


def _orders_units_revenue() -> list:
    return [
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_price").alias("revenue"),
    ]


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Distinct orders, units and revenue per order date (dates without sales are absent)."""
    return fact.groupBy("order_date").agg(*_orders_units_revenue())


def hourly_sales_profile(fact: DataFrame) -> DataFrame:
    """Distinct orders, units and revenue per hour of the day, all dates together."""
    return fact.groupBy(utc_hour("order_timestamp").alias("hour")).agg(*_orders_units_revenue())


def weekday_hour_heatmap(fact: DataFrame) -> DataFrame:
    """Distinct orders and revenue per weekday (1 = Monday) and hour of the day."""
    return fact.groupBy(
        iso_weekday("order_date").alias("weekday"), utc_hour("order_timestamp").alias("hour")
    ).agg(F.countDistinct("order_id").alias("orders"), money_sum("total_price").alias("revenue"))


def average_order_value_by_month(fact: DataFrame) -> DataFrame:
    """Distinct orders, revenue and revenue per order for each calendar month."""
    monthly = fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.countDistinct("order_id").alias("orders"), money_sum("total_price").alias("revenue")
    )
    return monthly.withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))


def busiest_days(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dates with the most orders (ties by date), ranked 1 to ``k``."""
    per_day = fact.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("orders"), money_sum("total_price").alias("revenue")
    )
    order = [F.col("orders").desc(), F.col("order_date").asc()]
    top = per_day.orderBy(*order).limit(k)
    # The window runs over the k rows left by the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "order_date", "orders", "revenue"
    )


def cumulative_daily_revenue(fact: DataFrame) -> DataFrame:
    """Each date's revenue and the running total since the first sales day.

    The running sum is taken over exact daily sums; its window holds one row per calendar day.
    """
    per_day = fact.groupBy("order_date").agg(exact_money_sum("total_price").alias("_exact"))
    running = F.sum("_exact").over(Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.select(
        "order_date", money_value("_exact").alias("revenue"), money_value(running).alias("cumulative_revenue")
    )


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Each month's revenue against the immediately preceding calendar month."""
    monthly = fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        money_sum("total_price").alias("revenue")
    )
    # Each month's total feeds its own row and the next month's, so the fact is read once.
    fed = monthly.withColumn("_idx", month_index("year", "month")).select(
        F.explode(F.array(F.lit(0), F.lit(1))).alias("_ahead"), "_idx", "year", "month", "revenue"
    )
    own, before = F.col("_ahead") == 0, F.col("_ahead") == 1
    paired = fed.groupBy((F.col("_idx") + F.col("_ahead")).alias("_idx")).agg(
        *(F.max(F.when(own, F.col(c))).alias(c) for c in ("year", "month", "revenue")),
        F.max(F.when(before, F.col("revenue"))).alias("prev_revenue"),
    )
    growth = ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    return paired.where(F.col("year").isNotNull()).select("year", "month", "revenue", "prev_revenue", growth.alias("growth"))


def revenue_anomaly_days(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Dates whose revenue lies more than ``threshold`` population deviations from their
    weekday's mean daily revenue."""
    per_day = fact.groupBy("order_date").agg(money_sum("total_price").alias("revenue"))
    by_weekday = Window.partitionBy(iso_weekday("order_date"))
    scored = per_day.select(
        "order_date",
        "revenue",
        F.avg("revenue").over(by_weekday).alias("weekday_mean"),
        F.stddev_pop("revenue").over(by_weekday).alias("weekday_std"),
    ).withColumn("z", ratio(F.col("revenue") - F.col("weekday_mean"), F.col("weekday_std")))
    return scored.where((F.col("weekday_std") > 0) & (F.abs(F.col("z")) > threshold))


# ---------------------------------------------------------------------------------------------
# Order-level reports


def order_revenue(fact: DataFrame) -> DataFrame:
    """One row per (order_id, order_timestamp): lines, units and revenue."""
    return fact.groupBy("order_id", "order_timestamp").agg(*_lines_units_revenue())


def order_size_distribution(orders: DataFrame) -> DataFrame:
    """How many orders hold each number of units, and their share of all orders.

    The total is a scalar subquery over the per-units rows (one per distinct unit count), which
    reuses their shuffle.
    """
    per_units = orders.groupBy("units").agg(F.count(F.lit(1)).alias("orders"))
    return per_units.withColumn("share", ratio(F.col("orders"), per_units.agg(F.sum("orders")).scalar()))


def catering_orders(orders: DataFrame, min_units: int = 20) -> DataFrame:
    """Orders of at least ``min_units`` units, with their lines, units and revenue."""
    return orders.where(F.col("units") >= min_units)


def approx_distinct_orders_by_day(fact: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """Distinct orders per date: exact by default, or a HyperLogLog++ estimate.

    The exact count is a two-stage aggregation (distinct (date, order) pairs, collapsed map-side,
    then a count per date), which measured cheaper than the sketch at every table size here and
    is always within any error bound.  A HyperLogLog++ sketch (``relative_sd``, e.g. 0.01) keeps
    a fixed-size buffer per date and task instead; at 1% standard error its per-day error on
    days of a few dozen to a few hundred orders reached 4%, so it only pays off for very large
    days with a looser bound.
    """
    if relative_sd is None:
        estimate = F.countDistinct("order_id")
    else:
        estimate = F.approx_count_distinct("order_id", rsd=relative_sd)
    return fact.groupBy("order_date").agg(estimate.cast("bigint").alias("orders_estimate"))


def approx_order_value_quantiles(
    orders: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per calendar month: order count and approximate revenue quantiles of its orders.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank error at most
    1/accuracy of the group's size), so no group is ever sorted whole.
    """
    qs = F.percentile_approx("revenue", list(quantiles), accuracy)
    day = utc_date("order_timestamp")
    per_month = orders.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), qs.alias("_q")
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return per_month.select(
        "year", "month", "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def stratified_order_sample(
    orders: DataFrame, fraction: float = 0.01, seed: int = 42, tolerance: float = 0.2, large: int = 10_000
) -> DataFrame:
    """A repeatable random sample of orders: each row is kept with probability ``fraction``.

    A draw is a hash of the row's key and the seed, so it depends on neither the partitioning nor
    the order of the rows.  Months of ``large`` orders or more whose sample is off its expected size
    by more than ``tolerance`` are drawn again, with the next seed derived from the first, until
    it fits; apart from that, rows are drawn independently.
    """
    month = month_index(F.year("order_timestamp"), F.month("order_timestamp"))

    def chosen(draw: Column | int) -> Column:
        hashed = F.xxhash64(F.lit(seed), F.lit(draw) if isinstance(draw, int) else draw, "order_id", "order_timestamp")
        return F.pmod(hashed, F.lit(1 << 53)).cast("double") / float(1 << 53) < fraction

    draw_of: dict[int, int] = {}
    draws = range(8)
    while True:
        # One row per month; several draws are counted at once, as nearly every month fits one of them.
        counts = orders.groupBy(month.alias("month")).agg(
            F.count(F.lit(1)).alias("n"), F.array(*(F.count_if(chosen(d)) for d in draws)).alias("drawn")
        )
        months = [r for r in counts.where(F.col("n") >= large).collect() if r.month not in draw_of]
        for r in months:
            fits = [d for d, k in zip(draws, r.drawn) if abs(k - fraction * r.n) <= tolerance * fraction * r.n]
            if fits:
                draw_of[r.month] = fits[0]
        if all(r.month in draw_of for r in months):
            break
        draws = range(draws.stop, draws.stop + 8)
    again = {m: d for m, d in draw_of.items() if d}
    draw = F.lit(0)
    for m, d in sorted(again.items()):
        draw = F.when(month == m, F.lit(d)).otherwise(draw)
    return orders.where(chosen(draw))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns, used by the tests.  Money
# is summed as DECIMAL(38,12) and rounded to 6 decimals, as the reports do.


def _money(expr: str) -> str:
    return f"CAST(round(sum(CAST({expr} AS DECIMAL(38,12))), 6) AS DOUBLE)"


_WITH_FACT = "WITH" + SALES_FACT_SQL_CTES + "\n"
_REVENUE = _money("total_price")

UNITS_BY_PRODUCT_SQL = _WITH_FACT + r""",
named AS (
  SELECT CASE WHEN starts_with(name, 'the ') THEN substr(name, 5) ELSE name END AS n1, quantity
  FROM sales_fact
)
SELECT CASE WHEN ends_with(n1, ' pizza') THEN substr(n1, 1, length(n1) - 6) ELSE n1 END AS clean_name,
  CAST(sum(quantity) AS BIGINT) AS total_sold
FROM named GROUP BY 1 ORDER BY total_sold ASC, clean_name ASC
"""

REVENUE_BY_CATEGORY_SQL = _WITH_FACT + f"""
SELECT category, {_REVENUE} AS revenue FROM sales_fact
GROUP BY category ORDER BY revenue DESC, category ASC
"""

MONTHLY_REVENUE_SQL = _WITH_FACT + f"""
SELECT strftime(make_date(2000, month(order_date), 1), '%b') AS month_name,
  {_REVENUE} AS monthly_revenue
FROM sales_fact GROUP BY month(order_date) ORDER BY month(order_date)
"""

TOP_INGREDIENTS_SQL = _WITH_FACT + r"""
SELECT ingredient, count(*) AS freq
FROM (SELECT unnest(ingredient_list) AS ingredient FROM sales_fact)
GROUP BY ingredient ORDER BY freq DESC, ingredient ASC LIMIT 10
"""

INGREDIENT_UNITS_SQL = _WITH_FACT + r"""
SELECT ingredient, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM (SELECT unnest(ingredient_list) AS ingredient, quantity FROM sales_fact)
GROUP BY ingredient
"""

_LINES_UNITS_REVENUE = f"count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, {_REVENUE} AS revenue"
_ORDERS_UNITS_REVENUE = (
    f"count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units, {_REVENUE} AS revenue"
)

REVENUE_BY_SIZE_SQL = _WITH_FACT + f"SELECT size, {_LINES_UNITS_REVENUE} FROM sales_fact GROUP BY size"

REVENUE_BY_PIZZA_TYPE_SQL = _WITH_FACT + f"""
SELECT pizza_type_id, name, category, {_LINES_UNITS_REVENUE}
FROM sales_fact GROUP BY pizza_type_id, name, category
"""

REVENUE_BY_CATEGORY_MONTH_SQL = _WITH_FACT + f"""
SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  CAST(sum(quantity) AS BIGINT) AS units, {_REVENUE} AS revenue
FROM sales_fact GROUP BY 1, 2, 3
"""

CATEGORY_SIZE_PIVOT_SQL = _WITH_FACT + f"""
SELECT category,
  coalesce({_money("CASE WHEN size = 's' THEN total_price END")}, 0.0) AS s,
  coalesce({_money("CASE WHEN size = 'm' THEN total_price END")}, 0.0) AS m,
  coalesce({_money("CASE WHEN size = 'l' THEN total_price END")}, 0.0) AS l,
  coalesce({_money("CASE WHEN size = 'xl' THEN total_price END")}, 0.0) AS xl,
  {_REVENUE} AS total
FROM sales_fact GROUP BY category
"""

REVENUE_ROLLUP_SQL = _WITH_FACT + f"""
SELECT CASE grouping(category, size) WHEN 0 THEN 'category_size' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
  category, size, CAST(sum(quantity) AS BIGINT) AS units, {_REVENUE} AS revenue
FROM sales_fact GROUP BY ROLLUP (category, size)
"""

SIZE_MIX_BY_TYPE_SQL = _WITH_FACT + r"""
SELECT pizza_type_id, size, units, units / sum(units) OVER (PARTITION BY pizza_type_id) AS share
FROM (SELECT pizza_type_id, size, CAST(sum(quantity) AS BIGINT) AS units
      FROM sales_fact GROUP BY 1, 2)
"""

BEST_SELLER_PER_CATEGORY_SQL = _WITH_FACT + r""",
per_type AS (
  SELECT category, pizza_type_id, CAST(sum(quantity) AS BIGINT) AS units FROM sales_fact GROUP BY 1, 2
),
ranked AS (
  SELECT category, pizza_type_id, units,
    units / sum(units) OVER (PARTITION BY category) AS share,
    row_number() OVER (PARTITION BY category ORDER BY units DESC, pizza_type_id ASC) AS rn
  FROM per_type
)
SELECT category, pizza_type_id, units, share FROM ranked WHERE rn = 1
"""

PRODUCT_SHARE_OF_CATEGORY_SQL = _WITH_FACT + r""",
per_product AS (
  SELECT category, pizza_id, sum(CAST(total_price AS DECIMAL(38,12))) AS exact
  FROM sales_fact GROUP BY 1, 2
)
SELECT category, pizza_id, CAST(round(exact, 6) AS DOUBLE) AS revenue,
  CAST(exact AS DOUBLE) / CAST(sum(exact) OVER (PARTITION BY category) AS DOUBLE) AS share,
  CAST(row_number() OVER (PARTITION BY category ORDER BY exact DESC, pizza_id ASC) AS INTEGER) AS rank
FROM per_product
"""

TOP_PRODUCTS_PER_MONTH_SQL = _WITH_FACT + f""",
per_product AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    pizza_id, {_REVENUE} AS revenue
  FROM sales_fact GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, pizza_id ASC)
    AS INTEGER) AS rank
  FROM per_product
)
SELECT year, month, rank, pizza_id, revenue FROM ranked WHERE rank <= 3
"""

PRODUCTS_NEVER_SOLD_SQL = _WITH_FACT + r"""
SELECT DISTINCT pizza_id, pizza_type_id, size FROM product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM sales_fact f WHERE f.pizza_id = c.pizza_id)
"""

APPROX_HEAVY_PRODUCTS_SQL = _WITH_FACT + r"""
SELECT pizza_id, lines_estimate FROM (
  SELECT pizza_id, count(*) AS lines_estimate, sum(count(*)) OVER () AS total
  FROM sales_fact GROUP BY pizza_id)
WHERE lines_estimate >= 0.05 * total
"""

DAILY_REVENUE_SQL = _WITH_FACT + f"""
SELECT order_date, {_ORDERS_UNITS_REVENUE} FROM sales_fact GROUP BY order_date
"""

HOURLY_SALES_PROFILE_SQL = _WITH_FACT + f"""
SELECT CAST(hour(order_timestamp) AS INTEGER) AS hour, {_ORDERS_UNITS_REVENUE}
FROM sales_fact GROUP BY 1
"""

WEEKDAY_HOUR_HEATMAP_SQL = _WITH_FACT + f"""
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(order_timestamp) AS INTEGER) AS hour,
  count(DISTINCT order_id) AS orders, {_REVENUE} AS revenue
FROM sales_fact GROUP BY 1, 2
"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = _WITH_FACT + f"""
SELECT year, month, orders, revenue, revenue / orders AS avg_order_value FROM (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    count(DISTINCT order_id) AS orders, {_REVENUE} AS revenue
  FROM sales_fact GROUP BY 1, 2)
"""

BUSIEST_DAYS_SQL = _WITH_FACT + f"""
SELECT CAST(row_number() OVER (ORDER BY orders DESC, order_date ASC) AS INTEGER) AS rank,
  order_date, orders, revenue
FROM (SELECT order_date, count(DISTINCT order_id) AS orders, {_REVENUE} AS revenue
      FROM sales_fact GROUP BY order_date)
ORDER BY orders DESC, order_date ASC LIMIT 10
"""

CUMULATIVE_DAILY_REVENUE_SQL = _WITH_FACT + r"""
SELECT order_date, CAST(round(exact, 6) AS DOUBLE) AS revenue,
  CAST(round(sum(exact) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 6)
    AS DOUBLE) AS cumulative_revenue
FROM (SELECT order_date, sum(CAST(total_price AS DECIMAL(38,12))) AS exact
      FROM sales_fact GROUP BY order_date)
"""

MONTH_OVER_MONTH_GROWTH_SQL = _WITH_FACT + f""",
monthly AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    {_REVENUE} AS revenue
  FROM sales_fact GROUP BY 1, 2
)
SELECT m.year, m.month, m.revenue, p.revenue AS prev_revenue,
  CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue END AS growth
FROM monthly m LEFT JOIN monthly p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

REVENUE_ANOMALY_DAYS_SQL = _WITH_FACT + f""",
daily AS (
  SELECT order_date, {_REVENUE} AS revenue FROM sales_fact GROUP BY order_date
),
scored AS (
  SELECT order_date, revenue,
    avg(revenue) OVER (PARTITION BY isodow(order_date)) AS weekday_mean,
    stddev_pop(revenue) OVER (PARTITION BY isodow(order_date)) AS weekday_std
  FROM daily
)
SELECT order_date, revenue, weekday_mean, weekday_std, (revenue - weekday_mean) / weekday_std AS z
FROM scored WHERE weekday_std > 0 AND abs((revenue - weekday_mean) / weekday_std) > 3
"""

ORDER_REVENUE_SQL_CTES = SALES_FACT_SQL_CTES + f""",
order_revenue AS (
  SELECT order_id, order_timestamp, {_LINES_UNITS_REVENUE}
  FROM sales_fact GROUP BY order_id, order_timestamp
)"""

ORDER_REVENUE_SQL = "WITH" + ORDER_REVENUE_SQL_CTES + "\nSELECT * FROM order_revenue"

ORDER_SIZE_DISTRIBUTION_SQL = "WITH" + ORDER_REVENUE_SQL_CTES + r"""
SELECT units, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM order_revenue GROUP BY units
"""

CATERING_ORDERS_SQL = "WITH" + ORDER_REVENUE_SQL_CTES + "\nSELECT * FROM order_revenue WHERE units >= 20"

APPROX_DISTINCT_ORDERS_BY_DAY_SQL = _WITH_FACT + r"""
SELECT order_date, count(DISTINCT order_id) AS orders_estimate FROM sales_fact GROUP BY order_date
"""


# ---------------------------------------------------------------------------------------------
# Staffing and mix reports


def peak_hour_per_weekday(fact: DataFrame) -> DataFrame:
    """For each weekday, the hour with the most distinct orders (ties by the earlier hour)."""
    per_hour = fact.groupBy(
        iso_weekday("order_date").alias("weekday"), utc_hour("order_timestamp").alias("hour")
    ).agg(F.countDistinct("order_id").alias("orders"), money_sum("total_price").alias("revenue"))
    rank = F.row_number().over(Window.partitionBy("weekday").orderBy(F.col("orders").desc(), F.col("hour").asc()))
    return per_hour.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def category_share_by_month(fact: DataFrame) -> DataFrame:
    """Each category's revenue in each calendar month and its share of that month's revenue."""
    per_cell = fact.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "category"
    ).agg(exact_money_sum("total_price").alias("_exact"))
    month_total = F.sum("_exact").over(Window.partitionBy("year", "month"))
    return per_cell.select(
        "year",
        "month",
        "category",
        money_value("_exact").alias("revenue"),
        ratio(F.col("_exact"), month_total).alias("share"),
    )


def basket_size_by_hour(fact: DataFrame) -> DataFrame:
    """Orders per hour of day by basket size (distinct product types on the order), for
    kitchen load planning.  An order is an (order_id, order_timestamp) pair of the fact."""
    # The last row of an order, sorted by type, tells how many types came before it.  Counting distinct types by
    # grouping would keep every order of a task in memory several times.
    by_type = Window.partitionBy("order_id", "order_timestamp").orderBy("pizza_type_id")
    numbered = fact.select(
        "order_timestamp",
        F.dense_rank().over(by_type).cast("bigint").alias("basket_size"),
        F.lead(F.lit(True)).over(by_type).isNull().alias("_last"),
    )
    return numbered.where("_last").groupBy(utc_hour("order_timestamp").alias("hour"), "basket_size").agg(
        F.count(F.lit(1)).alias("orders")
    )


PEAK_HOUR_PER_WEEKDAY_SQL = _WITH_FACT + f""",
per_hour AS (
  SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(order_timestamp) AS INTEGER) AS hour,
    count(DISTINCT order_id) AS orders, {_REVENUE} AS revenue
  FROM sales_fact GROUP BY 1, 2
)
SELECT weekday, hour, orders, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY weekday ORDER BY orders DESC, hour ASC) AS rn FROM per_hour)
WHERE rn = 1
"""

CATEGORY_SHARE_BY_MONTH_SQL = _WITH_FACT + r""",
per_cell AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, category,
    sum(CAST(total_price AS DECIMAL(38,12))) AS exact
  FROM sales_fact GROUP BY 1, 2, 3
)
SELECT year, month, category, CAST(round(exact, 6) AS DOUBLE) AS revenue,
  CAST(exact AS DOUBLE) / CAST(sum(exact) OVER (PARTITION BY year, month) AS DOUBLE) AS share
FROM per_cell
"""

BASKET_SIZE_BY_HOUR_SQL = _WITH_FACT + r""",
per_order AS (
  SELECT order_id, order_timestamp, count(DISTINCT pizza_type_id) AS basket_size
  FROM sales_fact GROUP BY order_id, order_timestamp
)
SELECT CAST(hour(order_timestamp) AS INTEGER) AS hour, basket_size, count(*) AS orders
FROM per_order GROUP BY 1, 2
"""
