"""Daily demand forecast per product type, with a backtest against the actual units.

Absolute errors are least around a median, and a median isn't moved by the rare catering order that
sells a month's units in a day.  So a type's forecast for a day is the weighted median of its daily
units on all earlier days since its first sale, days without sales counting as zero.  A day weighs
half as much for every ``half_life_weeks`` that it lies back, and ``same_weekday_weight`` times as
much if it falls on the same weekday.

The fact is summed once, to one row per type that holds its units by date.  The number of dates
bounds the size of a row, whatever the number of sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenworks.functions.temporal import iso_weekday


def daily_units(fact: DataFrame) -> DataFrame:
    """Units per product type and order date."""
    return fact.groupBy("pizza_type_id", "order_date").agg(F.sum("quantity").cast("bigint").alias("units"))


def weighted_median(items: F.Column, value, weight) -> F.Column:
    """The value at which half the weight of an array's items, sorted by value, is reached."""
    half = F.aggregate(items, F.lit(0.0), lambda total, item: total + weight(item)) / 2
    start = F.struct(F.lit(0.0).alias("seen"), F.lit(0.0).alias("median"))

    def step(state, item):
        median = F.when(state["seen"] < half, value(item)).otherwise(state["median"])
        return F.struct((state["seen"] + weight(item)).alias("seen"), median.alias("median"))

    return F.aggregate(items, start, step, lambda state: state["median"])


def daily_demand_forecast(
    fact: DataFrame,
    start: dt.date = dt.date(2015, 12, 18),
    end: dt.date = dt.date(2015, 12, 31),
    half_life_weeks: float = 16.0,
    same_weekday_weight: float = 4.0,
) -> DataFrame:
    """``pizza_type_id, order_date, forecast_units, actual_units`` for each type seen before
    ``start`` and each day from ``start`` to ``end``."""
    first, last = F.lit(start), F.lit(end)
    per_type = (
        daily_units(fact)
        .groupBy("pizza_type_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("order_date", "units"))).alias("_sold"),
            F.min("order_date").alias("_first_sale"),
        )
        .where(F.col("_first_sale") < first)
    )

    def units_on(day) -> F.Column:
        return F.coalesce(F.col("_sold")[day], F.lit(0).cast("bigint"))

    def past_day(day) -> F.Column:
        age = F.datediff(first, day)
        return F.struct(
            units_on(day).cast("double").alias("units"),
            F.pow(F.lit(0.5), age / F.lit(7.0 * half_life_weeks)).alias("weight"),
            iso_weekday(day).alias("weekday"),
        )

    history = F.array_sort(F.transform(F.sequence("_first_sale", F.date_sub(first, 1)), past_day))
    days = per_type.withColumn("_history", history).withColumn("order_date", F.explode(F.sequence(first, last)))
    weekday = iso_weekday("order_date")
    forecast = weighted_median(
        F.col("_history"),
        lambda day: day["units"],
        lambda day: day["weight"] * F.when(day["weekday"] == weekday, same_weekday_weight).otherwise(1.0),
    )
    return days.select(
        "pizza_type_id",
        "order_date",
        forecast.alias("forecast_units"),
        units_on(F.col("order_date")).alias("actual_units"),
    )


def seasonal_naive_baseline(fact: DataFrame, forecast: DataFrame) -> DataFrame:
    """The same-weekday-last-week forecast for the rows of ``forecast``: each type's units seven
    days earlier in the fact (0 if none)."""
    per_day = daily_units(fact).select(
        "pizza_type_id", F.date_add("order_date", 7).alias("order_date"), F.col("units").alias("baseline_units")
    )
    return forecast.join(per_day, ["pizza_type_id", "order_date"], "left").fillna(0, ["baseline_units"])


def weighted_absolute_percentage_error(df: DataFrame, predicted: str, actual: str = "actual_units") -> float:
    """Sum of absolute errors over the sum of actual units (an action; returns a float)."""
    row = df.agg(F.sum(F.abs(F.col(predicted) - F.col(actual))).alias("e"), F.sum(actual).alias("a")).first()
    return float(row.e) / float(row.a) if row.a else 0.0
