"""The dates at which demand for a product type shifted to a lasting new level.

A type's daily units are cut into periods so that the squared deviations from the periods' means, plus
a price for every further period, are least.  Dynamic programming over the days finds the best cut
exactly.  Sales are summed to days first, so a type's series is as long as the calendar, however
much was sold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_periods(units: np.ndarray, gain: float, min_days: int) -> list[int]:
    """The first day of each period of the cheapest cut.

    Cuts whose costs differ by no more than a billionth of the whole deviation count as equal: then fewer
    periods win, then earlier ones.
    """
    n = len(units)
    total, squares = (np.append(0.0, np.cumsum(x)) for x in (units.astype(float), units.astype(float) ** 2))
    whole = squares[n] - total[n] ** 2 / n
    price, close = gain * whole, whole / 1e9

    # From each day on: cost and number of the periods up to the end, and the day after the first of them.
    cost, count, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for day in range(n - 1, -1, -1):
        if n - day >= min_days or day == 0:
            cost[day], count[day] = squares[n] - squares[day] - (total[n] - total[day]) ** 2 / (n - day), 1
        ends = np.arange(day + min_days, n - min_days + 1)
        if not len(ends):
            continue
        split = squares[ends] - squares[day] - (total[ends] - total[day]) ** 2 / (ends - day) + price + cost[ends]
        best = min(cost[day], split.min())
        equal = ends[split <= best + close]
        if cost[day] > best + close:
            chosen = equal[np.argmin(count[equal])]
            cost[day], count[day], after[day] = split[chosen - ends[0]], 1 + count[chosen], chosen
    starts, day = [], 0
    while day < n:
        starts.append(day)
        day = int(after[day])
    return starts


def demand_periods(fact: DataFrame, gain: float = 0.05, min_days: int = 14) -> DataFrame:
    """Per product type and period of level demand: first and last date, mean daily units, and those of the period
    before (null for the first).

    Every type's series runs over all dates from the first to the last of the fact; dates without sales count
    as 0.  ``gain`` is the share of a series' deviation that a further period must save, ``min_days`` the
    least length of a period where there are several.
    """
    if min_days < 1:
        raise ValueError("periods have at least one day")
    daily = fact.groupBy("pizza_type_id", "order_date").agg(F.sum("quantity").cast("bigint").alias("units"))
    span = fact.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    # One row, so this join only adds two columns.
    dated = daily.join(F.broadcast(span))

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        first, last = (pd.Timestamp(days[name].iloc[0]) for name in ("first", "last"))
        units = np.zeros((last - first).days + 1, np.int64)
        units[(pd.to_datetime(days["order_date"]) - first).dt.days] = days["units"]
        starts = best_periods(units, gain, min_days)
        ends = [*starts[1:], len(units)]
        means = [float(units[a:b].mean()) for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {
                "pizza_type_id": days["pizza_type_id"].iloc[0],
                "first_date": [(first + pd.Timedelta(days=a)).date() for a in starts],
                "last_date": [(first + pd.Timedelta(days=b - 1)).date() for b in ends],
                "daily_units": means,
                "previous_units": pd.Series([None, *means[:-1]], dtype="Float64"),
            }
        )

    return dated.groupBy("pizza_type_id").applyInPandas(
        periods, "pizza_type_id string, first_date date, last_date date, daily_units double, previous_units double"
    )
