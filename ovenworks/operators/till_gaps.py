"""Product types that a till sells less of than similar tills do.

What a till should sell of a type is learned from the other tills: each counts by its sales and by how
alike the two tills' mixes are without that type.  Mixes are compared by the distance of their
square roots (Hellinger), less what chance alone makes of it, so that small tills don't look special.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def till_units(sales: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Units per till and type: a product with several types counts for the first of them by name."""
    types = clean_products.groupBy("pizza_id").agg(F.min("pizza_type_id").alias("pizza_type_id"))
    sold = sales.where("till_id IS NOT NULL").join(types, "pizza_id")
    return sold.groupBy("till_id", "pizza_type_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def expected_shares(units: np.ndarray, till: int, closeness: float) -> np.ndarray:
    """The share of each type that the till should have, by all others.  ``units`` has a row for each till."""
    others = np.delete(np.arange(len(units)), till)
    own, near = units[till].astype(float), units[others].astype(float)
    total, totals = own.sum(), near.sum(axis=1, keepdims=True)
    # Everything about mixes leaves out the type in question, one column for each.
    rest, rests = np.maximum(total - own, 0), np.maximum(totals - near, 0)
    common = np.sqrt(own * near)
    scale = np.sqrt(rest * rests)
    alike = np.divide(common.sum(axis=1, keepdims=True) - common, scale, out=np.zeros_like(scale), where=scale > 0)
    chance = max(len(own) - 2, 0) / 4 * (1 / np.maximum(rest, 1) + 1 / np.maximum(rests, 1))
    distance = np.maximum(2 - 2 * alike - chance, 0)
    weight = np.exp(-closeness * distance / (np.median(distance, axis=0) + chance.mean(axis=0) + 1e-12))
    return (weight * near).sum(axis=0) / (weight * totals).sum(axis=0)


def product_gaps(sales: DataFrame, clean_products: DataFrame, closeness: float = 2.0) -> DataFrame:
    """``till_id, pizza_type_id, units, expected_units, gap`` for every till and every type that any till sold.

    ``gap`` is what the till sold less than expected.  The expectation knows the till's total, but not the units
    in question.  With 0 for ``closeness`` all tills count alike, which expects plain popularity.  A single
    till has nothing to compare with: both columns are null.

    All tills' totals by type go to every task, so this is for chains of up to some ten thousand tills.
    """
    sold = till_units(sales, clean_products)
    table = sold.toPandas().pivot(index="till_id", columns="pizza_type_id", values="units").fillna(0).sort_index(axis=0).sort_index(axis=1)
    units, place, types = table.to_numpy(np.int64), {t: i for i, t in enumerate(table.index.tolist())}, table.columns.tolist()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for till in frame["till_id"].tolist():
                own = units[place[till]]
                expected = expected_shares(units, place[till], closeness) * own.sum() if len(units) > 1 else np.full(len(own), np.nan)
                yield pd.DataFrame({"till_id": till, "pizza_type_id": types, "units": own, "expected_units": expected})

    found = sold.select("till_id").distinct().mapInPandas(
        compare, "till_id bigint, pizza_type_id string, units bigint, expected_units double"
    )
    known = F.when(~F.isnan("expected_units"), F.col("expected_units"))
    return found.withColumn("expected_units", known).withColumn("gap", F.col("expected_units") - F.col("units"))
