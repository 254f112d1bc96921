"""Which product types tills often sell in directly successive orders.

Sequences grow by one type at a time, and only those whose parts are all frequent are counted.  For each
length, tasks find the sequences anew in the stored orders of their till days and give on only how many of
these days hold each one.  Where they occur, which takes far more room, is never stored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenworks.functions.temporal import utc_date

TILL_DAY = ["till_id", "day"]
#: Sales counted by one task.  With fewer, more tasks would report the same sequences.
SALES_PER_TASK = 1_000_000
#: A task sums its till days' sequences whenever it has gathered so many.
GATHERED = 4_000_000


def types_by_order(sales: DataFrame, clean_products: DataFrame, tasks: int) -> DataFrame:
    """The types in each order of each till day, with the order's place in the day.  Sales without a till or a
    clean product are left out.  Each till day lies in one of ``tasks`` partitions."""
    types = clean_products.select("pizza_id", "pizza_type_id").distinct()
    sold = sales.where("till_id IS NOT NULL").join(types, "pizza_id")
    held = sold.select("till_id", utc_date("order_timestamp").alias("day"), "order_timestamp", "order_id", "pizza_type_id").distinct()
    in_time = Window.partitionBy(*TILL_DAY).orderBy("order_timestamp", "order_id")
    return held.repartition(tasks, *TILL_DAY).select(*TILL_DAY, F.dense_rank().over(in_time).alias("place"), "pizza_type_id")


class Sequences:
    """The frequent sequences of one length, numbered by their places among the sorted ``codes``.

    A code is the number of the sequence without its last type among the ``shorter`` ones, times ``types``, plus
    the number of the last type.
    """

    def __init__(self, codes: np.ndarray, types: int, shorter: Sequences | None = None):
        self.codes, self.types, self.shorter = codes, types, shorter
        # The number of each sequence without its first type.
        self.tails = shorter.find(shorter.tail_codes(codes)) if shorter else np.zeros(len(codes), np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The numbers of the sequences with these codes; -1 for others."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, -1)

    def tail_codes(self, longer: np.ndarray) -> np.ndarray:
        """The codes of sequences one type longer, without their first type."""
        before, last = np.divmod(longer, self.types)
        return self.tails[before] * self.types + last

    def spelled(self, codes: np.ndarray) -> np.ndarray:
        """The numbers of the types in each sequence, as rows."""
        before, last = np.divmod(codes, self.types)
        return np.column_stack([self.shorter.spelled(self.shorter.codes[before]), last]) if self.shorter else last[:, None]

    def longer_ones(self, places: np.ndarray, types: np.ndarray) -> np.ndarray:
        """The codes of the sequences one type longer that a till day holds and whose parts are all frequent.
        ``places`` are those of the orders that hold ``types``, in order."""
        lengths = [self]
        while lengths[-1].shorter:
            lengths.append(lengths[-1].shorter)
        ends = lengths.pop().find(types)
        places, types, ends = places[ends >= 0], types[ends >= 0], ends[ends >= 0]
        at = places
        while True:
            # Every sequence that ends in an order goes on with each type of the next.
            first, behind = np.searchsorted(places, at + 1), np.searchsorted(places, at + 2)
            fits = behind - first
            nexts = np.arange(fits.sum()) + np.repeat(behind - np.cumsum(fits), fits)
            codes = np.repeat(ends, fits) * self.types + types[nexts]
            if not lengths:
                codes = np.unique(codes)
                return codes[self.find(self.tail_codes(codes)) >= 0]
            ends = lengths.pop().find(codes)
            at, ends = places[nexts][ends >= 0], ends[ends >= 0]


def _days_with_longer(till_days: DataFrame, known: Sequences) -> DataFrame:
    """``code, days``: how many till days hold each sequence one type longer than the ``known`` ones."""

    def count(batches):
        def summed():
            codes, days = np.unique(np.concatenate(gathered), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(days, pa.int64())], ["code", "days"])

        gathered = [np.zeros(0, np.int64)]
        for batch in batches:
            for places, types in zip(batch["places"], batch["types"]):
                gathered.append(known.longer_ones(*(x.values.to_numpy().astype(np.int64) for x in (places, types))))
                if sum(map(len, gathered)) > GATHERED:
                    yield summed()
                    gathered = gathered[:1]
        yield summed()

    found = till_days.select("places", "types").mapInArrow(count, "code bigint, days bigint")
    return found.groupBy("code").agg(F.sum("days").alias("days"))


def _spelled(frequent: DataFrame, known: Sequences, names: list[str]) -> DataFrame:
    """``sequence, days`` of the ``frequent`` codes."""

    def spell(batches):
        for batch in batches:
            types = known.spelled(batch["code"].to_numpy())
            ends = np.arange(len(types) + 1, dtype=np.int32) * types.shape[1]
            sequences = pa.ListArray.from_arrays(pa.array(ends), pa.array(names, pa.string()).take(pa.array(types.ravel())))
            yield pa.RecordBatch.from_arrays([sequences, batch["days"]], ["sequence", "days"])

    return frequent.mapInArrow(spell, "sequence array<string>, days bigint")


def frequent_sequences(sales: DataFrame, clean_products: DataFrame, support: float = 0.05) -> DataFrame:
    """``sequence, length, days, support``: every sequence of types that at least the share ``support`` of all till
    days holds somewhere in orders directly after one another.

    Needs a checkpoint folder, where the till days and the frequent sequences of each length are stored.  Every task
    gets all frequent sequences of the lengths so far: at most ``1 / support`` times as many as a till day holds on
    average, however many till days there are.
    """
    if not 0 < support <= 1:
        raise ValueError("support is a share above 0 and up to 1")
    names = sorted(r[0] for r in clean_products.select("pizza_type_id").distinct().collect())
    numbers = F.broadcast(sales.sparkSession.createDataFrame(list(enumerate(names)), "type int, pizza_type_id string"))
    orders = types_by_order(sales, clean_products, 1 + sales.count() // SALES_PER_TASK).join(numbers, "pizza_type_id")
    held = F.sort_array(F.collect_list(F.struct("place", "type"))).alias("held")
    till_days = orders.groupBy(*TILL_DAY).agg(held).select("held.place", "held.type").toDF("places", "types").checkpoint()
    all_days = till_days.count()
    types = F.explode(F.array_distinct(F.col("types").cast("array<bigint>"))).alias("code")
    days = till_days.select(types).groupBy("code").agg(F.count(F.lit(1)).alias("days"))
    known, lengths = None, []
    while True:
        frequent = days.where(F.col("days") >= F.lit(support) * all_days).checkpoint()
        codes = np.sort(frequent.select("code").toArrow()["code"].to_numpy())
        known = Sequences(codes, len(names), known)
        lengths.append(_spelled(frequent, known, names))
        if not len(codes):
            break
        days = _days_with_longer(till_days, known)
    return reduce(DataFrame.unionByName, lengths).select(
        "sequence", F.size("sequence").alias("length"), "days", (F.col("days") / all_days).alias("support")
    )
