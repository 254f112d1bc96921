"""Suggested products and rush periods of tills."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from ovenworks.model import ORDER_HEADERS_SCHEMA
from ovenworks.operators import order_sequences, rush, suggestions
from ovenworks.plans import jobs
from ovenworks.sources.raw import read_raw_tables
from tests.compare import assert_same_rows


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("k", [0, 1, 2, 4])
def test_no_similar_pair_is_missed(spark, k):
    words = ["", "a", "ab", "ba", "abc", "é", "éa", "ab" * 9, "ab" * 8 + "x", "x" + "ab" * 9 + "y", "harbor_pep_l", "harbour_pepl", "habor_pep_xl"]
    words += [w[1:] + w[:1] for w in words if len(w) > 3]
    texts = spark.createDataFrame([(w,) for w in set(words)], "text string")
    got = {(r.text, r.candidate, r.edits) for r in suggestions.similar_pairs(texts, texts, k).collect()}
    assert got == {(a, b, d) for a in words for b in words if (d := edits_between(a, b)) <= k}


def test_suggestions_equal_a_comparison_with_every_candidate(spark, any_data_dir):
    catalogue = {r.pizza_id.strip(" ").lower() for r in read_raw_tables(spark, any_data_dir).products.dropna(subset=["pizza_id"]).collect()}
    want = {}
    for r in jobs.unknown_product_ids(spark, any_data_dir).collect():
        near = sorted((edits_between(r.pizza_id, c), c) for c in catalogue if abs(len(c) - len(r.pizza_id)) <= 2)
        edits = near[0][0] if near and near[0][0] <= 2 else None
        want[r.pizza_id] = (r.lines, [c for d, c in near if d == edits], edits)
    got = jobs.unknown_product_suggestions(spark, any_data_dir).collect()
    assert {r.pizza_id: (r.lines, r.suggestions, r.edits) for r in got} == want and len(got) == len(want)


def test_rush_periods(spark, any_data_dir):
    assert_same_rows(jobs.till_rush_periods(spark, any_data_dir), any_data_dir, rush.TILL_RUSH_PERIODS_SQL)


def test_periods_end_after_the_gap_but_not_at_midnight(spark):
    times = ["23:40:00", "23:55:00", "00:10:00", "00:25:01", "03:00:00"]
    dates = ["2015-05-01"] * 2 + ["2015-05-02"] * 3
    landed = dt.datetime(2015, 6, 1)
    orders = spark.createDataFrame([(i, d, t, landed) for i, (d, t) in enumerate(zip(dates, times))], ORDER_HEADERS_SCHEMA)
    lines = spark.createDataFrame([(i, 7, q) for i in range(5) for q in (2, None)], "order_id bigint, till_id bigint, quantity int")
    rows = rush.rush_periods(lines, orders).orderBy("started_at").collect()
    assert [(r.orders, r.units) for r in rows] == [(3, 6), (1, 2), (1, 2)]
    assert rush.rush_periods(lines, orders, dt.timedelta(hours=3)).count() == 1


def plain_sequences(days, support):
    """All frequent sequences of a list of days, each a list of orders, each a set of types."""
    frequent, length = {}, 0
    while True:
        length += 1
        held = Counter()
        for day in days:
            held.update({s for at in range(len(day) - length + 1) for s in product(*day[at : at + length])})
        found = {s: n for s, n in held.items() if n >= support * len(days)}
        if not found:
            return frequent
        frequent |= found


def test_sequences_equal_a_plain_count(spark):
    rng = random.Random(4)
    days = [[set(rng.sample("abcde", rng.randint(1, 3))) for _ in range(rng.randint(1, 7))] for _ in range(30)]
    start = dt.datetime(2015, 3, 1, 12)
    sales = [
        (day % 3, 100 * day + at, start + dt.timedelta(days=day // 3, minutes=at // 2), f"{t}_m")
        for day, orders in enumerate(days)
        for at, types in enumerate(orders)
        for t in types
    ]
    rows = [*sales, *sales[:9], (None, 1, start, "a_m"), (1, 2, start, "unknown")]
    fact = spark.createDataFrame(rows, "till_id bigint, order_id bigint, order_timestamp timestamp, pizza_id string")
    products = spark.createDataFrame([(f"{t}_m", t) for t in "abcde"], "pizza_id string, pizza_type_id string")
    got = order_sequences.frequent_sequences(fact, products, 0.15).collect()
    want = plain_sequences(days, 0.15)
    assert {tuple(r.sequence): r.days for r in got} == want and len(got) == len(want) and max(map(len, want)) >= 3
    assert all(r.length == len(r.sequence) and r.support == r.days / 30 for r in got)


def test_sequences_of_busy_days_store_no_occurrences(spark, scratch_dir):
    rng, start = random.Random(5), dt.datetime(2015, 3, 1, 8)
    sales = [
        (1, 1000 * day + at, start + dt.timedelta(days=day, seconds=at), f"{t}_m")
        for day in range(3)
        for at in range(300)
        for t in rng.sample("abcdefgh", 2)
    ]
    fact = spark.createDataFrame(sales, "till_id bigint, order_id bigint, order_timestamp timestamp, pizza_id string")
    products = spark.createDataFrame([(f"{t}_m", t) for t in "abcdefgh"], "pizza_id string, pizza_type_id string")
    folder = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(scratch_dir)
    try:
        found = order_sequences.frequent_sequences(fact, products, 1.0).groupBy("length").count().collect()
    finally:
        spark.sparkContext._jsc.sc().setCheckpointDir(folder)
    counts = {r.length: r["count"] for r in found}
    assert [counts[n] for n in (1, 2)] == [8, 64] and max(counts) >= 4
    stored = sum(f.stat().st_size for f in Path(scratch_dir).rglob("part-*"))
    assert stored < 40 * (len(sales) + sum(counts.values()))
