"""Basket analytics, ingredient components and the forecast against brute-force versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from ovenworks.operators import baskets, forecast, graph
from ovenworks.plans import jobs
from tests.compare import assert_same_rows


def test_pairs_match_reference_sql(spark, data_dir):
    assert_same_rows(jobs.product_type_pairs(spark, data_dir), data_dir, baskets.PRODUCT_TYPE_PAIRS_SQL)


def _brute_force_sets(basket_lists, min_support):
    n = len(basket_lists)
    counts = Counter()
    for items in basket_lists:
        for k in range(1, len(items) + 1):
            for subset in combinations(sorted(items), k):
                counts[subset] += 1
    return {s: c for s, c in counts.items() if c >= min_support * n}, n, counts


def test_frequent_sets_and_rules_match_brute_force(spark):
    # Made-up baskets: one order per row, with repeated types and a large order.
    rows = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (3, "a"), (3, "a"), (4, "c"), (5, "b"), (5, "c")]
    rows += [(6, t) for t in "abcd"] + [(7, "d")]
    fact = spark.createDataFrame(rows, "order_id long, pizza_type_id string")
    lists = {}
    for o, t in rows:
        lists.setdefault(o, set()).add(t)
    expected, n, counts = _brute_force_sets(list(lists.values()), 0.3)
    got = {tuple(r.items): (r.size, r.orders, r.support) for r in baskets.frequent_type_sets(fact, 0.3).collect()}
    assert got == {s: (len(s), c, c / n) for s, c in expected.items()}

    rules = {
        (tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
        for r in baskets.type_association_rules(fact, 0.3, 0.2).collect()
    }
    want = {}
    for s, c in expected.items():
        if len(s) < 2:
            continue
        for b in s:
            ante = tuple(x for x in s if x != b)
            conf = c / counts[ante]
            if conf >= 0.2:
                want[(ante, b)] = (c / n, conf, conf / (counts[(b,)] / n))
    assert rules.keys() == want.keys()
    for k in want:
        assert all(abs(x - y) < 1e-12 for x, y in zip(rules[k], want[k]))


def test_pairs_count_each_order_once(spark):
    # Made-up orders: order 1 repeats type a; order 3 has a single type.
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (3, "c")]
    fact = spark.createDataFrame(rows, "order_id long, pizza_type_id string")
    got = {(r.type_a, r.type_b): (r.orders, r.support) for r in baskets.product_type_pairs(fact).collect()}
    assert got == {("a", "b"): (2, 2 / 3), ("a", "c"): (1, 1 / 3), ("b", "c"): (1, 1 / 3)}


def _union_find_components(types):
    parent = {t: t for t, _ in types}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = {}
    for t, items in types:
        for i in items:
            if i != "":
                holders.setdefault(i, []).append(t)
    for ts in holders.values():
        for t in ts[1:]:
            ra, rb = find(ts[0]), find(t)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), set()).add(t)
    return {t: (min(g), len(g)) for g in groups.values() for t in g}


def test_components_match_union_find(spark, data_dir):
    types = jobs.clean_product_types(spark, data_dir)
    expected = _union_find_components([(r.pizza_type_id, r.ingredient_list) for r in types.collect()])
    got = {
        r.pizza_type_id: (r.component, r.component_size)
        for r in jobs.ingredient_sharing_components(spark, data_dir).collect()
    }
    assert got == expected


def test_components_on_a_chain(spark):
    # Made-up types linked in a chain a-b-c-d through shared items, plus an isolated type.
    rows = [("d", ["z", ""]), ("c", ["y", "z"]), ("b", ["x", "y"]), ("a", ["x"]), ("e", [""])]
    types = spark.createDataFrame(rows, "pizza_type_id string, ingredient_list array<string>")
    got = {r.pizza_type_id: (r.component, r.component_size) for r in graph.ingredient_sharing_components(types).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}


def test_forecast_beats_same_weekday_baseline(spark, data_dir):
    fact = jobs._fact(spark, data_dir)
    predicted = forecast.daily_demand_forecast(fact)
    rows = predicted.collect()
    trained = {r.pizza_type_id for r in fact.where("order_date < date'2015-12-18'").select("pizza_type_id").distinct().collect()}
    assert len(rows) == 14 * len(trained)
    assert all(r.forecast_units >= 0 for r in rows)
    baseline = forecast.seasonal_naive_baseline(fact, predicted)
    model_error = forecast.weighted_absolute_percentage_error(predicted, "forecast_units")
    baseline_error = forecast.weighted_absolute_percentage_error(baseline, "baseline_units")
    assert model_error <= baseline_error


def test_forecast_is_the_weighted_median_of_all_earlier_days(spark):
    # Made-up sales: two units a day for half a year, a catering order, and a type first sold too late.
    start, day = dt.date(2015, 12, 18), dt.timedelta(days=1)
    rows = [("a", start - n * day, 2) for n in range(1, 180)] + [("a", start - 3 * day, 500), ("a", start, 7)]
    rows += [("b", start - 170 * day, 4), ("c", start, 1)]
    fact = spark.createDataFrame(rows, "pizza_type_id string, order_date date, quantity int")
    got = {(r.pizza_type_id, r.order_date): (r.forecast_units, r.actual_units) for r in forecast.daily_demand_forecast(fact).collect()}
    assert len(got) == 28 and got["a", start] == (2.0, 7)
    assert got["a", start + day] == (2.0, 0) and got["b", start] == (0.0, 0)
