"""Expected units of tills: better than popularity where tills come in groups, and blind to the units in question."""

from __future__ import annotations

import datetime as dt

import numpy as np

from ovenworks.operators import till_gaps
from ovenworks.plans import jobs


def error_of(units, closeness):
    rows = [till_gaps.expected_shares(units, t, closeness) * units[t].sum() for t in range(len(units))]
    return np.abs(np.array(rows) - units).sum()


def grouped_tills(seed, groups=3, tills=12, types=20, size=3000):
    rng = np.random.default_rng(seed)
    mixes = rng.dirichlet(np.ones(types), groups)
    return np.array([rng.multinomial(size * (1 + t % 4), mixes[t % groups]) for t in range(tills)])


def test_groups_are_used():
    for seed in range(5):
        units = grouped_tills(seed)
        assert error_of(units, 2.0) < 0.6 * error_of(units, 0)
        alike = grouped_tills(seed, groups=1)
        assert error_of(alike, 2.0) < 1.1 * error_of(alike, 0)


def test_without_closeness_expects_popularity():
    units = grouped_tills(1)
    others = np.delete(units, 4, axis=0)
    assert np.allclose(till_gaps.expected_shares(units, 4, 0.0), others.sum(axis=0) / others.sum())


def test_own_units_are_not_used():
    units = grouped_tills(2)
    other = units.copy()
    other[3, 5] += 1000
    assert np.isclose(till_gaps.expected_shares(units, 3, 2.0)[5], till_gaps.expected_shares(other, 3, 2.0)[5])


def test_gaps_of_all_tills(spark, any_data_dir):
    rows = jobs.till_product_gaps(spark, any_data_dir).collect()
    tills, types = {r.till_id for r in rows}, {r.pizza_type_id for r in rows}
    assert len(rows) == len(tills) * len(types) and len(tills) > 1
    assert all(r.expected_units >= 0 and r.gap == r.expected_units - r.units for r in rows)
    table = np.array([r.units for r in sorted(rows, key=lambda r: (r.till_id, r.pizza_type_id))]).reshape(len(tills), -1)
    assert sum(abs(r.gap) for r in rows) <= 1.1 * error_of(table, 0)


def test_single_till_has_no_expectation(spark):
    sales = spark.createDataFrame([(1, "a_m", 3, dt.datetime(2015, 1, 1)), (None, "b_m", 2, None)], "till_id bigint, pizza_id string, quantity int, order_timestamp timestamp")
    products = spark.createDataFrame([("a_m", "a"), ("a_m", "z"), ("b_m", "b")], "pizza_id string, pizza_type_id string")
    assert [tuple(r) for r in till_gaps.product_gaps(sales, products).collect()] == [(1, "a", 3, None, None)]
    assert till_gaps.product_gaps(sales.where("false"), products).count() == 0
