"""Margins and purchases from recipes and costs, and trials of other cleaning rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ovenworks.model import DEFAULT_RULES
from ovenworks.operators import margins, rule_trial
from ovenworks.operators.fact import fact_from_raw
from ovenworks.plans import jobs
from ovenworks.sources.raw import read_raw_tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (jobs.product_margins, margins.PRODUCT_MARGINS_SQL),
        (jobs.ingredient_purchasing, margins.INGREDIENT_PURCHASING_SQL),
        (jobs.cleaning_rule_trial, rule_trial.EXTRA_SIZE_TRIAL_SQL),
    ],
)
def test_matches_reference_sql(spark, any_data_dir, query, sql):
    assert_same_rows(query(spark, any_data_dir), any_data_dir, sql)


@pytest.fixture()
def shop(spark):
    """Three products: one with all costs, one with an ingredient that has none, one without a recipe."""
    sales = spark.createDataFrame(
        [("a_s", 2, 5.0, 1), ("a_s", 1, 5.0, 10), ("b_s", 1, 4.0, 1), ("c_s", 3, None, 1), ("c_s", 1, 7.0, 1)],
        "pizza_id string, quantity int, price double, day int",
    ).selectExpr(
        "pizza_id", "quantity", "price", "price * quantity AS total_price", "2015 AS year", "6 AS month",
        "timestamp'2015-06-01 12:00:00' + make_interval(0, 0, 0, day - 1) AS order_timestamp",
    )
    recipes = spark.createDataFrame(
        [("a_s", "Dough", 100), ("A_S ", "dough ", 50), ("b_s", "dough", 100), ("b_s", "air", 1)],
        "pizza_id string, ingredient string, grams int",
    )
    costs = spark.createDataFrame(
        [("dough", dt.date(2015, 6, 5), 200), (" Dough", dt.date(2015, 6, 10), 300), ("dough", dt.date(2015, 6, 10), 400)],
        "ingredient string, valid_from date, cents_per_kg int",
    )
    return sales, recipes, costs


def test_margins_by_hand(shop):
    rows = {r.pizza_id: tuple(r)[3:] for r in margins.product_margins(*shop).collect()}
    # 2 units of 150 g at 2.00 a kilogram, the first known cost, and one at 4.00.
    assert rows == {"a_s": (3, 15.0, 1.2, 13.8), "b_s": (1, 4.0, None, None), "c_s": (1, 7.0, None, None)}


def test_purchases_by_hand(shop):
    rows = {(r.week_start.day, r.ingredient): (r.kilograms, r.cost) for r in margins.ingredient_purchasing(*shop).collect()}
    assert rows == {(1, "dough"): (0.4, 0.8), (1, "air"): (0.001, None), (8, "dough"): (0.15, 0.6)}
    assert [tuple(r) for r in margins.products_without_recipe(*shop[:2]).collect()] == [("c_s", 4)]


@pytest.mark.parametrize(
    "trial", [{"max_quantity": 5}, {"expected_year": 2014}, {"max_price": 15.0, "allowed_sizes": ("s", "xxl")}, {"max_quantity": 100}]
)
def test_trial_equals_two_separate_facts(spark, any_data_dir, trial):
    rows = jobs.cleaning_rule_trial(spark, any_data_dir, **trial).collect()
    raw = read_raw_tables(spark, any_data_dir)
    for rules, lines, revenue in (
        (DEFAULT_RULES, "lines_now", "revenue_now"),
        (replace(DEFAULT_RULES, **trial), "lines_trial", "revenue_trial"),
    ):
        fact = fact_from_raw(raw, rules)
        groups = fact.groupBy(F.year("order_date"), F.month("order_date"), "category").agg(F.count("*"), F.sum("total_price"))
        expected = {tuple(r)[:3]: (r[3], pytest.approx(r[4])) for r in groups.collect()}
        assert {(r.year, r.month, r.category): (r[lines], r[revenue]) for r in rows if r[lines]} == expected
    if trial == {"max_quantity": 100}:
        assert rows and all(r.revenue_change == 0 and r.lines_now == r.lines_trial for r in rows)
