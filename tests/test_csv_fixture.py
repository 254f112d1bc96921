"""The hand-made CSV fixture: every cleaning rule, join loss and report on a few rows.

The rows are made up for the test.  Spaces inside the lines are significant.
"""

from __future__ import annotations

import os

import pytest

from ovenworks.operators import cleaning, fact, reports
from ovenworks.plans import etl
from ovenworks.sources.raw import read_raw_csv_tables
from ovenworks.sources.stored_fact import read_stored_fact

ORDER_DETAILS = """order_details_id,order_id,pizza_id,quantity
1,1,alpha_s,2
1,1,alpha_s,2
2,1, BETA_M ,1
3,2,alpha_l,100
4,3,gamma_xl,3
5,3,alpha_s,0
6,3,alpha_s,101
7,3,alpha_s,
8,3,alpha_s,two
9,4,alpha_s,1
10,99,alpha_s,1
11,2,gamma_xxl,1
12,2,ghost_s,1
13,2,beta_l,1
14,3,beta_s,9
"""
ORDERS = """order_id,date,time
1,2015-01-01,00:00:00
1,2015-01-01,00:00:00
2, 2015-04-15 ,12:30:00
3,2015-12-31,23:59:59
4,2014-12-31,23:59:59
5,2015-02-29,10:00:00
6,2015-03-01,24:00:00
7,2015-3-1,10:00:00
8,,10:00:00
"""
PIZZA_TYPES = """pizza_type_id,name,category,ingredients
alpha,The Alpha Pizza,Classic,"Tomato, Basil,Garlic"
beta,The Beta Pizza, VEGGIE ,"Tomato,  Olive"
gamma,Pizza of the Day,Classic,"Garlic , Tomato,"
delta,The Delta Pizza,,Tomato
"""
PIZZAS = """pizza_id,pizza_type_id,size,price
alpha_s,alpha,S,10.50
alpha_l,alpha, l ,20
beta_m,beta,M,12.25
BETA_M,beta,m,12.25
beta_s,beta,S,0
beta_l,beta,L,1e1
gamma_xl,gamma,XL,100
gamma_xxl,gamma,XXL,30
gamma_m,gamma,M,100.01
gamma_s,gamma,S,-5
ghost_s,ghost,S,9
"""
FILES = {"order_details": ORDER_DETAILS, "pizza_orders": ORDERS, "pizza_types": PIZZA_TYPES, "pizzas": PIZZAS}


def write_fixture(folder: str, line_end: str = "\n") -> str:
    for name, text in FILES.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as f:
            f.write(text.replace("\n", line_end))
    return folder


@pytest.fixture(params=["\n", "\r\n"], ids=["lf", "crlf"])
def raw(spark, scratch_dir, request):
    return read_raw_csv_tables(spark, write_fixture(scratch_dir, request.param))


def test_clean_row_counts(raw):
    clean = cleaning.clean_all_tables(raw)
    assert [t.count() for t in clean] == [10, 3, 3, 7]


def partitions(folder: str) -> list[str]:
    return sorted(n for n in os.listdir(folder) if "=" in n and not n.startswith("."))


def test_join_losses_and_fact(raw):
    clean = cleaning.clean_all_tables(raw)
    j1 = fact.join_lines_orders(clean.order_lines, clean.orders)
    j2 = j1.join(clean.products, "pizza_id")
    j3 = j2.join(clean.product_types, "pizza_type_id")
    assert (j1.count(), j2.count(), j3.count()) == (8, 7, 6)
    got = sorted((r.order_details_id, r.total_price) for r in fact.fact_from_clean(clean).collect())
    assert got == [(1, 21.0), (2, 12.25), (2, 12.25), (3, 2000.0), (4, 300.0), (14, 0.0)]


def test_reports_in_order(raw):
    f = fact.fact_from_raw(raw)
    assert [tuple(r) for r in reports.units_by_product(f).collect()] == [
        ("pizza of the day", 3), ("beta", 11), ("alpha", 102)
    ]
    assert [tuple(r) for r in reports.revenue_by_category(f).collect()] == [("classic", 2321.0), ("veggie", 24.5)]
    assert [tuple(r) for r in reports.monthly_revenue(f).collect()] == [("Jan", 45.5), ("Apr", 2000.0), ("Dec", 300.0)]
    assert [tuple(r) for r in reports.top_ingredients(f).collect()] == [
        ("tomato", 6), ("olive", 3), ("basil", 2), ("garlic", 2), ("", 1), ("garlic ", 1)
    ]


def test_unmatched_lines_name_the_lost_join(raw):
    got = sorted((r.order_details_id, r.reason) for r in fact.unmatched_order_lines(cleaning.clean_all_tables(raw)).collect())
    assert got == [(9, "no_order"), (10, "no_order"), (11, "no_product"), (12, "no_type"), (13, "no_product")]


def test_etl_round_trip_and_whole_overwrite(spark, raw, scratch_dir):
    out = os.path.join(scratch_dir, "stored")
    result = etl.run_sales_etl(spark, raw, out)
    assert result.stored.count() == 6
    assert partitions(out) == ["year=2015"]
    assert partitions(os.path.join(out, "year=2015")) == ["month=1", "month=12", "month=4"]
    assert {r.column_name for r in result.fact_profile} == {
        "order_details_id", "order_id", "pizza_id", "pizza_type_id", "name", "category", "size", "price",
        "quantity", "total_price",
    }
    assert [r.order_details_id for r in result.preview] == [1, 2, 2, 3, 4, 14]

    # A second run without December's order replaces the whole table: the month disappears.
    without_december = raw._replace(orders=raw.orders.where("order_id <> 3"))
    etl.run_sales_etl(spark, without_december, out)
    assert partitions(os.path.join(out, "year=2015")) == ["month=1", "month=4"]
    assert read_stored_fact(spark, out).count() == 4

    analysis = {(r.report, r.label): (r.value, r.position) for r in etl.run_sales_analysis(spark, out).collect()}
    assert analysis[("revenue_by_category", "classic")] == (2021.0, 1)
    assert analysis[("monthly_revenue", "Jan")] == (45.5, 1)


def test_empty_fact_still_leaves_a_readable_table(spark, raw, scratch_dir):
    out = os.path.join(scratch_dir, "empty")
    empty = raw._replace(orders=raw.orders.where("false"))
    result = etl.run_sales_etl(spark, empty, out)
    assert result.stored.count() == 0
    assert len(result.stored.columns) == 16
    assert etl.run_sales_analysis(spark, out).count() == 0
    assert etl.run_sales_analysis(spark, os.path.join(scratch_dir, "missing")).count() == 0


def test_rerun_after_an_interrupted_run_leaves_the_same_table(spark, raw, scratch_dir):
    out = os.path.join(scratch_dir, "stored")
    clean = etl.run_sales_etl(spark, raw, out).stored
    expected = sorted(tuple(map(str, r)) for r in clean.collect())
    # Made-up leftovers of a stopped run: a stray month and an uncommitted task folder.
    stray = clean.limit(1).drop("year", "month")
    stray.write.mode("append").parquet(os.path.join(out, "year=2099", "month=1"))
    os.makedirs(os.path.join(out, "_temporary", "0"), exist_ok=True)
    again = etl.run_sales_etl(spark, raw, out).stored
    assert sorted(tuple(map(str, r)) for r in again.collect()) == expected
    assert partitions(out) == ["year=2015"]
