"""The generic operators on a few made-up rows with NULLs and repeats."""

from __future__ import annotations

import datetime as dt

from ovenworks.operators import generic


def test_generic_operators(spark):
    rows = [
        ("a", 1, dt.date(2015, 1, 2), ["x", "y", "x"]),
        ("a", 1, dt.date(2015, 1, 2), ["x", "y", "x"]),
        ("b", None, dt.date(2014, 12, 31), []),
        ("c", 7, dt.date(2015, 3, 1), [""]),
    ]
    df = spark.createDataFrame(rows, "label string, n int, d date, items array<string>")
    assert sorted(r.item for r in generic.explode_list(df, "items", "item").collect()) == ["", "x", "x", "x", "x", "y", "y"]
    counts = df.groupBy("label").count()
    assert [r.label for r in generic.sort_by_measure(counts, "count", "label").collect()] == ["b", "c", "a"]
    assert [r.label for r in generic.top_k(counts, "count", "label", 2).collect()] == ["a", "b"]
    calendar = spark.createDataFrame([("Mar", 3), ("Jan", 1)], "name string, m int")
    ordered = generic.sort_calendar_order(calendar, "m")
    assert ordered.columns == ["name"] and [r.name for r in ordered.collect()] == ["Jan", "Mar"]
