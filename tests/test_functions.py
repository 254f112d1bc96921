"""Column functions against plain-Python statements of the same rules, on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ovenworks.functions.numeric import money_sum, parse_unsigned_number
from ovenworks.functions.temporal import parse_date, parse_time_seconds
from ovenworks.functions.text import normalize_text, split_list, strip_name_affixes, strip_outer_quotes

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Characters that make text dirty: spaces, tabs, no-break spaces, quotes, commas, digits, dots.
DIRTY = st.text(alphabet=st.sampled_from(list(" \t\u00a0\"',.-:0123456789aAbBzZé")), max_size=14)
DATES = st.one_of(
    DIRTY,
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(2014, 2016), st.integers(1, 12), st.integers(1, 31)),
)
TIMES = st.one_of(
    DIRTY,
    st.builds(lambda h, m, s: f"{h:02d}:{m:02d}:{s:02d}", st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
    st.builds(lambda h, m, s: f"{h}:{m:02d}:{s:02d}", st.integers(0, 23), st.integers(0, 59), st.integers(0, 59)),
)


def column_of(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def py_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def py_seconds(text):
    m = re.fullmatch(r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])", text)
    return int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]) if m else None


@SETTINGS
@given(st.lists(DATES, min_size=1, max_size=40))
def test_parse_date_is_strict(spark, values):
    got = [r[0] for r in column_of(spark, values).select(parse_date("v")).collect()]
    assert got == [py_date(v) for v in values]


@SETTINGS
@given(st.lists(TIMES, min_size=1, max_size=40))
def test_parse_time_is_strict(spark, values):
    got = [r[0] for r in column_of(spark, values).select(parse_time_seconds("v")).collect()]
    assert got == [py_seconds(v) for v in values]


@SETTINGS
@given(st.lists(DIRTY, min_size=1, max_size=40))
def test_price_parsing_accepts_plain_decimals_only(spark, values):
    got = [r[0] for r in column_of(spark, values).select(parse_unsigned_number("v")).collect()]
    want = [float(v) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", v) else None for v in values]
    assert got == want


@SETTINGS
@given(st.lists(DIRTY, min_size=1, max_size=40))
def test_text_rules(spark, values):
    df = column_of(spark, values).select(
        normalize_text("v").alias("n"),
        strip_outer_quotes("v").alias("q"),
        split_list("v").alias("s"),
        strip_name_affixes(F.col("v"), "a", "z").alias("a"),
    )
    for v, r in zip(values, df.collect()):
        assert r.n == v.strip(" ").lower()
        q = v[1:] if v.startswith('"') else v
        q = q[:-1] if q.endswith('"') else q
        assert r.q == q
        # Java's \s is ASCII whitespace only: a no-break space after a comma stays in the item.
        assert r.s == re.split(r",[ \t\n\x0b\f\r]*", v)
        a = v[1:] if v.startswith("a") else v
        a = a[:-1] if a.endswith("z") else a
        assert r.a == a


@SETTINGS
@given(st.lists(st.decimals(min_value=0, max_value=10000, places=2, allow_nan=False), min_size=1, max_size=60))
def test_money_sum_is_exact(spark, amounts):
    df = spark.createDataFrame([(float(a),) for a in amounts], "total_price double").repartition(3)
    got = df.agg(money_sum("total_price")).first()[0]
    assert got == float(round(sum(amounts), 6))
