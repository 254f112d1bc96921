"""Numeric expressions: strict price parsing, line totals and exact money sums.

Money is stored as DOUBLE (a line total is ``price * quantity`` without rounding), but sums of
money are computed in DECIMAL so that report totals do not depend on how rows are partitioned
or in which order partial sums meet.  The exact sum is rounded to ``MONEY_SCALE`` decimals and
returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenworks.functions import as_column
from ovenworks.functions.text import UNSIGNED_DECIMAL_PATTERN, full_match

# Each line total enters the sum as DECIMAL(38, 12); the rounded result keeps 6 decimals.
EXACT_MONEY_TYPE = "decimal(38,12)"
MONEY_SCALE = 6


def parse_unsigned_number(col: Column | str) -> Column:
    """DOUBLE of a text of ASCII digits with an optional fraction; anything else is NULL.

    Signs, exponents, ``.5``, ``5.``, ``NaN``, thousands or decimal commas and currency
    symbols are all rejected, which a plain cast would not do.
    """
    c = as_column(col)
    return F.when(full_match(c, UNSIGNED_DECIMAL_PATTERN), c.try_cast("double"))


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """Price times quantity as DOUBLE, no rounding, tax or discount."""
    return as_column(price) * as_column(quantity)


def exact_money(col: Column | str) -> Column:
    """A money value as an exact decimal, ready to be summed."""
    return as_column(col).cast(EXACT_MONEY_TYPE)


def exact_money_sum(col: Column | str) -> Column:
    """Exact (DECIMAL) sum of a money column; round it with :func:`money_value`."""
    return F.sum(exact_money(col))


def money_value(exact: Column | str) -> Column:
    """Rounds an exact money amount to 6 decimals and returns it as DOUBLE."""
    return F.round(as_column(exact), MONEY_SCALE).cast("double")


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, rounded to 6 decimals, as DOUBLE."""
    return money_value(exact_money_sum(col))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as DOUBLE, NULL when the denominator is zero or NULL.

    Shares and growth rates can meet a zero total (free items make a zero revenue), which
    under ANSI mode would fail the job instead of leaving the ratio undefined.
    """
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))
