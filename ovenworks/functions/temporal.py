"""Strict date and time parsing and calendar keys.

Order dates and times arrive as typed text.  They are accepted only in the exact shapes
``yyyy-MM-dd`` (a real calendar day) and ``HH:mm:ss`` (hour 00-23); anything else becomes NULL
without raising, so a bad row is dropped instead of failing the job under ANSI mode.

Wall-clock values are anchored to UTC by arithmetic on epoch seconds (``timestamp_seconds``),
so the resulting instants and every calendar key derived from them are the same whatever the
session time zone.  Calendar keys are taken from the DATE column or from epoch arithmetic for
the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenworks.functions import as_column
from ovenworks.functions.text import full_match

DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
SECONDS_PER_DAY = 86400


def parse_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` with two-digit month and day and a real calendar day, else NULL."""
    c = as_column(col)
    # A cast reads this one shape faster than a date format does.
    return F.when(full_match(c, DATE_PATTERN), c.try_cast("date"))


def parse_time_seconds(col: Column | str) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text with hour 00-23, else NULL."""
    c = as_column(col)
    # try_cast: the optimiser may evaluate a shared sub-expression before the pattern guard.
    seconds = (
        F.substring(c, 1, 2).try_cast("int") * 3600
        + F.substring(c, 4, 2).try_cast("int") * 60
        + F.substring(c, 7, 2).try_cast("int")
    )
    return F.when(full_match(c, TIME_PATTERN), seconds)


def year_of_date_text(col: Column | str) -> Column:
    """The year of a ``yyyy-MM-dd`` text (its first four digits), without parsing the date."""
    return F.substring(as_column(col), 1, 4).try_cast("int")


def time_on_epoch_day(seconds: Column) -> Column:
    """A time of day as a timestamp on 1970-01-01 (UTC)."""
    return F.timestamp_seconds(seconds)


def wall_clock_timestamp(date: Column, seconds: Column) -> Column:
    """Date plus time of day, read as UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY + seconds)


def utc_hour(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp in UTC as an integer."""
    secs = F.unix_seconds(as_column(ts))
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    secs = F.unix_seconds(as_column(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def year_and_month(date: Column | str) -> tuple[Column, Column]:
    """Calendar year and month number of a date, as integers."""
    d = as_column(date)
    return F.year(d).cast("int"), F.month(d).cast("int")


def iso_weekday(date: Column | str) -> Column:
    """Weekday of a date, 1 = Monday to 7 = Sunday."""
    return F.weekday(as_column(date)) + 1


def month_label(month: Column | str) -> Column:
    """English three-letter month name with a capital first letter (Jan ... Dec)."""
    return F.date_format(F.make_date(F.lit(2000), as_column(month), F.lit(1)), "MMM")


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return as_column(year) * 12 + as_column(month) - 1


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in hours, as a double with microsecond precision."""
    micros = F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))
    return micros / F.lit(3_600_000_000.0)
