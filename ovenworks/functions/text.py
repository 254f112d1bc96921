"""Text expressions: normalisation, anchored matching, affix and quote stripping, list splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenworks.functions import as_column

# A price or a profiled number: ASCII digits with an optional fraction (no sign, no exponent).
UNSIGNED_DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"
# The same with an optional leading minus, as numbers are recognised in text profiles.
SIGNED_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
# An integer field of a till CSV export: an optional minus and digits, nothing else.
SIGNED_INTEGER_PATTERN = r"-?[0-9]+"
# Ingredient lists are split at a comma together with any whitespace after it.
LIST_SEPARATOR_PATTERN = r",\s*"


def full_match(col: Column | str, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (``\\z`` so a final newline does not pass)."""
    return as_column(col).rlike(f"^(?:{pattern})\\z")


def trim_spaces(col: Column | str) -> Column:
    """Trims U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(as_column(col), F.lit(" "))


def normalize_text(col: Column | str) -> Column:
    """Trims spaces and lower-cases: how every text field of the raw tables is compared."""
    return F.lower(trim_spaces(col))


def strip_outer_quotes(col: Column | str) -> Column:
    """Removes one leading and one trailing double quote, each only if present."""
    c = as_column(col)
    # Substring arithmetic rather than regular expressions: cheaper, and exact at line ends.
    no_lead = F.when(c.startswith('"'), F.substring(c, 2, 2147483647)).otherwise(c)
    return F.when(
        no_lead.endswith('"'), no_lead.substr(F.lit(1), F.length(no_lead) - 1)
    ).otherwise(no_lead)


def strip_name_affixes(col: Column | str, prefix: str = "the ", suffix: str = " pizza") -> Column:
    """Removes one leading ``prefix``, then one trailing ``suffix``; ``the pizza`` gives ``pizza``."""
    c = as_column(col)
    no_prefix = F.when(
        c.startswith(prefix), F.substring(c, len(prefix) + 1, 2147483647)
    ).otherwise(c)
    return F.when(
        no_prefix.endswith(suffix),
        no_prefix.substr(F.lit(1), F.length(no_prefix) - len(suffix)),
    ).otherwise(no_prefix)


def split_list(col: Column | str) -> Column:
    """Splits a typed list at ``,`` plus following whitespace, keeping empty items and repeats."""
    return F.split(as_column(col), LIST_SEPARATOR_PATTERN, -1)
