"""Column expressions shared by the operators.  All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Accepts a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col
