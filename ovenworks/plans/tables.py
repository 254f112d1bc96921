"""Small table-writing jobs: quarantine tables and keyed upsert tables.

Both write plain Parquet under a folder the caller names and return the stored table read
back, so what downstream jobs see is exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenworks.model import DEFAULT_RULES, CleaningRules
from ovenworks.operators.cleaning import rejected_rows
from ovenworks.operators.feed import merge_latest


def write_quarantine(
    spark: SparkSession, raw: DataFrame, table: str, path: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Writes the rows of ``table`` that cleaning rejects, with their reason, to a new table at
    ``path`` (an existing path is an error: quarantined rows are never replaced silently)."""
    rejected = rejected_rows(raw, table, rules)
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def upsert_latest(
    spark: SparkSession, stored: str | None, updates: DataFrame, key: str, values: list[str], path: str
) -> DataFrame:
    """Merges ``updates`` into the keyed table ``stored`` (none yet if not given) and writes the result to the new
    folder ``path``, which it returns read back: later versions replace earlier ones.

    The stored table stays as it is, so a merge that stops halfway is simply run again.  Any batches may be
    merged in any order, also twice (see :func:`merge_latest`).
    """
    schema = updates.select(key, *values, "received_at").schema
    target = spark.read.schema(schema).parquet(stored) if stored else None
    merge_latest(target, updates, key, values).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)
