"""Schema validation of the raw tables before the ETL runs.

Each raw table is read with the schema stored in its own files (not the declared one), its
columns are compared with the declaration by name (case-sensitively) and Spark SQL type name,
and NULLs are counted for every declared column that is present, in one aggregation per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenworks.model import DECLARED_RAW_COLUMNS
from ovenworks.sources.raw import table_path


def validate_table(df: DataFrame, table: str, declared: list[tuple[str, str]]) -> DataFrame:
    """One row per declared column of one table."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    present = [c for c, _ in declared if c in found]
    counts = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(present)]
    rows = []
    for name, expected in declared:
        found_type = found.get(name)
        null_count = F.col(f"n{present.index(name)}") if name in found else F.lit(None).cast("bigint")
        rows.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(expected).alias("expected_type"),
                F.lit(found_type).cast("string").alias("found_type"),
                null_count.alias("null_count"),
                F.lit(found_type == expected).alias("ok"),
            )
        )
    aggregated = df.agg(*counts) if counts else df.agg(F.count(F.lit(1)).alias("_rows"))
    return aggregated.select(F.inline(F.array(*rows)))


def validate_raw_schemas(
    spark: SparkSession, base_dir: str, declared: dict[str, list[tuple[str, str]]] = DECLARED_RAW_COLUMNS
) -> DataFrame:
    """Declared versus found column types and NULL counts for every raw table."""
    frames = [
        validate_table(spark.read.parquet(table_path(base_dir, table)), table, columns)
        for table, columns in declared.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
