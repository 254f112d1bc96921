"""Raw inputs: the four shop tables, read with their declared schemas.

The tables come as Parquet (one table per ``<dir>/<name>.parquet``) or as CSV exports with a
header line (``<dir>/<name>.csv``).  Both readers take the declared schema instead of inferring
one, so column pruning and predicate pushdown reach the file scan and a type drift shows up as
an error or as NULLs rather than as a silently different schema.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ovenworks.model import (
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCT_TYPES,
    PRODUCTS,
    RAW_SCHEMAS,
    TILL_CSV_LINES,
)


class RawTables(NamedTuple):
    """The four raw tables of one load, in the order the ETL job consumes them."""

    order_lines: DataFrame
    orders: DataFrame
    product_types: DataFrame
    products: DataFrame


def table_path(base_dir: str, name: str, suffix: str = "parquet") -> str:
    """The file of one table: ``<base_dir>/<name>.<suffix>``."""
    return f"{base_dir.rstrip('/')}/{name}.{suffix}"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One Parquet table with its declared schema (the file's own schema if none is declared)."""
    reader = spark.read
    declared = schema if schema is not None else RAW_SCHEMAS.get(name)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(base_dir, name))


def read_raw_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """The four raw shop tables from Parquet with their declared schemas."""
    return RawTables(
        read_table(spark, base_dir, ORDER_LINES),
        read_table(spark, base_dir, ORDER_HEADERS),
        read_table(spark, base_dir, PRODUCT_TYPES),
        read_table(spark, base_dir, PRODUCTS),
    )


def read_till_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw text lines of the till CSV exports, one row per physical line."""
    return read_table(spark, base_dir, TILL_CSV_LINES)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, **options: str) -> DataFrame:
    """A CSV file or folder read with a declared schema; unparsable fields become NULL.

    Fields bind by position, missing fields are NULL and extra fields are ignored (Spark's
    permissive mode).  Extra reader options pass through.
    """
    reader = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_raw_csv_tables(spark: SparkSession, base_dir: str, **options: str) -> RawTables:
    """The four raw shop tables from ``<dir>/<table>.csv`` exports with a header line.

    The CSV exports carry only the business columns, so the declared schemas are used without
    the landing time.  By default a quote inside a quoted field is doubled and a quoted field may
    hold line breaks; Spark can't split such a file, so large exports should come as folders of
    several files.  ``options`` (such as ``encoding`` or ``sep``) go to the reader.
    """
    options = {"multiLine": "true", "escape": '"'} | options

    def business(name: str) -> T.StructType:
        return T.StructType([f for f in RAW_SCHEMAS[name].fields if f.name != "received_at"])

    return RawTables(
        *(
            csv_scan(spark, table_path(base_dir, name, "csv"), business(name), **options)
            for name in (ORDER_LINES, ORDER_HEADERS, PRODUCT_TYPES, PRODUCTS)
        )
    )
