"""Schemas, table names and the shop's cleaning rules."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw tables as the tills and head office deliver them.  ``received_at`` is the landing time
# of a row; the batch cleaning rules ignore it, the feed checks and incremental loads use it.
ORDER_LINES = "order_details"
ORDER_HEADERS = "pizza_orders"
PRODUCT_TYPES = "pizza_types"
PRODUCTS = "pizzas"
TILL_CSV_LINES = "detail_csv_lines"

ORDER_LINE_COLUMNS = ["order_details_id", "order_id", "pizza_id", "quantity"]
ORDER_HEADER_COLUMNS = ["order_id", "date", "time"]
PRODUCT_TYPE_COLUMNS = ["pizza_type_id", "name", "category", "ingredients"]
PRODUCT_COLUMNS = ["pizza_id", "pizza_type_id", "size", "price"]

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_details_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("pizza_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
ORDER_HEADERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
PRODUCT_TYPES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCT_TYPE_COLUMNS])
PRODUCTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCT_COLUMNS])
TILL_CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The declared business columns of each raw table (landing metadata such as received_at is
# not part of the declaration that schema validation checks).
DECLARED_RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    ORDER_LINES: [
        ("order_details_id", "bigint"),
        ("order_id", "bigint"),
        ("pizza_id", "string"),
        ("quantity", "int"),
    ],
    ORDER_HEADERS: [("order_id", "bigint"), ("date", "string"), ("time", "string")],
    PRODUCT_TYPES: [(c, "string") for c in PRODUCT_TYPE_COLUMNS],
    PRODUCTS: [(c, "string") for c in PRODUCT_COLUMNS],
}

RAW_SCHEMAS = {
    ORDER_LINES: ORDER_LINES_SCHEMA,
    ORDER_HEADERS: ORDER_HEADERS_SCHEMA,
    PRODUCT_TYPES: PRODUCT_TYPES_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    TILL_CSV_LINES: TILL_CSV_LINES_SCHEMA,
}

# The denormalised sales fact, one row per matched order line, in output order.
FACT_COLUMNS = [
    "order_details_id",
    "order_id",
    "order_date",
    "order_time",
    "order_timestamp",
    "pizza_id",
    "pizza_type_id",
    "name",
    "category",
    "ingredient_list",
    "size",
    "price",
    "quantity",
    "total_price",
]
FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_details_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_time", T.TimestampType()),
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("pizza_id", T.StringType()),
        T.StructField("pizza_type_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("ingredient_list", T.ArrayType(T.StringType())),
        T.StructField("size", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_price", T.DoubleType()),
    ]
)
PARTITION_COLUMNS = ["year", "month"]
STORED_FACT_SCHEMA = T.StructType(
    FACT_SCHEMA.fields + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
STORED_FACT_COLUMNS = FACT_COLUMNS + PARTITION_COLUMNS


@dataclass(frozen=True)
class CleaningRules:
    """The shop's cleaning rules; every value is a parameter with the shop's default."""

    expected_year: int = 2015
    min_quantity: int = 1
    max_quantity: int = 100
    allowed_sizes: tuple[str, ...] = ("s", "m", "l", "xl")
    min_price: float = 0.0
    max_price: float = 100.0
    # Display-name affixes removed by the units report: a leading article, then a trailing noun.
    name_prefix: str = "the "
    name_suffix: str = " pizza"
    top_k: int = 10
    preview_rows: int = 10
    preview_order: tuple[str, ...] = field(
        default=("order_details_id", "order_timestamp", "pizza_type_id", "price")
    )


DEFAULT_RULES = CleaningRules()
