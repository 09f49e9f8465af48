"""Declared schemas and readers for the raw shop tables.

Every table is read with an explicit schema. Before a scan, the reader compares
the declared schema with the schema stored in the files (a footer read, no data
scan) and rejects files that lack a declared column or store it with another
type, so a changed upstream extract fails loudly instead of silently yielding
nulls. Dirty text columns (prices, order times) are declared as strings and
parsed by the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("cost", T.DecimalType(12, 2)),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("email", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_datetime", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount", T.DecimalType(4, 2)),
])

WEB_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
])

# Table name in a data folder -> declared schema.
SCHEMAS = {
    "shop_products": PRODUCTS,
    "shop_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "order_lines": ORDER_LINES,
    "web_logs": WEB_LOGS,
}

# The columns analyses use from the web log (the event key is left out).
LOG_COLUMNS = ["customer_id", "event_time", "event_type", "product_id", "session_id"]


class SchemaMismatch(ValueError):
    """Stored files do not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise SchemaMismatch unless every declared field is stored with its type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, rejecting mismatches."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV extracts with a header and a declared schema.

    Header names must match the declared columns; a file whose values do not
    fit the declared types fails the read (FAILFAST) instead of turning into
    nulls. Dirty columns are declared as text and parsed by the operators.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path))


def read_named(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the raw shop tables from a data folder (Parquet or CSV)."""
    if fmt == "csv":
        return read_csv_table(spark, f"{data_dir.rstrip('/')}/{name}.csv", SCHEMAS[name])
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def typed_logs(spark: SparkSession, path: str) -> DataFrame:
    """The standard log loader: declared schema, the five analysis columns.

    Every stored row is returned, repeated rows included; nothing is filtered.
    """
    return read_table(spark, path, WEB_LOGS).select(*LOG_COLUMNS)
