"""Parquet tables of the shop, with their declared schemas.

Every table lives in one folder as ``<name>.parquet``. Reading with the declared
schema skips schema discovery and fixes column types; only the columns a plan
uses are read, since Catalyst prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the shop tables, as DDL.
SCHEMAS: dict[str, str] = {
    "shoppers": (
        "customer_id BIGINT, customer_name STRING, age INT, city STRING, email STRING, "
        "signup_ts TIMESTAMP_NTZ, balance_cents BIGINT"
    ),
    "products": (
        "product_id BIGINT, product_name STRING, category STRING, price INT, listed_ts TIMESTAMP_NTZ"
    ),
    "purchases": (
        "order_id BIGINT, customer_id BIGINT, product STRING, quantity INT, price INT, "
        "discount_pct INT, channel STRING, order_ts TIMESTAMP_NTZ, loaded_ts TIMESTAMP_NTZ, note STRING"
    ),
    "accounts": (
        "account_id BIGINT, customer_id BIGINT, kind STRING, overdraft_limit DECIMAL(18,2), "
        "opened_ts TIMESTAMP_NTZ"
    ),
    "ledger": (
        "entry_id BIGINT, account_id BIGINT, ts TIMESTAMP_NTZ, kind STRING, amount DECIMAL(18,2), "
        "rate DECIMAL(9,6)"
    ),
    "patients": (
        "patient_id BIGINT, age INT, sex STRING, site STRING, cp STRING, trestbps DOUBLE, chol DOUBLE, "
        "fbs BOOLEAN, restecg STRING, thalch DOUBLE, exang BOOLEAN, oldpeak DOUBLE, slope STRING, "
        "ca DOUBLE, thal STRING, num INT"
    ),
    "members": (
        "member_id BIGINT, username STRING, email STRING, full_name STRING, age INT, "
        "joined_ts TIMESTAMP_NTZ"
    ),
    "member_requests": (
        "request_id BIGINT, username STRING, action STRING, new_email STRING, "
        "requested_ts TIMESTAMP_NTZ"
    ),
    "books": (
        "book_id BIGINT, isbn STRING, title STRING, author STRING, member_id BIGINT, "
        "added_ts TIMESTAMP_NTZ"
    ),
    "measurements": (
        "sample_id BIGINT, feature1 DOUBLE, feature2 DOUBLE, feature3 DOUBLE, target INT"
    ),
    "observations": (
        "obs_id BIGINT, col1 DOUBLE, col2 STRING, data_col STRING, order_date STRING, target STRING"
    ),
    "shopping_lists": (
        "list_id BIGINT, customer_id BIGINT, created_ts TIMESTAMP_NTZ, planned ARRAY<STRING>, "
        "picked ARRAY<STRING>, quantities ARRAY<INT>"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a shop table as a ``StructType``."""
    return T._parse_datatype_string(SCHEMAS[name])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, with the declared schema when there is one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), name, Spark SQL type name, and the
    table's row and column counts.

    The column list comes from the schema; the only job is one distributed count.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    columns = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(fields)],
        "position INT, column_name STRING, data_type STRING",
    )
    counts = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(fields)).cast("int")
    )
    # One row of counts against a handful of column rows: a tiny broadcast.
    return columns.crossJoin(F.broadcast(counts)).select(
        "position", "column_name", "data_type", "row_count", "column_count"
    )
