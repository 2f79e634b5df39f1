"""The six raw commerce feeds: declared schemas and readers.

Feeds are read from a folder holding one Parquet dataset per feed
(``<folder>/<feed>.parquet``). Reading through the declared schema keeps column
types stable whatever the writer chose (e.g. dictionary-encoded text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]),
    "raw_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("amount_cents", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]),
    "raw_products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_cents", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
    "raw_products2": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("is_dollar", T.BooleanType()),
    ]),
    "raw_customer_profile_history": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "raw_customer_snapshot": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)



def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a feed's declared columns, in order, cast to the declared types."""
    schema = RAW_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw feed as a DataFrame with its declared schema."""
    return conform(spark.read.parquet(raw_path(raw_dir, name)), name)

