"""Stream landing order files into the order fact, keeping each order's latest version.

Files are read with the declared raw schema. Each micro-batch is staged, given its
customers' names, and merged into a bucketed fact table, which keeps one version per
order: only the order-id ranges the batch touches are rewritten. Per-bucket status
counts are replaced alongside, so the number of orders per status is maintained
without rescanning the fact. Which version wins depends only on the rows themselves
(landing time first), never on arrival order, so late files, re-sent files and any
batching give the same table, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.plans.orders import (
    CURRENT_ORDER_COLUMNS,
    customer_names,
    staged_landed_orders,
    store_latest_versions,
)
from martworks.plans.warehouse import MARTS, BucketedTable, Warehouse
from martworks.sources.raw import RAW_SCHEMAS

# Order ids per fact bucket: ids grow with time, so new orders land in few buckets.
DEFAULT_ORDER_BUCKET_WIDTH = 1_000_000

ORDER_STORE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("amount_dollars", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("ordered_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
STATUS_COUNT_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("orders", T.LongType()),
])


@dataclass
class OrderStreamTables:
    facts: BucketedTable
    status_counts: BucketedTable

    def fact_rows(self) -> DataFrame:
        return self.facts.read().select(*CURRENT_ORDER_COLUMNS)

    def counts(self) -> DataFrame:
        return (self.status_counts.read().groupBy("status")
                .agg(F.sum("orders").cast("bigint").alias("orders")))


def order_stream_tables(warehouse: Warehouse, name: str = "fct_orders_stream",
                        bucket_width: int = DEFAULT_ORDER_BUCKET_WIDTH,
                        custom_schema: str | None = MARTS) -> OrderStreamTables:
    def bucket():
        return F.coalesce(F.floor(F.col("order_id") / F.lit(bucket_width)),
                          F.lit(-1)).cast("bigint")
    spec = f"order_id range {bucket_width}"
    facts = BucketedTable(warehouse, custom_schema, name, ORDER_STORE_SCHEMA, bucket, spec=spec)
    counts = BucketedTable(warehouse, custom_schema, f"{name}_status_counts",
                           STATUS_COUNT_SCHEMA, bucket, spec=spec)
    return OrderStreamTables(facts, counts)


def merge_order_batch(spark: SparkSession, batch: DataFrame, names: DataFrame,
                      tables: OrderStreamTables) -> None:
    """Upsert one micro-batch of raw landing rows into the fact and status counts."""
    store = tables.facts
    # The merge picks each order's version, so the batch needs no shuffle of its own for that.
    incoming = store.with_bucket(
        staged_landed_orders(batch.sparkSession, batch).join(names, "customer_id", "left")
        .select(*[f.name for f in ORDER_STORE_SCHEMA.fields])).persist()
    try:
        buckets = store.touched(incoming)
        if not buckets:
            return
        store_latest_versions(store, store.read_buckets(buckets).unionByName(incoming), buckets)
        # Counted from what was stored, so the merge runs once.
        tables.status_counts.replace_buckets(
            store.read_buckets(buckets).groupBy(store.BUCKET, "status")
            .agg(F.count(F.lit(1)).alias("orders")), buckets)
    finally:
        incoming.unpersist()


def run_orders_upsert_stream(spark: SparkSession, landing_dir: str, customers: Callable[[], DataFrame],
                             checkpoint_dir: str, tables: OrderStreamTables,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start the landing-file stream; returns the streaming query.

    ``customers`` gives the staged customer table used for names. It is asked before every
    micro-batch, so a stream that runs on takes up new and renamed customers. With ``available_now``
    the stream processes every file present and stops; restarting with the same
    checkpoint continues after the last committed micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_order_batch(spark, batch, customer_names(customers()), tables)

    writer = (stream.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
