"""Stream the profile change log into type-2 history, late rows included.

Log rows may arrive in any order and any batching. Each micro-batch is staged and
added to a bucketed copy of the log (hash buckets of the customer id); the collapsed
history of the touched buckets is then recomputed from their log rows and replaces
those buckets of the history table. A late row that falls between existing versions
therefore splits or merges them exactly as if it had arrived in time, and only the
keys in touched buckets are rewritten. The stored log keeps distinct rows: a
repeated row never changes collapsed history, so a replayed micro-batch is harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.plans.profile import build_collapsed_history
from martworks.plans.staging import stage
from martworks.plans.warehouse import MARTS, BucketedTable, Warehouse
from martworks.sources.raw import RAW_SCHEMAS

DEFAULT_PROFILE_BUCKETS = 64

PROFILE_LOG_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
PROFILE_HISTORY_SCHEMA = T.StructType([
    *PROFILE_LOG_SCHEMA.fields,
    T.StructField("scd2_change_hash", T.StringType()),
    T.StructField("dbt_valid_from", T.TimestampNTZType()),
    T.StructField("dbt_valid_to", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
])


@dataclass
class ProfileStreamTables:
    log: BucketedTable
    history: BucketedTable

    def versions(self) -> DataFrame:
        return self.history.read().drop(BucketedTable.BUCKET)


def profile_stream_tables(warehouse: Warehouse, name: str = "customer_profile_history_stream",
                          buckets: int = DEFAULT_PROFILE_BUCKETS,
                          custom_schema: str | None = MARTS) -> ProfileStreamTables:
    def bucket():
        return F.pmod(F.xxhash64("customer_id"), F.lit(buckets))
    spec = f"customer_id hash {buckets}"
    log = BucketedTable(warehouse, custom_schema, f"{name}_log", PROFILE_LOG_SCHEMA, bucket, spec=spec)
    history = BucketedTable(warehouse, custom_schema, name, PROFILE_HISTORY_SCHEMA, bucket, spec=spec)
    return ProfileStreamTables(log, history)


def merge_profile_batch(spark: SparkSession, batch: DataFrame,
                        tables: ProfileStreamTables) -> None:
    """Add one micro-batch of raw log rows and rebuild the touched buckets' history."""
    log = tables.log
    incoming = log.with_bucket(
        stage(batch.sparkSession, "stg_customer_profile_history", batch)).persist()
    try:
        buckets = log.touched(incoming)
        if not buckets:
            return
        log.replace_buckets(log.read_buckets(buckets).unionByName(incoming).distinct(), buckets)
        versions = build_collapsed_history(log.read_buckets(buckets).drop(log.BUCKET), store_log=False)
        tables.history.replace_buckets(tables.history.with_bucket(versions), buckets)
    finally:
        incoming.unpersist()


def run_profile_scd2_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                            tables: ProfileStreamTables,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Start the change-log stream; returns the streaming query."""
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_customer_profile_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_profile_batch(spark, batch, tables)

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
