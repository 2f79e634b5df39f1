"""Incrementally maintained order fact.

A run loads the orders landed so far, keeps those strictly later than the stored
table's latest ``ordered_at`` (the high-water mark), deletes stored rows with the same
order id and inserts the batch. :func:`incremental_run` performs one such run against
the published table, rewriting only the order-id buckets the batch touches.

Replaying one run per landing time is sequential by nature, but its outcome has a
closed form that Spark computes in one pass (:func:`build_incremental_replay`): the
stored maximum after run k is the largest staged ``ordered_at`` landed up to run k, so
a row can only enter in the run of its own landing file, and it does so exactly when
its ``ordered_at`` exceeds the largest time landed in earlier files (the first run with
any staged row loads everything). A stored row survives unless its order id enters
again in a later run. Tests check the closed form against run-by-run replays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.functions.expressions import ntz_literal
from martworks.operators.filters import after_mark
from martworks.operators.lineage import materialize
from martworks.operators.merge import delete_insert
from martworks.plans.marts import FCT_ORDERS_COLUMNS, build_fct_orders
from martworks.plans.orders import staged_landed_orders
from martworks.plans.staging import stage_from_dir
from martworks.plans.warehouse import MARTS, BucketedTable, Warehouse
from martworks.sources.raw import read_raw

INCREMENTAL_TABLE = "fct_orders_incremental"


def entering_orders(spark: SparkSession, raw_orders: DataFrame) -> DataFrame:
    """Staged orders that one run per landing time, ascending, would insert; ``loaded_at`` is
    the run that inserts them.

    The only global step is a running maximum over one row per landing time, which
    grows with the number of landing files, not with the number of orders.
    """
    landed = staged_landed_orders(spark, raw_orders).where(F.col("loaded_at").isNotNull())
    runs = landed.groupBy("loaded_at").agg(F.max("ordered_at").alias("run_max"))
    # One row per landing run: the running maximum is a small single-task window.
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    # A first run without any order time leaves no mark, and no later run gets past that.
    mark = F.when(F.first("run_max").over(earlier).isNotNull(), F.max("run_max").over(earlier))
    marks = runs.select("loaded_at", mark.alias("mark"),
                        runs.agg(F.min("loaded_at")).scalar().alias("first_run"))
    return (landed.join(marks, "loaded_at", "inner")
            .where((F.col("loaded_at") == F.col("first_run"))
                   | (F.col("ordered_at") > F.col("mark")))
            .drop("mark", "first_run"))


def build_incremental_replay(spark: SparkSession, raw_orders: DataFrame,
                             customers: DataFrame) -> DataFrame:
    """The stored table after one run per landing time, ascending, in one Spark plan."""
    entering = entering_orders(spark, raw_orders)
    # Rows of an order's last entering run survive. The last run per order is a
    # partial aggregate, and the semi join lets adaptive execution split a hot order.
    last_entry = entering.groupBy("order_id").agg(F.max("loaded_at").alias("loaded_at"))
    survivors = entering.join(last_entry, ["order_id", "loaded_at"], "left_semi")
    return build_fct_orders(survivors, customers)


# Order ids per stored bucket: ids grow with time, so a run touches few buckets.
DEFAULT_BUCKET_WIDTH = 1_000_000

FCT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("amount_dollars", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("ordered_at", T.TimestampNTZType()),
])


_SPEC_PREFIX = "order_id range "


@dataclass(frozen=True)
class RunCounts:
    """What a run did to the stored table."""

    rows_before: int
    row_count: int
    inserted_rows: int
    deleted_rows: int


class IncrementalFact:
    """The incrementally maintained order fact, stored in order-id range buckets.

    A run deletes and inserts only in the buckets its batch touches, and all of them change in
    one step; an existing table keeps the bucket width it was created with. A run that fails
    leaves the table as it was, so repeating it resumes from there. A finished run repeated
    finds an empty batch.
    """

    def __init__(self, warehouse: Warehouse, schema: str | None = MARTS,
                 table: str = INCREMENTAL_TABLE, bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        probe = BucketedTable(warehouse, schema, table, FCT_SCHEMA, None)
        stored = probe.stored_spec()
        if stored and stored.startswith(_SPEC_PREFIX):
            bucket_width = int(stored[len(_SPEC_PREFIX):])
        self.bucket_width = bucket_width

        def bucket():
            return F.coalesce(F.floor(F.col("order_id") / F.lit(bucket_width)),
                              F.lit(-1)).cast("bigint")
        self.store = BucketedTable(warehouse, schema, table, FCT_SCHEMA, bucket,
                                   spec=f"{_SPEC_PREFIX}{bucket_width}")

    def rows(self, run: int | None = None) -> DataFrame:
        """The stored rows, now or as they were after an earlier run (numbered from 1)."""
        return self.store.read(run).select(*FCT_ORDERS_COLUMNS)

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the whole table (a full refresh)."""
        self.store.replace_buckets(self.store.with_bucket(df.select(*FCT_ORDERS_COLUMNS)), None)
        return self.rows()

    def run(self, enriched: DataFrame) -> RunCounts:
        """Apply one run of enriched orders (all orders landed so far)."""
        before, mark = self.rows().agg(F.count(F.lit(1)), F.max("ordered_at")).first()
        if not before:
            count = self.replace_all(enriched).count()
            return RunCounts(0, count, count, 0)
        if mark is None:
            return RunCounts(before, before, 0, 0)
        # Stored once: its buckets, its size and the merge all read it.
        batch = materialize(self.store.with_bucket(
            after_mark(enriched, "ordered_at", ntz_literal(mark)).select(*FCT_ORDERS_COLUMNS)))
        touched = self.store.touched(batch)
        if not touched:
            return RunCounts(before, before, 0, 0)
        self.store.replace_buckets(delete_insert(self.store.read_buckets(touched), batch, "order_id"), touched)
        inserted, after = batch.count(), self.rows().count()
        return RunCounts(before, after, inserted, before + inserted - after)


def incremental_run(spark: SparkSession, staged_orders: DataFrame, customers: DataFrame,
                    warehouse: Warehouse | None = None, schema: str | None = MARTS,
                    table: str = INCREMENTAL_TABLE) -> DataFrame:
    """One incremental run against the published table.

    A missing or empty table becomes the full enriched result. Otherwise the orders
    strictly past the stored high-water mark replace stored rows with the same order
    id (delete, then insert every batch row); see :class:`IncrementalFact`.
    """
    fact = IncrementalFact(warehouse or Warehouse(spark), schema, table)
    fact.run(build_fct_orders(staged_orders, customers))
    return fact.rows()


def fct_orders_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay the incremental load over every landing time and publish the result."""
    built = build_incremental_replay(spark, read_raw(spark, raw_dir, "raw_orders"),
                                     stage_from_dir(spark, raw_dir, "stg_customers"))
    return IncrementalFact(Warehouse(spark)).replace_all(built)


def build_drift_report(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between a full rebuild and the incremental
    table, repeated by the difference, with the side that lacks them."""
    cols = FCT_ORDERS_COLUMNS
    tagged = (full.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(incremental.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    # Hardly any row repeats, so counting before the shuffle would only fill a task's memory.
    counts = tagged.repartition(*cols).groupBy(*cols).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    diff = counts.where(F.col("_a") != F.col("_b")).select(
        *cols,
        F.when(F.col("_a") > F.col("_b"), F.lit("missing_from_incremental"))
        .otherwise(F.lit("extra_in_incremental")).alias("side"),
        F.abs(F.col("_a") - F.col("_b")).cast("int").alias("_n"))
    return (diff.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n"))))
            .select(*cols, "side"))


def incremental_drift_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile the replayed incremental fact with a full rebuild."""
    customers = stage_from_dir(spark, raw_dir, "stg_customers")
    full = build_fct_orders(stage_from_dir(spark, raw_dir, "stg_orders"), customers)
    incremental = fct_orders_incremental(spark, raw_dir)
    return build_drift_report(full, incremental)


def upsert_delete_insert(spark: SparkSession, raw_dir: str,
                         split_at: str = "2025-07-01 00:00:00") -> DataFrame:
    """Keyed merge of the orders landed from ``split_at`` onward into those landed
    before it, published as the new target table."""
    landed = staged_landed_orders(spark, read_raw(spark, raw_dir, "raw_orders"))
    cut = ntz_literal(split_at)
    cols = ["order_id", "customer_id", "product_id", "amount_dollars", "status", "ordered_at"]
    target = landed.where(F.col("loaded_at") < cut).select(*cols)
    batch = landed.where(F.col("loaded_at") >= cut).select(*cols)
    return Warehouse(spark).write_table(MARTS, "orders_upserted",
                                        delete_insert(target, batch, "order_id"))
