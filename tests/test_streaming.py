"""Streaming upserts: any batching and arrival order give the same tables, a restart
continues from the checkpoint, and a replayed micro-batch changes nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from martworks.plans.orders import build_current_orders
from martworks.plans.profile import build_collapsed_history
from martworks.plans.staging import stage
from martworks.plans.warehouse import Warehouse
from martworks.session import fresh_dir
from martworks.sources.raw import read_raw
from martworks.streaming.orders import (
    merge_order_batch,
    order_stream_tables,
    run_orders_upsert_stream,
)
from martworks.streaming.profile import profile_stream_tables, run_profile_scd2_stream
from tests.conftest import normalize_rows


def _landing(spark, df, order_col, files, name):
    path = fresh_dir(spark, "test-landing", name)
    df.repartitionByRange(files, order_col).write.parquet(path)
    return path


def test_orders_stream_equals_batch_rule_across_restart(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    customers = stage(spark, "stg_customers", read_raw(spark, odd_dir, "raw_customers"))
    # Newest files first: every late file arrives after the ones that supersede it.
    first_half = raw.where(F.col("loaded_at") >= F.lit("2025-01-01").cast("timestamp_ntz"))
    second_half = raw.where(F.col("loaded_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    landing = _landing(spark, first_half, "loaded_at", 4, "orders")
    tables = order_stream_tables(Warehouse(spark), name=f"orders_{uuid.uuid4().hex[:6]}",
                                 bucket_width=5_000)
    checkpoint = fresh_dir(spark, "test-streams", "orders")
    run_orders_upsert_stream(spark, landing, lambda: customers, checkpoint, tables,
                             max_files_per_trigger=2).awaitTermination()
    second_half.repartitionByRange(5, "loaded_at").write.mode("append").parquet(landing)
    run_orders_upsert_stream(spark, landing, lambda: customers, checkpoint, tables,
                             max_files_per_trigger=3).awaitTermination()
    want = build_current_orders(spark, raw, customers)
    assert normalize_rows(tables.fact_rows().collect()) == normalize_rows(want.collect())
    counts = {r.status: r.orders for r in tables.counts().collect()}
    assert counts == {r.status: r["count"] for r in want.groupBy("status").count().collect()}
    # A micro-batch delivered again leaves both tables unchanged.
    merge_order_batch(spark, second_half, _names(customers), tables)
    assert normalize_rows(tables.fact_rows().collect()) == normalize_rows(want.collect())
    assert {r.status: r.orders for r in tables.counts().collect()} == counts


def _names(customers):
    from martworks.plans.orders import customer_names
    return customer_names(customers)


def test_profile_stream_equals_collapsed_history(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_customer_profile_history")
    # Rows dealt round-robin into files: each key's rows arrive over several
    # micro-batches, out of time order.
    landing = fresh_dir(spark, "test-landing", "profile")
    raw.repartition(6).write.parquet(landing)
    tables = profile_stream_tables(Warehouse(spark), name=f"profile_{uuid.uuid4().hex[:6]}",
                                   buckets=4)
    run_profile_scd2_stream(spark, landing, fresh_dir(spark, "test-streams", "profile"),
                            tables, max_files_per_trigger=2).awaitTermination()
    want = build_collapsed_history(stage(spark, "stg_customer_profile_history", raw))
    got = tables.versions().select(*want.columns)
    assert normalize_rows(got.collect()) == normalize_rows(want.collect())
