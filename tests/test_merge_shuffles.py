"""Merged order versions are dealt out once, for the choice of versions and for storing them."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from martworks.operators.merge import pick_per_key
from martworks.plans.orders import VERSION_ORDER, store_latest_versions
from martworks.plans.warehouse import Warehouse
from martworks.sources.raw import RAW_SCHEMAS
from martworks.streaming import orders
from martworks.streaming.orders import order_stream_tables


def test_versions_are_merged_and_stored_in_one_shuffle(spark):
    store = order_stream_tables(Warehouse(spark), name=f"orders_{uuid.uuid4().hex[:6]}", bucket_width=10).facts
    rows = spark.createDataFrame(
        [(order, 1, 1, "A B", Decimal("2.50"), status, None, dt.datetime(2025, 1, day))
         for order in (1, 2, 15, 40) for day, status in ((1, "pending"), (2, "completed"))], store.schema)
    merged = pick_per_key(store.deal(rows, "order_id"), [store.BUCKET, store.SLICE, "order_id"], VERSION_ORDER)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    store_latest_versions(store, rows, [0, 1, 4])
    assert sorted((r.key_bucket, r.order_id, r.status) for r in store.read().collect()) == [
        (0, 1, "completed"), (0, 2, "completed"), (1, 15, "completed"), (4, 40, "completed")]
    assert "bucket_slice" not in store.read().columns


def test_a_batch_is_not_shuffled_by_order_before_the_merge(spark, monkeypatch):
    tables = order_stream_tables(Warehouse(spark), name=f"orders_{uuid.uuid4().hex[:6]}", bucket_width=10)
    batch = spark.createDataFrame(
        [(1, 7, 1, cents, status, None, dt.datetime(2025, 1, day), "f")
         for day, cents, status in ((1, 100, "pending"), (2, 250, "completed"), (2, 250, "completed"))],
        RAW_SCHEMAS["raw_orders"])
    plans = []

    def store(facts, rows, buckets):
        plans.append(rows._jdf.queryExecution().toString())
        store_latest_versions(facts, rows, buckets)

    monkeypatch.setattr(orders, "store_latest_versions", store)
    names = spark.createDataFrame([(7, "Ann Lee")], "customer_id bigint, full_name string")
    orders.merge_order_batch(spark, batch, names, tables)
    assert len(plans) == 1 and "hashpartitioning(order_id" not in plans[0]
    assert [(r.order_id, r.full_name, r.amount_dollars, r.status) for r in tables.fact_rows().collect()] == [
        (1, "Ann Lee", Decimal("2.50"), "completed")]
    assert [tuple(r) for r in tables.counts().collect()] == [("completed", 1)]
