"""Invariants the reports promise, checked by transforming their input."""

from __future__ import annotations

from pyspark.sql import functions as F

from martworks.plans import landing, orders
from martworks.plans.staging import stage
from martworks.sources.raw import read_raw
from tests.conftest import normalize_rows


def test_staged_plus_rejected_orders_are_all_landed_rows(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    staged = stage(spark, "stg_orders", raw).count()
    rejected = landing.build_orders_rejected(raw).count()
    assert staged + rejected == raw.count()
    audit = landing.build_landing_file_audit(raw).agg(
        F.sum("row_count"), F.sum("rejected_rows")).first()
    assert (audit[0], audit[1]) == (raw.count(), rejected)


def test_shared_emails_ignore_case_and_surrounding_blanks(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_customers")
    shouted = raw.withColumn("email", F.concat(F.lit("  "), F.upper("email"), F.lit(" ")))
    repeated = raw.unionByName(raw)
    base = normalize_rows(landing.build_shared_emails(raw).collect())
    assert normalize_rows(landing.build_shared_emails(shouted).collect()) == base
    assert normalize_rows(landing.build_shared_emails(repeated).collect()) == base


def test_category_revenue_ignores_case_and_counts_each_order_once(spark, odd_dir):
    raw_orders = read_raw(spark, odd_dir, "raw_orders")
    customers = stage(spark, "stg_customers", read_raw(spark, odd_dir, "raw_customers"))
    products = stage(spark, "stg_products", read_raw(spark, odd_dir, "raw_products"))
    current = orders.build_current_orders(spark, raw_orders, customers, keep_product=True)
    base = orders.build_category_revenue(current, products)
    recased = products.withColumn("category", F.concat(F.upper("category"), F.lit("  ")))
    assert normalize_rows(orders.build_category_revenue(current, recased).collect()) == \
        normalize_rows(base.collect())
    completed = current.where(F.col("status") == "completed").count()
    assert base.agg(F.sum("orders")).first()[0] == completed


def test_each_buyer_is_new_in_exactly_one_month(spark, odd_dir):
    raw_orders = read_raw(spark, odd_dir, "raw_orders")
    customers = stage(spark, "stg_customers", read_raw(spark, odd_dir, "raw_customers"))
    current = orders.build_current_orders(spark, raw_orders, customers)
    activity = orders.build_monthly_customer_activity(current)
    buyers = (current.where((F.col("status") == "completed") & F.col("customer_id").isNotNull()
                            & F.col("ordered_at").isNotNull())
              .select("customer_id").distinct().count())
    assert activity.agg(F.sum("new_buyers")).first()[0] == buyers


def test_snapshot_keeps_one_open_version_per_captured_key(spark, odd_dir):
    from martworks.plans.snapshots import (
        build_snapshot_current_state,
        replay_snapshots,
        snapshot_history,
        snapshot_store,
    )
    from martworks.plans.warehouse import Warehouse
    extracts = stage(spark, "stg_customer_snapshot_source",
                     read_raw(spark, odd_dir, "raw_customer_snapshot"))
    wh = replay_snapshots(spark, extracts, Warehouse(spark), table="snap_law")
    history = snapshot_history(snapshot_store(wh, "snapshots", "snap_law"))
    current = build_snapshot_current_state(history)
    assert current.count() == current.select("customer_id").distinct().count()
    assert current.count() == history.select("customer_id").distinct().count()
