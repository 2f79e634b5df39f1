"""Landing-feed audits: what arrived, what staging rejected, how late and how often.

These read the raw order and customer feeds directly, since they describe the input
rather than the cleaned models. Distinct counts over whole rows are computed by
grouping on all columns first (NULL groups with NULL), then counting groups, which
keeps both stages as partial hash aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.filters import dev_lookback
from martworks.plans.staging import ORDER_STATUSES, stage_from_dir
from martworks.plans.warehouse import Warehouse
from martworks.sources.raw import RAW_SCHEMAS, read_raw

QUARANTINE = "quarantine"


def reject_reason(order_id: str = "order_id", status: str = "status") -> Column:
    """Why order staging drops a row, or NULL when it keeps it."""
    return (F.when(F.col(order_id).isNull(), F.lit("missing_order_id"))
            .when(F.col(status).isNull() | ~F.col(status).isin(*ORDER_STATUSES),
                  F.lit("bad_status")))


def build_orders_rejected(raw_orders: DataFrame) -> DataFrame:
    return (raw_orders.withColumn("reject_reason", reject_reason())
            .where(F.col("reject_reason").isNotNull()))


def orders_rejected(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine the landed order rows staging drops, each with its reason."""
    rejected = build_orders_rejected(read_raw(spark, raw_dir, "raw_orders"))
    return Warehouse(spark).write_table(QUARANTINE, "orders_rejected", rejected)


def build_landing_file_audit(raw_orders: DataFrame) -> DataFrame:
    """Per landing file: rows, rejected rows, distinct orders and repeated rows."""
    columns = [f.name for f in RAW_SCHEMAS["raw_orders"].fields]
    distinct_rows = (raw_orders.groupBy(*columns)
                     .agg(F.count(F.lit(1)).alias("copies")))
    per_order = (distinct_rows.groupBy("source_file", "order_id")
                 .agg(F.max("loaded_at").alias("loaded_at"),
                      F.sum("copies").alias("rows"),
                      F.sum(F.when(reject_reason().isNotNull(), F.col("copies"))
                            .otherwise(0)).alias("rejected"),
                      F.count(F.lit(1)).alias("distinct_rows")))
    return (per_order.groupBy("source_file")
            .agg(F.max("loaded_at").alias("loaded_at"),
                 F.sum("rows").alias("row_count"),
                 F.sum("rejected").alias("rejected_rows"),
                 F.count("order_id").alias("distinct_orders"),
                 F.sum("distinct_rows").alias("distinct_rows"))
            .select("source_file", "loaded_at", "row_count", "rejected_rows",
                    "distinct_orders",
                    (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")))


def landing_file_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_landing_file_audit(read_raw(spark, raw_dir, "raw_orders"))


def build_landing_lateness(raw_orders: DataFrame) -> DataFrame:
    """Per landing day: rows, rows more than one day late, worst lag, earliest order."""
    lag = F.datediff(F.to_date("loaded_at"), F.to_date("ordered_at"))
    return (raw_orders.where(F.col("ordered_at").isNotNull())
            .select(F.to_date("loaded_at").alias("load_date"), lag.alias("lag_days"),
                    "ordered_at")
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("lag_days") > 1).alias("late_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.min("ordered_at").alias("earliest_ordered_at")))


def landing_lateness_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_landing_lateness(read_raw(spark, raw_dir, "raw_orders"))


VERSION_COLUMNS = ["customer_id", "product_id", "amount_cents", "status", "ordered_at"]


def build_duplicate_order_versions(raw_orders: DataFrame) -> DataFrame:
    """Orders delivered more than once: deliveries, distinct versions, landing span."""
    versions = (raw_orders.where(F.col("order_id").isNotNull())
                .groupBy("order_id", *VERSION_COLUMNS)
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("loaded_at").alias("first_loaded_at"),
                     F.max("loaded_at").alias("last_loaded_at")))
    return (versions.groupBy("order_id")
            .agg(F.sum("copies").alias("deliveries"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("first_loaded_at").alias("first_loaded_at"),
                 F.max("last_loaded_at").alias("last_loaded_at"))
            .where(F.col("deliveries") > 1))


def duplicate_order_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_duplicate_order_versions(read_raw(spark, raw_dir, "raw_orders"))


def build_customer_duplicates(raw_customers: DataFrame) -> DataFrame:
    """Customer ids delivered more than once, exact re-deliveries vs conflicts."""
    columns = [f.name for f in RAW_SCHEMAS["raw_customers"].fields]
    rows = (raw_customers.where(F.col("customer_id").isNotNull())
            .groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")))
    return (rows.groupBy("customer_id")
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("n_rows") > 1)
            .withColumn("conflicting", F.col("distinct_rows") > 1))


def customer_duplicates_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_customer_duplicates(read_raw(spark, raw_dir, "raw_customers"))


def normalize_email(c: str = "email") -> Column:
    """Surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def build_shared_emails(raw_customers: DataFrame) -> DataFrame:
    """Normalised emails held by two or more distinct customer ids."""
    pairs = (raw_customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
             .select(normalize_email().alias("email_normalized"), "customer_id")
             .where(F.col("email_normalized") != "")
             .distinct())
    return (pairs.groupBy("email_normalized")
            .agg(F.count(F.lit(1)).alias("customers"))
            .where(F.col("customers") >= 2))


def shared_email_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_shared_emails(read_raw(spark, raw_dir, "raw_customers"))


def build_dev_lookback(orders: DataFrame, target: str, as_of: dt.date | str | None,
                       days: int) -> DataFrame:
    return dev_lookback(orders, "ordered_at", target, days=days, as_of=as_of)


# The as-of date used when none is given: the last day of the sample feeds' order period.
DEFAULT_LOOKBACK_AS_OF = dt.date(2025, 12, 31)


def dev_lookback_orders(spark: SparkSession, raw_dir: str, target: str = "dev",
                        as_of: dt.date | str | None = DEFAULT_LOOKBACK_AS_OF,
                        days: int = 100) -> DataFrame:
    """Staged orders cut to the development look-back window (other targets: all)."""
    return build_dev_lookback(stage_from_dir(spark, raw_dir, "stg_orders"), target, as_of, days)
