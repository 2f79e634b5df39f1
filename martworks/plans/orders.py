"""Order reports: the current version of every order and what is computed from it.

The landing feed delivers orders more than once (re-sent files, status updates, late
files). :func:`current_orders` keeps each order's latest version, the same rule the
streaming upsert applies file by file, so batch reports and the stream agree whatever
the batching. Every report aggregates before it joins, and every aggregate is partial
on the map side, so a hot customer or product never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.functions.expressions import micros_between
from martworks.operators.merge import pick_per_key
from martworks.plans.staging import orders_staging_sql, stage_from_dir
from martworks.plans.warehouse import BucketedTable
from martworks.sources.raw import read_raw

MONEY_SUM = "decimal(28,2)"

# Which version of an order wins: latest landing, then later order time, larger
# amount, then smaller status, customer and product; NULL is lowest throughout.
VERSION_ORDER = [("loaded_at", "desc"), ("ordered_at", "desc"), ("amount_dollars", "desc"),
                 ("status", "asc"), ("customer_id", "asc"), ("product_id", "asc")]

CURRENT_ORDER_COLUMNS = ["order_id", "customer_id", "full_name", "amount_dollars", "status",
                         "ordered_at"]


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def staged_landed_orders(spark: SparkSession, raw_orders: DataFrame) -> DataFrame:
    """Staged orders that keep their landing time, for version selection."""
    return spark.sql(orders_staging_sql(carry=("loaded_at",)), source=raw_orders)


def customer_names(customers: DataFrame) -> DataFrame:
    """One name per customer id: the staged row with the latest creation time (NULL
    lowest), then the greatest full name."""
    return (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max_by("full_name", F.struct("created_at", "full_name"))
                 .alias("full_name")))


def latest_order_versions(landed: DataFrame) -> DataFrame:
    """One row per order_id: its winning version under :data:`VERSION_ORDER`."""
    return pick_per_key(landed, "order_id", VERSION_ORDER)


def store_latest_versions(store: BucketedTable, rows: DataFrame, buckets: list[int]) -> None:
    """Make the winning version of each order in ``rows`` the content of ``buckets``, in one shuffle."""
    latest = pick_per_key(store.deal(rows, "order_id"), [store.BUCKET, store.SLICE, "order_id"], VERSION_ORDER)
    store.replace_buckets(latest, buckets, dealt=True)


def build_current_orders(spark: SparkSession, raw_orders: DataFrame,
                         customers: DataFrame, keep_product: bool = False) -> DataFrame:
    """The current version of every order with its customer's name."""
    latest = latest_order_versions(staged_landed_orders(spark, raw_orders))
    out = latest.join(customer_names(customers), "customer_id", "left")
    cols = CURRENT_ORDER_COLUMNS + (["product_id"] if keep_product else [])
    return out.select(*cols)


def current_orders(spark: SparkSession, raw_dir: str, keep_product: bool = False) -> DataFrame:
    return build_current_orders(spark, read_raw(spark, raw_dir, "raw_orders"),
                                stage_from_dir(spark, raw_dir, "stg_customers"),
                                keep_product=keep_product)


# -- reports over current orders -----------------------------------------------------

def build_daily_order_summary(current: DataFrame) -> DataFrame:
    return (current.groupBy(F.to_date("ordered_at").alias("order_date"), "status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("amount_dollars").alias("total_dollars")))


def daily_order_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue per order day and status, one count per order."""
    return build_daily_order_summary(current_orders(spark, raw_dir))


def completed(current: DataFrame, *required: str) -> DataFrame:
    out = current.where(F.col("status") == "completed")
    for c in required:
        out = out.where(F.col(c).isNotNull())
    return out


def build_monthly_customer_activity(current: DataFrame) -> DataFrame:
    """Buyers, first-time buyers, orders and completed revenue per month.

    Orders are first reduced to one row per (customer, month); the first month of a
    customer is then a window over at most one row per month of that customer.
    """
    per_month = (completed(current, "customer_id", "ordered_at")
                 .groupBy("customer_id",
                          F.trunc(F.to_date("ordered_at"), "month").alias("order_month"))
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("amount_dollars").alias("revenue")))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return (per_month.withColumn("first_month", first)
            .groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("order_month") == F.col("first_month")).alias("new_buyers"),
                 F.sum("orders").alias("orders"),
                 F.coalesce(F.sum("revenue"), _zero_money()).cast(MONEY_SUM)
                 .alias("revenue_dollars")))


def monthly_customer_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_monthly_customer_activity(current_orders(spark, raw_dir))


def product_categories(products: DataFrame) -> DataFrame:
    """One category per product id: trimmed, lower-cased, the smallest when staged
    rows disagree."""
    return (products.groupBy("product_id")
            .agg(F.min(F.lower(strip_blanks("category"))).alias("category")))


def build_category_revenue(current_with_product: DataFrame, products: DataFrame) -> DataFrame:
    """Completed orders and revenue per product category.

    Orders are reduced per product before meeting the catalogue, so a best-selling
    product is one row on each side of the join.
    """
    per_product = (completed(current_with_product)
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.sum("amount_dollars").alias("revenue")))
    return (per_product.join(product_categories(products), "product_id", "left")
            .groupBy("category")
            .agg(F.sum("orders").alias("orders"),
                 F.coalesce(F.sum("revenue"), _zero_money()).cast(MONEY_SUM)
                 .alias("revenue_dollars")))


def category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_category_revenue(current_orders(spark, raw_dir, keep_product=True),
                                  stage_from_dir(spark, raw_dir, "stg_products"))


def customer_completed_spend(current: DataFrame) -> DataFrame:
    return (completed(current, "customer_id")
            .groupBy("customer_id")
            .agg(F.coalesce(F.sum("amount_dollars"), _zero_money()).alias("total_spent"),
                 F.count(F.lit(1)).alias("completed_orders")))


def build_top_customers(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest completed spend, ties by customer id.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one small merge;
    the rank is numbered only over the ``k`` survivors.
    """
    top = (customer_completed_spend(current)
           .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("total_spent").desc(),
                                              F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("spend_rank"), "customer_id", "total_spent",
                      "completed_orders")


def top_customers_by_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_top_customers(current_orders(spark, raw_dir))


def build_repeat_purchase_gaps(current: DataFrame) -> DataFrame:
    """Customers with two or more completed orders: span and mean gap in days.

    The mean of consecutive gaps telescopes to (last - first) / (orders - 1), so no
    per-customer sort is needed.
    """
    per_customer = (completed(current, "customer_id", "ordered_at")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.min("ordered_at").alias("first_order_at"),
                         F.max("ordered_at").alias("last_order_at")))
    span_us = micros_between("first_order_at", "last_order_at")
    return (per_customer.where(F.col("orders") >= 2)
            .select("customer_id", "orders", "first_order_at", "last_order_at",
                    (span_us / F.lit(86_400_000_000.0) / (F.col("orders") - 1))
                    .alias("mean_gap_days")))


def repeat_purchase_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_repeat_purchase_gaps(current_orders(spark, raw_dir))


# -- reports over the product feeds ----------------------------------------------------

def build_price_feed_conflicts(feed1: DataFrame, feed2: DataFrame) -> DataFrame:
    """Distinct (product, price in feed 1, price in feed 2) that disagree.

    Each feed is reduced to its distinct prices per product before the join, so a
    repeated product row never multiplies pairs.
    """
    a = feed1.select("product_id", F.col("price_dollars").alias("price_dollars_feed1")).distinct()
    b = feed2.select("product_id", F.col("price_dollars").alias("price_dollars_feed2")).distinct()
    return (a.join(b, "product_id", "inner")
            .where(~F.col("price_dollars_feed1").eqNullSafe(F.col("price_dollars_feed2")))
            .select("product_id", "price_dollars_feed1", "price_dollars_feed2"))


def price_feed_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_price_feed_conflicts(stage_from_dir(spark, raw_dir, "stg_products"),
                                      stage_from_dir(spark, raw_dir, "stg_product2"))


# -- reports over staged orders ----------------------------------------------------------

def build_approx_monthly_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (relative sd ``rsd``)."""
    return (orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
            .groupBy(F.trunc(F.to_date("ordered_at"), "month").alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("buyers_estimate")))


def approx_monthly_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_approx_monthly_buyers(stage_from_dir(spark, raw_dir, "stg_orders"))


def build_order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50/p90/p99 of amounts per status.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is at most
    1/accuracy of the row count.
    """
    q = F.percentile_approx(F.col("amount_dollars").cast("double"),
                            [0.5, 0.9, 0.99], accuracy)
    return (orders.where(F.col("amount_dollars").isNotNull())
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("status", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def order_amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_order_amount_quantiles(stage_from_dir(spark, raw_dir, "stg_orders"))


def build_high_water_mark(orders: DataFrame) -> DataFrame:
    return orders.agg(F.max("ordered_at").alias("high_water_mark"))


def order_high_water_mark(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The latest staged order time: the mark an incremental load compares against."""
    return build_high_water_mark(stage_from_dir(spark, raw_dir, "stg_orders"))



# -- history and cohorts ---------------------------------------------------------------

# Attributes whose change makes a new order version.
ORDER_TRACKED = ("status", "amount_dollars", "customer_id", "ordered_at")


def build_order_status_history(landed: DataFrame) -> DataFrame:
    """Versions of each order (status, amount, customer, order time) over its landing
    deliveries.

    Consecutive deliveries with the same values form one version, valid
    from the landing time of its first delivery until the next change; the last
    version is current. Of several deliveries at one landing time, the version that
    :data:`VERSION_ORDER` prefers counts, so the current row is the order's current version.
    An order has one row per landing time at most, so none is split over tasks.
    """
    from martworks.operators.history import scd2_from_history
    versions = scd2_from_history(
        pick_per_key(landed, ["order_id", "loaded_at"], VERSION_ORDER[1:]).drop("product_id"),
        "order_id", list(ORDER_TRACKED), "loaded_at", close_on="next_change", split_hot_keys=False)
    return versions.select("order_id", "customer_id", "status", "amount_dollars", "ordered_at",
                           "scd2_change_hash", "dbt_valid_from", "dbt_valid_to", "is_current")


def order_status_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type-2 history of every staged order's status, amount, customer and order time
    across its landing deliveries."""
    landed = staged_landed_orders(spark, read_raw(spark, raw_dir, "raw_orders"))
    return build_order_status_history(landed.where(F.col("loaded_at").isNotNull()))


def build_cohort_retention(current: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month still buying N months later.

    Completed current orders with a customer and a time are reduced to one row per
    (customer, month) first; a customer's cohort is a window over those few rows.
    """
    months = (completed(current, "customer_id", "ordered_at")
              .select("customer_id",
                      F.trunc(F.to_date("ordered_at"), "month").alias("order_month"))
              .distinct())
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    active = months.withColumn("cohort_month", cohort)
    counts = (active.groupBy("cohort_month",
                             F.months_between("order_month", "cohort_month").cast("int")
                             .alias("months_since"))
              .agg(F.count(F.lit(1)).alias("buyers")))
    # Every member buys in the cohort month itself, so month 0 is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "buyers", "cohort_size",
                    (F.col("buyers") / F.col("cohort_size")).alias("retention")))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each first-purchase month's buyers who buy again in each later month."""
    return build_cohort_retention(current_orders(spark, raw_dir))


CLOSED_STATUSES = ("completed", "cancelled")


def build_fulfillment_times(landed: DataFrame) -> DataFrame:
    """Per order: first landing as pending, first landing at or after it as completed or
    cancelled (the smaller status when one landing carries both), and the hours
    between. Orders never seen pending, or never closed afterwards, give no row.

    Both steps are partial aggregates per order, joined once on the order id.
    """
    pending = (landed.where(F.col("status") == "pending")
               .groupBy("order_id").agg(F.min("loaded_at").alias("pending_at")))
    closing = (landed.where(F.col("status").isin(*CLOSED_STATUSES))
               .select("order_id", "loaded_at", "status")
               .join(pending, "order_id")
               .where(F.col("loaded_at") >= F.col("pending_at"))
               .groupBy("order_id", "pending_at")
               .agg(F.min(F.struct("loaded_at", "status")).alias("first_close")))
    return closing.select(
        "order_id", "pending_at", F.col("first_close.loaded_at").alias("closed_at"),
        F.col("first_close.status").alias("closing_status"),
        (micros_between("pending_at", F.col("first_close.loaded_at"))
         / F.lit(3_600_000_000.0)).alias("hours_to_close"))


def order_fulfillment_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long each order waited from its first pending landing to being closed."""
    landed = staged_landed_orders(spark, read_raw(spark, raw_dir, "raw_orders"))
    return build_fulfillment_times(landed.where(F.col("loaded_at").isNotNull()))
