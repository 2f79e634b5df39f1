"""Products: the dimension over both feeds, list prices over time, revenue at list price and
what is bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.functions.expressions import (
    cents_to_dollars_sql,
    normalize_price_unit_sql,
    validity_end,
)
from martworks.operators.lineage import materialize
from martworks.plans.orders import MONEY_SUM, completed, latest_order_versions, staged_landed_orders
from martworks.plans.staging import stage_from_dir
from martworks.plans.warehouse import MARTS, Warehouse
from martworks.sources.raw import raw_path, read_raw

COMPANIONS = 10
#: Buyers of more products are accounts that many people use. Their pairs are not listed.
MOST_LISTED_PRODUCTS = 1_000


def _current_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return latest_order_versions(staged_landed_orders(spark, read_raw(spark, raw_dir, "raw_orders")))


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)


# -- the dimension ---------------------------------------------------------------------

def build_dim_products(first_feed: DataFrame, second_feed: DataFrame, current: DataFrame) -> DataFrame:
    """One row per staged product, from the first feed that has it, with lifetime sales.

    Of several staged rows the cheapest stands for the product. Orders are added up per
    product before they meet the catalogue.
    """
    fields = ("price_dollars", "product_name", "category")
    rank = F.struct("feed", F.col("price_dollars").isNull().alias("unpriced"), *fields)
    catalogue = (first_feed.select("product_id", *fields, F.lit(1).alias("feed"))
                 .unionByName(second_feed.select("product_id", *fields, F.lit(2).alias("feed")))
                 .groupBy("product_id").agg(F.min(rank).alias("row")))
    sales = completed(current, "product_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("amount_dollars").alias("revenue"),
        F.min("ordered_at").alias("first_order_at"), F.max("ordered_at").alias("last_order_at"))
    return catalogue.join(sales, "product_id", "left").select(
        "product_id", "row.product_name", "row.category", "row.price_dollars",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        _money(F.col("revenue")).alias("total_revenue"), "first_order_at", "last_order_at")


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the product dimension and publish it as marts.dim_products."""
    built = build_dim_products(stage_from_dir(spark, raw_dir, "stg_products"),
                               stage_from_dir(spark, raw_dir, "stg_product2"), _current_orders(spark, raw_dir))
    return Warehouse(spark).write_table(MARTS, "dim_products", built)


# -- list prices ------------------------------------------------------------------------

def build_price_history(cents_extracts: DataFrame, mixed_extracts: DataFrame) -> DataFrame:
    """Type-2 history of each product's list price, from the first feed that prices it.

    Extracts are reduced to one price per product and extract time first; what a window then
    sorts is at most one row per extract.
    """
    usable = "product_id IS NOT NULL AND is_active = true"
    priced = (cents_extracts.where(usable).selectExpr(
        "product_id", f"{cents_to_dollars_sql('price_cents')} AS price_dollars", "extracted_at", "1 AS feed")
        .unionByName(mixed_extracts.where(usable).selectExpr(
            "product_id", f"{normalize_price_unit_sql('price', 'is_dollar')} AS price_dollars", "extracted_at",
            "2 AS feed"))
        .where("price_dollars IS NOT NULL")
        .groupBy("product_id", "feed", "extracted_at").agg(F.min("price_dollars").alias("price_dollars")))
    product = Window.partitionBy("product_id")
    in_time = product.orderBy("extracted_at")
    changes = (priced.withColumn("first_feed", F.min("feed").over(product)).where("feed = first_feed")
               .withColumn("before", F.lag("price_dollars").over(in_time))
               .where("before IS NULL OR before <> price_dollars"))
    following = F.lead("extracted_at").over(in_time)
    return changes.select("product_id", "price_dollars",
                          F.col("extracted_at").cast("timestamp_ntz").alias("dbt_valid_from"),
                          validity_end(following.cast("timestamp_ntz")).alias("dbt_valid_to"),
                          following.isNull().alias("is_current"))


def price_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List prices over time from the dated extracts of both product feeds."""
    return build_price_history(*[spark.read.parquet(raw_path(raw_dir, name))
                                 for name in ("raw_product_extracts", "raw_product2_extracts")])


def product_price_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the list-price history and publish it as marts.product_price_history."""
    return Warehouse(spark).write_table(MARTS, "product_price_history", price_history(spark, raw_dir),
                                        sort_within=["product_id", "dbt_valid_from"])


def build_revenue_at_list_price(current: DataFrame, prices: DataFrame) -> DataFrame:
    """Completed orders per month and product, as paid and at the list price then in force.

    A product has few versions (one per extract at most), so the join looks at few rows for
    each order; adaptive execution splits a best-selling product.
    """
    o, p = completed(current).alias("o"), prices.alias("p")
    valued = o.join(p, (F.col("o.product_id") == F.col("p.product_id"))
                    & (F.col("dbt_valid_from") <= F.col("ordered_at"))
                    & (F.col("dbt_valid_to") > F.col("ordered_at")), "left")
    has_price = F.col("price_dollars").isNotNull()
    return valued.groupBy(F.trunc(F.to_date("ordered_at"), "month").alias("order_month"), "o.product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~has_price).alias("unpriced_orders"),
        _money(F.sum(F.when(has_price, F.col("amount_dollars")))).alias("paid_dollars"),
        _money(F.sum("price_dollars")).alias("list_dollars"))


def product_revenue_at_list_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Completed revenue as paid beside its worth at list price, per month and product."""
    return build_revenue_at_list_price(_current_orders(spark, raw_dir), price_history(spark, raw_dir))


# -- bought together ----------------------------------------------------------------------

def build_bought_together(sales: DataFrame, most_listed: int = MOST_LISTED_PRODUCTS,
                          companions: int = COMPANIONS) -> DataFrame:
    """Per product, the other products that most of its buyers also bought.

    Pairs are listed only for buyers of up to ``most_listed`` products. The few accounts beyond
    (a walk-in account buys nearly everything) would give the square of the catalogue. What they
    add to a pair depends only on which of these accounts bought either product. So products are
    grouped by that set of accounts, and a product with no other common buyer can only place
    among the smallest ids of its group. The result is the same for any ``most_listed``.
    """
    bought = materialize(sales.select("customer_id", "product_id").distinct())
    wide = bought.groupBy("customer_id").agg(F.count("*").alias("n")).where(F.col("n") > most_listed)
    listed = bought.join(wide, "customer_id", "left_anti")
    accounts = materialize(bought.join(wide, "customer_id").groupBy("product_id").agg(
        F.sort_array(F.collect_set("customer_id")).alias("accounts")))

    pairs = (listed.join(listed.withColumnRenamed("product_id", "companion_id"), "customer_id")
             .where("product_id <> companion_id").groupBy("product_id", "companion_id")
             .agg(F.count("*").alias("listed")))
    of_companion = accounts.select(F.col("product_id").alias("companion_id"), F.col("accounts").alias("others"))
    both = F.when(F.col("accounts").isNotNull() & F.col("others").isNotNull(),
                  F.size(F.array_intersect("accounts", "others"))).otherwise(0)
    counted = (pairs.join(accounts, "product_id", "left").join(of_companion, "companion_id", "left")
               .select("product_id", "companion_id", (F.col("listed") + both).alias("common_buyers")))

    # One more than needed of each group, because a product is no companion of its own.
    smallest = (of_companion.withColumn("n", F.row_number().over(
        Window.partitionBy("others").orderBy("companion_id"))).where(F.col("n") <= companions + 1).drop("n"))
    best = Window.partitionBy("accounts").orderBy(F.desc("common_buyers"), "companion_id")
    candidates = (accounts.select("accounts", F.explode("accounts").alias("account")).distinct()
                  .join(smallest.select("companion_id", F.explode("others").alias("account")), "account")
                  .groupBy("accounts", "companion_id").agg(F.count("*").alias("common_buyers"))
                  .withColumn("n", F.row_number().over(best)).where(F.col("n") <= companions + 1).drop("n"))
    unlisted = (accounts.join(candidates, "accounts").where("product_id <> companion_id")
                .select("product_id", "companion_id", "common_buyers"))
    # A pair in both has its full count in the first.
    every = counted.unionByName(unlisted).groupBy("product_id", "companion_id").agg(
        F.max("common_buyers").alias("common_buyers"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "companion_id"))
    return every.withColumn("companion_rank", rank).where(F.col("companion_rank") <= companions).select(
        "product_id", "companion_rank", "companion_id", "common_buyers")


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten products that most buyers of each product also bought."""
    return build_bought_together(completed(_current_orders(spark, raw_dir), "customer_id", "product_id"))
