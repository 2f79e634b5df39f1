"""Mart models: the order fact and the customer dimension.

Both are pure DataFrame functions over staged inputs; the ``*_job`` style functions at
the bottom read the raw feeds, build the model and publish it as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.plans.staging import stage_from_dir
from martworks.plans.warehouse import MARTS, Warehouse

FCT_ORDERS_COLUMNS = ["order_id", "customer_id", "full_name", "amount_dollars", "status",
                      "ordered_at"]
DIM_CUSTOMERS_COLUMNS = ["customer_id", "full_name", "email", "status", "total_orders",
                         "total_spent", "first_order_at", "last_order_at"]


def build_fct_orders(orders: DataFrame, customers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each staged order with its customer's full name (left join on customer_id), and the
    columns of ``orders`` named in ``carry``.

    A customer id staged twice doubles its orders; an order without a customer keeps
    a NULL name. The walk-in account's orders form one hot join key; adaptive
    execution splits that partition at run time.
    """
    names = customers.select("customer_id", "full_name")
    return orders.join(names, "customer_id", "left").select(*FCT_ORDERS_COLUMNS, *carry)


def customer_order_metrics(orders: DataFrame) -> DataFrame:
    """Per customer_id: order rows, exact spend and first/last order time.

    Aggregated before any join, with partial aggregation on the map side, so the
    walk-in account's share of orders never reaches one task as raw rows.
    """
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("amount_dollars").alias("total_spent"),
                 F.min("ordered_at").alias("first_order_at"),
                 F.max("ordered_at").alias("last_order_at")))


def build_dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each staged customer row with lifetime metrics over all staged orders.

    No orders gives 0 orders, 0.00 spent and NULL times.
    """
    metrics = customer_order_metrics(orders)
    return (customers.join(metrics, "customer_id", "left")
            .select("customer_id", "full_name", "email", "status",
                    F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
                    F.coalesce("total_spent", F.lit(0).cast("decimal(28,2)"))
                    .alias("total_spent"),
                    "first_order_at", "last_order_at"))


def fct_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the order fact from the raw feeds and publish it as marts.fct_orders."""
    built = build_fct_orders(stage_from_dir(spark, raw_dir, "stg_orders"),
                             stage_from_dir(spark, raw_dir, "stg_customers"))
    return Warehouse(spark).write_table(MARTS, "fct_orders", built)


def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the customer dimension and publish it as marts.dim_customers."""
    built = build_dim_customers(stage_from_dir(spark, raw_dir, "stg_customers"),
                                stage_from_dir(spark, raw_dir, "stg_orders"))
    return Warehouse(spark).write_table(MARTS, "dim_customers", built)
