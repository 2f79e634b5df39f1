"""Revenue as a month was closed against revenue as it is known now.

Orders land late, change and are cancelled after a month's figures went out. A version of an
order is in force from its landing until the order lands again, so whether it counted when its
month was closed follows from those two times, and no month's state has to be rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.operators.merge import pick_per_key
from martworks.plans.orders import MONEY_SUM, VERSION_ORDER, completed, staged_landed_orders
from martworks.sources.raw import read_raw

#: A month is closed this many days after its end.
DAYS_TO_CLOSE = 1


def build_revenue_restatement(landed: DataFrame, days_to_close: int = DAYS_TO_CLOSE) -> DataFrame:
    """Per order month: completed revenue at the close, what changed it since, and revenue now.

    An order is late if it first landed after the close, gained if it landed before but did not
    count, lost if it no longer counts in that month, amended if only its amount changed.
    """
    # One row per order and landing time, so a window holds at most one row per landing file.
    versions = pick_per_key(landed, ["order_id", "loaded_at"], VERSION_ORDER[1:])
    deliveries = Window.partitionBy("order_id").orderBy("loaded_at")
    month = F.trunc(F.to_date("ordered_at"), "month")
    closes = F.date_add(F.add_months(month, 1), days_to_close).cast("timestamp_ntz")
    amount = F.coalesce("amount_dollars", F.lit(0)).cast("decimal(18,2)")
    timed = completed(versions.withColumn("next_at", F.lead("loaded_at").over(deliveries))
                      .withColumn("first_at", F.min("loaded_at").over(Window.partitionBy("order_id"))), "ordered_at")
    seen = (F.col("loaded_at") < closes) & (F.col("next_at").isNull() | (F.col("next_at") >= closes))
    orders = (timed.select("order_id", month.alias("order_month"),
                           F.when(seen, amount).alias("closed"),
                           F.when(F.col("next_at").isNull(), amount).alias("current"),
                           F.coalesce(F.col("first_at") < closes, F.lit(False)).alias("known"))
              .groupBy("order_id", "order_month")
              .agg(F.max("closed").alias("closed"), F.max("current").alias("current"),
                   F.first("known").alias("known"))
              .where("closed is not null or current is not null"))

    def total(value, condition=None):
        value = value if condition is None else F.when(condition, value)
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)

    closed, current = F.col("closed"), F.col("current")
    return orders.groupBy("order_month").agg(
        total(closed).alias("closed_dollars"),
        total(current, ~F.col("known")).alias("late_dollars"),
        total(current, F.col("known") & closed.isNull()).alias("gained_dollars"),
        total(closed, current.isNull()).alias("lost_dollars"),
        total(current - closed).alias("amended_dollars"),
        total(current).alias("current_dollars"))


def monthly_revenue_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each month's completed revenue changed after the month was closed."""
    return build_revenue_restatement(staged_landed_orders(spark, read_raw(spark, raw_dir, "raw_orders")))
