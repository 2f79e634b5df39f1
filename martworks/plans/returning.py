"""How likely past buyers are to buy again, so that a campaign addresses the right ones.

The chance is learned from the time just before: what customers had bought one window ago, and
who of them bought since. Each customer is one row of a few numbers, and Spark fits the model
over all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.expressions import micros_between, ntz_literal
from martworks.operators.lineage import materialize
from martworks.plans.orders import completed, latest_order_versions, staged_landed_orders
from martworks.sources.raw import read_raw

#: The evaluation time used when none is given: the middle of the sample feeds' last year.
DEFAULT_RETURNING_AS_OF = dt.datetime(2025, 7, 1)
#: Days within which a buyer has to buy again to count as returned.
RETURN_DAYS = 90
DAY_MICROS = 86_400_000_000
FEATURES = ["orders_log", "recent_log", "days_since_last", "days_since_first"]


def buying_habits(sales: DataFrame, at: dt.datetime, days: int = RETURN_DAYS) -> DataFrame:
    """Per customer with a sale before ``at``: how often, how lately and for how long they bought."""
    age = micros_between("ordered_at", ntz_literal(at)) / F.lit(float(DAY_MICROS))
    return (sales.where(F.col("ordered_at") < ntz_literal(at)).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("past_orders"),
                 F.log1p(F.count(F.lit(1))).alias("orders_log"),
                 F.log1p(F.count_if(age <= days)).alias("recent_log"),
                 F.log1p(F.min(age)).alias("days_since_last"),
                 F.log1p(F.max(age)).alias("days_since_first")))


def score_returning(landed: DataFrame, as_of: dt.datetime, days: int = RETURN_DAYS) -> DataFrame:
    """Each buyer's past orders and ``return_probability`` within ``days`` from ``as_of``.

    Only deliveries before ``as_of`` are used, so a score never knows what came later. Where all
    or none of the earlier buyers returned, everybody gets the same chance.
    """
    known = latest_order_versions(landed.where(F.col("loaded_at") < ntz_literal(as_of)))
    sales = materialize(completed(known, "customer_id", "ordered_at").select("customer_id", "ordered_at"))
    before = as_of - dt.timedelta(days=days)
    since = (sales.where((F.col("ordered_at") >= ntz_literal(before)) & (F.col("ordered_at") < ntz_literal(as_of)))
             .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    lessons = materialize(buying_habits(sales, before, days).join(since, "customer_id", "left").fillna(0.0, ["label"]))
    buyers = buying_habits(sales, as_of, days)
    count, returned = lessons.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if returned in (0, count):
        return buyers.select("customer_id", "past_orders", F.lit((returned + 1) / (count + 2)).alias("return_probability"))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-3).fit(vector.transform(lessons))
    return model.transform(vector.transform(buyers)).select(
        "customer_id", "past_orders", vector_to_array("probability")[1].alias("return_probability"))


def likely_returning_customers(spark: SparkSession, raw_dir: str,
                               as_of: dt.datetime = DEFAULT_RETURNING_AS_OF) -> DataFrame:
    """Every past buyer with the chance that they buy again within 90 days of ``as_of``."""
    return score_returning(staged_landed_orders(spark, read_raw(spark, raw_dir, "raw_orders")), as_of)
