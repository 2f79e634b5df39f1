"""Who the customers are: ids that belong to one person, and scores for segmentation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.expressions import micros_between, ntz_literal
from martworks.operators.components import connected_components
from martworks.operators.lineage import materialize
from martworks.operators.ranking import rows_before
from martworks.plans.landing import normalize_email
from martworks.plans.orders import MONEY_SUM, completed, latest_order_versions, staged_landed_orders
from martworks.plans.staging import stage_from_dir
from martworks.plans.warehouse import MARTS, Warehouse
from martworks.sources.raw import read_raw

#: Feeds that hold a customer's address.
ADDRESS_FEEDS = ("raw_customers", "raw_customer_profile_history", "raw_customer_snapshot")
#: An address links ids only if it has one ``@`` with something on both sides.
LINKING_ADDRESS = "^[^@]+@[^@]+$"
#: The evaluation time used when none is given: just after the sample feeds end.
DEFAULT_SCORES_AS_OF = dt.datetime(2026, 1, 2)
DAY_MICROS = 86_400_000_000


def build_identity_groups(held: DataFrame) -> DataFrame:
    """From (customer_id, email), every id with its person's smallest id and number of ids.

    Each address links its ids to the smallest of them, so an address that very many ids
    share gives one link per id; chains of links are followed to any length.
    """
    ids = held.where(F.col("customer_id").isNotNull())
    address = materialize(ids.select("customer_id", normalize_email().alias("email")).distinct())
    linking = address.where(F.regexp_like("email", F.lit(LINKING_ADDRESS)))
    first = linking.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    people = connected_components(linking.join(first, "email").select("customer_id", "first_id"))
    persons = (address.select("customer_id").distinct()
               .join(people.withColumnRenamed("node", "customer_id"), "customer_id", "left")
               .select("customer_id", F.coalesce("root", "customer_id").alias("person_id")))
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("person_ids"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "person_ids")


def customer_identity_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ids that ever held the same address, directly or through others, as one person."""
    feeds = [read_raw(spark, raw_dir, name).select("customer_id", "email") for name in ADDRESS_FEEDS]
    return build_identity_groups(feeds[0].unionByName(feeds[1]).unionByName(feeds[2]))


def build_dim_persons(persons: DataFrame, profiles: DataFrame, current: DataFrame) -> DataFrame:
    """One row per person: the newest profile and the completed sales of all their ids.

    ``persons`` maps customer_id to person_id, ``profiles`` holds every known profile row with
    its date ``known_at``. Profiles and sales are reduced to one row per id before they meet the
    persons, so repeated rows multiply nothing and a busy id is never moved row by row.
    """
    # Structs compare column by column, NULL lowest.
    newest = F.max(F.struct("known_at", "full_name", "email", "status"))
    known = profiles.groupBy("customer_id").agg(newest.alias("profile"))
    sales = (completed(current, "customer_id").groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_dollars").alias("spent"),
                  F.min("ordered_at").alias("first_at"), F.max("ordered_at").alias("last_at")))
    return (persons.join(known, "customer_id", "left").join(sales, "customer_id", "left")
            .groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("customer_ids"), F.max("profile").alias("profile"),
                 F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
                 F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
                 F.min("first_at").alias("first_order_at"), F.max("last_at").alias("last_order_at"))
            .select("person_id", "customer_ids", "profile.full_name", "profile.email", "profile.status",
                    "total_orders", "total_spent", "first_order_at", "last_order_at"))


def dim_persons(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish one record per person as marts.dim_persons."""
    profile = ("customer_id", "full_name", "email", "status")
    profiles = stage_from_dir(spark, raw_dir, "stg_customers").select(*profile, F.col("created_at").alias("known_at"))
    for model in ("stg_customer_profile_history", "stg_customer_snapshot_source"):
        profiles = profiles.unionByName(
            stage_from_dir(spark, raw_dir, model).select(*profile, F.col("updated_at").alias("known_at")))
    current = latest_order_versions(staged_landed_orders(spark, read_raw(spark, raw_dir, "raw_orders")))
    return Warehouse(spark).write_table(
        MARTS, "dim_persons", build_dim_persons(customer_identity_groups(spark, raw_dir), profiles, current))


def build_rfm_scores(current: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Buyers with their recency, frequency and spend, each scored from 1 to 5 by the share of
    buyers who do strictly worse; equal values score equal."""
    at = ntz_literal(as_of)
    buyers = materialize(
        completed(current, "customer_id").where(F.col("ordered_at") <= at).groupBy("customer_id").agg(
            F.floor(micros_between(F.max("ordered_at"), at) / F.lit(DAY_MICROS)).alias("recency_days"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("amount_dollars"), F.lit(0)).cast(MONEY_SUM).alias("total_spent")))
    total = buyers.count()
    scored = buyers
    for column, score, descending in (("recency_days", "recency_score", True), ("orders", "frequency_score", False),
                                      ("total_spent", "monetary_score", False)):
        scored = scored.join(rows_before(buyers, column, "worse", descending), column).withColumn(
            score, (1 + F.floor(5 * F.col("worse") / F.lit(total))).cast("int")).drop("worse")
    return scored.select("customer_id", "recency_days", "orders", "total_spent",
                         "recency_score", "frequency_score", "monetary_score")


def customer_rfm_scores(spark: SparkSession, raw_dir: str,
                        as_of: dt.datetime = DEFAULT_SCORES_AS_OF) -> DataFrame:
    """Recency, frequency and money scores of every buying customer at ``as_of``."""
    landed = staged_landed_orders(spark, read_raw(spark, raw_dir, "raw_orders"))
    return build_rfm_scores(latest_order_versions(landed), as_of)
