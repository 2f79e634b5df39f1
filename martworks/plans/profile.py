"""Customer profile history: the type-2 dimension built from the profile change log,
and what is read from it (profile at a moment, profile at order time, status
transitions, integrity of the intervals)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.expressions import ntz_literal
from martworks.operators.asof import as_of_join
from martworks.operators.history import scd2_from_history, version_at
from martworks.operators.lineage import materialize
from martworks.operators.neighbors import day_number, with_neighbors
from martworks.plans.staging import stage_from_dir
from martworks.plans.warehouse import MARTS, Warehouse

PROFILE_KEY = "customer_id"
PROFILE_TRACKED = ("full_name", "email", "status")
PROFILE_TIME = "updated_at"
SCD2_TABLE = "dim_customer_profile_scd2"
# A moment to read profiles at when none is given: the start of 2025.
DEFAULT_PROFILE_AT = dt.datetime(2025, 1, 1)


def build_profile_scd2(history: DataFrame, store_log: bool = True) -> DataFrame:
    """The dimension exactly as the change log builds it: a version ends at the key's
    next input row. The log is read twice, to count its keys and to link its rows, so it
    is written once first; ``store_log=False`` saves that space and reads the source twice."""
    return scd2_from_history(materialize(history) if store_log else history, PROFILE_KEY,
                             PROFILE_TRACKED, PROFILE_TIME, close_on="next_row")


def build_collapsed_history(history: DataFrame, store_log: bool = True) -> DataFrame:
    """Consecutive equal rows form one version lasting until the next real change.
    ``store_log`` is as in :func:`build_profile_scd2`."""
    return scd2_from_history(materialize(history) if store_log else history, PROFILE_KEY,
                             PROFILE_TRACKED, PROFILE_TIME, close_on="next_change")


def write_profile_scd2(spark: SparkSession, raw_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse(spark)
    built = build_profile_scd2(stage_from_dir(spark, raw_dir, "stg_customer_profile_history"))
    return wh.write_table(MARTS, SCD2_TABLE, built,
                          sort_within=[PROFILE_KEY, "dbt_valid_from"])


def dim_customer_profile_scd2(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild marts.dim_customer_profile_scd2 from the change log; rows are stored
    sorted by customer and version start within files."""
    return write_profile_scd2(spark, raw_dir)


def scd2_collapsed_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_collapsed_history(stage_from_dir(spark, raw_dir,
                                                  "stg_customer_profile_history"))


def build_profile_as_of(versions: DataFrame, at: dt.datetime) -> DataFrame:
    at_lit = ntz_literal(at)
    return (versions.where(version_at(versions, at_lit))
            .select(PROFILE_KEY, *PROFILE_TRACKED, "dbt_valid_from"))


def profile_as_of(spark: SparkSession, raw_dir: str,
                  at: dt.datetime = DEFAULT_PROFILE_AT) -> DataFrame:
    """Each customer's profile version in force at ``at``."""
    return build_profile_as_of(scd2_collapsed_history(spark, raw_dir), at)


def build_order_profile_as_of(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with the profile version in force when it was placed."""
    # Counted and joined, so written once.
    left = materialize(orders.select("order_id", "customer_id", "ordered_at", "amount_dollars"))
    right = versions.select(PROFILE_KEY, *PROFILE_TRACKED, "scd2_change_hash",
                            "dbt_valid_from", "dbt_valid_to")
    joined = as_of_join(left, right, PROFILE_KEY, "ordered_at", "dbt_valid_from",
                        [*PROFILE_TRACKED, "dbt_valid_from"],
                        tie_breakers=["scd2_change_hash"], valid_to="dbt_valid_to",
                        prefix="profile_")
    return joined.select("order_id", "customer_id", "ordered_at", "amount_dollars",
                         "profile_full_name", "profile_email", "profile_status",
                         F.col("profile_dbt_valid_from").alias("profile_valid_from"))


def order_profile_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_order_profile_as_of(stage_from_dir(spark, raw_dir, "stg_orders"),
                                     scd2_collapsed_history(spark, raw_dir))


def consecutive_versions(versions: DataFrame, lag: dict[str, str]) -> DataFrame:
    """Versions of each key with values of the previous version (by start, then hash)."""
    return with_neighbors(versions, [PROFILE_KEY], ["dbt_valid_from", "scd2_change_hash"],
                          lag=lag, split=day_number("dbt_valid_from"))


def build_status_transitions(versions: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) over consecutive versions; NULL is a value."""
    pairs = consecutive_versions(versions, {"_from_status": "status",
                                            "_has_prev": "dbt_valid_from"})
    return (pairs.where(F.col("_has_prev").isNotNull()
                        & ~F.col("_from_status").eqNullSafe(F.col("status")))
            .groupBy(F.col("_from_status").alias("from_status"),
                     F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def customer_status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_status_transitions(scd2_collapsed_history(spark, raw_dir))


def build_scd2_integrity(versions: DataFrame) -> DataFrame:
    """Keys whose versions are not one contiguous history with a single current row."""
    pairs = consecutive_versions(versions, {"_prev_to": "dbt_valid_to"})
    return (pairs.groupBy(PROFILE_KEY)
            .agg(F.count_if(F.col("is_current")).alias("current_rows"),
                 F.count_if(F.col("_prev_to") < F.col("dbt_valid_from")).alias("gaps"),
                 F.count_if(F.col("_prev_to") > F.col("dbt_valid_from")).alias("overlaps"))
            .where((F.col("current_rows") != 1) | (F.col("gaps") > 0)
                   | (F.col("overlaps") > 0)))


def scd2_integrity_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check the published dimension (rebuilt first) for gaps, overlaps and current rows."""
    return build_scd2_integrity(write_profile_scd2(spark, raw_dir))
