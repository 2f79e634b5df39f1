"""Data quality: the project's declared checks, freshness of the raw feeds, and
profiling counts.

Checks report and never block: they run after publication and their results are
stored as a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.checks import (
    Check,
    Freshness,
    accepted_values_violations,
    freshness,
    not_null_violations,
    relationship_violations,
    row_rule_violations,
    run_checks,
    unique_violations,
)
from martworks.plans.marts import build_fct_orders
from martworks.plans.staging import CUSTOMER_STATUSES, ORDER_STATUSES, stage_from_dir
from martworks.plans.warehouse import Warehouse
from martworks.sources.raw import RAW_TABLES, read_raw

AUDIT = "audit"

# Freshness rules of the timed raw feeds: (feed, time column, warn after, error after).
FRESHNESS_RULES = (
    Freshness("raw_customers", "created_at", dt.timedelta(days=7), dt.timedelta(days=30)),
    Freshness("raw_orders", "ordered_at", dt.timedelta(days=1), dt.timedelta(days=7)),
)
# The evaluation clock used when none is given: just after the sample feeds end.
DEFAULT_FRESHNESS_AS_OF = dt.datetime(2026, 1, 2)


def _not_null(table: str, *columns: str) -> list[Check]:
    return [Check("not_null", table, c) for c in columns]


def declared_checks() -> list[Check]:
    """The project's declared checks on raw feeds, staging views and marts."""
    checks: list[Check] = []
    # Raw feeds.
    checks += _not_null("raw_customers", "customer_id", "email")
    checks.append(Check("unique", "raw_customers", "customer_id"))
    checks += _not_null("raw_orders", "order_id", "customer_id", "amount_cents")
    checks.append(Check("unique", "raw_orders", "order_id"))
    checks += _not_null("raw_products", "product_id")
    checks.append(Check("unique", "raw_products", "product_id"))
    checks += _not_null("raw_products2", "product_id", "is_dollar")
    checks.append(Check("unique", "raw_products2", "product_id"))
    # Staging views.
    checks += _not_null("stg_customers", "customer_id", "full_name", "email")
    checks.append(Check("unique", "stg_customers", "customer_id"))
    checks.append(Check("accepted_values", "stg_customers", "status", CUSTOMER_STATUSES))
    checks += _not_null("stg_orders", "order_id", "customer_id", "product_id",
                        "amount_dollars", "status")
    checks.append(Check("unique", "stg_orders", "order_id"))
    checks.append(Check("accepted_values", "stg_orders", "status", ORDER_STATUSES))
    checks.append(Check("relationships", "stg_orders", "customer_id",
                        parent="stg_customers", parent_column="customer_id"))
    checks += _not_null("stg_products", "product_id", "product_name", "price_dollars")
    checks.append(Check("unique", "stg_products", "product_id"))
    checks += _not_null("stg_product2", "product_id", "product_name", "price", "price_dollars")
    checks.append(Check("unique", "stg_product2", "product_id"))
    profile_cols = ("customer_id", "full_name", "email", "status", "updated_at")
    checks += _not_null("stg_customer_profile_history", *profile_cols)
    checks += _not_null("stg_customer_snapshot_source", *profile_cols)
    # Marts.
    checks += _not_null("fct_orders", "order_id", "customer_id", "amount_dollars", "status",
                        "ordered_at")
    checks.append(Check("unique", "fct_orders", "order_id"))
    checks.append(Check("accepted_values", "fct_orders", "status", ORDER_STATUSES))
    checks.append(Check("relationships", "fct_orders", "customer_id",
                        parent="dim_customers", parent_column="customer_id"))
    checks += _not_null("dim_customers", "customer_id", "full_name", "email", "total_orders",
                        "total_spent")
    checks.append(Check("unique", "dim_customers", "customer_id"))
    checks += _not_null("dim_customer_profile_scd2", *profile_cols, "dbt_valid_from",
                        "dbt_valid_to", "is_current")
    # Custom row rule: order amounts must be positive.
    checks.append(Check("assert_positive_order_amounts", "fct_orders", "amount_dollars",
                        rule="amount_dollars <= 0"))
    return checks


def check_suite(tables: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    return run_checks(tables, checks or declared_checks())


def store_check_results(warehouse: Warehouse, results: DataFrame, table: str = "check_results") -> DataFrame:
    return warehouse.write_table(AUDIT, table, results)


# -- single checks as queries ------------------------------------------------------------

def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order rows without a customer id."""
    return not_null_violations(read_raw(spark, raw_dir, "raw_orders"), "customer_id")


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged order ids occurring more than once."""
    return unique_violations(stage_from_dir(spark, raw_dir, "stg_orders"), "order_id")


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged customer statuses outside the accepted list."""
    return accepted_values_violations(stage_from_dir(spark, raw_dir, "stg_customers"),
                                      "status", CUSTOMER_STATUSES)


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged orders whose customer id has no staged customer."""
    return relationship_violations(stage_from_dir(spark, raw_dir, "stg_orders"), "customer_id",
                                   stage_from_dir(spark, raw_dir, "stg_customers"),
                                   "customer_id")


def check_positive_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order fact rows whose amount is not positive."""
    fct = build_fct_orders(stage_from_dir(spark, raw_dir, "stg_orders"),
                           stage_from_dir(spark, raw_dir, "stg_customers"))
    return row_rule_violations(fct, F.col("amount_dollars") <= 0, ["order_id", "amount_dollars"])


def source_freshness(spark: SparkSession, raw_dir: str,
                     as_of: dt.datetime = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest row of each timed raw feed against its thresholds."""
    parts = [freshness(read_raw(spark, raw_dir, rule.source_name), rule, as_of)
             for rule in FRESHNESS_RULES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- profiling -----------------------------------------------------------------------------

def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column with the table's row count and the column's NULL count,
    from a single aggregate over the table."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                      for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"_n{i}").alias("null_rows"))
                     for i, c in enumerate(df.columns)])
    return counts.select(F.lit(table_name).alias("table_name"), "_rows",
                         F.inline(rows)).select(
        "table_name", "column_name", F.col("_rows").alias("row_count"),
        F.col("null_rows").cast("bigint").alias("null_rows"))


def null_count_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL counts for every column of every raw feed, one pass per feed."""
    parts = [null_counts(read_raw(spark, raw_dir, name), name) for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One audit row (table_name, row_count) per table, counted on the cluster."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of the six raw feeds."""
    return row_counts({name: read_raw(spark, raw_dir, name) for name in RAW_TABLES})
