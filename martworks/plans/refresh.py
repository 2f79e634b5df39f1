"""Whole-warehouse jobs: build every layer in a fixed order, run the declared checks
and report row counts.

One Spark session does the whole build: raw feeds are exposed as views, staging
models are published as views, marts are written as tables, then the checks run over
what was published. Checks report failures without blocking anything. A layer is
skipped when an earlier layer failed to build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.filters import exists
from martworks.plans.incremental import INCREMENTAL_TABLE, IncrementalFact
from martworks.plans.marts import build_dim_customers, build_fct_orders
from martworks.plans.profile import SCD2_TABLE, build_profile_scd2
from martworks.plans.quality import (
    check_suite,
    declared_checks,
    row_counts,
    store_check_results,
)
from martworks.plans.staging import STAGING_MODELS, publish_staging
from martworks.plans.warehouse import MARTS, STAGING, Warehouse
from martworks.sources.raw import RAW_TABLES, read_raw

SCOPES = ("all", "staging", "marts")
MART_MODELS = ("fct_orders", "dim_customers", INCREMENTAL_TABLE, SCD2_TABLE)


def build_marts(warehouse: Warehouse, staged: dict[str, DataFrame],
                marts_schema: str | None = MARTS) -> dict[str, DataFrame]:
    """Write the four mart tables from the staging models; the incremental fact is
    rebuilt in full (a full refresh)."""
    marts = _build_full_marts(warehouse, staged, marts_schema)
    # A full refresh of the incremental fact equals the full fact: copy its files.
    marts[INCREMENTAL_TABLE] = IncrementalFact(warehouse, marts_schema).replace_all(marts["fct_orders"])
    return marts


def _build_full_marts(warehouse: Warehouse, staged: dict[str, DataFrame],
                      marts_schema: str | None) -> dict[str, DataFrame]:
    """The mart tables that every refresh builds anew."""
    orders, customers = staged["stg_orders"], staged["stg_customers"]
    return {
        "fct_orders": warehouse.write_table(marts_schema, "fct_orders", build_fct_orders(orders, customers)),
        "dim_customers": warehouse.write_table(marts_schema, "dim_customers",
                                               build_dim_customers(customers, orders)),
        SCD2_TABLE: warehouse.write_table(
            marts_schema, SCD2_TABLE, build_profile_scd2(staged["stg_customer_profile_history"], store_log=False),
            sort_within=["customer_id", "dbt_valid_from"]),
    }


def refresh_warehouse(spark: SparkSession, raw_dir: str, scope: str = "all",
                      target: str = "dev", staging_schema: str | None = STAGING,
                      marts_schema: str | None = MARTS) -> tuple[DataFrame, DataFrame]:
    """Build the warehouse and run its checks.

    Returns ``(built, checks)``: one row per built object in scope (table_name, layer,
    row_count) and the stored check results.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}")
    wh = Warehouse(spark, target=target)
    built: dict[str, tuple[str, DataFrame]] = {}
    objects: dict[str, DataFrame] = {name: read_raw(spark, raw_dir, name) for name in RAW_TABLES}
    # A failure here propagates, so the marts layer is never built on a broken staging.
    staged = publish_staging(wh, raw_dir, STAGING_MODELS, staging_schema)
    objects.update(staged)
    if scope in ("all", "staging"):
        built.update({name: ("staging", df) for name, df in staged.items()})
    if scope in ("all", "marts"):
        marts = build_marts(wh, staged, marts_schema)
        objects.update(marts)
        built.update({name: ("marts", df) for name, df in marts.items()})
    counts = row_counts({name: df for name, (_, df) in built.items()})
    layers = spark.createDataFrame([(name, layer) for name, (layer, _) in built.items()],
                                   "table_name string, layer string")
    report = counts.join(layers, "table_name").select("table_name", "layer", "row_count")
    report = wh.write_table("audit", "refresh_row_counts", report)
    checks = [c for c in declared_checks()
              if c.table in objects and (c.parent is None or c.parent in objects)]
    results = store_check_results(wh, check_suite(objects, checks))
    return report, results


def _standing_objects(warehouse: Warehouse, staging_schema: str | None,
                      marts_schema: str | None) -> dict[str, tuple[str, DataFrame]]:
    """Layer and rows of every published object that exists."""
    named = [(name, "staging", staging_schema) for name in STAGING_MODELS] + [
        (name, "marts", marts_schema) for name in MART_MODELS]
    return {name: (layer, warehouse.table(schema, name)) for name, layer, schema in named
            if warehouse.exists(schema, name)}


def refresh_standing_warehouse(spark: SparkSession, raw_dir: str, target: str = "dev",
                               staging_schema: str | None = STAGING,
                               marts_schema: str | None = MARTS) -> tuple[DataFrame, DataFrame]:
    """The recurring refresh: views and full tables are built anew, and the incremental fact
    takes one run, which loads only orders past its high-water mark. It is built in full only
    where it is missing or empty.

    Returns ``(report, checks)``: per object its rows before and after, with the rows inserted
    into and deleted from the incremental fact, and the stored check results.
    """
    wh = Warehouse(spark, target=target)
    # Counted before anything is replaced: one small row per object.
    standing = {name: df for name, (_, df) in _standing_objects(wh, staging_schema, marts_schema).items()}
    before = {r.table_name: r.row_count for r in row_counts(standing).collect()} if standing else {}
    staged = publish_staging(wh, raw_dir, STAGING_MODELS, staging_schema)
    marts = _build_full_marts(wh, staged, marts_schema)
    fact = IncrementalFact(wh, marts_schema)
    run = fact.run(marts["fct_orders"])
    marts[INCREMENTAL_TABLE] = fact.rows()
    layers = [(name, "staging") for name in staged] + [(name, "marts") for name in marts]
    known = spark.createDataFrame(
        [(name, layer, before.get(name, 0), *((run.inserted_rows, run.deleted_rows)
                                              if name == INCREMENTAL_TABLE else (None, None)))
         for name, layer in layers],
        "table_name string, layer string, rows_before bigint, inserted_rows bigint, deleted_rows bigint")
    report = known.join(row_counts(staged | marts), "table_name").select(
        "table_name", "layer", "rows_before", "row_count", "inserted_rows", "deleted_rows")
    report = wh.write_table("audit", "refresh_changes", report)
    return report, check_standing_warehouse(spark, "all", target, staging_schema, marts_schema)


def check_standing_warehouse(spark: SparkSession, layer: str = "all", target: str = "dev",
                             staging_schema: str | None = STAGING,
                             marts_schema: str | None = MARTS) -> DataFrame:
    """Run the declared checks of a layer on the warehouse as it stands and store the results.

    ``staging`` covers the raw feeds and staging views, ``marts`` the mart tables. Nothing is
    built: an object that was never published has no checks.
    """
    if layer not in SCOPES:
        raise ValueError(f"layer must be one of {SCOPES}")
    wh = Warehouse(spark, target=target)
    objects = {name: ("staging", wh.table(None, name)) for name in RAW_TABLES if wh.exists(None, name)}
    objects |= _standing_objects(wh, staging_schema, marts_schema)
    checks = [c for c in declared_checks() if c.table in objects and (c.parent is None or c.parent in objects)
              and layer in ("all", objects[c.table][0])]
    in_marts = F.col("table_name").isin([name for name, (of, _) in objects.items() if of == "marts"])
    results = check_suite({name: df for name, (_, df) in objects.items()}, checks)
    return store_check_results(wh, results.select(
        "check_name", F.when(in_marts, "marts").otherwise("staging").alias("layer"),
        "table_name", "column_name", "status", "failures"), "standing_check_results")


def warehouse_refresh(spark: SparkSession, raw_dir: str, scope: str = "all") -> DataFrame:
    """Full build in fixed order; one row count per built object in scope."""
    return refresh_warehouse(spark, raw_dir, scope)[0]


def check_suite_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the warehouse, run the declared checks and return their stored results."""
    return refresh_warehouse(spark, raw_dir, "all")[1]


def profile_history_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the change-log staging view, rebuild the type-2 dimension and report
    its row count, counted only after the table write completed."""
    wh = Warehouse(spark)
    staged = publish_staging(wh, raw_dir, ("stg_customer_profile_history",))
    table = wh.write_table(MARTS, SCD2_TABLE,
                           build_profile_scd2(staged["stg_customer_profile_history"], store_log=False),
                           sort_within=["customer_id", "dbt_valid_from"])
    return row_counts({SCD2_TABLE: table})


def dollar_feed_probe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether the mixed-unit product feed holds any dollar price; the staging view of
    that feed is published only when it does."""
    feed = read_raw(spark, raw_dir, "raw_products2")
    has_dollars = exists(feed, F.col("is_dollar") == F.lit(True))
    if has_dollars:
        publish_staging(Warehouse(spark), raw_dir, ("stg_product2",))
    return spark.createDataFrame([(has_dollars,)], "has_dollar_prices boolean")
