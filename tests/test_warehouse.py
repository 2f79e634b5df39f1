"""Publishing: namespace naming, atomic table replacement and bucketed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.plans.warehouse import BucketedTable, Warehouse, generate_schema_name


def test_schema_naming():
    assert generate_schema_name(None, "dbt_dev") == "dbt_dev"
    assert generate_schema_name("staging", "dbt_dev") == "staging"
    assert generate_schema_name("  marts ", "analytics") == "marts"


def test_write_table_replaces_while_the_old_version_is_read(spark):
    wh = Warehouse(spark)
    name = f"t_{uuid.uuid4().hex[:6]}"
    wh.write_table("marts", name, spark.range(3))
    current = wh.table("marts", name)
    wh.write_table("marts", name, current.withColumn("id", F.col("id") + 10))
    assert sorted(r.id for r in wh.table("marts", name).collect()) == [10, 11, 12]


def test_bucketed_table_rewrites_only_touched_buckets(spark):
    wh = Warehouse(spark)
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = BucketedTable(wh, "marts", f"b_{uuid.uuid4().hex[:6]}", schema,
                          lambda: F.floor(F.col("k") / 10))
    first = table.with_bucket(spark.createDataFrame([(1, "a"), (15, "b"), (27, "c")], schema))
    table.replace_buckets(first, table.touched(first))
    before = table.in_force()
    update = table.with_bucket(spark.createDataFrame([(16, "x")], schema))
    table.replace_buckets(update, table.touched(update))
    got = sorted((r.k, r.v) for r in table.read().collect())
    assert got == [(1, "a"), (16, "x"), (27, "c")]
    after = table.in_force()
    assert {b for b in before if before[b] != after[b]} == {1} and set(after) == {0, 1, 2}
    # Readers of the catalog see the same, and the first run can be read back.
    assert spark.table(f"marts.{table.name}").count() == 3
    assert sorted(r.v for r in table.read(run=1).collect()) == ["a", "b", "c"]


def test_explicit_namespace_is_used_trimmed(spark, sf0001):
    from martworks.plans.staging import publish_staging
    wh = Warehouse(spark, target="prod")
    views = publish_staging(wh, sf0001, ("stg_products",), schema="  shelf_views ")
    assert spark.catalog.tableExists("shelf_views.stg_products")
    assert views["stg_products"].count() > 0
    # Raw feeds go to the target's own namespace.
    assert spark.catalog.tableExists("analytics.raw_products")


def test_table_files_are_compressed_well(spark):
    wh = Warehouse(spark)
    rows = spark.range(5).withColumnRenamed("id", "n")
    table = wh.write_table("marts", f"t_{uuid.uuid4().hex[:6]}", rows)
    store = BucketedTable(wh, "marts", f"b_{uuid.uuid4().hex[:6]}", rows.schema, lambda: F.col("n"))
    store.replace_buckets(store.with_bucket(rows), None)
    files = [*table.inputFiles(), *store.read().inputFiles()]
    assert files and all(".zstd." in f for f in files)
