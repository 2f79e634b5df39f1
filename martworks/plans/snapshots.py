"""Customer profile snapshots: history captured from repeated current-state extracts.

Each extract is one snapshot run at its extract time. A run compares the extract with
the stored open versions (one join on the key), closes changed versions and opens
new ones. History is stored split by closing run: partition 0 holds the open
versions and partition ``r`` the versions closed by run ``r``. A run reads only the
open partition, and puts the new open partition and its own closed one in force in one
step, so closed history is written once and never rewritten. The time of each run is kept
with it: a run repeated at the latest time changes nothing, and one at an earlier time is
rejected, whether or not the latest run found a change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.functions.expressions import ntz_literal
from martworks.operators.history import snapshot_check
from martworks.plans.staging import stage_from_dir
from martworks.plans.warehouse import SNAPSHOTS, BucketedTable, Warehouse

SNAPSHOT_TABLE = "customer_profile_snapshot"
SNAPSHOT_KEY = "customer_id"
SNAPSHOT_CHECK_COLS = ("full_name", "email", "status")
SNAPSHOT_SOURCE_COLS = ["customer_id", "full_name", "email", "status", "updated_at"]
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("dbt_scd_id", T.StringType()),
    T.StructField("dbt_valid_from", T.TimestampNTZType()),
    T.StructField("dbt_valid_to", T.TimestampNTZType()),
])
OPEN_PARTITION = 0


class SnapshotRunError(ValueError):
    """A snapshot run time earlier than the stored history."""


def run_code(run_at: dt.datetime) -> int:
    """The partition number of versions closed at ``run_at`` (YYYYMMDDHHMMSS)."""
    return int(run_at.strftime("%Y%m%d%H%M%S"))


def snapshot_store(warehouse: Warehouse, schema: str | None = SNAPSHOTS,
                   table: str = SNAPSHOT_TABLE) -> BucketedTable:
    def closing_run():
        closed = F.date_format(F.col("dbt_valid_to"), "yyyyMMddHHmmss").cast("bigint")
        return F.coalesce(closed, F.lit(OPEN_PARTITION).cast("bigint"))
    return BucketedTable(warehouse, schema, table, SNAPSHOT_SCHEMA, closing_run, spec="closing run")


def snapshot_history(store: BucketedTable) -> DataFrame:
    return store.read().select(*[f.name for f in SNAPSHOT_SCHEMA.fields])


def snapshot_run(spark: SparkSession, source: DataFrame, run_at: dt.datetime,
                 warehouse: Warehouse | None = None, schema: str | None = SNAPSHOTS,
                 table: str = SNAPSHOT_TABLE) -> DataFrame | None:
    """Apply one snapshot run and publish it; returns the run's key counts (None when
    this run time was already applied)."""
    wh = warehouse or Warehouse(spark)
    store = snapshot_store(wh, schema, table)
    latest = latest_run(store)
    if latest is not None and run_at < latest:
        raise SnapshotRunError(f"run time {run_at} is earlier than the latest run, {latest}")
    if latest is not None and run_at == latest:
        return None
    open_versions = None if latest is None else store.read_buckets([OPEN_PARTITION]).drop(store.BUCKET)
    result = snapshot_check(open_versions, source.select(*SNAPSHOT_SOURCE_COLS), SNAPSHOT_KEY,
                            SNAPSHOT_CHECK_COLS, run_at)
    # Counts and skipped keys are recorded first, while the open partition still
    # holds the state they describe; repeating an interrupted run rewrites them equal.
    _record_run(wh, schema, table, result, run_at)
    changes = store.with_bucket(result.closed_now.unionByName(result.open_after))
    store.replace_buckets(changes, [run_code(run_at), OPEN_PARTITION], label=run_at.isoformat())
    return wh.table(schema, f"{table}_runs").where(
        F.col("snapshot_at") == ntz_literal(run_at))


def latest_run(store: BucketedTable) -> dt.datetime | None:
    """The time of the latest run, from the table of runs; no history is read."""
    label = store.last_label()
    return dt.datetime.fromisoformat(label) if label else None


def versions_written(store: BucketedTable, run_at: dt.datetime) -> DataFrame:
    """The versions that the run at ``run_at`` opened or closed, as they were after it."""
    columns = [f.name for f in SNAPSHOT_SCHEMA.fields]
    at = ntz_literal(run_at)
    written = store.read_buckets([run_code(run_at), OPEN_PARTITION]).select(*columns)
    return written.where(F.col("dbt_valid_to") == at).withColumn("change", F.lit("closed")).unionByName(
        written.where((F.col("dbt_valid_from") == at) & F.col("dbt_valid_to").isNull())
        .withColumn("change", F.lit("opened")))


def _record_run(wh: Warehouse, schema, table, result, run_at) -> None:
    skipped = result.skipped.withColumn("snapshot_at", ntz_literal(run_at))
    for log_table, rows in ((f"{table}_runs", result.summary), (f"{table}_skipped", skipped)):
        if wh.exists(schema, log_table):
            previous = wh.table(schema, log_table).where(
                F.col("snapshot_at") != ntz_literal(run_at))
            rows = previous.unionByName(rows)
        wh.write_table(schema, log_table, rows)


def replay_snapshots(spark: SparkSession, extracts: DataFrame,
                     warehouse: Warehouse | None = None, schema: str | None = SNAPSHOTS,
                     table: str = SNAPSHOT_TABLE) -> Warehouse:
    """Run one snapshot per distinct extract time, ascending, on a fresh history."""
    wh = warehouse or Warehouse(spark)
    snapshot_store(wh, schema, table).drop()
    for name in (f"{table}_runs", f"{table}_skipped"):
        if wh.exists(schema, name):
            spark.sql(f"DROP TABLE {wh.qualified(schema, name)}")
    return apply_new_extracts(spark, extracts, wh, schema, table)


def apply_new_extracts(spark: SparkSession, extracts: DataFrame,
                       warehouse: Warehouse | None = None, schema: str | None = SNAPSHOTS,
                       table: str = SNAPSHOT_TABLE) -> Warehouse:
    """Run one snapshot per extract taken after the stored history ends; what is stored
    stays, also where its extract is gone.

    The extract times are a handful of values (one per extract), collected to drive
    the runs; every run's data work stays on the cluster.
    """
    wh = warehouse or Warehouse(spark)
    latest = latest_run(snapshot_store(wh, schema, table))
    times = extracts.select("snapshot_at").where(F.col("snapshot_at").isNotNull()).distinct()
    if latest is not None:
        times = times.where(F.col("snapshot_at") > ntz_literal(latest))
    for (run_at,) in times.orderBy("snapshot_at").collect():
        snapshot_run(spark, extracts.where(F.col("snapshot_at") == ntz_literal(run_at)),
                     run_at, wh, schema, table)
    return wh


def _replayed(spark: SparkSession, raw_dir: str) -> Warehouse:
    return replay_snapshots(spark, stage_from_dir(spark, raw_dir, "stg_customer_snapshot_source"))


def customer_profile_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshot history after replaying every extract."""
    return snapshot_history(snapshot_store(_replayed(spark, raw_dir)))


def snapshot_change_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per snapshot run: new, changed, unchanged, missing and skipped keys."""
    return _replayed(spark, raw_dir).table(SNAPSHOTS, f"{SNAPSHOT_TABLE}_runs")


def build_snapshot_current_state(history: DataFrame) -> DataFrame:
    return (history.where(F.col("dbt_valid_to").isNull())
            .select("customer_id", "full_name", "email", "status", "updated_at",
                    "dbt_valid_from"))


def snapshot_current_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The open version of every captured customer after all runs."""
    return build_snapshot_current_state(customer_profile_snapshot(spark, raw_dir))
