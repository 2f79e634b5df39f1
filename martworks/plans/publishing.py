"""Publishing order files only after an audit.

Every landing file is judged as a whole. A file with too many bad rows is held back; of the
others, the good rows update the published orders, each order keeping its latest version.
Audits, held rows and bad rows are stored before anything is published. Whether a file passes
depends on its own rows alone, and which version wins on the rows alone, so files may come in
any order and batching, and a batch repeated after a failure changes nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.functions.expressions import cents_to_dollars_sql
from martworks.operators.lineage import materialize
from martworks.operators.merge import delete_insert
from martworks.plans.landing import QUARANTINE
from martworks.plans.orders import latest_order_versions, store_latest_versions
from martworks.plans.staging import ORDER_STATUSES, stage_from_dir
from martworks.plans.warehouse import MARTS, BucketedTable, Warehouse
from martworks.sources.raw import RAW_SCHEMAS, read_raw

AUDIT = "audit"
FILE_AUDITS = "order_file_audits"
#: The largest share of bad rows with which a file still passes.
TOLERATED_SHARE = Decimal("0.08")
#: Order ids per stored bucket: ids grow with time, so new files touch few buckets.
ORDER_BUCKET_WIDTH = 1_000_000

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("amount_dollars", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("ordered_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
QUARANTINE_SCHEMA = T.StructType([*RAW_SCHEMAS["raw_orders"].fields, T.StructField("reasons", T.StringType())])


def bad_row_reasons() -> Column:
    """Why an order row is bad, comma-joined; empty for a good row. ``known_customer`` says
    whether the customer is staged."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
               for c in ("order_id", "customer_id", "amount_cents", "status", "ordered_at")]
    return F.concat_ws(
        ",", *missing,
        F.when(F.col("amount_cents") <= 0, F.lit("amount_not_positive")),
        F.when(~F.col("status").isin(*ORDER_STATUSES), F.lit("unknown_status")),
        F.when(F.col("customer_id").isNotNull() & F.col("known_customer").isNull(), F.lit("unknown_customer")))


def audit_files(judged: DataFrame, tolerated_share: Decimal = TOLERATED_SHARE) -> DataFrame:
    """One row per file: its rows, bad rows and ``outcome``, published or held."""
    rows, bad = F.col("row_count"), F.col("bad_rows")
    return (judged.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("reasons") != "").alias("bad_rows"))
            .withColumn("outcome", F.when(bad > rows * F.lit(tolerated_share), F.lit("held"))
                        .otherwise(F.lit("published"))))


class AuditedOrders:
    """The published orders, the audit of every file and the quarantine."""

    def __init__(self, warehouse: Warehouse, table: str = "orders_published"):
        self.warehouse = warehouse
        self.published = BucketedTable(
            warehouse, MARTS, table, PUBLISHED_SCHEMA,
            lambda: F.floor(F.col("order_id") / F.lit(ORDER_BUCKET_WIDTH)), spec=f"order_id range {ORDER_BUCKET_WIDTH}")
        self.quarantine = BucketedTable(
            warehouse, QUARANTINE, f"{table}_held", QUARANTINE_SCHEMA,
            lambda: F.pmod(F.crc32(F.coalesce("source_file", F.lit("")).cast("binary")), F.lit(256)),
            spec="file name")

    def drop(self) -> None:
        """Forget what was published and audited so far (files stay where they are)."""
        self.published.drop()
        self.quarantine.drop()
        self.warehouse.spark.sql(f"DROP TABLE IF EXISTS {self.warehouse.qualified(AUDIT, FILE_AUDITS)}")

    def rows(self) -> DataFrame:
        return self.published.read().select(*[f.name for f in PUBLISHED_SCHEMA.fields])

    def audits(self) -> DataFrame:
        return self.warehouse.table(AUDIT, FILE_AUDITS)

    def publish(self, raw_orders: DataFrame, customers: DataFrame,
                tolerated_share: Decimal = TOLERATED_SHARE) -> None:
        """Audit the files in ``raw_orders``, which must be whole, and publish those that pass. A
        held file can be audited again, say once its customers are known; published rows stay."""
        known = customers.select("customer_id").distinct().withColumn("known_customer", F.lit(True))
        judged = materialize(raw_orders.join(known, "customer_id", "left")
                             .withColumn("reasons", bad_row_reasons()).drop("known_customer"))
        audits = materialize(audit_files(judged, tolerated_share))
        stored = audits
        if self.warehouse.exists(AUDIT, FILE_AUDITS):
            stored = delete_insert(self.audits(), audits, "source_file")
        self.warehouse.write_table(AUDIT, FILE_AUDITS, stored)

        outcomes = judged.alias("j").join(audits.alias("a"), F.expr("j.source_file <=> a.source_file")).select(
            "j.*", (F.col("outcome") == "held").alias("held"))
        self._hold(audits, outcomes.where(F.col("held") | (F.col("reasons") != "")).withColumn(
            "reasons", F.concat_ws(",", F.when(F.col("held"), F.lit("file_held")),
                                   F.when(F.col("reasons") != "", F.col("reasons")))))
        self._update(outcomes.where(~F.col("held") & (F.col("reasons") == "")).withColumn(
            "amount_dollars", F.expr(cents_to_dollars_sql("amount_cents"))))

    def _hold(self, audits: DataFrame, rows: DataFrame) -> None:
        """Make ``rows`` all that the quarantine holds of the audited files."""
        store = self.quarantine
        touched = store.touched(store.with_bucket(audits))
        if touched:
            kept = store.read_buckets(touched).join(audits, "source_file", "left_anti")
            columns = [f.name for f in QUARANTINE_SCHEMA.fields]
            store.replace_buckets(store.with_bucket(kept.select(*columns).unionByName(rows.select(*columns))), touched)

    def _update(self, good: DataFrame) -> None:
        store = self.published
        columns = [f.name for f in PUBLISHED_SCHEMA.fields]
        latest = materialize(store.with_bucket(latest_order_versions(good.select(*columns))))
        touched = store.touched(latest)
        if touched:
            store_latest_versions(store, store.read_buckets(touched).unionByName(latest), touched)


def audited_order_publish(spark: SparkSession, raw_dir: str, tolerated_share: Decimal = TOLERATED_SHARE) -> DataFrame:
    """Audit and publish all landed order files anew; returns the published orders."""
    orders = AuditedOrders(Warehouse(spark))
    orders.drop()
    orders.publish(read_raw(spark, raw_dir, "raw_orders"), stage_from_dir(spark, raw_dir, "stg_customers"),
                   tolerated_share)
    return orders.rows()
