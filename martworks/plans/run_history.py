"""Every row the incremental order fact ever stored, and the runs it was stored for.

Only insertions are stored, each with its run. A run that inserts an order deletes the rows of
that order from earlier runs, so the run that replaced a row is the order's next one, and is
worked out on reading. A further run therefore only adds its own rows: it rewrites nothing and
replays no earlier run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.functions.expressions import ntz_literal
from martworks.operators.filters import after_mark
from martworks.operators.lineage import materialize
from martworks.plans.incremental import FCT_SCHEMA, entering_orders
from martworks.plans.marts import FCT_ORDERS_COLUMNS, build_fct_orders
from martworks.plans.staging import stage_from_dir
from martworks.plans.warehouse import MARTS, BucketedTable, Warehouse
from martworks.sources.raw import read_raw

HISTORY_VIEW = "fct_orders_run_history"
INSERTED_SCHEMA = T.StructType([*FCT_SCHEMA.fields, T.StructField("entered_run", T.TimestampNTZType())])


class OrderRunHistory:
    """The stored history: a table of insertions and a view that adds ``replaced_run``."""

    def __init__(self, warehouse: Warehouse, schema: str | None = MARTS, view: str = HISTORY_VIEW):
        self.warehouse, self.schema, self.view = warehouse, schema, view
        self.store = BucketedTable(warehouse, schema, f"{view}_inserted", INSERTED_SCHEMA, None,
                                   spec="order of arrival")

    def inserted(self) -> DataFrame:
        return self.store.read().select(*[f.name for f in INSERTED_SCHEMA.fields])

    def history(self) -> DataFrame:
        """All rows ever stored with ``entered_run`` and ``replaced_run`` (NULL: still stored)."""
        self.store.create_if_missing()
        # An order has at most one row per run in the window, however often it was delivered.
        return self.warehouse.publish_view(self.schema, self.view, f"""
            SELECT {", ".join(f"i.{c}" for c in FCT_ORDERS_COLUMNS)}, i.entered_run, r.replaced_run
            FROM {self.store.qualified} i JOIN (
                SELECT order_id, entered_run,
                       lead(entered_run) OVER (PARTITION BY order_id ORDER BY entered_run) AS replaced_run
                FROM (SELECT DISTINCT order_id, entered_run FROM {self.store.qualified})) r
            ON i.order_id = r.order_id AND i.entered_run = r.entered_run""")

    def fact(self, as_of: dt.datetime | None = None) -> DataFrame:
        """The order fact as it is stored now, or as it was after the last run up to ``as_of``."""
        rows = self.inserted()
        if as_of is not None:
            rows = rows.where(F.col("entered_run") <= ntz_literal(as_of))
        last = rows.groupBy("order_id").agg(F.max("entered_run").alias("entered_run"))
        return rows.join(last, ["order_id", "entered_run"], "left_semi").select(*FCT_ORDERS_COLUMNS)

    def replace_all(self, inserted: DataFrame) -> None:
        """Make ``inserted`` (fact columns and ``entered_run``) the whole history."""
        self.store.replace_buckets(inserted.withColumn(self.store.BUCKET, F.lit(0).cast("bigint")), None)

    def run(self, enriched: DataFrame, run_at: dt.datetime) -> int:
        """Add one run of enriched orders (all orders landed so far); returns the rows inserted.

        A first run inserts everything, a later one the orders past the latest order time. Runs
        come in the order of their times: an earlier one is an error, and the time of the last
        run again adds nothing.
        """
        last, mark = self.inserted().agg(F.max("entered_run"), F.max("ordered_at")).first()
        if last is not None and run_at < last:
            raise ValueError(f"run time {run_at} is earlier than the latest stored run, {last}")
        if last is not None and (run_at == last or mark is None):
            return 0
        new = enriched if last is None else after_mark(enriched, "ordered_at", ntz_literal(mark))
        number = self.store.last_run() + 1
        batch = materialize(new.select(*FCT_ORDERS_COLUMNS, ntz_literal(run_at).alias("entered_run"),
                                       F.lit(number).cast("bigint").alias(self.store.BUCKET)))
        count = batch.count()
        if count:
            self.store.replace_buckets(batch, [number])
        return count


def fct_orders_run_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the history of one run per landing time and return it."""
    entering = entering_orders(spark, read_raw(spark, raw_dir, "raw_orders"))
    inserted = build_fct_orders(entering, stage_from_dir(spark, raw_dir, "stg_customers"), carry=("loaded_at",))
    history = OrderRunHistory(Warehouse(spark))
    history.replace_all(inserted.withColumnRenamed("loaded_at", "entered_run"))
    return history.history()
