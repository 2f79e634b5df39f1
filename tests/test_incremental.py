"""Incremental order fact: single runs against a published table, and the closed-form
replay checked against run-by-run replays."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from martworks.operators.merge import delete_insert
from martworks.plans.incremental import (
    IncrementalFact,
    build_incremental_replay,
    incremental_run,
)
from martworks.plans.marts import build_fct_orders
from martworks.plans.warehouse import Warehouse
from martworks.sources.raw import RAW_SCHEMAS
from tests.conftest import duck, normalize_rows

# Made-up customers for the test.
CUSTOMERS = [(1, "Ann", "Lee", "a@x", dt.datetime(2020, 1, 1), "active"),
             (2, "Bo", "Kim", "b@x", dt.datetime(2020, 1, 1), "active")]


def h(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)


def _customers(spark):
    return spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["raw_customers"]).withColumn(
        "full_name", F.concat_ws(" ", "first_name", "last_name"))


def _orders(spark, rows):
    return spark.createDataFrame(
        [(o, c, 1, cents, "completed", at, load, "f") for o, c, cents, at, load in rows],
        RAW_SCHEMAS["raw_orders"])


def _staged(df):
    return df.select("order_id", "customer_id", "product_id",
                     (F.col("amount_cents") / 100).cast("decimal(18,2)").alias("amount_dollars"),
                     "status", "ordered_at")


def _table(name):
    return f"inc_{name}_{uuid.uuid4().hex[:6]}"


def test_only_rows_past_the_mark_load(spark):
    wh = Warehouse(spark)
    table = _table("mark")
    first = _orders(spark, [(1, 1, 100, h(5), h(10))])
    incremental_run(spark, _staged(first), _customers(spark), wh, table=table)
    later = _orders(spark, [(2, 1, 100, h(4), h(20)), (3, 1, 100, h(5), h(20)),
                            (4, 2, 100, h(6), h(20))])
    out = incremental_run(spark, _staged(first.unionByName(later)), _customers(spark), wh,
                          table=table)
    assert sorted(r.order_id for r in out.collect()) == [1, 4]


def test_edit_at_old_time_is_ignored_and_moved_edit_replaces(spark):
    wh = Warehouse(spark)
    table = _table("edit")
    first = _orders(spark, [(1, 1, 100, h(5), h(10)), (2, 1, 100, h(6), h(10))])
    incremental_run(spark, _staged(first), _customers(spark), wh, table=table)
    edits = _orders(spark, [(1, 1, 999, h(5), h(20)), (2, 2, 555, h(9), h(20))])
    out = incremental_run(spark, _staged(first.unionByName(edits)), _customers(spark), wh,
                          table=table)
    got = sorted((r.order_id, r.customer_id, str(r.amount_dollars)) for r in out.collect())
    assert got == [(1, 1, "1.00"), (2, 2, "5.55")]
    again = incremental_run(spark, _staged(first.unionByName(edits)), _customers(spark), wh,
                            table=table)
    assert sorted((r.order_id, str(r.amount_dollars)) for r in again.collect()) == [
        (1, "1.00"), (2, "5.55")]


def test_existing_empty_table_gets_full_load(spark):
    wh = Warehouse(spark)
    table = _table("empty")
    rows = _orders(spark, [(1, 1, 100, h(5), h(10))])
    incremental_run(spark, _staged(rows).limit(0), _customers(spark), wh, table=table)
    out = incremental_run(spark, _staged(rows), _customers(spark), wh, table=table)
    assert out.count() == 1


def test_delete_insert_keeps_null_keys_and_duplicates(spark):
    target = spark.createDataFrame([(None, "t0"), (1, "t1"), (2, "t2"), (2, "t2b")],
                                   "k bigint, v string")
    batch = spark.createDataFrame([(2, "b2"), (2, "b2"), (3, "b3"), (None, "bn")],
                                  "k bigint, v string")
    got = sorted((r.k or 0, r.v) for r in delete_insert(target, batch, "k").collect())
    assert got == [(0, "bn"), (0, "t0"), (1, "t1"), (2, "b2"), (2, "b2"), (3, "b3")]


def test_closed_form_equals_run_by_run(spark):
    rng = random.Random(5)
    rows = []
    for run in range(1, 9):
        for _ in range(rng.randint(0, 5)):
            oid = rng.randint(1, 12)
            rows.append((oid, rng.choice([1, 2, 3, None]), rng.randint(-50, 900),
                         h(rng.randint(0, 40)) if rng.random() > 0.1 else None, h(100 * run)))
    raw = _orders(spark, rows)
    customers = _customers(spark)
    wh = Warehouse(spark)
    table = _table("replay")
    for run in range(1, 9):
        prefix = raw.where(F.col("loaded_at") <= F.lit(h(100 * run)))
        incremental_run(spark, _staged(prefix), customers, wh, table=table)
    stepwise = IncrementalFact(wh, "marts", table).rows()
    closed = build_incremental_replay(spark, raw, customers)
    assert normalize_rows(stepwise.collect()) == normalize_rows(closed.collect())


def test_first_run_without_times_admits_no_later_run(spark):
    customers, table = _customers(spark), _table("untimed")
    rows = [(1, 1, 100, None, h(10)), (2, 1, 100, h(5), h(20)), (3, 2, 100, h(6), h(30))]
    for landed in range(1, 4):
        stored = incremental_run(spark, _staged(_orders(spark, rows[:landed])), customers, Warehouse(spark),
                                 table=table)
    replay = build_incremental_replay(spark, _orders(spark, rows), customers)
    assert [r.order_id for r in stored.collect()] == [r.order_id for r in replay.collect()] == [1]


@pytest.mark.parametrize("whole", [False, True])
def test_failed_run_leaves_the_stored_table(spark, monkeypatch, whole):
    wh = Warehouse(spark)
    table = _table("resume")
    fact = IncrementalFact(wh, "marts", table, bucket_width=10)
    names = _customers(spark)
    first = _orders(spark, [(1, 1, 100, h(5), h(10)), (12, 1, 100, h(6), h(10))])
    later = first.unionByName(_orders(spark, [(3, 2, 300, h(7), h(20)), (25, 2, 500, h(9), h(20)),
                                              (12, 1, 50, h(8), h(20))]))
    fact.run(build_fct_orders(_staged(first), names))
    enriched = build_fct_orders(_staged(later), names)
    old = fact.rows()

    def fail(*_args, **_kwargs):
        raise OSError("the catalog is away")

    # The new files are written, then the step that puts them in force fails.
    with monkeypatch.context() as broken:
        broken.setattr(wh, "point_table", fail)
        with pytest.raises(OSError):
            fact.replace_all(enriched) if whole else fact.run(enriched)
    assert sorted(r.order_id for r in fact.rows().collect()) == [1, 12]
    assert spark.table(f"marts.{table}").count() == 2
    counts = fact.run(enriched)
    assert (counts.rows_before, counts.row_count, counts.inserted_rows, counts.deleted_rows) == (2, 4, 3, 1)
    assert sorted(r.order_id for r in fact.rows().collect()) == [1, 3, 12, 25]
    assert IncrementalFact(wh, "marts", table).bucket_width == 10
    # Who read before still can, and the state after each run is kept.
    assert old.count() == fact.rows(run=1).count() == 2
    assert fact.run(enriched).inserted_rows == 0


def test_closed_form_equals_duckdb_replay(spark, sf0001):
    """Replay every landing run of the sample feed one by one in DuckDB."""
    con = duck(sf0001)
    con.execute("""
        CREATE TABLE landed AS
        SELECT o.order_id, o.customer_id, c.full_name,
               CAST(o.amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars, o.status,
               o.ordered_at, o.loaded_at
        FROM raw_orders o
        LEFT JOIN (SELECT customer_id, first_name || ' ' || last_name AS full_name
                   FROM raw_customers WHERE customer_id IS NOT NULL) c
          ON o.customer_id = c.customer_id
        WHERE o.order_id IS NOT NULL AND o.status IN ('pending', 'completed', 'cancelled')""")
    con.execute("CREATE TABLE stored AS SELECT * EXCLUDE (loaded_at) FROM landed LIMIT 0")
    runs = [r[0] for r in con.execute(
        "SELECT DISTINCT loaded_at FROM raw_orders WHERE loaded_at IS NOT NULL ORDER BY 1"
    ).fetchall()]
    for run_at in runs:
        con.execute("CREATE OR REPLACE TEMP TABLE prefix AS "
                    "SELECT * EXCLUDE (loaded_at) FROM landed WHERE loaded_at <= ?", [run_at])
        if con.execute("SELECT count(*) FROM stored").fetchone()[0] == 0:
            con.execute("INSERT INTO stored SELECT * FROM prefix")
            continue
        con.execute("CREATE OR REPLACE TEMP TABLE batch AS SELECT * FROM prefix "
                    "WHERE ordered_at > (SELECT max(ordered_at) FROM stored)")
        con.execute("DELETE FROM stored WHERE order_id IN (SELECT order_id FROM batch)")
        con.execute("INSERT INTO stored SELECT * FROM batch")
    want = con.execute("SELECT * FROM stored").fetchall()
    raw = spark.read.parquet(os.path.join(sf0001, "raw_orders.parquet"))
    customers = spark.read.parquet(os.path.join(sf0001, "raw_customers.parquet")).where(
        "customer_id IS NOT NULL").withColumn(
        "full_name", F.concat("first_name", F.lit(" "), "last_name"))
    got = build_incremental_replay(spark, raw, customers)
    assert normalize_rows(got.collect()) == normalize_rows(want)


def test_pick_per_key_matches_a_window(spark, odd_dir):
    from pyspark.sql import Window

    from martworks.operators.merge import pick_per_key
    from martworks.plans.orders import VERSION_ORDER, staged_landed_orders
    from martworks.sources.raw import read_raw
    landed = staged_landed_orders(spark, read_raw(spark, odd_dir, "raw_orders"))
    # Many exact copies of one order must not change the pick.
    copies = landed.orderBy("order_id", "loaded_at").limit(50)
    landed = landed.unionByName(copies).unionByName(copies)
    order = [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_first()
             for c, d in VERSION_ORDER]
    by_window = (landed.withColumn("_r", F.row_number().over(
        Window.partitionBy("order_id").orderBy(*order))).where("_r = 1").drop("_r"))
    got = pick_per_key(landed, "order_id", VERSION_ORDER)
    assert normalize_rows(got.collect()) == normalize_rows(by_window.collect())


def test_replay_equals_full_fact_on_in_order_input(spark):
    # Each landing run only carries orders newer than every earlier run.
    rows = [(10 * run + i, 1 + i % 2, 100 * run + i, h(10 * run + i), h(100 * run))
            for run in range(1, 6) for i in range(3)]
    raw = _orders(spark, rows)
    customers = _customers(spark)
    full = _staged(raw).join(customers.select("customer_id", "full_name"), "customer_id",
                             "left").select("order_id", "customer_id", "full_name",
                                            "amount_dollars", "status", "ordered_at")
    replay = build_incremental_replay(spark, raw, customers)
    assert normalize_rows(replay.collect()) == normalize_rows(full.collect())
