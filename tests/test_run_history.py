"""The stored history of the incremental order fact, run by run. Orders are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from martworks.functions.expressions import ntz_literal
from martworks.plans.incremental import IncrementalFact, entering_orders
from martworks.plans.marts import build_fct_orders
from martworks.plans.run_history import OrderRunHistory
from martworks.plans.staging import stage
from martworks.plans.warehouse import Warehouse
from martworks.sources.raw import RAW_SCHEMAS
from tests.conftest import normalize_rows


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day)


@pytest.fixture
def feeds(spark):
    rng = random.Random(5)
    orders = [dict(order_id=rng.randint(1, 12), customer_id=rng.randint(1, 4), product_id=1, amount_cents=n,
                   status=rng.choice(["pending", "completed", "unknown"]),
                   ordered_at=rng.choice([None, at(day - rng.randint(0, 2))]), loaded_at=at(day), source_file="f")
              for day in range(1, 6) for n in range(12)]
    schema = RAW_SCHEMAS["raw_orders"]
    customers = spark.createDataFrame([(1, "Ada"), (1, "Ada"), (2, "Bo")], "customer_id long, full_name string")
    return spark.createDataFrame([tuple(o[f.name] for f in schema.fields) for o in orders], schema), customers


def test_single_runs_store_what_the_replay_stores(spark, feeds):
    raw, customers = feeds
    warehouse = Warehouse(spark)
    history = OrderRunHistory(warehouse, view="history_by_run")
    fact = IncrementalFact(warehouse, table="fact_by_run")
    states = {}
    for day in range(1, 6):
        landed = build_fct_orders(stage(spark, "stg_orders", raw.where(raw.loaded_at <= ntz_literal(at(day)))), customers)
        history.run(landed, at(day))
        fact.run(landed)
        states[day] = normalize_rows(fact.rows().collect())
    for day, state in states.items():
        assert normalize_rows(history.fact(as_of=at(day)).collect()) == state
        entered = history.history().where(f"entered_run <= timestamp_ntz'{at(day)}' and "
                                          f"(replaced_run is null or replaced_run > timestamp_ntz'{at(day)}')")
        assert normalize_rows(r[:6] for r in entered.collect()) == state
    assert history.fact(as_of=at(0)).count() == 0

    replay = OrderRunHistory(warehouse, view="history_replayed")
    replay.replace_all(build_fct_orders(entering_orders(spark, raw), customers, carry=("loaded_at",))
                       .withColumnRenamed("loaded_at", "entered_run"))
    assert normalize_rows(replay.history().collect()) == normalize_rows(history.history().collect())


def test_runs_keep_their_order(spark, feeds):
    raw, customers = feeds
    landed = build_fct_orders(stage(spark, "stg_orders", raw), customers)
    history = OrderRunHistory(Warehouse(spark), view="history_order")
    assert history.history().count() == 0
    assert history.run(landed, at(5)) == landed.count()
    assert history.run(landed, at(5)) == 0 and history.run(landed, at(6)) == 0
    with pytest.raises(ValueError, match="earlier"):
        history.run(landed, at(4))
    assert history.history().count() == landed.count()
