"""Order files are published after their audit, in any order and batching. Orders are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martworks.plans.publishing import AuditedOrders
from martworks.plans.warehouse import Warehouse
from martworks.sources.raw import RAW_SCHEMAS

NOON = dt.datetime(2025, 3, 1, 12)


def order(order_id, file, day, customer=1, cents=100, status="completed"):
    values = dict(order_id=order_id, customer_id=customer, product_id=None, amount_cents=cents, status=status,
                  ordered_at=NOON, loaded_at=NOON + dt.timedelta(days=day), source_file=file)
    return tuple(values[f.name] for f in RAW_SCHEMAS["raw_orders"].fields)


FILES = {
    "at the limit": [order(n, "at the limit", 1) for n in range(9)] + [order(9, "at the limit", 1, cents=0)],
    "over it": [order(n, "over it", 2, cents=500) for n in range(8)] + [order(8, "over it", 2, status="Pending"),
                                                                       order(None, "over it", 2, customer=7)],
    "late": [order(n, "late", 0, cents=300) for n in range(5, 20)],
    "newer": [order(3, "newer", 3, cents=999)] * 2,
}


def test_held_files_stay_out_in_any_batching(spark):
    customers = spark.createDataFrame([(1,), (1,), (None,)], "customer_id long")
    schema = RAW_SCHEMAS["raw_orders"]
    expected = {n: Decimal(1) for n in range(9)} | {n: Decimal(3) for n in range(9, 20)} | {3: Decimal("9.99")}
    orders = AuditedOrders(Warehouse(spark), "published_in_test")
    for batches in ([list(FILES)], [["newer"], ["over it"], ["late", "at the limit"], ["over it"]]):
        orders.drop()
        for names in batches:
            orders.publish(spark.createDataFrame([r for n in names for r in FILES[n]], schema), customers, Decimal("0.1"))
        assert {r.order_id: r.amount_dollars for r in orders.rows().collect()} == expected
        assert {r.source_file: (r.row_count, r.bad_rows, r.outcome) for r in orders.audits().collect()} == {
            "at the limit": (10, 1, "published"), "over it": (10, 2, "held"), "late": (15, 0, "published"),
            "newer": (2, 0, "published")}
        held = sorted((r.source_file, r.reasons) for r in orders.quarantine.read().collect())
        assert held == [("at the limit", "amount_not_positive")] + [("over it", "file_held")] * 8 + [
            ("over it", "file_held,missing_order_id,unknown_customer"), ("over it", "file_held,unknown_status")]

    # Once the customer is known, the file has one bad row less in ten and passes.
    known = [r if r[0] is not None else order(30, "over it", 2, customer=7) for r in FILES["over it"]]
    orders.publish(spark.createDataFrame(known, schema), customers.union(spark.createDataFrame([(7,)], "id long")),
                   Decimal("0.1"))
    assert {r.order_id for r in orders.rows().collect()} == {*range(20), 30}
    assert orders.quarantine.read().count() == 2
