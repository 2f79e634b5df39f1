"""The winning version per key comes back whole, and its columns are shuffled once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martworks.operators.merge import pick_per_key


def test_picked_rows_are_whole_and_shuffled_once(spark):
    day, at = dt.date(1969, 12, 30), dt.datetime(1969, 12, 31, 23, 59, 59, 999_999)
    late = dt.datetime(9999, 12, 31, 23, 59, 59, 999_999)
    rows = spark.createDataFrame(
        [(1, at, day, Decimal("-1.25"), None), (1, at, day, Decimal("-1.25"), "known"), (1, None, None, None, "a"),
         (2, late, None, Decimal("3.50"), "b"), (2, at, day, Decimal("9.00"), "c"), (None, None, None, None, None)],
        "k long, at timestamp_ntz, day date, paid decimal(18,2), name string")
    picked = pick_per_key(rows, "k", [("at", "desc"), ("day", "desc"), ("paid", "desc")])
    assert picked.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(tuple, picked.collect()), key=str) == sorted(
        [(1, at, day, Decimal("-1.25"), "known"), (2, late, None, Decimal("3.50"), "b"), (None,) * 5], key=str)
    assert "min_by" not in picked._jdf.queryExecution().executedPlan().toString()
