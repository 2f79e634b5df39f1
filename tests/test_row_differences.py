"""Tables are compared row by row without collecting uncounted rows before the shuffle."""

from __future__ import annotations

from martworks.plans.incremental import build_drift_report
from martworks.plans.marts import FCT_ORDERS_COLUMNS
from martworks.sources.csv_seed import multiset_mismatches


def _aggregates_before_shuffle(df) -> bool:
    """Whether an aggregate stands below the plan's last shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan.rsplit("Exchange", 1)[1]


def test_drift_is_counted_after_the_shuffle(spark):
    def orders(*ids):
        return spark.createDataFrame([(i,) * len(FCT_ORDERS_COLUMNS) for i in ids],
                                     ", ".join(f"{c} long" for c in FCT_ORDERS_COLUMNS))
    report = build_drift_report(orders(1, 1, 1, 2, None), orders(1, 2, 3, 3, None))
    assert not _aggregates_before_shuffle(report)
    assert sorted((r.order_id, r.side) for r in report.collect()) == [
        (1, "missing_from_incremental"), (1, "missing_from_incremental"),
        (3, "extra_in_incremental"), (3, "extra_in_incremental")]


def test_mismatches_are_counted_after_the_shuffle(spark):
    def rows(*ids):
        return spark.createDataFrame([(i, str(i)) for i in ids], "id long, name string")
    surplus = multiset_mismatches(rows(1, 1, 1, 2, None), rows(1, 2, 3, None))
    assert not _aggregates_before_shuffle(surplus)
    assert [tuple(r) for r in surplus.collect()] == [(1, "1", 2)]
