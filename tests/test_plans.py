"""Plan shape: work stays in the JVM, filters and column pruning reach the scan,
per-key windows shuffle the data once, and nothing funnels through one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from martworks.plans import landing, marts, orders, profile
from martworks.plans.staging import stage_from_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def builders(spark, raw):
    customers = stage_from_dir(spark, raw, "stg_customers")
    staged_orders = stage_from_dir(spark, raw, "stg_orders")
    history = stage_from_dir(spark, raw, "stg_customer_profile_history")
    current = orders.current_orders(spark, raw)
    return {
        "fct_orders": marts.build_fct_orders(staged_orders, customers),
        "dim_customers": marts.build_dim_customers(customers, staged_orders),
        "daily_order_summary": orders.build_daily_order_summary(current),
        "monthly_customer_activity": orders.build_monthly_customer_activity(current),
        "category_revenue": orders.category_revenue(spark, raw),
        "repeat_purchase_gaps": orders.build_repeat_purchase_gaps(current),
        "landing_file_audit": landing.landing_file_audit(spark, raw),
        "dim_customer_profile_scd2": profile.build_profile_scd2(history),
        "scd2_collapsed_history": profile.build_collapsed_history(history),
        "order_profile_as_of": profile.order_profile_as_of(spark, raw),
    }


@pytest.fixture(scope="module")
def plans(spark, sf0001):
    return {name: plan(df) for name, df in builders(spark, sf0001).items()}


def test_no_python_evaluation(plans):
    for name, text in plans.items():
        for node in PYTHON_NODES:
            assert node not in text, f"{name} evaluates Python ({node})"


def test_no_single_partition_exchange(plans):
    for name, text in plans.items():
        assert "SinglePartition" not in text, f"{name} funnels through one partition"


def test_staging_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan(stage_from_dir(spark, sf0001, "stg_orders").select("order_id", "amount_dollars"))
    assert "PushedFilters: [IsNotNull(order_id), In(status" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "loaded_at" not in read_schema and "source_file" not in read_schema


def test_top_customers_is_a_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(orders.top_customers_by_spend(spark, sf0001))


def test_per_key_windows_read_their_window_output_once(plans):
    # The window output is materialised once; the edge summary and the join back both
    # read it, so the change log is not scanned again and nothing is unioned.
    for name in ("dim_customer_profile_scd2", "scd2_collapsed_history", "order_profile_as_of"):
        tree = plans[name].split("\n\n")[0]
        assert "Scan parquet" not in tree, name
        assert "Union" not in tree or name == "order_profile_as_of", name
