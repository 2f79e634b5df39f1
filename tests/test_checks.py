"""Data checks: NULL handling, thresholds and the fused suite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martworks.operators.checks import (
    Check,
    Freshness,
    accepted_values_violations,
    freshness,
    relationship_violations,
    row_rule_violations,
    run_checks,
    unique_violations,
)
from martworks.plans.quality import declared_checks


def test_nulls_never_violate(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, 5)], "k bigint, s string")
    assert unique_violations(df, "k").count() == 0
    assert accepted_values_violations(df, "s", ["a"]).collect()[0].s == "5"
    parent = spark.createDataFrame([(2,)], "k bigint")
    assert [r.k for r in relationship_violations(df, "k", parent, "k").collect()] == [1]
    amounts = spark.createDataFrame([(None,), (0,), (3,)], "a int")
    assert row_rule_violations(amounts, F.col("a") <= 0, ["a"]).count() == 1


def test_freshness_thresholds(spark):
    as_of = dt.datetime(2026, 1, 2)
    rule = Freshness("feed", "ts", dt.timedelta(days=1), dt.timedelta(days=7))
    cases = {as_of - dt.timedelta(days=1): "pass",
             as_of - dt.timedelta(days=1, seconds=1): "warn",
             as_of - dt.timedelta(days=8): "error",
             as_of + dt.timedelta(hours=1): "pass"}
    for newest, status in cases.items():
        df = spark.createDataFrame([(newest,)], "ts timestamp_ntz")
        row = freshness(df, rule, as_of).first()
        assert row.status == status
        assert row.age_seconds == int((as_of - newest).total_seconds())
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    row = freshness(empty, rule, as_of).first()
    assert (row.max_loaded_at, row.age_seconds, row.status) == (None, None, "error")


def test_suite_reports_error_for_missing_column_and_runs_the_rest(spark):
    df = spark.createDataFrame([(1, None), (1, "x")], "k bigint, v string")
    checks = [Check("not_null", "t", "v"), Check("not_null", "t", "price"),
              Check("unique", "t", "k"), Check("accepted_values", "t", "v", ("y",))]
    got = {r.check_name: (r.status, r.failures) for r in run_checks({"t": df}, checks).collect()}
    assert got == {"not_null__t__v": ("fail", 1), "not_null__t__price": ("error", None),
                   "unique__t__k": ("fail", 1), "accepted_values__t__v": ("fail", 1)}


def test_declared_check_list():
    checks = declared_checks()
    assert len(checks) == 67
    assert len({c.name for c in checks}) == 67
    kinds = [c.kind for c in checks]
    assert kinds.count("not_null") == 51 and kinds.count("unique") == 10
    assert kinds.count("accepted_values") == 3 and kinds.count("relationships") == 2
