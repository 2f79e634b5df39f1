"""Type-2 history from a change log, neighbour windows and the as-of join."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from martworks.functions.expressions import OPEN_END
from martworks.operators.history import scd2_from_history

SCHEMA = "customer_id bigint, full_name string, email string, status string, updated_at timestamp_ntz"
# Profile rows in these tests are made up: one-letter names and placeholder emails.


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def versions(spark, rows, close_on, split=True):
    df = spark.createDataFrame(rows, SCHEMA)
    out = scd2_from_history(df, "customer_id", ["full_name", "email", "status"], "updated_at",
                            close_on=close_on, split_hot_keys=split)
    return sorted((r.customer_id, "<null>" if r.full_name is None else r.full_name,
                   r.dbt_valid_from, r.dbt_valid_to, r.is_current)
                  for r in out.collect())


def test_repeat_then_change(spark):
    rows = [(1, "A", "a@x", "active", t(1)), (1, "A", "a@x", "active", t(2)),
            (1, "B", "a@x", "active", t(3))]
    assert versions(spark, rows, "next_row") == [
        (1, "A", t(1), t(2), False), (1, "B", t(3), OPEN_END, True)]
    assert versions(spark, rows, "next_change") == [
        (1, "A", t(1), t(3), False), (1, "B", t(3), OPEN_END, True)]


def test_log_ending_in_repeat(spark):
    rows = [(1, "A", "a@x", "active", t(1)), (1, "A", "a@x", "active", t(2))]
    assert versions(spark, rows, "next_row") == [(1, "A", t(1), t(2), False)]
    assert versions(spark, rows, "next_change") == [(1, "A", t(1), OPEN_END, True)]


def test_a_b_a_gives_three_versions_and_null_differs_from_empty(spark):
    rows = [(1, "A", "e", "s", t(1)), (1, "B", "e", "s", t(2)), (1, "A", "e", "s", t(3)),
            (2, "N", None, "s", t(1)), (2, "N", "", "s", t(2))]
    out = versions(spark, rows, "next_change")
    assert [v for v in out if v[0] == 1] == [
        (1, "A", t(1), t(2), False), (1, "A", t(3), OPEN_END, True), (1, "B", t(2), t(3), False)]
    assert len([v for v in out if v[0] == 2]) == 2


def test_out_of_order_input_is_sorted(spark):
    rows = [(1, "B", "e", "s", t(3)), (1, "A", "e", "s", t(1))]
    assert versions(spark, rows, "next_change") == [
        (1, "A", t(1), t(3), False), (1, "B", t(3), OPEN_END, True)]


def _random_log(seed: int, keys: int = 6, rows: int = 400):
    rng = random.Random(seed)
    out = []
    for _ in range(rows):
        k = 1 if rng.random() < 0.4 else rng.randint(2, keys)  # key 1 is hot
        out.append((k, rng.choice(["A", "B", None]), rng.choice(["e", ""]),
                    rng.choice(["active", "ACTIVE"]),
                    t(rng.randint(0, 60)) + dt.timedelta(hours=rng.choice([0, 6, 12]))))
    return out


@pytest.mark.parametrize("close_on", ["next_row", "next_change"])
def test_split_segments_equal_plain_window(spark, close_on):
    rows = _random_log(7)
    assert versions(spark, rows, close_on, split=True) == versions(spark, rows, close_on,
                                                                   split=False)


def test_collapsed_versions_are_contiguous_with_one_current(spark):
    out = versions(spark, _random_log(11), "next_change")
    by_key = {}
    for k, _, start, end, current in out:
        by_key.setdefault(k, []).append((start, end, current))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for s in spans if s[2]) == 1
        for (s1, e1, _), (s2, _, _) in zip(spans, spans[1:]):
            assert e1 == s2


def test_exact_copies(spark):
    rows = [(1, "A", "e", "s", t(1))] * 3 + [(1, "B", "e", "s", t(3))]
    # Under the next-row rule a copy closes the version at its own time.
    assert versions(spark, rows, "next_row") == [
        (1, "A", t(1), t(1), False), (1, "B", t(3), OPEN_END, True)]
    assert versions(spark, rows, "next_change") == [
        (1, "A", t(1), t(3), False), (1, "B", t(3), OPEN_END, True)]


def test_both_rules_agree_when_no_row_repeats(spark):
    rng = random.Random(19)
    rows, last = [], {}
    for i in range(300):
        k = rng.randint(1, 5)
        name = rng.choice([n for n in ("A", "B", "C") if n != last.get(k)])
        last[k] = name
        rows.append((k, name, "e", "s", t(0) + dt.timedelta(hours=i)))
    assert versions(spark, rows, "next_row") == versions(spark, rows, "next_change")
