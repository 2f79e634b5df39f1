"""Approximate aggregates stay within their stated error, checked against exact
answers computed by DuckDB over the same feed."""

from __future__ import annotations

import bisect

from martworks.plans import orders
from tests.conftest import duck

STAGED = ("order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')")


def test_monthly_buyers_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(f"""
        SELECT CAST(date_trunc('month', ordered_at) AS DATE), count(DISTINCT customer_id)
        FROM raw_orders WHERE {STAGED} AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
        GROUP BY 1""").fetchall())
    got = {r.order_month: r.buyers_estimate for r in
           orders.approx_monthly_buyers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


def test_amount_quantiles_within_one_percent_of_rank(spark, sf001):
    values: dict[str, list[float]] = {}
    for status, amount in duck(sf001).execute(f"""
            SELECT status, CAST(amount_cents * 0.01 AS DOUBLE) FROM raw_orders
            WHERE {STAGED} AND amount_cents IS NOT NULL""").fetchall():
        values.setdefault(status, []).append(amount)
    rows = orders.order_amount_quantiles(spark, sf001).collect()
    assert {r.status for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.status])
        n = len(v)
        assert r.n == n
        for q, estimate in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lowest_rank = bisect.bisect_left(v, estimate) + 1
            highest_rank = bisect.bisect_right(v, estimate)
            assert lowest_rank <= (q + 0.01) * n and highest_rank >= (q - 0.01) * n
