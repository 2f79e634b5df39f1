"""Chances to return, judged by who did return after the scores' time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martworks.functions.expressions import ntz_literal
from martworks.plans import returning
from martworks.plans.orders import completed, latest_order_versions, staged_landed_orders
from martworks.sources.raw import read_raw


def _ranked_right(values: np.ndarray, came: np.ndarray) -> float:
    """Share of pairs (returned, not returned) in which the returned one has the higher value."""
    a, b = values[came][:, None], values[~came][None, :]
    return float(((a > b) + (a == b) / 2).mean())


def test_scores_tell_who_returns(spark, sf001):
    as_of = returning.DEFAULT_RETURNING_AS_OF
    found = returning.likely_returning_customers(spark, sf001).toPandas()
    sales = completed(latest_order_versions(staged_landed_orders(spark, read_raw(spark, sf001, "raw_orders"))), "customer_id")
    window = (F.col("ordered_at") >= ntz_literal(as_of)) & (
        F.col("ordered_at") < ntz_literal(as_of + returning.dt.timedelta(days=returning.RETURN_DAYS)))
    came = found["customer_id"].isin([r[0] for r in sales.where(window).select("customer_id").distinct().collect()]).to_numpy()
    chance = found["return_probability"].to_numpy()
    assert len(found) > 1000 and found["customer_id"].is_unique and ((chance >= 0) & (chance <= 1)).all()
    assert _ranked_right(chance, came) >= _ranked_right(found["past_orders"].to_numpy(), came) - 0.01
    for fifth in np.array_split(np.lexsort((found["customer_id"], chance)), 5):
        assert chance[fifth].mean() == pytest.approx(came[fifth].mean(), abs=0.15)


def test_without_lessons_all_chances_are_equal(spark, odd_dir):
    landed = staged_landed_orders(spark, read_raw(spark, odd_dir, "raw_orders"))
    first = landed.agg(F.min("loaded_at")).first()[0]
    found = returning.score_returning(landed, first + returning.dt.timedelta(days=20)).collect()
    assert found and {r.return_probability for r in found} == {0.5}
    assert returning.score_returning(landed, first).count() == 0
