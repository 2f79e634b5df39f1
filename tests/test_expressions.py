"""Scalar functions: exact money, unit normalisation, names, times and change hashes."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martworks.functions.expressions import (
    OPEN_END,
    cents_to_dollars,
    change_hash,
    concat_full_name,
    normalize_price_unit,
    to_timestamp_ntz,
    validity_end,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_cents_to_dollars_examples(spark):
    got = _one(spark, [(0,), (100,), (150,), (1999,), (10000,), (None,)], "c bigint",
               cents_to_dollars("c"))
    assert got == [Decimal("0.00"), Decimal("1.00"), Decimal("1.50"), Decimal("19.99"),
                   Decimal("100.00"), None]


def test_cents_to_dollars_rounds_half_away_from_zero(spark):
    got = _one(spark, [(725,), (-725,)], "c bigint", cents_to_dollars("c", 1))
    assert got == [Decimal("7.3"), Decimal("-7.3")]


def test_cents_to_dollars_type_is_exact_decimal(spark):
    df = spark.createDataFrame([(1,)], "c int").select(cents_to_dollars("c").alias("d"))
    assert df.schema["d"].dataType.simpleString() == "decimal(18,2)"


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(min_value=-10_000_000, max_value=10_000_000), min_size=1,
                max_size=30))
def test_cents_to_dollars_matches_decimal_arithmetic(spark, values):
    got = _one(spark, [(v,) for v in values], "c bigint", cents_to_dollars("c"))
    assert got == [(Decimal(v) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in values]


def test_normalize_price_unit(spark):
    got = _one(spark, [(500, True), (500, False), (500, None), (None, True)],
               "p int, d boolean", normalize_price_unit("p", "d"))
    assert got == [Decimal("500.00"), Decimal("5.00"), Decimal("5.00"), None]


def test_full_name_is_null_when_a_part_is_null(spark):
    # Made-up names for the test.
    got = _one(spark, [("Ann", "Lee"), (None, "Lee"), ("Ann", None), ("", "Lee")],
               "a string, b string", concat_full_name("a", "b"))
    assert got == ["Ann Lee", None, None, " Lee"]


def test_zone_designator_is_dropped_without_shift(spark):
    got = _one(spark, [("2020-03-04T05:06:07Z",), ("2020-03-04 05:06:07",)], "t string",
               to_timestamp_ntz(F.regexp_replace("t", "Z$", "")))
    assert got == [dt.datetime(2020, 3, 4, 5, 6, 7)] * 2


def test_change_hash_marks_null_and_keeps_empty_text(spark):
    rows = [("a", None, "x"), ("a", "", "x")]
    got = _one(spark, rows, "f string, e string, s string", change_hash(["f", "e", "s"]))
    expect = [hashlib.md5(b"a||__dbt_null__||x").hexdigest(),
              hashlib.md5(b"a||||x").hexdigest()]
    assert got == expect
    assert got[0] != got[1]


def test_validity_end_sentinel(spark):
    got = _one(spark, [(None,), (dt.datetime(2024, 1, 1),)], "t timestamp_ntz",
               validity_end("t"))
    assert got == [OPEN_END, dt.datetime(2024, 1, 1)]


def test_micros_between_ignores_the_session_time_zone(spark):
    from martworks.functions.expressions import micros_between
    rows = [(dt.datetime(2024, 3, 9, 12, 0), dt.datetime(2024, 3, 11, 12, 0, 0, 250)),
            (dt.datetime(2024, 3, 11, 12, 0), dt.datetime(2024, 3, 9, 11, 59, 59))]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one(spark, rows, "a timestamp_ntz, b timestamp_ntz", micros_between("a", "b"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [int((b - a) / dt.timedelta(microseconds=1)) for a, b in rows]
