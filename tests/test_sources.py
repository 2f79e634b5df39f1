"""Sources: typed CSV seeds and the JDBC round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import types as T
from martworks.sources.csv_seed import load_seed

SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("note", T.StringType()),
    T.StructField("amount_cents", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("ordered_at", T.TimestampNTZType()),
])


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "seed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_seed_types_quotes_blanks_and_times(spark):
    # Made-up rows for the test, including awkward text.
    path = _csv(
        "order_id,note,amount_cents,is_active,ordered_at\n"
        '9000000000001,"a, quoted ""note""",150,true,2020-03-04T05:06:07Z\n'
        '2,"",-5,false,2020-03-04 05:06:07\n'
        "3,,,,\n"
        '4,"  padded  Ünïcode ",0,true,2021-01-01 00:00:00\n')
    rows = load_seed(spark, path, SCHEMA).orderBy("order_id").collect()
    assert [tuple(r) for r in rows] == [
        (2, "", -5, False, dt.datetime(2020, 3, 4, 5, 6, 7)),
        (3, None, None, None, None),
        (4, "  padded  Ünïcode ", 0, True, dt.datetime(2021, 1, 1)),
        (9000000000001, 'a, quoted "note"', 150, True, dt.datetime(2020, 3, 4, 5, 6, 7)),
    ]


def test_seed_fails_on_a_value_that_does_not_parse(spark):
    path = _csv("order_id,note,amount_cents,is_active,ordered_at\nx1,a,1,true,2020-01-01 00:00:00\n")
    with pytest.raises(Exception):
        load_seed(spark, path, SCHEMA).collect()
