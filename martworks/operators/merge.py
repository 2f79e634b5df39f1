"""Keyed merges: delete+insert upserts and latest-version selection.

Each shuffles once on the key. None collects anything to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.functions.expressions import micros_between, ntz_literal

EPOCH = dt.datetime(1970, 1, 1)


def delete_insert(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then insert the whole batch.

    Duplicates in either input are kept as they are. A NULL key matches nothing, so a
    target row with a NULL key stays. Columns follow the target's order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def _descending(col: Column, dtype) -> Column:
    """A value that orders like ``col`` reversed (numbers and times only)."""
    if isinstance(dtype, T.TimestampNTZType):
        return -micros_between(ntz_literal(EPOCH), col)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.DateType):
        return -F.datediff(col, F.lit(EPOCH.date()))
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"cannot order {dtype.simpleString()} descending in an aggregate key")


def _restored(value: Column, dtype) -> Column:
    """The column that :func:`_descending` made ``value`` from."""
    if isinstance(dtype, T.TimestampNTZType):
        seconds = (-value).cast("decimal(19,0)") * F.lit(Decimal("0.000001"))
        return ntz_literal(EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(-value)
    if isinstance(dtype, T.DateType):
        return F.date_add(F.lit(EPOCH.date()), -value)
    return -value


def pick_per_key(df: DataFrame, key: str | Sequence[str],
                 order: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per key: the row that sorts first under ``order``.

    ``order`` lists ``(column, "asc" | "desc")``; NULL counts as the lowest value, so
    it wins an ascending column and loses a descending one. This is one aggregate (the
    minimum of a struct that encodes the order), so rows are combined on the map
    side: a key with very many rows, or many exact copies, never reaches one task as
    raw rows. The ordering columns are decoded from the struct, not shuffled a second
    time. Of rows that tie on every order column, the one with the smallest other values is
    taken, known ones before NULL.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts, values = [], {}
    for i, (name, direction) in enumerate(order):
        col, dtype, value = F.col(name), df.schema[name].dataType, F.col(f"_pick.v{i}")
        if direction == "asc":
            parts += [col.isNotNull().alias(f"p{i}"), col.alias(f"v{i}")]
            values[name] = value
        elif direction == "desc":
            parts += [col.isNull().alias(f"p{i}"), _descending(col, dtype).alias(f"v{i}")]
            values[name] = _restored(value, dtype)
        else:
            raise ValueError("direction must be 'asc' or 'desc'")
    for i, name in enumerate(c for c in df.columns if c not in keys and c not in values):
        parts += [F.col(name).isNull().alias(f"m{i}"), F.col(name).alias(f"o{i}")]
        values[name] = F.col(f"_pick.o{i}")
    picked = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_pick"))
    return picked.select(*[F.col(c) if c in keys else values[c].cast(df.schema[c].dataType).alias(c)
                           for c in df.columns])
