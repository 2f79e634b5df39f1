"""Scalar expressions, all JVM-side so they stay inside whole-stage code generation.

Money is exact: integer cents become ``DECIMAL(16 + p, p)`` dollars without passing
through floating point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text that stands for NULL inside a change hash, so NULL and empty text differ.
NULL_MARKER = "__dbt_null__"
# Separator between the tracked values inside a change hash.
HASH_SEPARATOR = "||"
# Far-future end of an open type-2 version.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_dollars(cents: ColumnOrName, precision: int = 2) -> Column:
    """Integer cents to exact dollars, rounded half away from zero to ``precision``.

    The division happens on a decimal, never a double; NULL stays NULL.
    """
    exact = _col(cents).cast("decimal(20,0)") / F.lit(100)
    return F.round(exact, precision).cast(f"decimal({16 + precision},{precision})")


def normalize_price_unit(price: ColumnOrName, is_dollar: ColumnOrName,
                         precision: int = 2) -> Column:
    """A price already in whole dollars when the flag is true, else cents converted.

    A NULL flag counts as cents.
    """
    dollars = _col(price).cast(f"decimal({16 + precision},{precision})")
    return F.when(_col(is_dollar) == F.lit(True), dollars).otherwise(
        cents_to_dollars(price, precision))


def concat_full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def to_timestamp_ntz(value: ColumnOrName) -> Column:
    """Cast to a zoneless timestamp; a trailing zone designator is dropped, not applied."""
    return _col(value).cast("timestamp_ntz")


def coalesce_default(value: ColumnOrName, default) -> Column:
    """Replace NULL with a default, e.g. zero for a missing metric."""
    return F.coalesce(_col(value), F.lit(default))


def change_hash(columns: list[str], null_marker: str = NULL_MARKER,
                separator: str = HASH_SEPARATOR) -> Column:
    """Lower-case hex MD5 of the tracked values as text, in the order given.

    Each NULL becomes ``null_marker`` so that NULL and empty text hash differently.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_marker)) for c in columns]
    return F.md5(F.concat_ws(separator, *parts))


def validity_end(next_start: ColumnOrName) -> Column:
    """End of a version: the next version's start, or the far-future sentinel."""
    return F.coalesce(_col(next_start), ntz_literal(OPEN_END))


def cents_to_dollars_sql(column: str, precision: int = 2) -> str:
    """The SQL text of :func:`cents_to_dollars`, for view definitions."""
    return (f"CAST(ROUND(CAST({column} AS DECIMAL(20,0)) / 100, {precision}) "
            f"AS DECIMAL({16 + precision},{precision}))")


def normalize_price_unit_sql(price: str, is_dollar: str, precision: int = 2) -> str:
    """The SQL text of :func:`normalize_price_unit`, for view definitions."""
    return (f"CASE WHEN {is_dollar} = true THEN CAST({price} AS "
            f"DECIMAL({16 + precision},{precision})) "
            f"ELSE {cents_to_dollars_sql(price, precision)} END")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Microseconds from ``start`` to ``end`` (zoneless timestamps), exact and
    independent of the session time zone: the difference is a day-time interval
    whose fields are summed."""
    iv = _col(end) - _col(start)
    return (F.extract(F.lit("DAY"), iv).cast("bigint") * F.lit(86_400_000_000)
            + F.extract(F.lit("HOUR"), iv).cast("bigint") * F.lit(3_600_000_000)
            + F.extract(F.lit("MINUTE"), iv).cast("bigint") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("bigint"))


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zoneless timestamp literal built from its text, so that neither the Python
    process's nor the session's time zone can shift it."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")
