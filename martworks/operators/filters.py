"""Row filters. All are plain predicates, so Catalyst pushes them to the scan.

The staging models filter keys, status lists and flags in their SQL; these cover
the look-back cut, the high-water mark and the existence probe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookback_start(as_of: dt.date | str | Column | None, days: int) -> Column:
    """Midnight ``days`` days before ``as_of`` (today when ``as_of`` is None)."""
    if as_of is None:
        base = F.current_date()
    elif isinstance(as_of, Column):
        base = as_of.cast("date")
    else:
        base = F.lit(as_of).cast("date")
    return F.date_sub(base, days).cast("timestamp_ntz")


def dev_lookback(df: DataFrame, column: str, target: str, days: int = 100,
                 as_of: dt.date | str | Column | None = None) -> DataFrame:
    """In the ``dev`` target keep rows from midnight ``days`` days before ``as_of``
    onward (no upper bound, NULL times dropped); other targets keep every row.

    ``days`` counts days, not rows.
    """
    if target != "dev":
        return df
    return df.filter(F.col(column) >= lookback_start(as_of, days))


def after_mark(df: DataFrame, column: str, mark: Column) -> DataFrame:
    """Rows strictly later than a mark; NULL times and a NULL mark admit nothing."""
    return df.filter(F.col(column) > mark)


def exists(df: DataFrame, predicate: Column) -> bool:
    """Whether any row satisfies the predicate; stops at the first match."""
    return not df.filter(predicate).isEmpty()
