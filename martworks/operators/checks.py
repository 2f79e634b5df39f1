"""Data checks. Each returns the violating rows (a check passes when none come back)
or, for the suite, one failure count per check.

NULL never violates unique, accepted-values, relationship or row-rule checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.expressions import micros_between, ntz_literal


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL, all columns kept."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Each non-NULL value occurring in more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def accepted_values_violations(df: DataFrame, column: str, values: Sequence[str],
                               count_name: str = "n_records") -> DataFrame:
    """Each non-NULL value outside ``values`` (exact comparison), with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame,
                            parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti join)."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return (child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
            .select(*child.columns))


def row_rule_violations(df: DataFrame, violates: Column, columns: Sequence[str]) -> DataFrame:
    """Rows for which ``violates`` is true (NULL passes)."""
    return df.where(violates).select(*columns)


@dataclass(frozen=True)
class Freshness:
    source_name: str
    column: str
    warn_after: dt.timedelta
    error_after: dt.timedelta


def freshness(df: DataFrame, rule: Freshness, as_of: dt.datetime) -> DataFrame:
    """Age of the newest row against warn and error thresholds.

    The age equal to a threshold does not exceed it; a source without any time is
    ``error``.
    """
    as_of_lit = ntz_literal(as_of)
    newest = df.agg(F.max(rule.column).alias("max_loaded_at"))
    age = micros_between("max_loaded_at", as_of_lit)
    age_seconds = (age / F.lit(1_000_000)).cast("bigint")
    warn_s = int(rule.warn_after.total_seconds() * 1_000_000)
    error_s = int(rule.error_after.total_seconds() * 1_000_000)
    status = (F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
              .when(age > F.lit(error_s), F.lit("error"))
              .when(age > F.lit(warn_s), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return newest.select(F.lit(rule.source_name).alias("source_name"), "max_loaded_at",
                         age_seconds.alias("age_seconds"), status.alias("status"))


# -- the check suite -------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One declared check on a column of a published object."""

    kind: str  # not_null | unique | accepted_values | relationships | a row rule name
    table: str
    column: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None
    rule: str | None = None  # SQL predicate that marks a violating row
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def name(self) -> str:
        return f"{self.kind}__{self.table}__{self.column}"


def _row_rule_count(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(~c.isin(*check.values), c))
    return F.count_if(F.expr(check.rule))


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks and return ``check_name, table_name, column_name, status,
    failures`` with one row per check.

    Row rules on one object (not-null, accepted values, custom predicates) share a
    single aggregate, so each object is scanned once for all of them; unique and
    relationship checks add one grouped count or anti join each. A check naming a
    column the object lacks reports ``error`` with NULL failures and the rest still run.
    """
    parts: list[DataFrame] = []
    fused: dict[str, list[Check]] = {}
    for check in checks:
        df = tables[check.table]
        if check.column not in df.columns:
            parts.append(_result_row(df, check, None))
            continue
        if check.kind in ("unique", "relationships"):
            parts.append(_keyed_check(tables, check))
        else:
            fused.setdefault(check.table, []).append(check)
    for table, group in fused.items():
        counts = tables[table].agg(*[_row_rule_count(c).alias(f"c{i}")
                                     for i, c in enumerate(group)])
        rows = F.array(*[F.struct(F.lit(c.name).alias("check_name"),
                                  F.lit(c.table).alias("table_name"),
                                  F.lit(c.column).alias("column_name"),
                                  F.col(f"c{i}").cast("bigint").alias("failures"))
                         for i, c in enumerate(group)])
        parts.append(counts.select(F.inline(rows)).select(*_RESULT_COLUMNS[:3], _status(),
                                                          "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_RESULT_COLUMNS = ["check_name", "table_name", "column_name", "status", "failures"]


def _status() -> Column:
    return (F.when(F.col("failures").isNull(), F.lit("error"))
            .when(F.col("failures") == 0, F.lit("pass"))
            .otherwise(F.lit("fail")).alias("status"))


def _keyed_check(tables: dict[str, DataFrame], check: Check) -> DataFrame:
    df = tables[check.table]
    if check.kind == "unique":
        violations = unique_violations(df, check.column)
    else:
        violations = relationship_violations(df, check.column, tables[check.parent],
                                             check.parent_column or check.column)
    counted = violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    return counted.select(F.lit(check.name).alias("check_name"),
                          F.lit(check.table).alias("table_name"),
                          F.lit(check.column).alias("column_name"), _status(), "failures")


def _result_row(df: DataFrame, check: Check, failures) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame(
        [(check.name, check.table, check.column, failures)],
        "check_name string, table_name string, column_name string, failures bigint",
    ).select(*_RESULT_COLUMNS[:3], _status(), "failures")
