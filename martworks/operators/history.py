"""Type-2 history: versions from a change log, and snapshots of a current-state table.

:func:`scd2_from_history` turns a change log (many rows per business key, each taking
effect at a time) into versions with validity intervals. Two closing rules exist:

* ``close_on="next_row"``: a version ends at the key's next input row, whether or not
  that row changed anything. A log A, A, B therefore leaves a gap between the second A
  and B, and a log ending in a repeat leaves the key without a current version.
* ``close_on="next_change"``: consecutive equal rows form one version that lasts until
  the next real change; versions are contiguous and the last one is current.

:func:`snapshot_check` compares a current-state extract with stored history and returns
the next history: changed versions are closed at the run time and new ones opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.expressions import change_hash, ntz_literal, validity_end
from martworks.operators.lineage import materialize
from martworks.operators.neighbors import busy_keys, day_number, split_busy, with_neighbors


def scd2_from_history(source: DataFrame, business_key: str | Sequence[str],
                      tracked_columns: Sequence[str], effective_from_column: str,
                      valid_from_column: str = "dbt_valid_from",
                      valid_to_column: str = "dbt_valid_to",
                      current_flag_column: str = "is_current",
                      change_hash_column: str = "scd2_change_hash",
                      close_on: str = "next_row",
                      split_hot_keys: bool = True) -> DataFrame:
    """Versions of each key from a change log.

    Rows of a key are ordered by the effective time (NULL last), ties by change hash.
    With ``close_on="next_row"`` the output is every source column, the hash,
    ``previous_<hash>``, ``next_<valid_from>``, the validity bounds and the current
    flag; with ``"next_change"`` the two helper columns are left out.

    Rows are shuffled once, on the key. ``split_hot_keys`` first counts the rows of each
    key and spreads those of very active ones over day segments of the effective time, so
    that none lands in a single task; leave it out where a key can't have many rows.
    """
    if close_on not in ("next_row", "next_change"):
        raise ValueError("close_on must be 'next_row' or 'next_change'")
    keys = [business_key] if isinstance(business_key, str) else list(business_key)

    def versions(rows: DataFrame, split: Column | None) -> DataFrame:
        return _versions(rows, keys, tracked_columns, effective_from_column, valid_from_column,
                         valid_to_column, current_flag_column, change_hash_column, close_on, split)

    busy = busy_keys(source, keys) if split_hot_keys else None
    if busy is None:
        return versions(source.repartition(*keys), None)
    others, active = split_busy(source, keys, busy)
    return versions(others.repartition(*keys), None).unionByName(
        versions(active, day_number(effective_from_column)))


def _versions(source: DataFrame, keys: list[str], tracked_columns: Sequence[str], effective_from_column: str,
              valid_from_column: str, valid_to_column: str, current_flag_column: str, change_hash_column: str,
              close_on: str, split: Column | None) -> DataFrame:
    source_columns = source.columns
    prev_hash = f"previous_{change_hash_column}"
    next_from = f"next_{valid_from_column}"
    # Exact copies tie on every ordering column; they are collapsed first and their number
    # kept. Those of a very active key are combined before they are shuffled.
    copies = "_scd2_copies"
    collapsed = source.groupBy(*source_columns).agg(F.count(F.lit(1)).alias(copies))
    hashed = collapsed.withColumn(change_hash_column, change_hash(list(tracked_columns)))
    order = [effective_from_column, change_hash_column]

    if close_on == "next_row":
        linked = with_neighbors(hashed, keys, order, lag={prev_hash: change_hash_column},
                                lead={next_from: effective_from_column}, split=split)
        # The first of several copies is followed by its own copy.
        linked = linked.withColumn(next_from, F.when(F.col(copies) > 1,
                                                     F.col(effective_from_column))
                                   .otherwise(F.col(next_from)))
        kept = linked.where(F.col(prev_hash).isNull()
                            | (F.col(prev_hash) != F.col(change_hash_column)))
        return kept.select(
            *source_columns, change_hash_column, prev_hash, next_from,
            F.col(effective_from_column).alias(valid_from_column),
            validity_end(next_from).alias(valid_to_column),
            F.col(next_from).isNull().alias(current_flag_column))

    changes = with_neighbors(hashed, keys, order, lag={prev_hash: change_hash_column},
                             split=split)
    starts = changes.where(F.col(prev_hash).isNull()
                           | (F.col(prev_hash) != F.col(change_hash_column))).drop(prev_hash,
                                                                                 copies)
    linked = with_neighbors(starts, keys, order, lead={next_from: effective_from_column},
                            split=split)
    return linked.select(
        *source_columns, change_hash_column,
        F.col(effective_from_column).alias(valid_from_column),
        validity_end(next_from).alias(valid_to_column),
        F.col(next_from).isNull().alias(current_flag_column))


def version_at(history: DataFrame, at: Column, valid_from_column: str = "dbt_valid_from",
               valid_to_column: str = "dbt_valid_to") -> Column:
    """True for the version in force at ``at`` (half-open interval)."""
    return (F.col(valid_from_column) <= at) & (F.col(valid_to_column) > at)


# -- snapshots ------------------------------------------------------------------------

SNAPSHOT_COLUMNS = ("dbt_scd_id", "dbt_valid_from", "dbt_valid_to")


def snapshot_id(key: str, run_at: dt.datetime) -> Column:
    """MD5 of the key as text, ``||`` and the run time as ``YYYY-MM-DD HH:MM:SS``."""
    stamp = run_at.strftime("%Y-%m-%d %H:%M:%S")
    return F.md5(F.concat(F.col(key).cast("string"), F.lit("||" + stamp)))


@dataclass
class SnapshotResult:
    """One run's outcome: the whole history after the run, its two parts (versions
    still open, versions closed by this run), the keys skipped for repeats and the
    run's key counts."""

    history: DataFrame
    open_after: DataFrame
    closed_now: DataFrame
    skipped: DataFrame
    summary: DataFrame


def snapshot_check(history: DataFrame | None, source: DataFrame, unique_key: str,
                   check_cols: Sequence[str], run_at: dt.datetime) -> SnapshotResult:
    """One snapshot run with the ``check`` strategy at ``run_at``.

    * a key without an open version is inserted, open from ``run_at``;
    * an open version whose checked columns differ (NULL equals only NULL) is closed
      at ``run_at`` and the source row inserted;
    * equal checked columns change nothing, even if other columns moved;
    * open keys absent from the source stay open;
    * a key occurring more than once in the source is skipped this run.

    ``history`` is None on the first run (it may also hold only the open versions).
    The work is a per-key count of the source (a partial aggregate), one outer join
    of open versions with the source on the key, materialised once because four
    outputs read it, and small counts.
    """
    run_lit = ntz_literal(run_at)
    data_cols = [c for c in source.columns]
    # Key counts are a partial aggregate, so a key repeated very often is combined on
    # the map side; the semi join keeps the rows of keys seen once.
    per_key = source.groupBy(unique_key).agg(F.count(F.lit(1)).alias("_snap_n"))
    skipped = per_key.where(F.col("_snap_n") > 1).select(unique_key)
    single = source.join(per_key.where(F.col("_snap_n") == 1).select(unique_key),
                         unique_key, "left_semi")
    new_rows_cols = [*data_cols, snapshot_id(unique_key, run_at).alias("dbt_scd_id"),
                     run_lit.alias("dbt_valid_from"),
                     F.lit(None).cast("timestamp_ntz").alias("dbt_valid_to")]
    if history is None:
        inserted = single.select(*new_rows_cols)
        events = (single.select(F.lit("new").alias("_snap_state"))
                  .unionByName(skipped.select(F.lit("skipped").alias("_snap_state"))))
        closed_now = inserted.limit(0)
        return SnapshotResult(inserted, inserted, closed_now, skipped, _summary(events, run_lit))

    hist_cols = history.columns
    is_open = F.col("dbt_valid_to").isNull()
    open_v = history.where(is_open)
    closed_before = history.where(~is_open)
    o = open_v.alias("o")
    s = single.alias("s")
    joined = (o.join(s, F.col(f"o.{unique_key}") == F.col(f"s.{unique_key}"), "full_outer")
              .withColumn("_snap_has_o", F.col(f"o.{unique_key}").isNotNull())
              .withColumn("_snap_has_s", F.col(f"s.{unique_key}").isNotNull()))
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
    state = (F.when(~F.col("_snap_has_o"), F.lit("new"))
             .when(~F.col("_snap_has_s"), F.lit("absent"))
             .when(same, F.lit("unchanged"))
             .otherwise(F.lit("changed")))
    # Feeds the kept, closed and inserted versions and the counts: written once.
    joined = materialize(joined.withColumn("_snap_state", state))
    kept_open = joined.where(F.col("_snap_state").isin("absent", "unchanged")).select(
        *[F.col(f"o.{c}").alias(c) for c in hist_cols])
    closed_now = joined.where(F.col("_snap_state") == "changed").select(
        *[(run_lit if c == "dbt_valid_to" else F.col(f"o.{c}")).alias(c) for c in hist_cols])
    inserted = joined.where(F.col("_snap_state").isin("new", "changed")).select(
        *[F.col(f"s.{c}").alias(c) for c in data_cols],
        snapshot_id(f"s.{unique_key}", run_at).alias("dbt_scd_id"),
        run_lit.alias("dbt_valid_from"), F.lit(None).cast("timestamp_ntz").alias("dbt_valid_to"))
    open_after = kept_open.unionByName(inserted.select(*hist_cols))
    new_history = closed_before.unionByName(closed_now).unionByName(open_after)

    # Open keys with no usable source row are missing unless they were skipped.
    missing = (joined.where(F.col("_snap_state") == "absent")
               .select(F.col(f"o.{unique_key}").alias(unique_key))
               .join(skipped, unique_key, "left_anti"))
    events = (joined.where(F.col("_snap_state") != "absent").select("_snap_state")
              .unionByName(missing.select(F.lit("missing").alias("_snap_state")))
              .unionByName(skipped.select(F.lit("skipped").alias("_snap_state"))))
    summary = _summary(events, run_lit)
    return SnapshotResult(new_history, open_after, closed_now, skipped, summary)


def _summary(events: DataFrame, run_lit: Column) -> DataFrame:
    """One row of key counts per state, from one row per counted key."""
    state = F.col("_snap_state")
    return events.agg(*[F.count_if(state == s).alias(f"{s}_keys") for s in
                        ("new", "changed", "unchanged", "missing", "skipped")]).select(
        run_lit.alias("snapshot_at"), "new_keys", "changed_keys", "unchanged_keys",
        "missing_keys", "skipped_keys")
