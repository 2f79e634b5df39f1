"""Snapshot runs: transitions, idempotence, rejection of earlier runs, and a replay over
the sample extracts checked against a plain Python replay."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest

from martworks.plans.snapshots import (
    SnapshotRunError,
    apply_new_extracts,
    replay_snapshots,
    snapshot_history,
    snapshot_run,
    snapshot_store,
)
from martworks.plans.warehouse import Warehouse

SCHEMA = "customer_id bigint, full_name string, email string, status string, updated_at timestamp_ntz"
R1 = dt.datetime(2025, 1, 1)
R2 = dt.datetime(2025, 4, 1)


def _src(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_one_run_transitions(spark):
    # Made-up profiles for the test.
    wh = Warehouse(spark)
    table = f"snap_{uuid.uuid4().hex[:6]}"
    first = [(1, "A", "a@x", "active", R1), (2, "B", "b@x", "active", R1),
             (3, "C", "c@x", "active", R1)]
    snapshot_run(spark, _src(spark, first), R1, wh, table=table)
    second = [(1, "A2", "a@x", "active", R2),            # changed
              (2, "B", "b@x", "active", R2),             # only updated_at moved
              (4, "D", None, "active", R2),              # new; key 3 is missing
              (5, "E", "e1", "active", R2), (5, "E", "e2", "active", R2)]  # skipped
    summary = snapshot_run(spark, _src(spark, second), R2, wh, table=table).first()
    assert (summary.new_keys, summary.changed_keys, summary.unchanged_keys,
            summary.missing_keys, summary.skipped_keys) == (1, 1, 1, 1, 1)
    hist = sorted((r.customer_id, r.full_name, r.dbt_valid_from, r.dbt_valid_to)
                  for r in _history(wh, table).collect())
    assert hist == [(1, "A", R1, R2), (1, "A2", R2, None), (2, "B", R1, None),
                    (3, "C", R1, None), (4, "D", R2, None)]
    scd_id = [r.dbt_scd_id for r in _history(wh, table).collect()
              if r.customer_id == 4][0]
    assert scd_id == hashlib.md5(b"4||2025-04-01 00:00:00").hexdigest()
    # Repeating the last run changes nothing; an earlier run time is rejected.
    assert snapshot_run(spark, _src(spark, second), R2, wh, table=table) is None
    assert _history(wh, table).count() == 5
    with pytest.raises(SnapshotRunError):
        snapshot_run(spark, _src(spark, first), R1, wh, table=table)


def _history(wh, table):
    return snapshot_history(snapshot_store(wh, "snapshots", table))


def _python_replay(path):
    rows = pq.read_table(path).to_pylist()
    rows = [r for r in rows if r["customer_id"] is not None and r["updated_at"] is not None]
    history = []  # dicts with valid_from / valid_to
    summaries = []
    for run_at in sorted({r["snapshot_at"] for r in rows}):
        extract = [r for r in rows if r["snapshot_at"] == run_at]
        counts = Counter(r["customer_id"] for r in extract)
        single = {r["customer_id"]: r for r in extract if counts[r["customer_id"]] == 1}
        skipped = {k for k, n in counts.items() if n > 1}
        open_v = {v["customer_id"]: v for v in history if v["dbt_valid_to"] is None}
        stats = Counter()
        for k, row in single.items():
            old = open_v.get(k)
            if old is None:
                stats["new"] += 1
            elif any(old[c] != row[c] for c in ("full_name", "email", "status")):
                stats["changed"] += 1
                old["dbt_valid_to"] = run_at
            else:
                stats["unchanged"] += 1
                continue
            history.append({**{c: row[c] for c in ("customer_id", "full_name", "email",
                                                   "status", "updated_at")},
                            "dbt_valid_from": run_at, "dbt_valid_to": None})
        stats["missing"] = len([k for k in open_v if k not in counts])
        stats["skipped"] = len(skipped)
        summaries.append((run_at, stats["new"], stats["changed"], stats["unchanged"],
                          stats["missing"], stats["skipped"]))
    return history, summaries


def test_replay_matches_python_replay(spark, odd_dir):
    path = os.path.join(odd_dir, "raw_customer_snapshot.parquet")
    want_hist, want_summary = _python_replay(path)
    wh = Warehouse(spark)
    table = f"snap_{uuid.uuid4().hex[:6]}"
    extracts = spark.read.parquet(path).where("customer_id IS NOT NULL AND updated_at IS NOT NULL")
    replay_snapshots(spark, extracts, wh, table=table)
    got = sorted((r.customer_id, r.full_name or "", r.email or "", r.status or "",
                  r.dbt_valid_from, r.dbt_valid_to or dt.datetime.max)
                 for r in _history(wh, table).collect())
    want = sorted((v["customer_id"], v["full_name"] or "", v["email"] or "", v["status"] or "",
                   v["dbt_valid_from"], v["dbt_valid_to"] or dt.datetime.max) for v in want_hist)
    assert got == want
    summary = sorted(tuple(r) for r in wh.table("snapshots", f"{table}_runs").collect())
    assert summary == want_summary


def test_interrupted_run_converges_when_repeated(spark):
    from martworks.operators.history import snapshot_check
    from martworks.plans.snapshots import (
        SNAPSHOT_CHECK_COLS,
        SNAPSHOT_KEY,
        run_code,
    )
    wh = Warehouse(spark)
    table = f"snap_{uuid.uuid4().hex[:6]}"
    first = [(1, "A", "a@x", "active", R1), (2, "B", "b@x", "active", R1)]
    second = [(1, "A2", "a@x", "active", R2), (2, "B", "b@x", "active", R2)]
    snapshot_run(spark, _src(spark, first), R1, wh, table=table)
    # Simulate a run that stopped after adding its closed partition.
    store = snapshot_store(wh, "snapshots", table)
    open_v = store.read_buckets([0]).drop(store.BUCKET)
    partial = snapshot_check(open_v, _src(spark, second), SNAPSHOT_KEY, SNAPSHOT_CHECK_COLS, R2)
    store.replace_buckets(store.with_bucket(partial.closed_now), [run_code(R2)])
    snapshot_run(spark, _src(spark, second), R2, wh, table=table)
    hist = sorted((r.customer_id, r.full_name, r.dbt_valid_from, r.dbt_valid_to)
                  for r in _history(wh, table).collect())
    assert hist == [(1, "A", R1, R2), (1, "A2", R2, None), (2, "B", R1, None)]


def test_new_extracts_keep_history_of_removed_ones(spark):
    # Made-up profiles; key 9 is repeated in both extracts and so skipped.
    wh = Warehouse(spark)
    table = f"snap_{uuid.uuid4().hex[:6]}"
    schema = SCHEMA + ", snapshot_at timestamp_ntz"
    old = [(1, "A", "a@x", "active", R1, R1), (9, "X", "1", "s", R1, R1), (9, "X", "2", "s", R1, R1)]
    new = [(1, "A2", "a@x", "active", R2, R2), (9, "X", "1", "s", R2, R2), (9, "X", "2", "s", R2, R2)]
    apply_new_extracts(spark, spark.createDataFrame(old, schema), wh, table=table)
    apply_new_extracts(spark, spark.createDataFrame(new, schema), wh, table=table)
    hist = sorted((r.customer_id, r.full_name, r.dbt_valid_to) for r in _history(wh, table).collect())
    assert hist == [(1, "A", R2), (1, "A2", None)]
    skipped = wh.table("snapshots", f"{table}_skipped").select("snapshot_at").distinct().collect()
    assert {r[0] for r in skipped} == {R1, R2}


def test_run_before_an_unchanged_one_is_rejected(spark):
    wh = Warehouse(spark)
    table = f"snap_{uuid.uuid4().hex[:6]}"
    same = [(1, "A", "a@x", "active", R1)]
    snapshot_run(spark, _src(spark, same), R1, wh, table=table)
    snapshot_run(spark, _src(spark, same), R2, wh, table=table)
    before = _history(wh, table).collect()
    with pytest.raises(SnapshotRunError):
        snapshot_run(spark, _src(spark, [(1, "B", "a@x", "active", R1)]), R1 + (R2 - R1) / 2, wh, table=table)
    assert snapshot_run(spark, _src(spark, same), R2, wh, table=table) is None
    assert _history(wh, table).collect() == before
