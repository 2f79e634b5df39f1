"""Near-duplicate documents by one-permutation MinHash, confirmed on whole shingle sets.

1. One pass hashes every text into its set of word shingles. The range of the hash is cut
   into equal bins, and each bin's smallest value is the signature; an empty bin takes the
   value of another, chosen by a random order of its own (optimal densification). Documents
   with equal sets go on as one.
2. Rows of the signature make bands. In every bucket of a band, one document, the same in
   all buckets that hold it and nothing of higher priority, is the centre of a star. A
   bucket of any size thus gives one edge per member, and the stars' components are
   families that may hold links.
3. Within a family, shingle sets are compared in full. A document is compared only with
   those not yet reached, so a group of copies is settled by few comparisons. Families
   beyond a task's size are cut into blocks, and each two blocks meet in a task.

Links with the required similarity end in connected components over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.shingles import distinct, mix, overlap, shingle_sets
from martworks.llm.tables import read_table
from martworks.operators.components import connected_components
from martworks.operators.lineage import materialize

#: Two documents at the least similarity of 0.8 share a bucket with all but three in a
#: million chances.
BANDS, ROWS = 32, 5
SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: Shingles that a task compares at a time; 8 bytes each.
TASK_SHINGLES = 1_000_000

_BINS = BANDS * ROWS
_EDGES = (np.arange(_BINS + 1, dtype=np.float64) * (2.0 ** 64 / _BINS))[:-1].astype(np.uint64)
_ORDERS = np.argsort(np.random.default_rng(11).random((_BINS, _BINS)), axis=1).astype(np.int16)


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest value of every bin of a sorted, distinct, non-empty set of hashes."""
    first = np.searchsorted(values, _EDGES)
    filled = np.diff(np.append(first, len(values))) > 0
    source = np.arange(_BINS)
    if not filled.all():
        full = np.flatnonzero(filled)
        empty = np.flatnonzero(~filled)
        source[empty] = full[_ORDERS[np.ix_(empty, full)].argmin(axis=1)]
    return values[first[source]]


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket key per band of the set's signature."""
    rows = signature(values).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys + rows[:, i])
    return keys.view(np.int64)


def sketch(docs: DataFrame, width: int, fold_case: bool) -> DataFrame:
    """doc_id, n_shingles, set_key (a 128-bit hash of the set, null if empty) and bands."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sizes, keys, bands = [], [], []
                for found in shingle_sets(batch.column(1), width, fold_case):
                    sizes.append(len(found))
                    keys.append(np.array([found.sum(), mix(found + np.uint64(1)).sum()]).tobytes()
                                if len(found) else None)
                    bands.append(band_keys(found) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def star_edges(members: DataFrame) -> DataFrame:
    """From (id, bands): an edge from each member of a bucket to the bucket's centre."""
    posted = members.select("id", F.explode("bands").alias("bucket"))
    rank = F.struct(F.xxhash64("id").alias("rank"), F.col("id"))
    centres = (posted.groupBy("bucket").agg(F.min(rank)["id"].alias("centre"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    return (posted.join(centres, "bucket").where("id != centre").select("id", "centre").distinct())


def _reached(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component, linking sets whose intersection is at
    least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    root = np.arange(len(sets))
    if len(sets) == 2:
        common = overlap(*sets)
        if 100 * common >= percent * (sizes.sum() - common):
            root[1] = 0
        return root
    values, ids, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    # Shingles of a single set can't be shared; each set's others stand together in ``flat``.
    shared = seen[ids] > 1
    kept = np.add.reduceat(shared, cuts[:-1]) if len(sets) else sizes
    parts = np.split(ids[shared], np.cumsum(kept)[:-1])
    mark = np.zeros(len(values), bool)
    open_ = list(order)
    while open_:
        start, queue = open_[0], [open_[0]]
        open_ = np.array(open_[1:], np.int64)
        flat, ends = _join(parts, open_)
        while queue and len(open_):
            at = queue.pop()
            root[at] = start
            mark[parts[at]] = True
            low, high = np.searchsorted(sizes[open_] * 100, [sizes[at] * percent, 0])
            high = np.searchsorted(sizes[open_] * percent, sizes[at] * 100, "right")
            if low < high:
                hits = np.concatenate([[0], np.cumsum(mark[flat[ends[low]:ends[high]]])])
                common = np.diff(hits[ends[low:high + 1] - ends[low]])
                union = sizes[open_[low:high]] + sizes[at] - common
                linked = low + np.flatnonzero(100 * common >= percent * union)
                if len(linked):
                    queue += open_[linked].tolist()
                    open_ = np.delete(open_, linked)
                    flat, ends = _join(parts, open_)
            mark[parts[at]] = False
        for at in queue:
            root[at] = start
        open_ = list(open_)
    return root


def _join(parts: list[np.ndarray], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own = [parts[i] for i in which]
    return (np.concatenate(own) if own else np.zeros(0, np.int64),
            np.concatenate([[0], np.cumsum([len(p) for p in own])]).astype(np.int64))


def confirm_links(members: DataFrame, percent: int) -> DataFrame:
    """Edges (id, other) that span the confirmed components within each family.

    ``members`` has id, family, ``values`` (sorted 64-bit hashes as bytes) and should be
    stored.
    """
    size = F.octet_length("values") / 8
    # One row per family that needs more than one block.
    families = members.groupBy("family").agg(
        F.ceil(F.sum(size) / TASK_SHINGLES).cast("int").alias("blocks"))
    bundles = max(1, int((members.agg(F.sum(size)).first()[0] or 0) // TASK_SHINGLES))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    others = F.expr("filter(sequence(0, blocks - 1), x -> x != own)")
    placed = members.join(families, "family").withColumn("own", own)
    alone = placed.where("blocks = 1").select(
        F.pmod(F.xxhash64("family"), F.lit(bundles)).alias("task"), F.lit(0).alias("pair"),
        "family", "id", "values")
    cut = placed.where("blocks > 1").withColumn("x", F.explode(others)).select(
        F.col("family").alias("task"),
        (F.least("own", "x") * F.col("blocks") + F.greatest("own", "x") + 1).cast("int").alias("pair"),
        "family", "id", "values")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["family", "id"])
        ids, family = rows["id"].to_numpy(), rows["family"].to_numpy()
        sets = [np.frombuffer(v, np.uint64) for v in rows["values"]]
        cuts = np.flatnonzero(family[1:] != family[:-1]) + 1
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(ids)]):
            if b - a > 1:
                root = _reached(sets[a:b], percent)
                away = np.flatnonzero(root != np.arange(b - a))
                found.append((ids[a:b][away], ids[a:b][root[away]]))
        return pd.DataFrame({"id": np.concatenate([f[0] for f in found] or [ids[:0]]),
                             "other": np.concatenate([f[1] for f in found] or [ids[:0]])})

    return alone.unionByName(cut).groupBy("task", "pair").applyInPandas(link, "id long, other long")


def _with_sets(docs: DataFrame, families: DataFrame, width: int, fold_case: bool) -> DataFrame:
    """The shingle sets of the documents that are in a family."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = [v.tobytes() for v in shingle_sets(batch.column(2), width, fold_case)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                    ["id", "family", "values"])

    chosen = docs.select(F.col("doc_id").alias("id"), "text").join(families, "id")
    return chosen.select("id", "family", "text").mapInArrow(rows, "id long, family long, values binary")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT,
                    fold_case: bool = True) -> DataFrame:
    """Per document: n_shingles, component_id (the smallest doc_id it is linked with, directly
    or through others) and ``kept``, true for that document itself.

    A text of fewer than ``width`` words is one shingle; null, empty and blank texts have
    none and link with nothing. Only A to Z are folded. Rows with the same doc_id are taken
    as one document's, and rows without one are never linked.
    """
    sketched = materialize(sketch(docs, width, fold_case))
    found = sketched.where("set_key is not null and doc_id is not null")
    groups = materialize(found.groupBy("set_key").agg(F.min("doc_id").alias("id")))
    members = found.alias("d").join(groups.alias("g"), F.expr("d.set_key = g.set_key and d.doc_id = g.id"))
    loose = connected_components(star_edges(members.select("id", "bands")))
    families = loose.select(F.col("node").alias("id"), F.col("root").alias("family")).unionByName(
        loose.select(F.col("root").alias("id"), F.col("root").alias("family")).distinct())
    links = confirm_links(materialize(_with_sets(docs, families, width, fold_case)), percent)
    roots = connected_components(links)
    labels = groups.join(roots, groups["id"] == roots["node"], "left").select(
        "set_key", F.coalesce("root", "id").alias("component_id"))
    joined = sketched.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)
