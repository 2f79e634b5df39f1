"""Exact deduplication against an immutable snapshot.

A snapshot holds one row per distinct normalised text, found by its SHA-256 digest, and
one small binary fuse filter per range of digests. A new batch is first grouped within
itself. Its distinct digests are then screened by the filters: most are new for certain
and never meet the snapshot; only the rest is joined to it, comparing whole digests.

Of equal texts the longest original stays, then the one with the smallest id. Copies are
counted by partial aggregation, so a text that makes up much of the corpus is never
gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm import fuse_filter
from martworks.llm.tables import read_table
from martworks.operators.lineage import materialize

#: Keys that one filter holds, on average.
KEYS_PER_FILTER = 1 << 15
BLANKS = " \t\n\x0b\x0c\r"


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, ``points`` (code points of the original text) and the ``digest`` of the text
    without blanks. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.length(text).alias("points"),
        F.unhex(F.sha2(F.translate(text, BLANKS, "").cast("binary"), 256)).alias("digest"))


def _best(points: Column, doc_id: Column) -> Column:
    """Smallest for the row that stays: longest text first, then smallest id."""
    return F.struct((-points).alias("less"), doc_id.alias("doc_id"))


def group_batch(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the row that stays (``best``) and the ``copies``."""
    return digests.groupBy("digest").agg(
        F.min(_best(F.col("points"), F.col("doc_id"))).alias("best"),
        F.count("*").alias("copies"))


def _keyed(groups: DataFrame, filters: int) -> DataFrame:
    return (groups.withColumn("key", F.xxhash64("digest"))
            .withColumn("part", F.pmod("key", F.lit(filters)).cast("int")))


def build_filters(snapshot: DataFrame, filters: int) -> DataFrame:
    """``part`` and ``filter``: a binary fuse filter over the snapshot's digests."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(rows["key"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "filter": [fuse_filter.build(keys)]})

    return (_keyed(snapshot, filters).select("part", "key")
            .groupBy("part").applyInPandas(build, "part int, filter binary"))


def screen(batch: DataFrame, filter_table: DataFrame, filters: int) -> DataFrame:
    """The digests of a grouped batch that may be in the snapshot."""
    def probe(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or found.empty:
            return rows[["digest"]].iloc[:0]
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        return rows.loc[fuse_filter.contains(found["filter"].iloc[0], keys), ["digest"]]

    return (_keyed(batch, filters).select("part", "key", "digest").groupBy("part")
            .cogroup(filter_table.groupBy("part")).applyInPandas(probe, "digest binary"))


def add_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The snapshot that follows ``snapshot`` once the grouped ``batch`` has arrived."""
    filters = max(1, -(-snapshot.count() // KEYS_PER_FILTER))
    known = materialize(screen(batch, build_filters(snapshot, filters), filters))
    seen = batch.join(known, "digest", "left_semi").select(
        "digest", F.col("best").alias("new_best"), F.col("copies").alias("new_copies"))
    fresh = batch.join(known, "digest", "left_anti")
    merged = snapshot.join(seen, "digest", "full_outer").select(
        "digest", F.least("best", "new_best").alias("best"),
        (F.coalesce("copies", F.lit(0)) + F.coalesce("new_copies", F.lit(0))).alias("copies"))
    return merged.unionByName(fresh.select("digest", "best", "copies"))


def decide(digests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per document the row that stays in its place, and the size of its group."""
    return digests.join(snapshot, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("best.doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a whole table as two arrivals: the lower half of the id range is the
    first snapshot, the rest is the batch screened against it. The result does not depend
    on where the table is cut. Rows that repeat an id are copies like others."""
    digests = materialize(text_digests(docs))
    low, high = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    first = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    snapshot = materialize(group_batch(digests.where(first)))
    batch = materialize(group_batch(digests.where(~first)))
    return decide(digests, add_batch(snapshot, batch))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
