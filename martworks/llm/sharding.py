"""Sharding by jump consistent hashing.

A document's key and the number of shards decide its shard, with no ring or lookup
table. Growing from ``n`` to ``n + 1`` shards moves only the rows that the new shard
takes, about one in ``n + 1``.

The hash follows a chain of ever larger shard numbers that depends on the key alone; the
shard is the last number of the chain below the shard count. One walk along the chain
therefore gives both the present shard and the one after growth by a single shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.tables import read_table, unused_names

SHARDS = 24
#: Rows of a shard are numbered in this many independent blocks.
NUMBERING_BLOCKS = 64


def jump_shards(key: Column, shards: int) -> Column:
    """A struct with the ``shard`` of ``key`` among ``shards``, and ``grown``, its shard
    among one more. A null key is a key like any other."""
    def step(state: Column, _: Column) -> Column:
        at = state["next"]
        # 31 hash bits of the key and the current number, as a fraction in (0, 1]
        share = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(1 << 31))
        jump = F.floor((at + 1) / share).cast("long")
        return F.struct(
            F.when(at < shards, at).otherwise(state["shard"]).alias("shard"),
            F.when(at <= shards, at).otherwise(state["grown"]).alias("grown"),
            F.when(at <= shards, jump).otherwise(at).alias("next"))

    def walk(state: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), state, step)

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("shard"), zero.alias("grown"), zero.alias("next"))
    # A chain has about log(shards) numbers, and only one in a million or so is longer than the
    # first walk. Every step is at least one, so as many steps as shards always reach the end.
    first = min(shards + 1, 3 * shards.bit_length() + 8)
    walked = F.transform(F.array(walk(start, first)), lambda state: F.when(
        state["next"] <= shards, walk(state, shards + 1)).otherwise(state))
    return walked[0]


def shard_rows(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, ``grown_shard`` and ``slot``, a gapless number within the shard.

    Numbering is split by a hash of the key, so no task holds a whole shard: blocks are
    counted first, and each row adds its place in the block to the rows of the blocks
    before. Repeated keys share a shard and get slots of their own. The columns added
    replace columns of the same names; an empty table stays empty.
    """
    jump, block, ahead, place = unused_names(rows, "jump", "block", "ahead", "place")
    placed = (rows.withColumn(jump, jump_shards(F.col(key), shards))
              .withColumn("shard", F.col(f"{jump}.shard").cast("int"))
              .withColumn("grown_shard", F.col(f"{jump}.grown").cast("int"))
              .withColumn(block, F.pmod(F.xxhash64(F.lit("slot"), F.col(key)),
                                        F.lit(NUMBERING_BLOCKS)).cast("int"))
              .drop(jump))
    before = Window.partitionBy("shard").orderBy(block).rowsBetween(
        Window.unboundedPreceding, -1)
    # At most shards * NUMBERING_BLOCKS rows.
    blocks = placed.groupBy("shard", block).agg(F.count("*").alias("rows")).select(
        "shard", block, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(ahead))
    within = Window.partitionBy("shard", block).orderBy(key)
    return (placed.withColumn(place, F.row_number().over(within))
            .join(F.broadcast(blocks), ["shard", block])
            .withColumn("slot", F.col(ahead) + F.col(place) - 1)
            .drop(block, ahead, place))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard. A shard is written by several tasks, none of which
    has to hold it whole."""
    (sharded.repartition("shard", F.pmod("slot", F.lit(NUMBERING_BLOCKS)))
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text.
    A null text has the size and checksum of an empty one."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return shard_rows(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
