"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a token target from its weight. Sources are cut into blocks of equal
token counts, and the blocks of the mix are given out one by one to the source with the
highest quotient, target / (2 * blocks it has + 1). Blocks are small enough for the smallest
target to be met closely. A source's integer quota is divided
among its shards by the same rule. A shard puts its documents in a seeded order, takes every
block as often as its quota covers all of them, and the first blocks once more. So at most
one document of a shard is taken in part.

A source's shards are as many as its size needs, so a source that holds much of the corpus
spreads over many tasks. Only tables with a row per source or per shard are gathered.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_table
from martworks.operators.lineage import materialize

#: The largest block, and the blocks that the smallest target should at least have.
BLOCK_TOKENS = 64
LEAST_BLOCKS = 100
SHARD_TOKENS = 4_000_000
SHARD_ROWS = 50_000
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words between blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def token_targets(sizes: np.ndarray, weights: np.ndarray,
                  most_repeats: float = MOST_REPEATS) -> np.ndarray:
    """Share the sum of ``sizes`` by weight. No source exceeds ``most_repeats`` times its size;
    what is over goes to the others by weight."""
    limits = most_repeats * sizes.astype(float)
    targets = np.zeros(len(sizes))
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        rest = sizes.sum() - targets[~open_].sum()
        targets[open_] = rest * weights[open_] / weights[open_].sum()
        over = open_ & (targets > limits)
        if not over.any():
            break
        targets[over] = limits[over]
        open_ &= ~over
    return targets


def apportion(votes: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Seats by highest quotients votes / (2 * seats + 1), at most ``limits`` each; ties go to
    the earlier party. Seats that every party surely wins are given at once."""
    total = votes.sum()
    if not total or seats <= 0:
        return np.zeros(len(votes), np.int64)
    sure = np.ceil(votes / total * max(0.0, seats - len(votes) / 2) - 0.5) - 1
    won = np.minimum(np.maximum(sure, 0).astype(np.int64), limits)
    queue = [(-v / (2 * n + 1), i) for i, (v, n, most) in enumerate(zip(votes, won, limits))
             if v and n < most]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        if not queue:
            break
        _, i = queue[0]
        won[i] += 1
        if won[i] < limits[i]:
            heapq.heapreplace(queue, (-votes[i] / (2 * won[i] + 1), i))
        else:
            heapq.heappop(queue)
    return won


def block_size(targets: np.ndarray) -> int:
    """Tokens a block: at most a hundredth of the smallest target above zero, at least one."""
    asked = targets[targets > 0]
    return int(np.clip(asked.min() // LEAST_BLOCKS, 1, BLOCK_TOKENS)) if len(asked) else BLOCK_TOKENS


def shard_quotas(shards: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """From source, shard and ``tokens``: the source's size and target, and the shard's
    ``quota`` of blocks of ``block`` tokens. Sources are ordered by code point, null last, and the weights repeat
    along that order."""
    def by_source(rows: pd.DataFrame) -> pd.DataFrame:
        named = rows["source"].notna()
        rows = pd.concat([rows[named].iloc[np.argsort([s.encode() for s in rows["source"][named]])],
                          rows[~named]])
        cycle = np.resize(np.array(weights, float), len(rows))
        rows["target"] = token_targets(rows["source_size"].to_numpy(), cycle)
        block = rows["block"] = block_size(rows["target"].to_numpy())
        rows["seats"] = apportion(rows["target"].to_numpy(), round(rows["target"].sum() / block),
                                  MOST_REPEATS * -(-rows["source_size"].to_numpy() // block))
        return rows[["source", "source_size", "target", "block", "seats"]]

    def by_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        rows["quota"] = apportion(rows["tokens"].to_numpy(float), int(rows["seats"].iloc[0]),
                                  MOST_REPEATS * -(-rows["tokens"].to_numpy() // rows["block"].to_numpy()))
        return rows[["source", "shard", "source_size", "target", "block", "quota"]]

    sources = (shards.groupBy("source").agg(F.sum("tokens").alias("source_size"))
               .withColumn("mix", F.lit(0)).groupBy("mix").applyInPandas(
                   by_source, "source string, source_size long, target double, block long, seats long"))
    return (shards.alias("a").join(sources.alias("b"), F.expr("a.source <=> b.source"))
            .select("a.source", "shard", "tokens", "source_size", "target", "block", "seats")
            .groupBy("source").applyInPandas(
                by_shard, "source string, shard int, source_size long, target double, block long, quota long"))


def take_blocks(sizes: np.ndarray, quota: int, block: int) -> np.ndarray:
    """Words taken of each document when ``quota`` blocks are drawn from their sequence: every
    block equally often, then the first blocks once more."""
    ends = np.cumsum(sizes)
    blocks = max(1, -(-int(ends[-1]) // block))
    again = quota % blocks * block
    return quota // blocks * sizes + np.clip(again - (ends - sizes), 0, sizes)


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """Words to take of each document so that the sources meet their targets.

    ``sized`` has doc_id, source and ``size``, and should be stored. The result adds
    source_size, target and ``taken``, repeats counted; no document is taken more than three
    times. Rows that repeat an id are documents of their own. Reruns give the same mix.
    """
    # One row per source.
    totals = sized.groupBy("source").agg(F.sum("size").alias("tokens"), F.count("*").alias("rows"))
    shards = totals.select("source", F.greatest(
        F.ceil(F.col("tokens") / SHARD_TOKENS), F.ceil(F.col("rows") / SHARD_ROWS)).alias("shards"))
    dealt = (sized.alias("d").join(shards.alias("s"), F.expr("d.source <=> s.source"))
             .select("doc_id", "d.source", "size",
                     F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards").cast("int").alias("shard")))
    dealt = materialize(dealt)
    quotas = shard_quotas(dealt.groupBy("source", "shard").agg(F.sum("size").alias("tokens")), weights)

    def take(rows: pd.DataFrame, quota: pd.DataFrame) -> pd.DataFrame:
        order = pd.util.hash_array(rows["doc_id"].fillna(-1).to_numpy(np.int64), hash_key=f"{seed:016d}")
        rows = rows.iloc[np.lexsort((rows["size"], order))]
        own = quota.iloc[0]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "source": rows["source"], "size": rows["size"],
            "source_size": own["source_size"], "target": own["target"],
            "taken": take_blocks(rows["size"].to_numpy(np.int64), int(own["quota"]), int(own["block"]))})

    return (dealt.groupBy("source", "shard").cogroup(quotas.groupBy("source", "shard"))
            .applyInPandas(take, "doc_id long, source string, size long, source_size long, "
                                 "target double, taken long"))


def take_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of a mix, with the columns of ``docs``: each as often as it is taken whole,
    and once more with its first words where it is taken in part. Documents of which nothing
    is taken go, unless they have no words."""
    taken = mixed.groupBy(F.col("doc_id").alias("id")).agg(F.max("taken").alias("taken"), F.max("size").alias("size"))
    # Kept in structs, so that the documents may have columns of any name.
    parts = (docs.select(F.struct("*").alias("doc")).join(taken.select(F.struct("*").alias("mix")),
                                                         F.expr("doc.doc_id <=> mix.id"))
             .where("mix.size = 0 or mix.taken > 0")
             .select("doc", "mix", F.explode(F.expr(
                 "if(mix.size = 0, array(0L), transform(sequence(0L, (mix.taken - 1) div mix.size),"
                 " i -> least(mix.size, mix.taken - i * mix.size)))")).alias("left")))
    words = F.regexp_extract_all(F.col("doc.text"), F.lit(r"[^\x20\x09-\x0D]++"), F.lit(0))
    text = F.when(F.col("left") < F.col("mix.size"), F.array_join(
        F.slice(words, F.lit(1), F.col("left").cast("int")), " ")).otherwise(F.col("doc.text"))
    return parts.select(*[text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents with source weights 1, 2 and 3 in turn."""
    docs = read_table(spark, folder, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source")
