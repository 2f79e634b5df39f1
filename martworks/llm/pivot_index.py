"""Nearest neighbours through a permutation index.

Every vector is described by the order of its nearest pivots and posted in the inverted
files of the first few of them. A query reads the files of its own nearest pivots. There,
vectors are ranked by the footrule distance between their pivot order and the query's, and
the better part is compared in full. Files are cut into blocks of bounded size, so a pivot
near to very many vectors spreads over tasks; each block returns only a query's nearest.

Pivots are a bounded sample, but every vector is indexed and can be found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_table
from martworks.operators.lineage import materialize

NEAREST = 20
#: One pivot for so many vectors, within the bounds below.
VECTORS_PER_PIVOT, LEAST_PIVOTS, MOST_PIVOTS = 64, 16, 256
#: Length of the pivot orders compared; files a vector is posted in; files a query reads.
ORDER, POSTED, READ = 16, 12, 16
#: Share of a block, by footrule distance, that is compared in full.
COMPARED = 0.7
BLOCK_VECTORS = 4_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding as doubles, without null, zero or non-finite vectors."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(finite & F.exists("embedding", lambda x: x != 0)))


def _orders(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :ORDER].astype(np.int16)


def _footrule(query: np.ndarray, orders: np.ndarray, pivots: int) -> np.ndarray:
    """Sum over all pivots of how far their places differ; those beyond an order share its end."""
    length = len(query)
    place = np.full(pivots, length, np.int16)
    place[query] = np.arange(length)
    theirs = place[orders]
    return (np.abs(theirs - np.arange(length, dtype=np.int16)) - (length - theirs)).sum(axis=1, dtype=np.int32)


def _nearest(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties to the smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:count]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score (inner product) of each query's nearest vectors.

    Both tables have vec_id and embedding, as from ``usable_vectors``, and should be stored. A
    query is not its own neighbour. Vectors of another length than most pivots have are not
    comparable and raise an error. Rows that repeat a vec_id count once.
    """
    total = vectors.count()
    wanted = min(MOST_PIVOTS, max(LEAST_PIVOTS, total // VECTORS_PER_PIVOT))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("embedding").collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not chosen:
        return vectors.sparkSession.createDataFrame([], schema)
    pivots = np.array([row["embedding"] for row in chosen])
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def order(batches):
        for rows in batches:
            found = _orders(np.stack(rows["embedding"]), pivots) if len(rows) else []
            yield rows.assign(nearest=list(found))

    described = "vec_id long, embedding array<double>, nearest array<short>"
    indexed = materialize(vectors.mapInPandas(order, described))
    posted = indexed.withColumn("pivot", F.explode(F.slice("nearest", 1, POSTED)))
    # One row per pivot.
    files = posted.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    posted = posted.join(F.broadcast(files), "pivot").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    asked = (queries.mapInPandas(order, described)
             .withColumn("pivot", F.explode(F.slice("nearest", 1, READ))).join(F.broadcast(files), "pivot")
             .selectExpr("vec_id as query_id", "embedding as vector", "nearest as places",
                         "pivot as file", "explode(sequence(0, blocks - 1)) as part"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            ids, rows = held["vec_id"].to_numpy(), np.stack(held["embedding"])
            orders = np.stack(held["nearest"])
            most = max(count + 1, int(len(ids) * COMPARED))
            for query, vector, nearest in zip(asked["query_id"], asked["vector"], asked["places"]):
                part = np.arange(len(ids))
                if most < len(ids):
                    far = _footrule(nearest, orders, len(pivots))
                    part = np.flatnonzero(far <= np.partition(far, most)[most])
                part = part[ids[part] != query]
                scores = rows[part] @ vector
                best = _nearest(scores, ids[part], count)
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[part][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (asked.groupBy("file", "part")
             .cogroup(posted.select("vec_id", "embedding", "nearest", "pivot", "block").groupBy("pivot", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))

    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("vec_id")
        best = rows.iloc[_nearest(rows["score"].to_numpy(), rows["vec_id"].to_numpy(), count)]
        return best.assign(rank=np.arange(1, len(best) + 1))[["query_id", "rank", "vec_id", "score"]]

    return found.groupBy("query_id").applyInPandas(rank, schema)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = materialize(usable_vectors(read_table(spark, folder, "embeddings")))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
