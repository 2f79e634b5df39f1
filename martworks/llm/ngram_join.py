"""Joining documents whose word n-grams overlap, exact at any similarity.

The hashes of all n-grams stand in one global order, which is cut into fragments.

1. Two sets that differ in few n-grams agree on whole fragments, if there are more fragments
   than differences. Sets that share no whole fragment with another one go at once. The number
   of fragments grows with a set's size, so this takes one key for about four n-grams.
2. What is left is ordered anew, rare n-grams first. Sets that are similar enough share one of
   their first n-grams, and its place bounds how much they can still have in common.
3. Each n-gram's sets are first compared with one of them only, which has the fewest n-grams of
   its own. Groups of copies are thereby one component, and only sets of different components
   that meet the bound are compared further. So pairs grow with the number of sets.
4. A comparison counts the overlap of every fragment on its own and adds up the counts per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.shingles import mix, shingle_sets
from martworks.llm.tables import read_table
from martworks.operators.components import connected_components
from martworks.operators.lineage import materialize

WIDTH = 5
LEAST_PERCENT = 80
#: Fragments in which overlaps are counted.
COUNTED_FRAGMENTS = 16
#: Each class of sizes ends at this multiple of its start.
CLASS_GROWTH = 1.6
SLICE_ROWS = 1000


def _fragments(values: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` equal ranges of hashes starts in sorted ``values``, and the end."""
    edges = (np.arange(1, count, dtype=np.float64) * (2.0 ** 64 / count)).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])


def _class_end(size: int, percent: int) -> int:
    """The least size beyond the class of ``size``."""
    end = 1
    while end <= size:
        end = max(end + 1, int(end * max(CLASS_GROWTH, 100 / percent)))
    return end


def fragment_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set of hashes. Two different sets whose intersection is at least
    ``percent`` of their union have a key in common.

    A set is keyed in the class of its own size and in that of its smallest partner. Within a
    class, fragments outnumber the differences that a set and a similar, larger one can have, by
    a few more than that. A set with so many empty fragments that they alone could be the equal ones is
    also keyed by its first n-grams.
    """
    size = len(values)
    if 100 * size < percent * (size + 1):
        return np.zeros(0, np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    found = []
    for end in {_class_end(size, percent), _class_end(-(-size * percent // 100), percent)}:
        differences = (end - 1) * (100 - percent) // percent
        spare = differences // 16
        count = differences + 1 + spare
        cuts = _fragments(values, count)
        full = cuts[1:] > cuts[:-1]
        salt = np.uint64(end) << np.uint64(20)
        found.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + salt + np.arange(count, dtype=np.uint64))[full])
        if count - full.sum() > spare:
            found.append(mix(values[:size + 1 + -percent * size // 100] ^ salt))
    return np.unique(np.concatenate(found)).view(np.int64)


def _of_sets(docs: DataFrame, width: int, fold_case: bool, schema: str,
             row: Callable[[int | None, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """Rows that ``row`` makes of a document's id and sorted set of n-gram hashes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in schema.split(", ")]
        types = [pa.list_(pa.int64()) if "array" in column else pa.int64() for column in schema.split(", ")]
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                found = [made for doc_id, values in zip(batch.column(0).to_pylist(),
                                                        shingle_sets(batch.column(1), width, fold_case))
                         for made in row(doc_id, values)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * len(types), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def _identity(values: np.ndarray) -> tuple[int, int]:
    """128 bits that tell a set from others."""
    halves = np.array([mix(values).sum(), mix(values + np.uint64(1)).sum()], np.uint64).view(np.int64)
    return int(halves[0]), int(halves[1])


def _close_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int, fold_case: bool) -> DataFrame:
    """Ids of sets that share a whole fragment with a different set."""
    keyed = _of_sets(docs, width, fold_case, "high long, keys array<long>",
                     lambda _, values: [(_identity(values)[0], fragment_keys(values, percent))])
    one_key = Window.partitionBy("key")
    met = (keyed.select("high", F.explode("keys").alias("key"))
           .withColumn("least", F.min("high").over(one_key)).withColumn("most", F.max("high").over(one_key))
           .where("least <> most").select("high").distinct())
    return sets.join(met, "high", "left_semi").select("id")


def _needed(size: Column, other: Column, percent: int) -> Column:
    """The least intersection that two sets need."""
    return F.ceil(percent * (size + other) / F.lit(100 + percent))


def _first_ngrams(parts: DataFrame, percent: int) -> DataFrame:
    """Per set, those of its first n-grams that others have too: ngram, id, size, own (n-grams
    that no other set has) and place. Rare n-grams come first."""
    posted = parts.select("id", "size", F.explode("ngrams").alias("ngram"))
    shared = posted.withColumn("sets", F.count("*").over(Window.partitionBy("ngram"))).where("sets > 1")
    of_set = Window.partitionBy("id")
    placed = shared.withColumn("own", F.col("size") - F.count("*").over(of_set)).withColumn(
        "place", F.col("own") + F.row_number().over(of_set.orderBy("sets", "ngram")) - 1)
    return placed.where(f"100 * (size - place) >= {percent} * size").select("ngram", "id", "size", "own", "place")


def _can_link(percent: int) -> Column:
    """Whether what follows a common n-gram in both sets is enough for a link."""
    needed = _needed(F.col("size"), F.col("other_size"), percent)
    return (F.col("size") - F.col("place") >= needed) & (F.col("other_size") - F.col("other_place") >= needed)


def _links(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (id, other) that are similar enough, from their overlaps in every fragment."""
    others = parts.select(F.col("id").alias("other"), "fragment", F.col("size").alias("other_size"),
                          F.col("ngrams").alias("other_ngrams"))
    counted = (pairs.join(parts, "id").join(others, ["other", "fragment"])
               .select("id", "other", "size", "other_size",
                       F.size(F.array_intersect("ngrams", "other_ngrams")).alias("common"))
               .groupBy("id", "other", "size", "other_size").agg(F.sum("common").alias("common")))
    return counted.where(f"100 * common >= {percent} * (size + other_size - common)").select("id", "other")


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots.select(F.col("node").alias("id"), "root"), "id", "left").withColumn(
        "root", F.coalesce("root", "id"))


def _link_sets(parts: DataFrame, percent: int) -> DataFrame:
    """Links that span the components of all similar sets."""
    firsts = materialize(_first_ngrams(parts, percent))
    centre = F.min(F.struct("own", F.xxhash64("id").alias("tie"), "id", "size", "place")).over(
        Window.partitionBy("ngram"))
    stars = (firsts.withColumn("centre", centre)
             .select("id", "size", "place", F.col("centre.id").alias("other"),
                     F.col("centre.size").alias("other_size"), F.col("centre.place").alias("other_place"))
             .where((F.col("id") != F.col("other")) & _can_link(percent)).select("id", "other").distinct())
    links = materialize(_links(stars, parts, percent))

    # Every pair of different components has a member outside the n-gram's largest one.
    rooted = materialize(_with_root(firsts, connected_components(links)))
    per_root = rooted.groupBy("ngram", "root").agg(F.count("*").alias("n"))
    mixed = per_root.groupBy("ngram").agg(F.max(F.struct("n", "root"))["root"].alias("largest"),
                                          F.count("*").alias("roots")).where("roots > 1").drop("roots")
    open_ = rooted.join(mixed, "ngram")
    others = open_.select("ngram", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "place", "root")])
    apart = (F.col("root") != F.col("other_root")) & (
        (F.col("other_root") == F.col("largest")) | (F.col("id") < F.col("other_id")))
    left = (open_.where("root <> largest").join(others, "ngram").where(apart & _can_link(percent))
            .select("id", F.col("other_id").alias("other")).distinct())
    return links.unionByName(_links(left, parts, percent))


def linked_documents(docs: DataFrame, width: int = WIDTH, percent: int = LEAST_PERCENT,
                     fold_case: bool = True) -> DataFrame:
    """Per document: n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents link when the intersection of their sets of ``width``-word n-grams is at
    least ``percent`` of the union. A text of fewer words is one n-gram; null, empty and blank
    texts have none and link with nothing. Only A to Z are folded. Repeated rows count as one
    document, rows without doc_id never link. Other columns are left aside.
    """
    hashed = materialize(_of_sets(
        docs, width, fold_case, "doc_id long, n_shingles long, high long, low long",
        lambda doc_id, values: [(doc_id, len(values), *(_identity(values) if len(values) else (None, None)))]))
    sets = materialize(hashed.where("high is not null and doc_id is not null")
                       .groupBy("high", "low").agg(F.min("doc_id").alias("id")))
    close = _close_sets(docs, sets, width, percent, fold_case)

    def cut(doc_id: int, values: np.ndarray) -> Iterator[tuple]:
        cuts = _fragments(values, COUNTED_FRAGMENTS)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                yield doc_id, len(values), i, values[a:b].view(np.int64)

    # Dealt by doc_id for the join, so that repeated rows become one without another shuffle.
    chosen = (docs.select("doc_id", "text").join(close.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
              .groupBy("doc_id").agg(F.min("text").alias("text")))
    parts = materialize(_of_sets(chosen, width, fold_case,
                                 "id long, size long, fragment long, ngrams array<long>", cut))
    roots = connected_components(_link_sets(parts, percent))
    labelled = _with_root(sets, roots).select("high", "low", "root")
    return hashed.join(labelled, ["high", "low"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 in 100 of their four-word n-grams."""
    return linked_documents(read_table(spark, folder, "documents"), width=4, percent=85)
