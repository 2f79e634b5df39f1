"""Drawing the documents that look most like a target collection.

Texts are read as bytes. A table of 256 entries lower-cases A to Z and turns all that is
neither letter, digit nor part of a longer character into a blank, and ``bytes.split`` gives
the words. The checksum of a run of words seeds that of the run one word longer, so no
n-gram is ever put together. Counters add up how often each bucket of checksums occurs, in
the corpus and in the target; the logarithm of the two shares is the bucket's gain.

A document weighs the sum of its n-grams' gains. Gumbel noise from its id is added, and the
highest scores are drawn: a sample without replacement in which a document's odds follow its
weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_table
from martworks.operators.lineage import materialize
from martworks.operators.ranking import number_rows

#: A byte's replacement: digits, a to z and bytes of longer characters stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
             for c in range(256))
LONGEST = 3
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
#: Bytes of a text that are split into words at a time.
PIECE_BYTES = 1 << 20


def run_checksums(text: bytes, longest: int = LONGEST) -> Iterator[tuple[int, list[int]]]:
    """Piece by piece, the number of words and the checksums of all runs of 1 to ``longest``
    words, joined by one blank, that end in the piece."""
    folded = text.translate(FOLD)
    at, before = 0, []
    while at < len(folded):
        end = folded.find(b" ", at + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        new = folded[at:end].split()
        words = before + new
        spaced = [b" " + word for word in words]
        last = list(map(crc32, words))
        found = last[len(before):]
        for n in range(1, longest):
            last = list(map(crc32, spaced[n:], last))
            found += last[max(0, len(before) - n):]
        yield len(new), found
        at, before = end, words[len(words) - longest + 1:] if len(words) >= longest else words


def bucket_counts(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> dict[int, int]:
    """How often each bucket of n-grams occurs in all texts; at most ``buckets`` numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, found in run_checksums(text.as_py() or b"", longest):
                    seen.update(map(buckets.__rmod__, found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())], ["bucket", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    return {r.bucket: r.n for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Per bucket, a thousand times the logarithm of its share in the target over that in the
    corpus, rounded down. Every bucket counts once more than it occurs."""
    of_corpus, of_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * of_corpus
                                       / ((corpus.get(b, 0) + 1) * of_target)))
            for b in range(buckets)]


def gumbel_noise(seed: int, doc_id: int) -> int:
    """A thousand times a Gumbel variate that depends on the seed and the id alone."""
    drawn = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: list[int], longest: int = LONGEST, seed: int = 42) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    buckets = len(gains)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights, scores = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words = n_features = weight = 0
                for n, found in run_checksums(text.as_py() or b"", longest):
                    n_words += n
                    n_features += len(found)
                    weight += sum(map(gains.__getitem__, map(buckets.__rmod__, found)))
                words.append(n_words)
                features.append(n_features)
                weights.append(weight)
                scores.append(None if doc_id is None else weight + gumbel_noise(seed, doc_id))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (words, features, weights, scores))],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        rows, "doc_id long, n_words long, n_features long, weight long, score long")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT,
                     least_words: int = LEAST_WORDS, seed: int = 42) -> DataFrame:
    """Per document: n_features, weight, score and rank, from 1 for the highest score drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, ties going to
    the smaller doc_id; all others have no rank. A null or empty text has no features and
    weighs 0. A row without doc_id has no score and is never drawn. Rows that repeat are
    documents of their own. An empty target makes common n-grams cost and rare ones gain.
    """
    scored = materialize(weigh(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)), seed=seed))
    fit = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    drawn = percent * scored.where(fit).count() // 100
    placed = number_rows(scored.withColumn("unfit", ~fit), "place", F.col("unfit"), F.col("score").desc(), F.col("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = 42) -> DataFrame:
    """The drawn documents, with the columns of ``docs``."""
    ranks = importance_ranks(docs, target, percent, least_words, seed)
    return docs.join(ranks.where("rank is not null").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of the documents that look most like the benchmark's texts."""
    return importance_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
