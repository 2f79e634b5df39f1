"""A quality classifier learnt from trusted positives and unlabelled text.

The features describe how a text is written, not what it says: the share of every ASCII
character, of repeated and of capital words, and lengths. A logistic model minimises the
non-negative unbiased risk of positive-unlabelled learning: unlabelled text counts as
negative, less the share that the class prior says is positive, and that difference is
kept from going below zero. The model is small and fitted on bounded samples; every
document is scored in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.shingles import TextWords
from martworks.llm.tables import read_table

#: At most about this many positives, and as many unlabelled texts, are used for fitting.
SAMPLE_ROWS = 6_000
KEEP_SCORE = 0.7
_EXTRA = 8


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; null and empty texts give the same row."""
    words = TextWords(texts)
    n, size = len(texts), np.diff(words.offsets)
    share = np.empty((n, 128 + _EXTRA), np.float32)
    ascii_only = np.minimum(words.data, 128)
    for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        share[i, :128] = np.bincount(ascii_only[a:b], minlength=129)[:128]
    share[:, :128] /= np.maximum(size, 1)[:, None]
    count = np.diff(words.first)
    many = np.maximum(count, 1)
    length = np.bincount(np.repeat(np.arange(n), count), words.ends - words.starts, n)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    last = words.data[words.ends - 1] if len(words.ends) else words.data
    marks = (last < 128) & ~_letters(last) & (last != 46) & (last != 44)
    second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[words.first])
    extra = share[:, 128:]
    extra[:, 0] = np.log1p(count) / 8
    extra[:, 1] = length / many / 10
    extra[:, 2] = sums(again) / many
    extra[:, 3] = sums(marks) / many
    extra[:, 4] = sums((second >= 65) & (second <= 90)) / many
    extra[:, 5] = sums(words.ends - words.starts == 1) / many
    extra[:, 6] = share[:, 65:91].sum(axis=1)
    extra[:, 7] = count == 0
    return np.sqrt(share)


def _letters(c: np.ndarray) -> np.ndarray:
    return ((c | 32) >= 97) & ((c | 32) <= 122)


@dataclass
class QualityModel:
    """Standardised logistic regression."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher for texts more like the trusted ones."""
        z = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 600, decay: float = 1e-3) -> QualityModel:
    """Minimise prior * R_p(+) + max(0, R_u(-) - prior * R_p(-)) with the logistic loss.

    Where the part in the maximum turns negative, the model has begun to learn the sample
    by heart; the step then goes back up that part alone.
    """
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 0.02
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    weights, bias = np.zeros(both.shape[1]), 0.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = p @ weights + bias, u @ weights + bias
        # derivatives of the loss of calling each text negative, then positive
        dp_neg, du_neg = prior * sigmoid(zp) / len(p), sigmoid(zu) / len(u)
        dp_pos = -prior * sigmoid(-zp) / len(p)
        as_negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        if as_negative >= 0:
            gp, gu = dp_pos - dp_neg, du_neg
        else:
            gp, gu = dp_neg, -du_neg
        slope = np.append(gp @ p + gu @ u + decay * weights, gp.sum() + gu.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(mean, scale, weights, float(bias))


def _sample(rows: DataFrame, total: int, most: int) -> np.ndarray:
    """Features of about ``most`` rows, chosen by a hash of their id."""
    spread = 1 << 20
    some = rows.where(F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(spread))
                      < int(min(1.0, most / max(total, 1)) * spread))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(batch.column(0)).astype("<f4")
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in found], pa.binary())], ["f"])

    found = some.select("text").mapInArrow(features, "f binary").toPandas()["f"]
    width = 128 + _EXTRA
    return np.frombuffer(b"".join(sorted(map(bytes, found))), "<f4").reshape(-1, width).astype(float)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents whose labels are never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on documents that are not held out. Positives have the label 1; the prior is the
    share of ones among the labels. None if there is no positive or no text."""
    labels = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality")
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    known, positives = labels.agg(F.count("*"), F.sum("quality")).first()
    total = docs.count()
    if not positives or not total:
        return None
    good = _sample(docs.join(trusted, "doc_id", "left_semi"), positives, SAMPLE_ROWS)
    web = _sample(docs.where(~held_out(F.col("doc_id"))), total, SAMPLE_ROWS)
    if not len(good) or not len(web):
        return None
    return fit_positive_unlabelled(good, web, positives / known)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` to every document; without a model every score is 1, which rejects none."""
    kept = docs.drop("score")
    names = kept.columns
    schema = kept.schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            values = model.score(text_features(text)) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(values, pa.float64())], [*names, "score"])

    return kept.select(*names, F.col("text").alias("_scored_text")).mapInArrow(score, schema)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    slim = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return score_quality(slim, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
