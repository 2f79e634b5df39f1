"""Passages that repeat across documents, wherever they stand in them.

Exact passages. Line breaks don't mark a passage that was pasted into other text, so windows
are laid by content: of every 20 places where a window of 32 words could start, the one with
the smallest hash is taken. Two documents that share a passage of more than 50 words thus
share at least one whole window of it, and one within 19 words of any other window of the
passage. Around the shared windows all others are then compared too, which gives the passage
its full extent, to the word.

Similar paragraphs. A paragraph is what stands between two line breaks. Equal paragraphs are
one kind, told by a 64-bit hash of their words. Bands of the kinds' MinHash signatures meet in
buckets, and each bucket links its kinds to its smallest one. Within the families that arise,
five-word shingles are compared in full; a Jaccard similarity of 0.8 or more makes a link, and
linked kinds form components.

The first document that has a passage keeps it and the others repeat it; what overlaps or
adjoins is joined to one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.near_dedup import confirm_links
from martworks.llm.shingles import TextWords, distinct, mix, run_hashes
from martworks.llm.tables import read_table
from martworks.operators.components import connected_components
from martworks.operators.lineage import materialize

#: Words of a window, and of the shortest paragraph that is compared.
LEAST_WORDS = 32
#: Every so many possible starts, one is taken: 51 words hold 20 starts of 32 words.
STARTS = 20
SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: At the least similarity, all but 3 in 10,000 pairs share a bucket; equal paragraphs always do.
#: With fewer rows a band, paragraphs that share little would join families that grow with the table.
BANDS, ROWS = 16, 4

_RUNS = LEAST_WORDS - SHINGLE_WORDS + 1
_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = np.arange(1, 2 * _RUNS, 2, dtype=np.uint64)


def window_starts(runs: np.ndarray) -> np.ndarray:
    """Places of the windows of a text, given the hashes of its word runs."""
    places = len(runs) - _RUNS + 1
    if places < 1:
        return np.zeros(0, np.int64)
    value = mix(runs[:places])
    if places <= STARTS:
        return np.array([value.argmin()])
    least = sliding_window_view(value, STARTS).argmin(axis=1) + np.arange(places - STARTS + 1)
    return least[np.append(True, least[1:] != least[:-1])]


def _text_runs(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text the hashes of its word runs; none if it has no window."""
    words = TextWords(texts, fold_case=True)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield run_hashes(words.hashes[a:b], SHINGLE_WORDS) if b - a >= LEAST_WORDS else words.hashes[:0]


def _window_kinds(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the words of each window."""
    if not len(starts):
        return np.zeros(0, np.int64)
    return mix((runs[starts[:, None] + np.arange(_RUNS)] * _ORDER).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            yield whole.slice(at, 500)


def window_kinds(docs: DataFrame) -> DataFrame:
    """doc_id, ``word`` (the first one's place) and ``kind`` of every window."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            runs = list(_text_runs(batch.column(1)))
            starts = [window_starts(own) for own in runs]
            who = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(who)), pa.array(np.concatenate(starts), pa.int32()),
                 pa.array(np.concatenate([_window_kinds(*own) for own in zip(runs, starts)]))],
                ["doc_id", "word", "kind"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, word int, kind long")


def _around(kept: np.ndarray, repeated: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """All starts less than ``STARTS`` from a shared window, and whether each can widen a passage:
    those between two close windows of one passage can't."""
    near, asked = np.zeros(places, bool), np.zeros(places, bool)
    reach = np.arange(1, STARTS)
    for words in (kept, repeated):
        words = np.sort(words[words < places])
        if len(words):
            apart = np.diff(words) > STARTS
            before = (words[np.append(True, apart)][:, None] - reach).ravel()
            after = (words[np.append(apart, True)][:, None] + reach).ravel()
            asked[words] = asked[before[before >= 0]] = asked[after[after < places]] = True
            for some in (words[:, None] - reach, words[:, None] + reach):
                near[some[(some >= 0) & (some < places)]] = True
    starts = np.flatnonzero(near | asked)
    return starts, asked[starts]


def exact_matches(docs: DataFrame) -> DataFrame:
    """doc_id, ``word``, ``n_words`` and ``source``, the first document with the same words, of
    windows that together cover all passages shared by documents."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = []
            for runs, kept, repeated in zip(_text_runs(batch.column(1)), *(c.to_pylist() for c in batch.columns[2:])):
                starts, asked = _around(np.array(kept, np.int64), np.array(repeated, np.int64),
                                        max(0, len(runs) - _RUNS + 1))
                found.append((starts, _window_kinds(runs, starts), asked))
            who = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            starts, kinds, asked = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(who)), pa.array(starts, pa.int32()), pa.array(kinds), pa.array(asked)],
                ["doc_id", "word", "kind", "asked"])

    def shared(windows: DataFrame) -> DataFrame:
        return windows.groupBy("kind").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where(
            "source != last").select("kind", "source")

    windows = window_kinds(docs)
    places = materialize(windows.join(shared(windows), "kind").groupBy("doc_id").agg(
        F.collect_set(F.expr("if(doc_id = source, word, null)")).alias("kept"),
        F.collect_set(F.expr("if(doc_id = source, null, word)")).alias("repeated")))
    around = docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", "text", "kept", "repeated").mapInArrow(
        rows, "doc_id long, word int, kind long, asked boolean")
    return around.where("asked").join(shared(around), "kind").select(
        "doc_id", "word", F.lit(LEAST_WORDS).alias("n_words"), "source")


class _Paragraphs:
    """The paragraphs of a batch of texts that are long enough: the ``text`` each is in, its first
    ``word`` there, its ``sizes`` in words and its ``kinds``."""

    def __init__(self, texts: pa.Array):
        words = TextWords(texts, fold_case=True)
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        line = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
        opens = np.ones(len(text), bool)
        opens[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
        starts = np.flatnonzero(opens)
        sizes = np.diff(np.append(starts, len(text)))
        self.starts, self.sizes = starts[sizes >= LEAST_WORDS], sizes[sizes >= LEAST_WORDS]
        self.text = text[self.starts]
        self.word = self.starts - words.first[self.text]
        self.runs = run_hashes(words.hashes, SHINGLE_WORDS)
        self.ends = self.starts + self.sizes - SHINGLE_WORDS + 1
        # Each run counts by its place in the paragraph.
        place = np.arange(1, 2 * len(self.runs), 2, dtype=np.uint64)
        total = self.reduce(np.add, self.runs * place)
        total -= self.reduce(np.add, self.runs) * (2 * self.starts).astype(np.uint64)
        self.kinds = mix(total + self.sizes.astype(np.uint64)).view(np.int64)

    def reduce(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value per paragraph from a value per run."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        cuts = np.stack([self.starts, self.ends], axis=1).ravel()
        return how.reduceat(np.append(values, np.uint64(0)), cuts)[::2]


def paragraph_kinds(docs: DataFrame) -> DataFrame:
    """doc_id, ``word`` (the first one's place), ``n_words`` and ``kind`` of every paragraph."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = _Paragraphs(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(found.text)), pa.array(found.word, pa.int32()),
                 pa.array(found.sizes, pa.int32()), pa.array(found.kinds)], ["doc_id", "word", "n_words", "kind"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, word int, n_words int, kind long")


def kind_buckets(docs: DataFrame) -> DataFrame:
    """``bucket`` and ``kind``: a row for each band of every paragraph."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = _Paragraphs(batch.column(0))
            kinds, at = np.unique(found.kinds, return_index=True)
            keys = np.empty((len(kinds), BANDS), np.uint64)
            for band in range(BANDS):
                key = np.full(len(kinds), band, np.uint64)
                for factor in _FACTORS[band * ROWS:(band + 1) * ROWS]:
                    key = mix(key + found.reduce(np.minimum, found.runs * factor)[at])
                keys[:, band] = key
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(kinds, BANDS))], ["bucket", "kind"])

    return docs.select("text").mapInArrow(rows, "bucket long, kind long")


def _with_shingles(docs: DataFrame, families: DataFrame, kinds: DataFrame) -> DataFrame:
    """``id`` (the kind), ``family`` and ``values``, the sorted shingle hashes as bytes. Each kind
    is read from the first document that has it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            own, found = _Paragraphs(batch.column(0)), []
            families = [{w["kind"]: w["family"] for w in wanted} for wanted in batch.column(1).to_pylist()]
            for text, kind, a, b in zip(own.text.tolist(), own.kinds.tolist(), own.starts, own.ends):
                if kind in families[text]:
                    found.append((kind, families[text].pop(kind), distinct(own.runs[a:b]).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else ((), (), ()),
                                                (pa.int64(), pa.int64(), pa.binary()))], ["id", "family", "values"])

    wanted = (families.join(kinds, "kind").groupBy(F.col("low").alias("doc_id"))
              .agg(F.collect_list(F.struct("kind", "family")).alias("wanted")))
    return (docs.select("doc_id", "text").join(wanted, "doc_id").select("text", "wanted")
            .mapInArrow(rows, "id long, family long, values binary"))


def _whole(roots: DataFrame) -> DataFrame:
    """Components with their roots as members."""
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def similar_kinds(docs: DataFrame, kinds: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``node`` and ``root``: components of kinds that are unequal but similar enough. ``kinds``
    has each kind and ``low``, the first document with it."""
    # Kinds are hashes, so the smallest is a random one, and the same in all its buckets.
    members = Window.partitionBy("bucket").orderBy("kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = (kind_buckets(docs).select("kind", F.first("kind").over(members).alias("centre"))
             .where("kind != centre"))
    families = _whole(connected_components(edges)).select(F.col("node").alias("kind"), F.col("root").alias("family"))
    return _whole(connected_components(confirm_links(materialize(_with_shingles(docs, families, kinds)), percent)))


def similar_paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, ``word``, ``n_words`` and ``source``, the first document with a paragraph that is
    linked with it, of all paragraphs that are equal or similar across documents."""
    paragraphs = materialize(paragraph_kinds(docs))
    kinds = materialize(paragraphs.groupBy("kind").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")))
    similar = materialize(similar_kinds(docs, kinds))
    near = kinds.join(similar, kinds["kind"] == similar["node"])
    spans = near.groupBy("root").agg(F.min("low").alias("source"), F.max("high").alias("last")).where("source != last")
    shared = near.join(spans, "root").select("kind", "source").unionByName(
        kinds.where("low != high").join(similar, kinds["kind"] == similar["node"], "left_anti")
        .select("kind", F.col("low").alias("source")))
    return paragraphs.join(shared, "kind").select("doc_id", "word", "n_words", "source")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage that stands in several documents: doc_id, first_word, n_words,
    ``repeat`` (false where it stays) and source_doc_id, the first document that has it.

    Words are counted from 0 between blanks, and A to Z are folded. Texts under 32 words,
    null or empty ones have no passages. Every shared passage of more than 50 words is found in
    its full extent, and every paragraph of 32 words or more that is equal or similar to one of
    another document; nothing under 32 words is. Rows that repeat a doc_id count as one
    document, and rows without one are left out.
    """
    docs = docs.where("doc_id is not null")
    found = exact_matches(docs).unionByName(similar_paragraphs(docs)).select(
        "doc_id", "word", (F.col("word") + F.col("n_words")).alias("end"),
        (F.col("doc_id") != F.col("source")).alias("repeat"), "source")
    order = Window.partitionBy("doc_id", "repeat").orderBy("word", "end")
    opens = F.coalesce(F.col("word") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    passages = (found.withColumn("opens", opens.cast("int")).withColumn("passage", F.sum("opens").over(
                    order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .groupBy("doc_id", "repeat", "passage")
                .agg(F.min("word").alias("first_word"), F.max("end").alias("end"), F.min("source").alias("source_doc_id")))
    # What a document repeats as part of a longer passage doesn't stay there.
    covered = F.max(F.when(F.col("repeat"), F.col("end"))).over(Window.partitionBy("doc_id").orderBy("first_word"))
    return (passages.withColumn("covered", covered).where("repeat or covered is null or covered < end")
            .select("doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "repeat",
                    "source_doc_id"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across the documents of a folder."""
    return repeated_passages(read_table(spark, folder, "documents"))
