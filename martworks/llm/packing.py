"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised once and cut only where they exceed a sequence. The packing is
then planned on the histogram of piece lengths, which has at most one row per possible
length however large the corpus is, so the plan is small and its work does not grow with
the data:

1. Exact complements: for the longest pieces first, sums of one, two and three available
   lengths are looked up for the gap that is left. A combination that fills the gap to the
   last token is used as often as its lengths are available.
2. What remains goes, longest first, into the open sequence with the smallest gap that
   still fits.

Every piece has a rank among the pieces of its length; the plan maps ranges of ranks to
sequences, and each task looks up its own pieces.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.tables import read_table
from martworks.operators.lineage import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Words whose token ids a worker remembers; beyond, it starts afresh.
REMEMBERED_WORDS = 400_000
#: Pieces of one length are numbered in this many independent blocks.
NUMBERING_BLOCKS = 64

_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, word by word.

    The tokenizer drops white space, never joins what it separates and folds case, so a
    text's ids are those of its blank-separated words in turn. Words seen before are
    looked up; a new word of plain letters with closing punctuation shares the entry of
    the bare word in lower case.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        # How the vocabulary spells the letters of Latin-1 beyond ASCII.
        self.spelling = {c: as_bytes.pre_tokenize_str(chr(c))[0][0]
                         for c in range(0x80, 0x100) if chr(c).isalpha()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        split = [text.replace("\n", " ").split(" ") for text in texts]
        found = [list(map(self.known.get, words)) for words in split]
        short = [i for i, ids in enumerate(found) if None in ids]
        self._learn({word for i in short for word, ids in zip(split[i], found[i]) if ids is None})
        for i in short:
            found[i] = map(self.known.__getitem__, split[i])
        return [b"".join(ids) for ids in found]

    def _learn(self, words: set[str]) -> None:
        known, model = self.known, self.tokenizer.model
        rest = []
        for word in words:
            bare = word.rstrip(".,;:!?")
            # Beyond Latin-1, lower case can depend on a letter's neighbours.
            if not bare.isalpha() or max(bare) > "\u00ff":
                rest.append(word)
                continue
            low, end = bare.lower(), word[len(bare):]
            if low not in known:
                spelt = low if low.isascii() else low.translate(self.spelling)
                known[low] = array("I", [t.id for t in model.tokenize(spelt)]).tobytes()
            if end not in known:
                known[end] = self._whole([end])[0]
            known[word] = known[low] + known[end]
        known.update(zip(rest, self._whole(rest)))

    def _whole(self, words: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in
                self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, shared by the tasks it runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``most`` tokens: doc_id, piece, start, length and
    ids_crc32, and ``ids`` where asked for. Every document ends with ``end_id``; a null or
    empty text is that token alone."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, ids = [], []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, found in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    found += end
                    for k, low in enumerate(range(0, len(found), 4 * most)):
                        piece = found[low:low + 4 * most]
                        rows.append((doc_id, k, low // 4, len(piece) // 4, zlib.crc32(piece)))
                        if with_ids:
                            ids.append(np.frombuffer(piece, "<i4"))
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(
        pieces, schema + (", ids array<int>" if with_ids else ""))


class _Bins:
    """Open sequences, kept as kinds: the same contents many times over. ``open[gap]`` lists
    (contents, copies); contents are runs of (length, how many)."""

    def __init__(self, most: int):
        self.most = most
        self.open: dict[int, list[tuple[tuple, int]]] = defaultdict(list)

    def put(self, contents: tuple, copies: int) -> None:
        gap = self.most - sum(length * many for length, many in contents)
        self.open[gap].append((contents, copies))


def _complement(gap: int, left: np.ndarray, pair_sums: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, longest first."""
    if left[gap]:
        return (gap,)
    halves = np.arange(gap - 1, (gap - 1) // 2, -1)
    fits = np.flatnonzero((left[halves] > 0) & (left[gap - halves] > (halves * 2 == gap)))
    if len(fits):
        return (int(halves[fits[0]]), int(gap - halves[fits[0]]))
    longest = np.arange(gap - 2, (gap - 1) // 3, -1)
    for a in longest[(left[longest] > 0) & pair_sums[gap - longest]]:
        rest = gap - int(a)
        b = np.arange(min(rest - 1, int(a)), (rest - 1) // 2, -1)
        need_b = 1 + (b == a) + (b * 2 == rest)
        need_c = 1 + (rest - b == a) + (b * 2 == rest)
        fits = np.flatnonzero((left[b] >= need_b) & (left[rest - b] >= need_c))
        if len(fits):
            return (int(a), int(b[fits[0]]), int(rest - b[fits[0]]))
    return None


def _pair_sums(left: np.ndarray) -> np.ndarray:
    """Whether two available lengths add up to each number below ``len(left)``."""
    n = len(left)
    spectrum = np.fft.rfft((left > 0).astype(float), 2 * n)
    return np.fft.irfft(spectrum * spectrum, 2 * n)[:n] > 0.5


def plan_packing(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go.

    Rows hold for the ranks from ``rank`` on among the pieces of ``length``: they fill
    sequences from ``sequence`` on, ``many`` to each, the first at ``offset``.
    """
    left = np.zeros(most + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    bins = _Bins(most)
    sums = _pair_sums(left)
    for length in range(most, 0, -1):
        while left[length]:
            gap = most - length
            left[length] -= 1
            found = () if not gap else _complement(gap, left, sums)
            left[length] += 1
            if found is None:
                break
            need = defaultdict(int)
            for part in (length, *found):
                need[part] += 1
            copies = min(int(left[part]) // many for part, many in need.items())
            for part, many in need.items():
                left[part] -= copies * many
            bins.put(tuple(need.items()), copies)
            if any(not left[part] for part in need):
                sums = _pair_sums(left)
    full, bins.open = bins.open, defaultdict(list)
    for length in range(most, 0, -1):
        _best_fit(bins, length, int(left[length]))
    kinds = [kind for group in (full, bins.open) for kept in group.values() for kind in kept]
    rows, first, used = [], 0, defaultdict(int)
    for contents, copies in kinds:
        offset = 0
        for length, many in contents:
            rows.append((length, used[length], first, many, offset))
            used[length] += copies * many
            offset += length * many
        first += copies
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "many", "offset"]).astype("int64")


def _best_fit(bins: _Bins, length: int, count: int) -> None:
    """Put ``count`` pieces of one length where the least room is left over."""
    while count:
        gap = min((g for g, kinds in bins.open.items() if g >= length and kinds), default=None)
        if gap is None:
            many = min(bins.most // length, count)
            bins.put(((length, many),), count // many)
            count %= many
            continue
        contents, copies = bins.open[gap].pop()
        many = min(gap // length, count)
        filled = min(copies, count // many)
        bins.put((*contents, (length, many)), filled)
        if copies > filled:
            bins.open[gap].append((contents, copies - filled))
        count -= filled * many


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``most``. ``pieces``
    should be stored, as it is read three times. Repeated rows are packed like any others."""
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"),
                                                 F.lit(NUMBERING_BLOCKS)).cast("int"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = materialize(blocked.groupBy("length", "_block").agg(F.count("*").alias("_rows")))
    # At most one row per possible length.
    plan = plan_packing({r["length"]: r["n"] for r in
                         counts.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}, most)
    plan = plan.sort_values(["length", "rank"])
    table = {c: plan[c].to_numpy() for c in plan.columns}
    blocks = counts.select("length", "_block",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = (blocked.withColumn("_place", F.row_number().over(within))
              .join(blocks, ["length", "_block"])
              .withColumn("_rank", F.col("_before") + F.col("_place") - 1))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy()
        scale = np.int64(1) << np.int64(48)
        at = np.searchsorted(table["length"] * scale + table["rank"],
                             length.to_numpy() * scale + rank, "right") - 1
        nth, many = rank - table["rank"][at], table["many"][at]
        return pd.DataFrame({"sequence_id": table["sequence"][at] + nth // many,
                             "offset": table["offset"][at] + nth % many * length.to_numpy()})

    return (ranked.withColumn("_at", place("length", "_rank"))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))


def word_tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """Tokenise and pack a whole table: one row per piece with its token ids and its place in a
    sequence. Without ids, only the layout and the pieces' checksums are returned."""
    return pack(materialize(token_pieces(docs, tokenizer_file, with_ids=with_ids)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The layout of every document's pieces in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer_file(), with_ids=False)
