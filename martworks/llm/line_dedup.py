"""Removing lines that repeat, exactly or within a few edits, across a corpus.

Distinct lines are joined by segments. A line is cut into one segment more than the edits
allowed, so any line within that many edits holds at least one segment unchanged. Each
line posts its segments under its length and probes the segments of lines as long or
slightly shorter, at the few places where an unchanged segment can then stand. Lines that
meet are compared by banded bit-parallel edit distance.

Of every group of linked lines the first, by document id and line number, stays. Counts
and first places of equal lines are combined before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.edit_distance import within
from martworks.llm.shingles import mix
from martworks.llm.tables import read_table
from martworks.operators.components import connected_components
from martworks.operators.lineage import materialize

EDITS = 2
#: Shorter lines go only where they repeat exactly: two edits can make another word of them.
LEAST_CHARACTERS = 20
#: Lines without a letter always stay: brackets, rules and numbers repeat in clean text.
WORDED = r"\p{L}"
#: Lines behind one key that are compared in one task.
GROUP_LINES = 4_000
#: Up to so many lines behind one key are compared pair by pair, many keys at a time.
PAIRED_LINES = 64
PAIRS_AT_A_TIME = 1 << 17
#: Sets of lines are dealt to one group for so many characters of the corpus.
CHARACTERS_PER_GROUP = 4_000_000

_BASE = 0x9E3779B97F4A7C15
_PLACE = "struct<doc_id:bigint,line:int>"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def segment_shifts(edits: int) -> list[tuple[int, int, int]]:
    """(difference in length, segment, shift) for every place where a line can hold a segment
    of a line that is ``difference`` characters shorter. Edits before a segment shift it by
    at most the segment's number, and those after it must make up the rest."""
    return [(shorter, i, shift) for shorter in range(edits + 1) for i in range(edits + 1)
            for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1)]


def segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """From (id, text): ``key``, ``id`` and ``probe``. A line has a row for each of its segments,
    and a probe for each substring that another line's segment can be. Lines must have at
    least (edits + 1) squared characters."""
    own = [(0, i, 0) for i in range(edits + 1)]
    shifts = own + [place for place in segment_shifts(edits) if place not in own]

    def keys(texts: list[str]) -> np.ndarray:
        sizes = np.array([len(t) for t in texts])
        first = np.cumsum(sizes) - sizes
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        powers, inverse = _powers(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * powers[:len(codes)], out=sums[1:])
        out = np.empty((len(texts), len(shifts)), np.uint64)
        for k, (shorter, i, shift) in enumerate(shifts):
            posted = sizes - shorter
            start, end = posted * i // (edits + 1), posted * (i + 1) // (edits + 1)
            a, b = first + start + shift, first + end + shift
            out[:, k] = mix((sums[b] - sums[a]) * inverse[a]
                            + mix((posted * (edits + 1) + i).astype(np.uint64)))
        return out

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                found = keys(batch.column(1).to_pylist())
                ids = np.repeat(batch.column(0).to_numpy(), len(shifts))
                probe = np.tile(np.arange(len(shifts)) >= len(own), batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel().view(np.int64)), pa.array(ids), pa.array(probe)],
                    ["key", "id", "probe"])

    return lines.select("id", "text").mapInArrow(rows, "key long, id long, probe boolean")


@lru_cache(maxsize=1)
def _all_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; the longest tables so far are kept."""
    return _all_powers(1 << max(20, size.bit_length()))


def _letters(texts: list[str]) -> np.ndarray:
    """How often each of 64 classes of characters occurs. An edit changes two counts at most."""
    out = np.empty((len(texts), 64), np.int32)
    for low in range(0, len(texts), 1000):
        some = texts[low:low + 1000]
        codes = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), "<u4") % 64
        rows = np.repeat(np.arange(len(some)), [len(t) for t in some])
        out[low:low + 1000] = np.bincount(rows * 64 + codes, minlength=64 * len(some)).reshape(-1, 64)
    return out


def paired_lines(texts: list[str], starts: np.ndarray, sizes: np.ndarray, edits: int) -> Iterator[np.ndarray]:
    """All pairs within ``edits`` of each other in the sets that begin at ``starts``."""
    letters = _letters(texts)
    for size in np.unique(sizes):
        a, b = np.triu_indices(size, 1)
        same = starts[sizes == size]
        step = max(1, PAIRS_AT_A_TIME // len(a))
        for low in range(0, len(same), step):
            first = same[low:low + step, None]
            i, j = (first + a).ravel(), (first + b).ravel()
            near = np.abs(letters[i] - letters[j]).sum(axis=1) <= 2 * edits
            i, j = i[near], j[near]
            near = within([texts[x] for x in i], [texts[x] for x in j], edits)
            yield np.stack([i[near], j[near]], axis=1)


def linked_lines(texts: list[str], edits: int) -> list[tuple[int, int]]:
    """Edges that join the lines within ``edits`` of each other to components. A line is only
    compared with those not yet reached, and only if their letters agree."""
    letters, edges = _letters(texts), []
    rest = np.arange(len(texts))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            some = np.flatnonzero(np.abs(letters[rest] - letters[at]).sum(axis=1) <= 2 * edits)
            near = some[within([texts[at]] * len(some), [texts[i] for i in rest[some]], edits)]
            edges += [(int(i), int(at)) for i in rest[near]]
            queue += rest[near].tolist()
            rest = np.delete(rest, near)
    return edges


def similar_lines(lines: DataFrame, groups: int, edits: int = EDITS) -> DataFrame:
    """Edges (a, b) that join all lines within ``edits`` of each other to components.

    ``lines`` has ``id``, a 64-bit hash of the text, and ``text``; each line once, partitioned
    by id. Lines that share a key are compared within a task, which for a crowded key returns an
    edge per line and not a pair for every two. More than ``GROUP_LINES`` behind one key are cut
    into blocks, and each two blocks meet in a task. The keys are dealt to ``groups`` tasks.
    """
    one_key = Window.partitionBy("key")
    met = segment_keys(lines, edits).select(
        "key", "id", F.min("id").over(one_key).alias("low"), F.max("id").over(one_key).alias("high"),
        F.min("probe").over(one_key).alias("probes_only"),
        F.ceil(F.count("*").over(one_key) / GROUP_LINES).cast("int").alias("blocks"))
    own = F.pmod("id", "blocks").cast("int")
    others = F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != own))")
    placed = (met.where("low != high and not probes_only").select("key", "id", "blocks").distinct()
              .withColumn("own", own).withColumn("other", F.explode(others))
              .select("id", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("set")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("set", kind="stable")
        sets, ids, texts = rows["set"].to_numpy(), rows["id"].to_numpy(), rows["text"].tolist()
        cuts = np.flatnonzero(sets[1:] != sets[:-1]) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(ids))
        few = (ends - starts > 1) & (ends - starts <= PAIRED_LINES)
        found = list(paired_lines(texts, starts[few], (ends - starts)[few], edits))
        for a, b in zip(starts, ends):
            if b - a > PAIRED_LINES:
                found.append(np.array(linked_lines(texts[a:b], edits), np.int64).reshape(-1, 2) + a)
        found = np.concatenate(found or [np.zeros((0, 2), np.int64)])
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]}).drop_duplicates()

    tasks = F.pmod("set", F.lit(groups)).alias("task")
    return (placed.join(lines, "id").select(tasks, "set", "id", "text")
            .groupBy("task").applyInPandas(link, "a long, b long"))


def dedup_lines(docs: DataFrame, edits: int = EDITS,
                least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` with every repeated line but the first removed from ``text``, and ``n_lines``
    and ``n_removed`` added. All other columns stay as they are.

    Lines are compared without blanks at their ends. Exact repeats go at any length, those within
    ``edits`` from ``least_characters`` on; lines without a letter stay. A null text stays null.
    Rows that repeat a doc_id count as copies of one document: a line goes from all of them or
    from none.
    """
    if least_characters < (edits + 1) ** 2:
        raise ValueError("lines this short can't be cut into segments")
    place = F.struct("doc_id", "line").cast(_PLACE)
    places = (docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("line", "text"))
              .withColumn("text", F.btrim("text", F.lit(" \t\n\v\f\r"))).where(F.regexp_like("text", F.lit(WORDED)))
              .select(F.xxhash64("text").alias("id"), F.xxhash64(F.lit(1), "text").alias("check"),
                      place.alias("place"), "text"))
    # Which lines are equal is told by 128 bits of hash; their texts move only once.
    long = F.length("text") >= least_characters
    texts = places.where(long).groupBy("id").agg(F.first("text").alias("text"))
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    roots = connected_components(similar_lines(texts, max(32, characters // CHARACTERS_PER_GROUP), edits))
    lines = materialize(places.groupBy("id", "check").agg(F.min("place").alias("first"), F.count("*").alias("copies")))
    near = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = lines.join(near, lines["id"] == near["node"])
    stays = linked.groupBy("root").agg(F.min("first").alias("stays"))
    # Groups of which something goes.
    groups = linked.join(stays, "root").select("id", "check", "stays").unionByName(
        lines.where("copies > 1").join(near, lines["id"] == near["node"], "left_anti")
        .select("id", "check", F.col("first").alias("stays")))
    gone = (places.select("id", "check", "place").join(groups, ["id", "check"]).where("place != stays")
            .groupBy("place.doc_id").agg(F.collect_set("place.line").alias("lines")).alias("gone"))
    own = docs.alias("own")
    text, removed = F.col("own.text"), F.col("gone.lines")
    before = _lines(text)
    after = F.array_except(F.sequence(F.lit(0), F.size(before) - 1), removed)
    kept = F.array_join(F.transform(after, lambda i: F.get(before, i)), "\n")
    columns = [F.when(removed.isNull(), text).otherwise(kept).alias("text") if c == "text"
               else F.col(f"own.`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")]
    return own.join(gone, F.col("own.doc_id").eqNullSafe(F.col("gone.doc_id")), "left").select(
        *columns, F.size(before).alias("n_lines"), F.coalesce(F.size(removed), F.lit(0)).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text freed of lines that stand elsewhere before."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
