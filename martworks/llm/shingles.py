"""Word and shingle hashes of whole texts, computed on Arrow string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Every word and every run of ``width`` consecutive words becomes one
64-bit hash; the work is a few vectorised passes over the text's bytes, so no Python
object is made per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the working memory whatever the length of a text.
SPAN_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(
    1, 1 << 63, size=256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class TextWords:
    """The words of a batch of texts.

    ``starts`` and ``ends`` are byte positions in ``data``, ``first[i]:first[i + 1]``
    are the words of text ``i``, and ``hashes`` has one value per word.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
            texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = (np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]]
                if raw is not None and len(raw) else np.zeros(0, np.uint8))
        self.offsets = offsets - offsets[0]
        if fold_case:
            capital = (data >= 65) & (data <= 90)
            data = data + capital.astype(np.uint8) * np.uint8(32)
        self.data = data
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(data))]
        begins[edges] = inside[edges]
        finishes[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._word_hashes()

    def _word_hashes(self) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        powers = inverse = np.zeros(0, np.uint64)
        while at < len(out):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + SPAN_BYTES, "right")))
            span = self.data[low:self.ends[to - 1]]
            if len(powers) < len(span) + 1:
                size = max(len(span) + 1, min(SPAN_BYTES, len(self.data)) + 1)
                powers = _powers(int(_BASE), size)
                inverse = _powers(pow(int(_BASE), -1, 1 << 64), size)
            sums = np.zeros(len(span) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[span] * powers[:len(span)], out=sums[1:])
            s, e = self.starts[at:to] - low, self.ends[at:to] - low
            out[at:to] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
            at = to
        return out


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every ``width`` consecutive words; a shorter sequence counts as one run."""
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * np.uint64(2 * (i * 0x1F3D5B79 + 0x2545F491) + 1)
    return mix(total)


def shingle_sets(texts: pa.Array, width: int, fold_case: bool = False) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word runs."""
    words = TextWords(texts, fold_case)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield distinct(run_hashes(words.hashes[a:b], width))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    keep = np.empty(len(values), dtype=bool)
    keep[0] = True
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted distinct arrays share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
