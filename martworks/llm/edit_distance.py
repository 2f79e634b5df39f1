"""Which pairs of strings lie within a few edits, for many pairs at once.

Bit-parallel edit distance in a band around the diagonal: a machine word holds the
vertical differences of one column of the distance table, and every step advances one
column of all pairs together.
"""

from __future__ import annotations

import numpy as np

#: Characters of padded text held at a time.
CELLS = 2_000_000
_ONE, _TOP = np.uint64(1), np.uint64(63)


def within(left: list[str], right: list[str], edits: int) -> np.ndarray:
    """Per pair, whether at most ``edits`` insertions, deletions or replacements of a code
    point turn one string into the other."""
    pairs = [(b, a) if len(a) < len(b) else (a, b) for a, b in zip(left, right)]
    out = np.array([len(a) - len(b) <= edits for a, b in pairs], bool)
    short = np.array([len(a) <= edits for a, _ in pairs], bool)
    todo = np.flatnonzero(out & ~short)
    todo = todo[np.argsort([len(pairs[i][0]) for i in todo], kind="stable")]
    at = 0
    while at < len(todo):
        most = max(1, CELLS // (len(pairs[todo[-1]][0]) + 1))
        part = todo[at:at + most]
        out[part] = _banded([pairs[i][0] for i in part], [pairs[i][1] for i in part], edits)
        at += most
    return out


def _codes(texts: list[str], width: int, fill: int) -> np.ndarray:
    rows = np.full((len(texts), width), fill, np.int32)
    for row, text in zip(rows, texts):
        row[:len(text)] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<i4")
    return rows


def _banded(longer: list[str], shorter: list[str], edits: int) -> np.ndarray:
    """The first string of each pair has more than ``edits`` characters and is no shorter."""
    size_a = np.array([len(s) for s in longer])
    size_b = np.array([len(s) for s in shorter])
    columns = int(size_b.max())
    a = np.ascontiguousarray(_codes(longer, columns + 2 * edits + 1, -1).T)
    b = np.ascontiguousarray(_codes(shorter, columns, -2).T)
    plus = np.full(len(longer), (1 << 64) - (1 << (63 - edits)), np.uint64)
    minus = np.zeros(len(longer), np.uint64)
    distance = np.full(len(longer), edits)
    # The followed cell goes down the lower edge of the band, then along the last row.
    turn = size_a - edits
    for j in range(columns):
        match = np.zeros(len(longer), np.uint64)
        for d in range(-min(j, edits), edits + 1):
            match |= (a[j + d] == b[j]).astype(np.uint64) << np.uint64(63 - edits + d)
        free = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | ~(free | plus)
        down = free & plus
        level = np.clip(62 - (j - turn), 0, 62).astype(np.uint64)
        sideways = ((up >> level) & _ONE).astype(np.int64) - ((down >> level) & _ONE).astype(np.int64)
        step = np.where(j < turn, 1 - (free >> _TOP).astype(np.int64), sideways)
        distance += np.where(j < size_b, step, 0)
        moved = free >> _ONE
        plus, minus = down | ~(moved | up), moved & up
    return distance <= edits
