"""Static binary fuse filters: approximate membership in about nine bits per key.

Each key has one cell in each of three consecutive segments; the XOR of the three cells
is the key's fingerprint. A key of the set always passes, another passes once in 256
times. Keys are distinct unsigned 64-bit hashes. Cells are filled by peeling: keys that
are alone in some cell are set aside, round by round, then written in reverse order.
"""

from __future__ import annotations

import math
import struct

import numpy as np

from martworks.llm.shingles import mix

_HEADER = "<QII"


def _cells(keys: np.ndarray, seed: int, length: int, segments: int):
    h = mix(keys ^ np.uint64(seed))
    start = ((h >> np.uint64(32)) * np.uint64(segments * length)) >> np.uint64(32)
    inner = np.uint64(length - 1)
    cells = np.stack([start,
                      (start + np.uint64(length)) ^ ((h >> np.uint64(16)) & inner),
                      (start + np.uint64(2 * length)) ^ (h & inner)])
    prints = mix(h + np.uint64(1)).astype(np.uint8)
    return cells.astype(np.int64), prints


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of distinct keys; an empty set gives an empty filter."""
    n = len(keys)
    if not n:
        return b""
    length = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2))) + 8
    segments = max(1, math.ceil(room / length) - 2)
    seed = 0
    while True:
        seed += 1
        if seed % 8 == 0:
            segments += 1
        cells, prints = _cells(keys, seed, length, segments)
        rounds = _peel(cells, (segments + 2) * length)
        if rounds is not None:
            break
    table = np.zeros((segments + 2) * length, np.uint8)
    for who, own in reversed(rounds):
        a, b, c = cells[:, who]
        table[own] = prints[who] ^ table[a] ^ table[b] ^ table[c]
    return struct.pack(_HEADER, seed, length, segments) + table.tobytes()


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the cell each has for itself), or None where keys are left."""
    count = np.bincount(cells.ravel(), minlength=size)
    who = np.zeros(size, np.int64)
    for row in cells:
        np.add.at(who, row, np.arange(cells.shape[1]))
    rounds, left = [], cells.shape[1]
    single = np.flatnonzero(count == 1)
    while len(single):
        keys, at = np.unique(who[single], return_index=True)
        rounds.append((keys, single[at]))
        left -= len(keys)
        touched = cells[:, keys]
        for row in touched:
            np.subtract.at(count, row, 1)
            np.subtract.at(who, row, keys)
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return None if left else rounds


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Per key, whether it may be in the set; False is certain."""
    if not filter_bytes:
        return np.zeros(len(keys), bool)
    seed, length, segments = struct.unpack_from(_HEADER, filter_bytes)
    table = np.frombuffer(filter_bytes, np.uint8, offset=struct.calcsize(_HEADER))
    (a, b, c), prints = _cells(keys, seed, length, segments)
    return (table[a] ^ table[b] ^ table[c]) == prints
