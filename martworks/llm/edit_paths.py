"""Cheapest ways to edit a sequence, kept as linked nodes that share their beginnings.

A path is a string of edits. Each edit is a node that points at the one before it, so paths
that begin alike share those nodes and a longer path costs one node. A node also knows its
ancestors 1, 2, 4, 8, ... steps back and the rolling hash of the whole path up to it. Two
paths of equal cost are told apart by the first edit that differs: equal hashes mean equal
beginnings, so doubling steps find it in logarithmic time. Beginnings that only hash alike
are told apart by walking them.
"""

from __future__ import annotations

from typing import Any

_PRIME = (1 << 61) - 1
_BASE = 1_000_003


class Step:
    """The last edit of a path. ``row`` is what it acts on, for whoever applies the path."""

    __slots__ = ("edit", "row", "depth", "value", "back")

    def __init__(self, before: Step | None, edit: str = "", row: Any = None):
        self.edit, self.row = edit, row
        self.depth = before.depth + 1 if before else 0
        self.value = (before.value * _BASE + ord(edit)) % _PRIME if before else 0
        self.back = []
        while before:
            self.back.append(before)
            k = len(self.back) - 1
            before = before.back[k] if k < len(before.back) else None

    def up_to(self, depth: int) -> Step:
        """The path's first ``depth`` edits."""
        node = self
        while node.depth > depth:
            node = node.back[(node.depth - depth).bit_length() - 1]
        return node


def _same(a: Step, b: Step) -> bool:
    """Whether two paths of one length hold the same edits; shared nodes end the walk."""
    if a.value != b.value:
        return False
    while a is not b:
        if a.edit != b.edit:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_before(a: Step, b: Step) -> bool:
    """Whether path ``a`` is less than path ``b``, edit by edit; a beginning is less than
    what goes on from it."""
    depth = min(a.depth, b.depth)
    x, y = a.up_to(depth), b.up_to(depth)
    if _same(x, y):
        return a.depth < b.depth
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and not _same(x.back[k], y.back[k]):
            x, y = x.back[k], y.back[k]
    return x.edit < y.edit


def shared_beginning(paths: list[Step]) -> Step:
    """The last node that all paths go through."""
    least = min(path.depth for path in paths)
    first, *others = {id(p): p for p in (path.up_to(least) for path in paths)}.values()
    for other in others:
        other = other.up_to(first.depth)
        for k in reversed(range(len(first.back))):
            if k < len(first.back) and first.back[k] is not other.back[k]:
                first, other = first.back[k], other.back[k]
        if first is not other:
            first = first.back[0]
    return first


def edits_after(node: Step, path: Step) -> list[Step]:
    """The path's edits behind ``node``, in order."""
    found = []
    while path is not node:
        found.append(path)
        path = path.back[0]
    return found[::-1]
