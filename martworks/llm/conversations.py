"""Repairing the structure of conversations: who speaks when, and turns that are broken.

A sound conversation has at most one system turn, at its start, and then user and assistant
in turn, ending with the assistant. Blank and repeated turns must go. The cheapest edits that
lead there are found turn by turn: for each role that may have spoken last, the cheapest way
so far is kept (:mod:`martworks.llm.edit_paths`).

Conversations are dealt to partitions and sorted there, and each streams through its task
turn by turn. As soon as all ways share a beginning, its edits are final and those turns are
passed on. So a task holds the turns that are still undecided, and of earlier ones only a
digest and an edit letter each; a long conversation is never gathered. One conversation is
the work of one task, because its repaired text is hashed in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.edit_paths import Step, comes_before, edits_after, shared_beginning
from martworks.operators.lineage import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Whoever spoke last, an inserted turn and a deleted or second inserted one let the rest go on
#: as after any other role. A way that costs more than this beyond the cheapest can't win.
MOST_BEHIND = INSERT_COST + max(INSERT_COST, DELETE_COST)
#: Who may have spoken last (a role's initial, or nobody) before each role's turn.
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
#: Who may have spoken last at the end.
ENDS = ("", "a")
FULL_ROLE = {"u": "user", "a": "assistant"}
#: Neighbours in a sound conversation.
LEGAL_PAIRS = ("su", "ua", "au")
#: Undecided turns after which shared beginnings are looked for.
CHECK_TURNS = 64
BATCH_ROWS = 1000

_BLANKS = " \t\n\v\f\r"

RESULT = ("conv_id long, place long, edit string, role string, text string, turns long, gaps long, "
          "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
AUDIT_COLUMNS = ["conv_id", "turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                 "repaired_sha256"]


class _Conversation:
    """One conversation while its turns stream by."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.seen: set[bytes] = set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns = self.illegal = self.distinct = self.place = 0
        self.first = self.last = self.initial = None
        self.root = Step(None)
        self.ways = self._insert({"": (0, self.root)})
        self.check = CHECK_TURNS
        self.audit: list[str] = []
        self.digest = sha256()

    def _better(self, ways: dict, state: str, cost: int, before: Step, edit: str, row=None) -> None:
        old = ways.get(state)
        if old is None or cost <= old[0]:
            new = Step(before, edit, row)
            if old is None or cost < old[0] or comes_before(new, old[1]):
                ways[state] = cost, new

    def _insert(self, ways: dict) -> dict:
        """Add what inserted turns lead to; two in a row can lead anywhere worth going."""
        for _ in range(2):
            for state in list(ways):
                cost, path = ways[state]
                for role in FULL_ROLE:
                    if state in BEFORE[role]:
                        self._better(ways, role, cost + INSERT_COST, path, INSERT, (FULL_ROLE[role], ""))
        return ways

    def _fault(self, role: str, text: str) -> str | None:
        key = sha256(f"{len(role)}:{role}{text}".encode()).digest()[:16]
        repeated = key in self.seen
        self.seen.add(key)
        end = text.rstrip(_BLANKS)
        if not end:
            return "blank"
        return "duplicate" if repeated else None if end[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        self.turns += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.initial = initial
        fault = self._fault(role, text)
        if fault:
            self.faults[fault] += 1
        ways: dict = {}
        for state, (cost, path) in self.ways.items():
            self._better(ways, state, cost + DELETE_COST, path, DELETE, (role, None))
            if fault in (None, "truncated"):
                stay = cost + (TRUNCATED_COST if fault else 0)
                if state in BEFORE.get(initial, ()):
                    self._better(ways, initial, stay, path, KEEP, (role, text))
                for other, full in FULL_ROLE.items():
                    if state in BEFORE[other]:
                        self._better(ways, other, stay + REROLE_COST, path, REROLE, (full, text))
        worth = min(cost for cost, _ in ways.values()) + MOST_BEHIND
        self.ways = {state: way for state, way in self._insert(ways).items() if way[0] <= worth}
        if self.turns >= self.check:
            yield from self._settle()

    def _settle(self) -> Iterator[tuple]:
        """Pass on the edits that all ways share and go on from there."""
        node = shared_beginning([path for _, path in self.ways.values()])
        yield from self._apply(edits_after(self.root, node))
        self.root, copies = Step(None), {}
        copies[id(node)] = self.root
        longest = 0
        for state, (cost, path) in self.ways.items():
            rest = edits_after(node, path)
            longest = max(longest, len(rest))
            before = self.root
            for step in rest:
                if id(step) not in copies:
                    copies[id(step)] = Step(before, step.edit, step.row)
                before = copies[id(step)]
            self.ways[state] = cost, before
        self.check = self.turns + max(CHECK_TURNS, longest)

    def _apply(self, steps: list[Step]) -> Iterator[tuple]:
        for step in steps:
            role, text = step.row
            self.audit.append(step.edit)
            if step.edit != DELETE:
                self.digest.update(f"{chr(10) if self.place else ''}{role}:{text}".encode())
                self.place += 1
                yield (self.conv_id, self.place, step.edit, role, text, *[None] * 9)

    def finish(self) -> Iterator[tuple]:
        best = None
        for state in ENDS:
            if state in self.ways:
                cost, path = self.ways[state]
                if best is None or cost < best[0] or cost == best[0] and comes_before(path, best[1]):
                    best = cost, path
        yield from self._apply(edits_after(self.root, best[1]))
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        yield (self.conv_id, *[None] * 4, self.turns, gaps, *self.faults.values(), self.illegal, best[0],
               "".join(self.audit), self.digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        current = None
        for batch in batches:
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        yield from current.finish()
                    current = _Conversation(conv_id)
                yield from current.add(turn, role, text)
        if current:
            yield from current.finish()

    names = [part.split()[0] for part in RESULT.split(", ")]
    types = [pa.string() if part.endswith("string") else pa.int64() for part in RESULT.split(", ")]
    held = []
    for row in rows():
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns and, per conversation, what was wrong and what was done.

    ``turns`` has conv_id, turn, role and text; other columns are left aside. Turns stand in
    the order of ``turn``, nulls first, then of role and text. A null role or text counts as
    one blank. Rows without conv_id are one conversation.

    Turns: conv_id, place (from 1), edit (kept, given another role or inserted), role, text.
    Audits: conv_id, turns, gaps (numbers missing between the first and the last turn), blank,
    duplicate and truncated turns (the first of these faults counts), illegal neighbours,
    cost, audit (the edits' letters in order; of equal costs the least string) and the SHA-256
    of the repaired ``role:text`` lines. An empty table gives two empty ones.
    """
    filled = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                          *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    done = materialize(ordered.mapInArrow(_repair, RESULT))
    return (done.where("audit is null").select("conv_id", "place", "edit", "role", "text"),
            done.where("audit is not null").select(AUDIT_COLUMNS))
