"""N-gram join, resampling and conversation repair against plain versions, on small rows made
up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from martworks.llm import conversations, edit_paths, ngram_join, resampling

SCHEMA = "doc_id long, text string, size string, high string, place string"
WORDS = [f"{a}{b}" for a in "bcdfghklm" for b in ("a", "eni", "olt", "ur", "isk", "é")]


def _words(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    base, passage = _words(rng, 300), _words(rng, 70)
    texts = [None, "", " \n\t", "one", "one", "two words", "Two  WORDS", " ".join(base), " ".join(_words(rng, 5000))]
    for _ in range(40):  # near copies, close to the least similarity on both sides
        copy = list(base)
        for at in rng.sample(range(300), rng.randint(1, 14)):
            copy[at] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, rng.randint(2, 25)) + passage) for _ in range(40)]
    texts += [" ".join(passage[:n]) for n in range(4, 30)]
    made = [(i * 3, t, "x", "x", "x") for i, t in enumerate(texts)]
    return made + made[7:9] + [(None, texts[7], "x", "x", "x")]


def _sets(rows, width):
    found = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if doc_id is not None:
            found[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    return found


@pytest.mark.parametrize("width, percent", [(4, 85), (1, 60), (5, 100)])
def test_ngram_join_loses_no_link(spark, rows, width, percent):
    sets = _sets(rows, width)
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a] | sets[b])):
            root[max(top(a), top(b))] = min(top(a), top(b))
    found = ngram_join.linked_documents(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(s), top(i)) for i, s in sets.items()}


def test_similar_sets_share_a_fragment():
    rng = np.random.default_rng(5)
    for percent in (60, 85, 95):
        for size in [*range(2, 60), 200, 1000]:
            whole = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
            for gone in range(size):
                part = np.delete(whole, rng.choice(len(whole), gone, replace=False))
                if 100 * len(part) < percent * len(whole):
                    break
                if gone:
                    assert np.intersect1d(ngram_join.fragment_keys(whole, percent),
                                          ngram_join.fragment_keys(part, percent)).size


def test_word_runs_of_pieces_are_those_of_the_text(monkeypatch):
    text = "The cat's  naïve-café, 3 DOGS\x7fran_home. " * 9
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    expected = Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for size in (1, 7, 30, 1 << 20):
        monkeypatch.setattr(resampling, "PIECE_BYTES", size)
        pieces = list(resampling.run_checksums(text.encode()))
        assert sum(n for n, _ in pieces) == len(words)
        assert Counter(itertools.chain.from_iterable(found for _, found in pieces)) == expected


def test_resampling_draws_the_highest_scores(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame([(" ".join(WORDS[:20]),), (None,)], "text string")
    found = resampling.importance_ranks(docs, target, percent=20).collect()
    assert len(found) == len(rows)
    long_enough = {i for i, t, *_ in rows if i is not None and len((t or "").split()) >= 20}
    fit = sorted((-r.score, r.doc_id) for r in found if r.doc_id in long_enough)
    drawn = sorted((r.rank, -r.score, r.doc_id) for r in found if r.rank)
    assert [d[0] for d in drawn] == list(range(1, len(fit) * 20 // 100 + 1))
    assert [d[1:] for d in drawn] == fit[:len(drawn)]
    assert all(r.weight == r.n_features == 0 for r in found if r.doc_id in (0, 3, 6))
    assert set(resampling.resample(docs, target, percent=20).toPandas().doc_id) == {d[2] for d in drawn}
    assert resampling.importance_ranks(docs.limit(0), target).count() == 0


def test_gains_compare_shares():
    gains = resampling.bucket_gains({0: 8}, {1: 2}, 2)
    assert gains == [math.floor(1000 * math.log(10 / (9 * 4))), math.floor(1000 * math.log(30 / 4))]


def _cheapest(turns):
    """Least (cost, edits) by trying all edits, with up to two insertions before each turn."""
    best = None
    dead = [not t.strip() or (r, t) in turns[:i] for i, (r, t) in enumerate(turns)]
    late = [t.rstrip()[-1:] not in ".!?" for _, t in turns]
    options = [[(4, "D", "")] if gone else [(4, "D", ""), (3 * cut, "K", r[:1]), (3 + 3 * cut, "R", "u"), (3 + 3 * cut, "R", "a")]
               for (r, _), gone, cut in zip(turns, dead, late)]
    inserts = [(0, "", ""), (3, "I", "u"), (3, "I", "a"), (6, "II", "ua"), (6, "II", "au")]
    slots = [inserts]
    for option in options:
        slots += [option, inserts]
    for chosen in itertools.product(*slots):
        if re.fullmatch("(s?(ua)+)?", "".join(c[2] for c in chosen)):
            way = sum(c[0] for c in chosen), "".join(c[1] for c in chosen)
            best = way if best is None or way < best else best
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(4)
    kinds = [("user", "Is it?"), ("assistant", "It is."), ("system", "Be kind."), ("user", " "), ("assistant", "It is, bec"),
             ("tool", "42!"), ("user", "Why?"), ("assistant", "So.")]
    talks = {i: [rng.choice(kinds) for _ in range(rng.randint(1, 4))] for i in range(60)}
    made = [(i, n, r, t, "x") for i, talk in talks.items() for n, (r, t) in enumerate(talk)]
    turns, audits = conversations.repair_conversations(
        spark.createDataFrame(made, "conv_id long, turn long, role string, text string, audit string").repartition(5))
    repaired = {i: [] for i in talks}
    for r in turns.orderBy("conv_id", "place").collect():
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    for r in audits.collect():
        assert (r.cost, r.audit) == _cheapest(talks[r.conv_id])
        assert r.repaired_sha256 == sha256("\n".join(repaired[r.conv_id]).encode()).hexdigest()
        assert re.fullmatch("(s?(ua)+)?", "".join(t[0] for t in repaired[r.conv_id]))


def test_repairs_of_odd_rows(spark):
    made = [(1, None, None, None), (1, 5, "user", "Hello?"), (1, 2, "user", "Hello?"), (2, 3, "", ""), (None, 1, "user", "Hi!")]
    schema = "conv_id long, turn long, role string, text string"
    found = {r.conv_id: r for r in conversations.repair_conversations(spark.createDataFrame(made, schema))[1].collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit, found[1].cost) == (2, 1, 1, "DDKI", 11) or \
        found[1].audit == "DKDI"
    assert (found[2].audit, found[2].cost, found[None].audit) == ("D", 4, "KI")
    assert not any(t.count() for t in conversations.repair_conversations(spark.createDataFrame([], schema)))


def test_long_conversations_settle_early(monkeypatch):
    rng = random.Random(6)
    talk = [(n, rng.choice(["user", "assistant", "system"]), rng.choice([f"Turn {n}.", f"Turn {n}", ""])) for n in range(700)]

    def run():
        one = conversations._Conversation(1)
        out = [row for turn in talk for row in one.add(*turn)]
        return out + list(one.finish()), len(out)

    early, settled = run()
    monkeypatch.setattr(conversations, "CHECK_TURNS", 10_000)
    late, none = run()
    assert early == late and none == 0
    assert len(early) - settled < 2 * 64  # what came after the last look, and a few undecided


def test_paths_compare_like_strings(monkeypatch):
    rng = random.Random(7)
    for prime in ((1 << 61) - 1, 3):  # with 3, different beginnings often hash alike
        monkeypatch.setattr(edit_paths, "_PRIME", prime)
        paths = {"": edit_paths.Step(None)}
        for _ in range(150):
            text = rng.choice(list(paths))
            edit = rng.choice("DIK")
            paths.setdefault(text + edit, edit_paths.Step(paths[text], edit))
        for a, b in itertools.combinations(paths, 2):
            assert edit_paths.comes_before(paths[a], paths[b]) == (a < b)
            assert edit_paths.comes_before(paths[b], paths[a]) == (b < a)
