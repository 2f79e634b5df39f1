"""Every corpus operator against a plain version, on small rows made up for the tests:
nulls, empty and long texts, ties, repeats and columns whose names clash."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from martworks.llm import (
    exact_dedup, fuse_filter, line_dedup, mixing, near_dedup, packing, passages, personal_data,
    pivot_index, quality, sharding)
from martworks.operators.components import connected_components
from martworks.llm.edit_distance import within

SCHEMA = "doc_id long, text string, source string, size string, score string, shard string"
WORDS = [f"{a}{b}" for a in "bcdfghklm" for b in ("a", "eni", "olt", "ur", "isk")]


def _text(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [_text(rng, n) for n in (3, 60, 60, 200, 200, 4000)]
    near = texts[3].split()
    near[10] = "changed"
    shared = _text(rng, 55)
    texts += [None, "", " \n\t", texts[1], texts[1].upper(), texts[1].replace(" ", "  "), " ".join(near),
              f"{_text(rng, 40)} {shared} {_text(rng, 30)}", f"{_text(rng, 21)} {shared}", "one", "one"]
    return [(i * 7, t, [None, "b", "a"][i % 3], "x", "x", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates(docs, rows):
    sets = {r[0]: _shingles(r[1], 4) for r in rows}
    expected = _components(sets, lambda a, b: sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]))
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, width=4).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_families_of_many_blocks_keep_all_links(spark, docs, monkeypatch):
    whole = sorted(near_dedup.near_duplicates(docs, width=1, percent=30).collect())
    monkeypatch.setattr(near_dedup, "TASK_SHINGLES", 40)
    assert sorted(near_dedup.near_duplicates(docs, width=1, percent=30).collect()) == whole


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    found = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == expected


def test_fuse_filter():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 60_000).astype(np.uint64))
    for n in (0, 1, 2, 3, 100, 30_000):
        built = fuse_filter.build(keys[:n])
        assert fuse_filter.contains(built, keys[:n]).all()
        assert fuse_filter.contains(built, keys[30_000:]).mean() < 0.01


def test_edit_distance():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(2)
    left = ["".join(rng.choice("abé") for _ in range(rng.randint(0, 40))) for _ in range(400)]
    right = [a[:5] + rng.choice(["", "x", "éé"]) + a[rng.choice([5, 6, 7]):] for a in left]
    for edits in (0, 1, 2, 3):
        assert within(left, right, edits).tolist() == [plain(a, b) <= edits for a, b in zip(left, right)]


def test_line_dedup(spark):
    line = "a line that is long enough to count"
    rows = [(1, f"{line}\nshort\nother words stand alone here"), (2, f"short\n{line} \nits own text, kept as it is"),
            (3, line.replace("long", "lnog")), (4, None), (5, ""), (6, f"{line}\n{line}")]
    found = {r.doc_id: r for r in line_dedup.dedup_lines(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("gone", F.lit(1))).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed == 0
    assert found[2].text == "its own text, kept as it is"
    assert (found[3].text, found[4].text, found[5].text, found[6].text) == ("", None, "", "")


def test_short_lines_go_only_where_they_repeat_exactly(spark):
    rows = [(1, "Read more.\n}\n---\n12"), (2, "}\n Read more.\nRead mode.\n---\n12\né"), (3, "é\nRead more.")]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {
        1: (rows[0][1], 0), 2: ("}\nRead mode.\n---\n12\né", 1), 3: ("", 2)}


def test_line_dedup_against_all_pairs(spark, monkeypatch):
    rng = random.Random(9)
    texts = [_text(rng, rng.randint(4, 9)) for _ in range(25)]
    for _ in range(150):  # chains of edits, up to two a step
        line = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            line[rng.randrange(len(line))] = rng.choice(["", "x", "éé"])
        texts.append("".join(line))
    lines = [(i % 60, t + rng.choice(["", "\r", " \t"])) for i, t in enumerate(texts)]
    docs = {d: [t for e, t in lines if e == d] for d in range(60)}
    flat = [(d, t.strip()) for d in docs for t in docs[d]]
    root = list(range(len(flat)))
    near = [[a, b] for a in range(len(flat)) for b in range(a) if flat[a][1] == flat[b][1] or (
        min(len(flat[a][1]), len(flat[b][1])) >= 20 and within([flat[a][1]], [flat[b][1]], 2)[0])]
    for _ in flat:
        before = list(root)
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    expected = defaultdict(list)
    for i, (d, t) in enumerate(flat):
        if root[i] == i:
            expected[d].append(t)
    made = spark.createDataFrame([(d, "\n".join(t), 77, 5) for d, t in docs.items()],
                                 "doc_id long, text string, _n int, lines int")
    for most in (64, 2):
        monkeypatch.setattr(line_dedup, "PAIRED_LINES", most)
        found = line_dedup.dedup_lines(made).collect()
        assert {r.doc_id: [t.strip() for t in r.text.split("\n") if t] for r in found} == {d: expected[d] for d in docs}
        assert all((r._n, r.lines) == (77, 5) for r in found)


def test_mixing(docs, rows):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).cache()
    found = mixing.mix_sources(sized).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(t=("target", "first"), n=("taken", "sum"), s=("source_size", "first"))
    assert (abs(by["t"] - by["n"]) <= 2 * mixing.BLOCK_TOKENS).all()
    assert by["t"].sum() == pytest.approx(found["size"].sum()) and (by["t"] <= 3 * by["s"] + 1e-6).all()
    texts = mixing.take_texts(docs, mixing.mix_sources(sized))
    assert texts.columns == docs.columns
    words = texts.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == found["taken"].sum()


def test_small_sources_meet_their_targets(spark):
    sizes = {"a": [20], "b": [65], "c": [70, 60], "d": [1, 0], "e": [300] * 40, "f": [0]}
    made = [(i, s, n, "own") for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    sized = spark.createDataFrame(made, "doc_id long, source string, size long, _size string")
    found = mixing.mix_sources(sized).toPandas()
    assert (found["taken"] <= 3 * found["size"]).all()
    for source, rows in found.groupby("source"):
        assert rows["taken"].sum() == pytest.approx(rows["target"].iloc[0], rel=0.05), source
    docs = spark.createDataFrame([(i, " ".join(["w"] * n), own) for i, _, n, own in made],
                                 "doc_id long, text string, _size string")
    texts = mixing.take_texts(docs, mixing.mix_sources(sized)).collect()
    assert sum(len(r.text.split()) for r in texts) == found["taken"].sum() and {r._size for r in texts} == {"own"}


def test_apportion_gives_seats_by_highest_quotients():
    rng = np.random.default_rng(4)
    for _ in range(50):
        votes, seats = rng.random(6) * 100, int(rng.integers(0, 60))
        won = np.zeros(6, int)
        for _ in range(seats):
            won[np.argmax(votes / (2 * won + 1))] += 1
        assert mixing.apportion(votes, seats, np.full(6, 1000)).tolist() == won.tolist()


def test_passages(docs, rows):
    found = passages.repeated_passages(docs).collect()
    shared = defaultdict(set)
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        for i in range(len(words) - 50):
            shared[tuple(words[i:i + 51])].add(doc_id)
    assert {i for ids in shared.values() if len(ids) > 1 for i in ids} <= {r.doc_id for r in found}
    assert not {r.doc_id for r in found} & {0, 14, 35, 42, 49, 56}
    assert all(r.repeat == (r.doc_id != r.source_doc_id) for r in found)


def test_similar_passages(spark):
    passage = _text(random.Random(8), 32).split()
    # Each text shares 27 of 29 shingles with the next one, and fewer with the others.
    texts = [" ".join([*passage[:32 - k], *["other"] * k]) for k in range(4)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[3], None])], "doc_id long, text string")
    found = {(r.doc_id, r.source_doc_id, r.n_words, r.repeat) for r in passages.repeated_passages(docs).collect()}
    assert found == {(i, 0, 32, i > 0) for i in range(5)}


def test_similar_paragraphs_link_whatever_words_differ(spark):
    rng = random.Random(9)
    rows = []
    for i in range(0, 120, 2):
        words = _text(rng, 60).split()
        changed = [*words[:30], "changed", *words[31:]]
        rows += [(i, f"{_text(rng, 9)}\n{' '.join(words)}"), (i + 1, f"{' '.join(changed)}\n{_text(rng, 40)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in passages.repeated_passages(docs).collect()}
    assert found == {(i, 0 if i % 2 else 9, 60, i % 2 == 1, i - i % 2) for i in range(120)}


def test_paragraphs_that_share_little_rarely_meet(spark):
    rng = random.Random(3)
    phrase = _text(rng, 12)
    texts = [f"{_text(rng, 24)} {phrase} {_text(rng, 24)}" for _ in range(300)]
    posted = passages.kind_buckets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    buckets = {}
    for r in posted:
        buckets.setdefault(r.bucket, set()).add(r.kind)
    assert len({r.kind for r in posted}) == 300
    assert len(set().union(*(kinds for kinds in buckets.values() if len(kinds) > 1))) < 100


def test_exact_passages_have_their_full_extent(spark):
    rng = random.Random(10)
    rows, expected = [], set()
    for i in range(0, 60, 2):
        shared, before, after = _text(rng, 51 + i), 5 + i, 25
        rows += [(i, f"{_text(rng, before)} start {shared} end {_text(rng, after)}"),
                 (i + 1, f"{_text(rng, after)} begin {shared} stop {_text(rng, before)}")]
        expected |= {(i, before + 1, 51 + i, False, i), (i + 1, after + 1, 51 + i, True, i)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in passages.repeated_passages(docs).collect()} == expected


def test_personal_data(spark):
    # Invented addresses and numbers.
    texts = ["write to a.b@mail.example.com or +1 (649) 555-1648.", "é 4111 1111 1111 1111, 10.0.0.256, 10.0.0.25 x", None, ""]
    people = [f"badge ab{i}@mail.example.org and" for i in range(8)] + ["badge zz-99817 and"]
    docs = spark.createDataFrame(list(enumerate(texts + people)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).select(
        "doc_id", personal_data.span_text(F.col("base")).alias("base"),
        personal_data.span_text(F.col("spans")).alias("spans")).collect()}
    assert found[0].base == "email:9:29,phone:33:50"
    assert found[1].base == "card:2:21,ip:35:44"
    assert (found[2].base, found[3].base) == ("", "")
    assert (found[12].base, found[12].spans) == ("", "email:6:14")  # given away by its context


def test_personal_data_written_with_blanks_gives_contexts_away(spark):
    # Invented numbers.
    texts = [f"reach +1 (407) 555-77{i} now" for i in range(10, 18)] + ["reach zz-99817 now", "reach 12 now"]
    texts += [f"paid 4111 1111 1111 {n} by" for n in (1111, 1129, 1137, 1145, 1152, 1160)] + ["paid qx_40071 by"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: (r.base, r.spans) for r in found.select(
        "doc_id", personal_data.span_text(F.col("base")).alias("base"),
        personal_data.span_text(F.col("spans")).alias("spans")).collect()}
    assert spans[0] == ("phone:6:23", "phone:6:23")
    assert (spans[8], spans[9], spans[16]) == (("", "phone:6:14"), ("", ""), ("", "card:5:13"))


def test_shards(docs, rows):
    found = sharding.shard_rows(docs.select("doc_id", "text", "shard"), "doc_id", 5).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(found) == len(rows)
    grown = {r.doc_id: r.shard for r in sharding.shard_rows(docs.select("doc_id"), "doc_id", 6).collect()}
    assert grown == {r.doc_id: r.grown_shard for r in found}


@pytest.mark.parametrize("shards", [1, 24, 24_000])
def test_jump_hash_follows_the_whole_chain(spark, shards):
    def chain(key, shards):
        seed, at = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42), 0
        while at < shards:
            last, bits = at, xxhash.xxh64_intdigest(at.to_bytes(8, "little"), seed) >> 33
            at = int((at + 1) / ((bits + 1) / 2 ** 31))
        return last
    keys = spark.range(2000).withColumn("_block", F.lit("own")).withColumn("__place", F.lit("own"))
    found = sharding.shard_rows(keys, "id", shards).collect()
    assert {r.id: (r.shard, r.grown_shard) for r in found} == {
        k: (chain(k, shards), chain(k, shards + 1)) for k in range(2000)}
    assert {(r._block, r["__place"]) for r in found} == {("own", "own")}


def test_quality_model_finds_held_out_junk(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, 80) if i % 5 else " ".join(w + "***" for w in _text(rng, 80).split())) for i in range(600)]
    docs = spark.createDataFrame(rows + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i, _ in rows], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).where(quality.held_out(F.col("doc_id"))).collect()
    right = [(r.score >= quality.KEEP_SCORE) == (r.doc_id % 5 > 0) for r in scored if r.doc_id < 9000]
    assert np.mean(right) > 0.95


def test_packing(docs, rows):
    file = packing.word_tokenizer_file()
    pieces = packing.token_pieces(docs, file, most=64, with_ids=True).cache()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(file)
    ids = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
    assert dict(ids) == {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}
    places = defaultdict(list)
    for r in packing.pack(pieces.drop("ids"), 64).collect():
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert sum(len(p) for p in places.values()) == pieces.count()


def test_packed_documents_carry_their_tokens(spark):
    import corpus_pipeline
    from tokenizers import Tokenizer
    # Rows of one document that was taken twice, the second time cut short.
    texts = [(1, "one text that was taken whole"), (1, "one text"), (2, None)]
    found = corpus_pipeline.pack(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    plain = Tokenizer.from_file(packing.word_tokenizer_file())
    assert sorted((r.doc_id, r.ids) for r in found) == sorted(
        (i, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in texts)
    sequence = [i for r in sorted(found, key=lambda r: r.offset) for i in r.ids]
    assert {r.sequence_id for r in found} == {0} and all(
        sequence[r.offset:r.offset + r.length] == r.ids for r in found)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 8))
    base[5] = base[6]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = pivot_index.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).cache()
    found = pivot_index.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    exact = base.astype(np.float32).astype(float)
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own["score"], scores[own["vec_id"]])
    assert found["query_id"].nunique() == 15 and hits >= 0.9 * 300


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 50), (100, 60), (7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 50, 60: 50}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = pivot_index.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    sized = docs.select("doc_id", "source", F.lit(0).cast("long").alias("size"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [near_dedup.near_duplicates(docs), exact_dedup.exact_duplicates(docs), line_dedup.dedup_lines(docs),
               mixing.mix_sources(sized), passages.repeated_passages(docs), personal_data.find_personal_data(docs),
               sharding.shard_rows(docs, "doc_id"), quality.score_quality(docs, quality.fit_quality(docs, labels)),
               packing.pack_documents(docs, packing.word_tokenizer_file()), pivot_index.nearest_vectors(vectors, vectors)]
    assert [r.count() for r in results] == [0] * len(results)
