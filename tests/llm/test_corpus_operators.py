"""Operators that compare documents with each other, against brute force."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparklex.llm import linededup, packing, sharding, simhash
from sparklex.sources.workspace import Workspace


def test_shards_balance_bytes(spark):
    r = random.Random(1)
    rows = [(i * 37 - 500, "x" * int(r.paretovariate(1) * 10 % 3000), "clash") for i in range(3000)]
    size = F.octet_length("text").cast("long") + 1
    out = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, slot string"), 7, size).collect()
    assert sorted((x.doc_id, x.text) for x in out) == [(i, t) for i, t, _ in rows]
    ideal = sum(len(t) + 1 for _, t, _ in rows) / 7
    previous = -10**9
    for shard in range(7):
        own = sorted((x.slot, x.doc_id, len(x.text) + 1) for x in out if x.shard == shard)
        assert [s for s, *_ in own] == list(range(len(own)))
        assert abs(sum(b for *_, b in own) - ideal) <= 3001
        ids = [i for _, i, _ in own]
        assert ids == sorted(ids) and previous < ids[0]
        previous = ids[-1]


def test_shards_of_odd_tables(texts, spark):
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    assert sharding.shard_by_bytes(texts(["a"]).where("false"), 4, size).count() == 0
    same = spark.createDataFrame([(1, "a")] * 50 + [(None, None), (2, "b")], "doc_id long, text string")
    out = sharding.shard_by_bytes(same, 4, size).collect()
    assert len(out) == 52 and len({x.shard for x in out if x.doc_id == 1}) == 1
    for shard in {x.shard for x in out}:
        own = sorted(x.slot for x in out if x.shard == shard)
        assert own == list(range(len(own)))


def brute_simhash(text, k=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    runs = [b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest id reachable over links of three bits or fewer."""
    root = {i: i for i in prints}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in prints}


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    r = random.Random(2)
    base = [" ".join(r.choices("the of AND in to a is that for it".split(), k=300)) for _ in range(15)]
    rows = [None, "", "one", "one two", "É É é", *base, *base[:3]]
    for t in base * 12:
        words = t.split()
        words[r.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    prints = {i: brute_simhash(t) for i, t in enumerate(rows)}
    expected = brute_groups(prints)
    assert len(set(expected.values())) < len(set(prints.values()))
    for at_once in (2_000, 1):  # the second also splits every set by a second key
        monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", at_once)
        got = {x.doc_id: x for x in simhash.near_duplicates(docs).collect()}
        assert {i: x.fingerprint & (1 << 64) - 1 for i, x in got.items()} == prints
        assert {i: x.component_id for i, x in got.items()} == expected
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_links_of_planted_distances(spark):
    r = random.Random(3)
    found = set()
    for _ in range(150):
        x = r.getrandbits(64)
        found |= {x, x ^ sum(1 << b for b in r.sample(range(64), r.choice([1, 2, 3, 4])))}
    prints = {i: x for i, x in enumerate(sorted(found))}
    frame = spark.createDataFrame([(simhash._signed(x),) for x in prints.values()], "f long")
    links = {frozenset((x.a, x.b)) for x in simhash.links(frame, Workspace(spark)).collect()}
    assert links == {frozenset((simhash._signed(prints[a]), simhash._signed(prints[b])))
                     for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(100, 101), (7, 3)], "a long, b long")
    got = {r.node: r.root for r in simhash.components(edges, Workspace(spark)).collect()}
    assert len({got[i] for i in range(13)}) == 1 and got[100] == got[101] != got[0] and len(got) == 15


def brute_dedup(docs, min_words):
    """Delete every run of non-blank lines, long enough, that an earlier place has too."""
    lines = {i: [(k, x) for k, x in enumerate(t.split("\n")) if x.split()] for i, t in docs.items()}
    gone, seen = set(), set()
    for i in sorted(lines):
        own = lines[i]
        for a in range(len(own)):
            runs = [tuple(x for _, x in own[a:b]) for b in range(a + 1, len(own) + 1)]
            for run in runs:
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone |= {(i, own[a + k][0]) for k in range(len(run))}
            seen |= set(runs)
    return {i: "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in docs.items()}


@pytest.mark.parametrize("min_words", [1, 4, 9])
def test_repeated_passages_against_every_run(spark, min_words):
    r = random.Random(min_words)
    docs = {i: "\n".join(r.choice(["a b", "c", "d e f", "", " ", f"unique{i}{k}", "g h i j"]) for k in range(r.randint(0, 14)))
            for i in range(25)}
    docs[30] = docs[3]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, line string")
    got = linededup.remove_repeated_lines(frame, min_words).collect()
    assert {x.doc_id: x.text for x in got} == brute_dedup(docs, min_words)
    assert got[0].asDict().keys() == {"doc_id", "text", "line", "removed_lines"}


def test_repeated_passages_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b c\nd"), (3, "a b c\nd"), (4, "a b c\nd")]
    out = linededup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 3)
    assert sorted((x.doc_id, x.text) for x in out.where("text is not null").collect()) == [(2, ""), (3, "a b c\nd"), (3, "a b c\nd"), (4, "")]
    assert out.count() == 5
    assert linededup.remove_repeated_lines(out.where("false").drop("removed_lines")).count() == 0


def test_pieces_and_packing(spark, texts, tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encode = Tokenizer.from_file(path)
    rows = [None, "", "one two", "thestan " * 90, "a" * 400, *["reing st " * k for k in range(60)]]
    with open(path, encoding="utf-8") as f:
        pieces = packing.pieces(texts(rows), f.read(), 64)
    packed = packing.pack(pieces, 64).collect()
    for i, text in enumerate(rows):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((x for x in packed if x.doc_id == i), key=lambda x: x.piece)
        assert [x.length for x in own[1:]] == [64] * (len(own) - 1) and sum(x.length for x in own) == len(ids)
        start = 0
        for k, x in enumerate(own):
            assert (x.piece, x.start) == (k, start)
            assert x.ids_crc32 == zlib.crc32(np.array(ids[start:start + x.length], "<u4").tobytes())
            start += x.length
    check_sequences(packed, 64)
    assert packing.pack(pieces.where("false"), 64).count() == 0


def check_sequences(packed, capacity):
    by = {}
    for x in packed:
        by.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


def test_partitions_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", 40)
    r = random.Random(4)
    frame = spark.createDataFrame([(i, r.randint(20, 60)) for i in range(600)], "doc_id long, length long")
    packed = packing.pack(frame, 100).collect()
    assert len(packed) == 600
    used = check_sequences(packed, 100)
    bound = packing.least_sequences(np.array([x.length for x in packed]), 100)
    assert bound <= used <= 1.06 * bound


def fewest(lengths, capacity):
    """Exact minimum by trying every place."""
    best = len(lengths)
    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= lengths[i]:
                place(i + 1, [*rooms[:k], room - lengths[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, capacity - lengths[i]])
    place(0, [])
    return best


def test_bound_never_exceeds_the_minimum():
    r = random.Random(6)
    for _ in range(150):
        lengths = np.array([r.randint(1, 12) for _ in range(r.randint(1, 7))])
        bound, least = packing.least_sequences(lengths, 12), fewest(lengths.tolist(), 12)
        assert bound <= least <= packing.best_fit(lengths, 12)[0].max() + 1
