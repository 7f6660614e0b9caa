"""Operators that look at one text at a time, on rows built for the tests."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sparklex.llm import bpe, fingerprints, language, quality, rules

ODD_TEXTS = [None, "", " ", "a", "  a   b \n\n c  ", "a  \nb", "\n \n x", "trail  ", "it's we'll 123 ４５ ½   　 x",
             "a   b", "日本語 text 😀😀", "x" * 5000, " " * 300 + "y", "\t \ta", "word " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def made_up_text(seed, n=200, syllables=("an", "the", "ing", "re", "ou", "st")):
    """Invented words, so that no text here is real."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n))


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(5000)]
    found = bpe.PerfectHash(keys)
    assert sorted(map(found.slot, keys)) == list(range(5000))
    assert 0 <= found.slot(b"unknown") < 5000


def test_perfect_hash_of_small_vocabularies():
    for n in [*range(1, 130), 500, 1000, 2000]:
        keys = [f"{n}:{i}".encode() for i in range(n)]
        assert sorted(map(bpe.PerfectHash(keys).slot, keys)) == list(range(n))


def test_perfect_hash_starts_again_with_another_seed(monkeypatch):
    monkeypatch.setattr(bpe.PerfectHash, "TRIES", 256)
    keys = [str(i).encode() for i in range(25)]
    found = bpe.PerfectHash(keys)
    assert found.seed > 0 and sorted(map(found.slot, keys)) == list(range(25))


def test_tokens_of_white_space_at_the_end():
    entries = [bytes([x]) for x in range(256)] + [b"  ", b"\n ", b" a"]
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(entries))
    standard = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={t: i for i, t in enumerate(entries)})
    coder = bpe.Codec(ranks)
    for text in ("a  ", "a a  ", "a\n ", "a ", "  ", " ", "a  a", "a   a  "):
        assert np.frombuffer(coder.encode(text), np.int32).tolist() == standard.encode_ordinary(text), text


def test_encoding_equals_a_standard_encoder_and_decodes(texts, ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    standard = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    rows = ODD_TEXTS + [made_up_text(i) for i in range(20)]
    ids = texts(rows).select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    for r in ids.select("doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("back")).collect():
        text = rows[r.doc_id] or ""
        assert r.ids == standard.encode_ordinary(text)
        assert bytes(r.back) == text.encode()
    for r in texts(rows).select("doc_id", "text", bpe.round_trip(F.col("text"), ranks).alias("found")).collect():
        expected = standard.encode_ordinary(r.text or "")
        assert r.found == (len(expected), hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest(),
                           hashlib.sha256((r.text or "").encode()).hexdigest())


def test_encoding_no_rows(texts, ranks):
    assert texts(["a"]).where("false").select(bpe.encode(F.col("text"), ranks).alias("ids")).count() == 0


def test_languages_of_held_out_texts(spark):
    kinds = {"xa": ("an", "the", "ing", "re"), "xb": ("ung", "sch", "keit", "ß"), "xc": ("ción", "ado", "ue", "ñ")}
    rows = [(lang, made_up_text(i, 80, s)) for lang, s in kinds.items() for i in range(40)]
    model = language.train(spark.createDataFrame([*rows, (None, "q"), ("xd", None), ("xe", "")], "lang string, text string"))
    assert model.languages == ["xa", "xb", "xc"]
    sums = np.exp2(-model.bits.astype(float))
    weight = np.ones(sums.shape[1])
    weight[-1] = 256 - (len(weight) - 1)
    assert np.allclose((sums * weight[:, None]).sum(1), 1, atol=1e-4)
    new = [(lang, made_up_text(i, 30, s)) for lang, s in kinds.items() for i in range(100, 120)] + [("und", x) for x in (None, "", "12 !")]
    found = spark.createDataFrame(new, "lang string, text string").select("lang", language.predict(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in found)


def test_language_code_length_equals_one_byte_at_a_time(spark):
    rows = [("xa", made_up_text(i, 50)) for i in range(5)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    text, none = b"the ingre \xff", len(model.child) - 1
    padded, bits = b"\n\n\n" + text, 0.0
    for i in range(3, len(padded)):
        node = 0
        for back in range(1, 4):
            deeper = model.child[node, model.symbol[padded[i - back]]]
            if deeper == none:
                break
            node = deeper
        bits += model.bits[node, model.symbol[padded[i]], 0]
    assert language.code_lengths(model, text)[0] == pytest.approx(bits, rel=1e-5)


def test_no_language_learned(spark, texts):
    model = language.train(spark.createDataFrame([], "lang string, text string"))
    assert texts(["abc"]).select(language.predict(F.col("text"), model).alias("p")).first().p.lang == "und"


def test_syncmers_against_every_kmer():
    text = made_up_text(1).encode()
    at, hashes = fingerprints.anchors(text)
    inner = fingerprints._mix(np.array([int.from_bytes(text[i:i + 8], "little") for i in range(len(text) - 7)], np.uint64))
    expected = [i for i in range(len(text) - fingerprints.K + 1)
                if min(inner[i:i + 16]) in (inner[i], inner[i + 15])]
    assert at.tolist() == expected
    moved, same = fingerprints.anchors(b"other words first " + text)
    assert set(hashes.tolist()) <= set(same.tolist())


def test_likeness():
    a, b = made_up_text(1, 1000), made_up_text(2, 1000)
    one, half, other = map(fingerprints.sketch, (a, a[:len(a) // 2] + b[len(b) // 2:], b))
    assert fingerprints.compare(one, one) == 1 and fingerprints.compare(one, other) < 0.05
    assert 0.15 < fingerprints.compare(one, half) < 0.6
    assert fingerprints.sketch(None) == fingerprints.sketch("") == ""
    assert fingerprints.compare("", "") == 1 and fingerprints.compare("", one) == 0
    assert fingerprints.compare(fingerprints.sketch("ab"), fingerprints.sketch("ab")) == 1


def test_likeness_of_long_texts_with_a_common_passage():
    """The estimate stays near the share of anchors that all of both texts have in common."""
    shared = made_up_text(1, 500)
    a, b = (f"{made_up_text(i, 6000)} {shared} {made_up_text(i + 1, 6000)}" for i in (2, 4))
    one, two = (set((fingerprints.anchors(t.encode())[1] >> np.uint64(32)).tolist()) for t in (a, b))
    exact = len(one & two) / len(one | two)
    found = fingerprints.compare(fingerprints.sketch(a), fingerprints.sketch(b))
    assert found > 0 and abs(found - exact) < 0.03
    assert fingerprints.compare(fingerprints.sketch(a), fingerprints.sketch("short text")) == 0


def test_next_text_by_descending_id(spark):
    ids = random.Random(5).sample(range(10_000), 300)
    docs = spark.createDataFrame([(i, f"t{i}" if i % 7 else None) for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    text = {i: f"t{i}" if i % 7 else "" for i in ids}
    expected = {i: (text[i], text[order[(k + 1) % 300]]) for k, i in enumerate(order)}
    got = {r.doc_id: (r.text, r.next_text) for r in fingerprints.with_next_text(docs).collect()}
    assert got == expected
    one = fingerprints.with_next_text(docs.limit(1)).collect()
    assert len(one) == 1 and one[0].text == one[0].next_text
    assert fingerprints.with_next_text(docs.where("false")).count() == 0


def brute_measures(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_cascade(texts):
    rows = [t and t[:400] for t in ODD_TEXTS] + ["a b c d e a b c d e f", "x y\nx y\n\n\nx y", made_up_text(3), made_up_text(4).upper(),
                                                 made_up_text(5).replace(" ", "*** "), "a b c d"]
    docs = texts(rows)
    order = rules.ranked(docs)
    assert sorted(order) == sorted(rules.RULES)
    for r in docs.select("doc_id", rules.measures("text").alias("m"), rules.passes(F.col("text"), order).alias("ok")).collect():
        text = rows[r.doc_id] or ""
        assert tuple(r.m) == brute_measures(text)
        assert r.ok == (not any(rule.rejects(text) for rule in rules.RULES))
    assert rules.ranked(docs.where("false")) == list(rules.RULES)


def test_quality_of_held_out_texts(spark):
    rows = [(i, q, made_up_text(i) if q else made_up_text(i).replace(" ", "$$$ ")) for q in (0, 1) for i in range(q * 1000, q * 1000 + 150)]
    rows += [(5000, None, "x"), (5001, 1, None), (5002, 0, "")]
    labelled = spark.createDataFrame(rows, "doc_id long, quality int, text string")
    model = quality.train(labelled.drop("quality"), labelled.drop("text"))
    new = [(1, made_up_text(i)) for i in range(500, 540)] + [(0, made_up_text(i).replace(" ", "$$$ ")) for i in range(500, 540)]
    found = spark.createDataFrame([*new, (2, None), (2, "")], "quality int, text string") \
        .select("quality", quality.score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in found if r.quality < 2)
    assert all(0 <= r.score <= 1 for r in found)


def test_quality_without_both_labels(spark, texts):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert quality.train(texts(["abc"]), labels) is None
    assert texts(["a"]).select(quality.score(F.col("text"), None).alias("s")).first().s == 0.5


def test_anchors_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    import numpy as np
    from sparklex.llm import fingerprints
    text = np.random.default_rng(1).integers(97, 123, 5000, np.uint8).tobytes()
    at, hashes = fingerprints.anchors(text)
    for block in (1, 100, 4978, 4979):
        monkeypatch.setattr(fingerprints, "_BLOCK", block)
        again = fingerprints.anchors(text)
        assert (again[0] == at).all() and (again[1] == hashes).all()


def test_long_texts_are_encoded_in_blocks(monkeypatch, ranks):
    coder = bpe.Codec(ranks)
    text = "one  two\n three\t four é  \n\n five " * 20
    whole = coder.encode(text)
    monkeypatch.setattr(bpe, "BLOCK", 7)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 4)
    assert bpe.Codec(ranks).encode(text) == whole
    assert coder.decode(np.frombuffer(whole, np.int32)) == text.encode()
