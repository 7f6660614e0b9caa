"""The backoff model against plain dictionaries."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from sparklex.llm import katz

WORDS = ["the", "of", "The", "É", "sun", *[f"w{i}" for i in range(40)]]


def tokens(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in (text or "").split()] + [None]


@pytest.mark.parametrize("limits", [(1_000_000, 10_000), (30, 12)])
def test_scores(spark, monkeypatch, limits):
    monkeypatch.setattr(katz, "COMMON", limits[0])
    monkeypatch.setattr(katz, "CONTEXT", limits[1])
    r = random.Random(1)
    texts = {i: " ".join(r.choices(WORDS, [100 / (k + 1) for k in range(len(WORDS))], k=r.randint(0, 60))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "never seen words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    train = [i for i in texts if i % 3 and i != 62]
    counts = Counter(t for i in train for t in tokens(texts[i]))
    total = sum(counts.values())
    got = {x.doc_id: x for x in katz.score(docs, docs.where("doc_id % 3 != 0 and doc_id != 62")).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        own = tokens(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert got[i].base_score == pytest.approx(sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert got[i].score < 0


def test_probabilities_after_each_history_sum_to_one(spark):
    """With p(w) the chance that a text starts with w, scores of all texts of two
    words fix p as the solution of linear equations if every history's
    probabilities sum to one; then p and the empty text's chance sum to one too."""
    r = random.Random(2)
    train = spark.createDataFrame([(i, " ".join(r.choices(WORDS[:12], k=9))) for i in range(30)], "doc_id long, text string")
    known = sorted({t for row in train.collect() for t in tokens(row.text) if t}) + ["new"]
    n = len(known)
    rows = [(-1, "")] + list(enumerate(known)) + [(n + i * n + j, f"{a} {b}") for i, a in enumerate(known) for j, b in enumerate(known)]
    chance = {x.doc_id: 10 ** x.score for x in katz.score(spark.createDataFrame(rows, "doc_id long, text string"), train).collect()}
    one = np.array([chance[i] for i in range(n)])
    two = np.array([[chance[n + i * n + j] for j in range(n)] for i in range(n)])
    p = np.linalg.solve(np.eye(n) - two / one, one)
    assert p.sum() + chance[-1] == pytest.approx(1)


def test_no_training_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {x.doc_id: x for x in katz.score(docs, docs.where("false")).collect()}
    assert got[1].n_tokens == 3 and got[1].n_known == 0 and got[1].train_tokens == 0 and got[1].base_score == 0
    assert katz.score(docs.where("false"), docs).count() == 0


@pytest.mark.parametrize("context", [10_000, 50])
def test_pairs_of_rare_words_count(spark, monkeypatch, context):
    """Words far below one in 10,000 tokens still predict each other, whether
    training is a table or a condition."""
    monkeypatch.setattr(katz, "COMMON", 5_000)
    monkeypatch.setattr(katz, "CONTEXT", context)
    r = random.Random(3)
    texts = [" ".join(r.choices(WORDS, k=200)) for _ in range(300)] + ["north star"] * 3 + ["south moon"] * 3
    docs = spark.createDataFrame([*enumerate(texts), (-1, "north star"), (-2, "north moon")], "doc_id long, text string")
    learned = docs.where("doc_id >= 0")
    got = {x.doc_id: x for x in katz.score(docs, learned).collect()}
    assert got[-1].base_score == pytest.approx(got[-2].base_score)
    assert got[-1].score > got[-2].score + 2
    again = {x.doc_id: x for x in katz.score(docs, learned["doc_id"] >= 0).collect()}
    assert again.keys() == got.keys()
    assert all(again[i].score == pytest.approx(got[i].score) and again[i].n_known == got[i].n_known for i in got)
