"""The toxicity network: its gradient, its windows and its verdict on held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from sparklex.llm import toxicity


def test_gradient_equals_small_differences():
    draw = np.random.default_rng(0)
    net = {k: v.astype(float) for k, v in toxicity.start(1).items()}
    x, y = draw.normal(size=(toxicity.WINDOW, 4, 3)), np.array([1.0, 0, 1, 0])
    real = np.arange(toxicity.WINDOW)[:, None] < [32, 3, 1, 20]
    weight = np.array([0.1, 0.2, 0.3, 0.4])
    _, found = toxicity.gradient(x, real, y, weight, net)
    for name, values in net.items():
        for at in draw.choice(values.size, min(6, values.size), replace=False):
            losses = []
            for step in (1e-5, -1e-5):
                moved = values.copy()
                moved.flat[at] += step
                losses.append(toxicity.gradient(x, real, y, weight, net | {name: moved})[0])
            assert abs((losses[0] - losses[1]) / 2e-5 - found[name].flat[at]) < 1e-7, name


def test_windows_overlap_by_half_and_hold_every_word():
    lengths = [0, 1, 16, 17, 32, 33, 48, 49, 100, 0]
    doc = np.repeat(np.arange(len(lengths)), lengths)
    first, owner = toxicity.windows(doc, len(lengths))
    for d, n in enumerate(lengths):
        own = first[owner == d] - np.searchsorted(doc, d)
        assert own.tolist() == [16 * i for i in range(len(own))]
        assert len(own) == (n > 0) + max(0, -(-(n - 32) // 16))


def made_up(seed, toxic, words=60):
    """Invented words; insults are invented too and come in several forms."""
    draw = random.Random(seed)
    out = ["".join(draw.choices(["an", "the", "ing", "re", "ou"], k=draw.randint(1, 4))) for _ in range(words)]
    for _ in range(2 * toxic):
        out[draw.randrange(words)] = draw.choice(["Zorblax", "quivnop" + draw.choice(["s", "ed", "an", "ing", "re"]) + "!"])
    return " ".join(out)


def test_toxic_texts_are_told_apart(spark):
    rows = [(i, made_up(i, i % 4 == 0), i % 4 == 0) for i in range(800)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, "x"), (9001, "", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows[:600]] + [(9000, 1), (9001, 0), (1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    hidden = made_up(5000, 0, 3000) + " quivnopou " + made_up(5001, 0, 3000)
    odd = [(1000, None), (1001, ""), (1002, " \n!"), (1003, hidden), (1004, made_up(5002, 0, 6000)), (1005, "zorblax"), (1006, "é")]
    asked = spark.createDataFrame([(i, t) for i, t, _ in rows[600:]] + odd, "doc_id long, text string")
    got = {r.doc_id: r.score for r in asked.select("doc_id", toxicity.score(F.col("text"), model).alias("score")).collect()}
    wrong = sum((got[i] >= 0.5) != y for i, _, y in rows[600:])
    assert wrong <= 6 and len(got) == 207 and all(0 <= s <= 1 for s in got.values())
    assert got[1000] == got[1001] == got[1002] < 0.5
    assert got[1003] >= 0.5 > got[1004] and got[1005] >= 0.5


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    for labels in ([], [(1, 1), (2, 1)], [(1, 1), (2, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert model is None
        assert [r[0] for r in docs.select(toxicity.score(F.col("text"), model)).collect()] == [0.0, 0.0]
