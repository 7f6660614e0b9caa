"""Phrase mining against a plain search through all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sparklex.llm import phrases

SCHEMA = "rank string, lang string, text string"


def plain(rows, top, longest=4, common=30, cover=80):
    counts, words = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= common}
        covered = {p[i:j] for p, b in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * b >= cover * f[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up(seed, n):
    """Texts of few words, so that many phrases are frequent, with some set phrases."""
    draw = random.Random(seed)
    fixed = ["as soon as possible", "Kuala Lumpur", "on the other hand", "q r s t u", "x y z"]
    for i in range(n):
        words = [draw.choice(fixed) if draw.random() < .2 else f"w{int(draw.paretovariate(.7)) % 60}" for _ in range(draw.randint(0, 60))]
        yield "extra", draw.choice(["en", "ms", None]), "".join(w + draw.choice([" "] * 12 + ["\t ", ". ", "\r", ",", "\n\n"]) for w in words)


@pytest.mark.parametrize("top,common", [(3, 5), (25, 5), (400, 8)])
def test_best_phrases(spark, top, common):
    rows = [*made_up(top, 600), ("extra", "en", None), ("extra", "de", ""), ("extra", "fr", "seul"), ("extra", "und", "w1 w2 É é")]
    rows.append(("extra", "ms", "Satu dua tiga. " * 30_000))
    found = phrases.best_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), top, common=common)
    assert sorted(map(tuple, found.collect())) == plain(rows, top, common=common)


def test_nothing_to_find(spark):
    for rows in ([], [("x", None, None)], [("x", "en", "a b " * 3)]):
        assert phrases.best_phrases(spark.createDataFrame(rows, SCHEMA)).collect() == []
