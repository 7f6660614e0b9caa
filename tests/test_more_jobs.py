"""More jobs against sequential versions over whole test tables."""

from collections import Counter
from urllib.parse import quote

import pytest

import brute
from sparklex.operators import tokens as TK
from sparklex.plans import lexicon as PL
from sparklex.plans import serving as PS


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_phrases_are_formed_only_where_titles_start(spark):
    cased = spark.createDataFrame([(1, "Kuala Lumpur dan Kuala Terengganu Baru"), (2, "Shah_alam Kuala"), (3, "Kuala"), (4, "")],
                                  "doc_id long, text string")
    titles = spark.createDataFrame([("Kuala Lumpur",), ("Shah Alam Kuala",), ("Terengganu",), (None,)], "title string")
    every = {tuple(r) for r in TK.candidate_phrases(cased).collect()}
    got = [tuple(r) for r in TK.phrases_for_titles(cased, titles).collect()]
    assert set(got) == {p for p in every if p[3].startswith(("Kuala_", "Shah_"))} and len(got) == len(set(got)) == 7
    assert len(every) == 11


def test_dictionary_fetch_requests(spark, data_dir):
    latest = brute.latest(brute.table(data_dir, "dict_pages"), "url")
    vocab = {w for *_, w in brute.tokens(data_dir)}
    exp = set()
    for w in vocab:
        url = "https://kamus.selaran.example/carian?k=" + quote(w.encode("utf-8"), safe="-_.~")
        st = latest[url]["status"] if url in latest else None
        exp.add((w, url, st, st not in (200, 404)))
    assert set(rows(PL.dictionary_fetch_requests(spark, data_dir))) == exp


def test_word_records(spark, data_dir):
    got = {r["words"]: dict(r["fields"]) for r in PS.word_records(spark, data_dir).collect()}
    assert got == {w: f for w, (_, f) in brute.word_store(data_dir).items()}


def test_definition_coverage(spark, data_dir):
    docs = {}
    for r in brute.table(data_dir, "news_articles", ["doc_id", "category"]):
        docs.setdefault(r["doc_id"], r["category"])
    pages = brute.pages_by_word(data_dir)

    def lookup(w):
        p = pages.get(w)
        if p is None:
            return "no_page"
        if p["status"] != 200:
            return "fetch_failed"
        return "no_definition" if p["definition"] in ("-", "") else "defined"

    counts = Counter((docs[d], lookup(w)) for d, _, w in brute.tokens(data_dir))
    totals = Counter()
    for (c, _), n in counts.items():
        totals[c] += n
    got = {(c, k): (n, s) for c, k, n, s in rows(PL.definition_coverage(spark, data_dir))}
    assert set(got) == set(counts)
    for key, n in counts.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(n / totals[key[0]])


def test_category_keywords(spark, data_dir):
    docs = {}
    for r in brute.table(data_dir, "news_articles", ["doc_id", "category"]):
        docs.setdefault(r["doc_id"], r["category"])
    toks = brute.tokens(data_dir)
    corpus = Counter(w for *_, w in toks)
    per_cat = Counter((docs[d], w) for d, _, w in toks)
    cat_total = Counter()
    for (c, _), n in per_cat.items():
        cat_total[c] += n
    total = len(toks)
    best = {}
    for (c, w), n in per_cat.items():
        if n >= 5:
            best.setdefault(c, []).append(((n / cat_total[c]) / (corpus[w] / total), w, n))
    got = {(c, r): (w, n, m, lift) for c, r, w, n, m, lift in rows(PL.category_keywords(spark, data_dir))}
    exp = {}
    for c, lst in best.items():
        lst.sort(key=lambda x: (-x[0], x[1]))
        for i, (lift, w, n) in enumerate(lst[:10], 1):
            exp[(c, i)] = (w, n, corpus[w], lift)
    assert set(got) == set(exp)
    for key, (w, n, m, lift) in exp.items():
        assert got[key][:3] == (w, n, m)
        assert got[key][3] == pytest.approx(lift)
