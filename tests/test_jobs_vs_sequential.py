"""Spark jobs against sequential versions over whole test tables.

Runs on the sf0.01 tables and on the small odd tables (nulls, repeated rows,
repeated keys).
"""

from collections import Counter

import pytest

import brute
from sparklex.plans import lexicon as PL
from sparklex.plans import serving as PS


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_tokens(spark, data_dir):
    got = Counter(rows(PL.clean_tokenize_articles(spark, data_dir)))
    assert got == Counter(brute.tokens(data_dir))


def test_tokens_cased(spark, data_dir):
    got = Counter(rows(PL.tokens_cased(spark, data_dir)))
    assert got == Counter(brute.tokens(data_dir, lower=False))


def test_clean_text_rejoins_tokens(spark, data_dir):
    text = {r["doc_id"]: r["text"] for r in PL.clean_article_text(spark, data_dir).collect()}
    expected = {d: brute.clean(a) for d, a in brute.documents(data_dir).items() if a is not None}
    assert text == expected


def test_candidate_phrases(spark, data_dir):
    got = Counter(rows(PL.candidate_phrases(spark, data_dir)))
    assert got == Counter(brute.phrases(data_dir))


def test_parse_dictionary_pages(spark, data_dir):
    got = {r["url"]: r for r in PL.parse_dictionary_pages(spark, data_dir).collect()}
    exp = brute.parsed_pages(data_dir)
    assert set(got) == set(exp)
    for url, e in exp.items():
        g = got[url]
        assert g["word"] == e["word"] and g["status"] == e["status"]
        assert g["definition"] == e["definition"], url
        assert (None if g["pos_tags"] is None else list(g["pos_tags"])) == e["pos_tags"], url
        assert g["kata_dasar"] == e["kata_dasar"], url
        assert g["kata_terbitan"] == e["kata_terbitan"], url


def test_score_sentiment_rows(spark, data_dir):
    got = Counter(rows(PL.score_sentiment(spark, data_dir)))
    cols = ("doc_id", "pos", "words", "definition", "pos_tag", "freq_of_use", "kata_dasar",
            "kata_terbitan", "num_variations", "word_length", "length_category", "sentiment")
    exp = Counter(tuple(r[c] for c in cols) for r in brute.lexicon(data_dir, brute.hash_label))
    assert got == exp


def test_fetch_definitions(spark, data_dir):
    got = Counter(rows(PL.fetch_definitions(spark, data_dir, export=False)))
    pages = brute.pages_by_word(data_dir)
    exp = Counter((d, p, w, pages[w]["definition"] if w in pages else "Definition not found")
                  for d, p, w in brute.tokens(data_dir))
    assert got == exp


def test_reports(spark, data_dir):
    lex = brute.lexicon(data_dir)
    freq = Counter(r["words"] for r in lex)
    assert dict(rows(PL.word_frequency(spark, data_dir))) == dict(freq)
    top = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert rows(PL.most_common_words(spark, data_dir), ["words", "frequency"]) == top
    low = sorted(freq.items(), key=lambda kv: (kv[1], kv[0]))[:3]
    assert rows(PL.least_common_words(spark, data_dir), ["words", "frequency"]) == low
    dist = Counter(r["pos_tag"] for r in lex)
    assert rows(PL.pos_distribution(spark, data_dir)) == sorted(dist.items(), key=lambda kv: (-kv[1], kv[0]))
    nv = Counter(r["num_variations"] for r in lex)
    assert rows(PL.derivation_histogram(spark, data_dir)) == sorted(nv.items())
    kt = [(r["kata_terbitan"] or None) for r in lex]
    cov = rows(PL.derivation_coverage(spark, data_dir))[0]
    assert cov == (sum(1 for k in kt if k is not None and k.strip(" ") != "-"),
                   sum(1 for k in kt if k is not None and k.strip(" ") == "-"))
    chars = sum(len(r["words"].replace(" ", "")) for r in lex)
    words = sum(len(r["words"].split(" ")) for r in lex)
    avg = rows(PL.average_word_length(spark, data_dir))[0]
    assert avg[0] == chars and avg[1] == words
    assert avg[2] == pytest.approx(chars / words if words else 0.0)


def test_extremes(spark, data_dir):
    lex = brute.lexicon(data_dir)
    hi = max(r["word_length"] for r in lex)
    lo = min(r["word_length"] for r in lex)
    exp = Counter([("longest", r["doc_id"], r["pos"], r["pos_tag"], r["words"], hi)
                   for r in lex if r["word_length"] == hi]
                  + [("shortest", r["doc_id"], r["pos"], r["pos_tag"], r["words"], lo)
                     for r in lex if r["word_length"] == lo])
    assert Counter(rows(PL.extreme_length_words(spark, data_dir))) == exp
    top = max(r["num_variations"] for r in lex)
    exp2 = Counter((r["doc_id"], r["pos"], r["pos_tag"], r["words"], r["kata_terbitan"], top)
                   for r in lex if r["num_variations"] == top and top > 0)
    assert Counter(rows(PL.most_derived_words(spark, data_dir))) == exp2


def test_word_store(spark, data_dir):
    got = {r["words"]: (r["key"], dict(r["fields"])) for r in PS.load_word_store(spark, data_dir).collect()}
    assert got == brute.word_store(data_dir)


def test_graph(spark, data_dir):
    verts, edges = brute.graph(data_dir)
    got_v = {(r["label"], r["value"]): dict(r["properties"]) for r in PS.graph_vertices(spark, data_dir).collect()}
    assert got_v == verts
    assert set(rows(PS.graph_edges(spark, data_dir))) == edges


def test_assign_keys(spark, data_dir):
    got = {r["words"]: (r["seq"], r["key"], r["is_new"]) for r in PS.assign_keys(spark, data_dir).collect()}
    existing = {r["words"]: (r["seq"], r["key"]) for r in brute.table(data_dir, "word_keys")}
    top = max((s for s, _ in existing.values()), default=0)
    exp = {w: (s, k, False) for w, (s, k) in existing.items()}
    for _, _, w in sorted(brute.tokens(data_dir)):
        if w not in exp:
            top += 1
            exp[w] = (top, f"{brute.stem(w)}_{top}", True)
    assert got == exp


def test_heavy_hitters(spark, data_dir):
    toks = brute.tokens(data_dir)
    n = len(toks)
    freq = Counter(w for *_, w in toks)
    got = dict(rows(PS.approx_most_common_words(spark, data_dir)))
    for w, f in freq.items():
        if f >= 0.005 * n:
            assert w in got
        if f < 0.0025 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - freq[w]) <= 0.0005 * n
    est = rows(PS.approx_vocabulary_size(spark, data_dir))[0][0]
    assert abs(est - len(freq)) <= 0.05 * len(freq)


def test_word_families(spark, data_dir):
    parsed = [p for p in brute.parsed_pages(data_dir).values() if p["status"] == 200]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for p in parsed:
        find(p["word"])
        if p["kata_dasar"] is not None and p["kata_dasar"] != "-":
            union(p["word"], p["kata_dasar"])
        if p["kata_terbitan"] != "-":
            for d in p["kata_terbitan"].split(", "):
                union(p["word"], d)
    fam = {m: find(m) for m in list(parent)}
    sizes = Counter(fam.values())
    exp = {m: (f, sizes[f]) for m, f in fam.items()}
    got = {r["member"]: (r["family"], r["family_size"]) for r in PS.word_family_components(spark, data_dir).collect()}
    assert got == exp
