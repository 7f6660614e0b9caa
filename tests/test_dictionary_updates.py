"""Later dictionary lookups, the dictionary by root word, and articles handed on as CSV."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import brute
from sparklex.operators import dictionary as D
from sparklex.operators import roots as RT
from sparklex.plans import lexicon as PL
from sparklex.sources.files import read_csv_quoted, typed, write_csv_quoted
from sparklex.sources.tables import DICT_PAGES, DICT_REFRESHES
from sparklex.sources.versions import VersionedTables


def day(d):
    return dt.datetime(2026, 5, 1) + dt.timedelta(days=d)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def refreshed(data_dir):
    """The report of a refresh, one address at a time."""
    keep = lambda name: [r for r in brute.table(data_dir, name) if r["status"] in (200, 404)]
    olds = brute.latest(keep("dict_pages"), "url")
    news = brute.latest(keep("dict_refreshes"), "url", ("fetched_at", "refresh_id"))
    for url in {*olds, *news}:
        old, new = olds.get(url), news.get(url)
        if old and new and new["fetched_at"] < old["fetched_at"]:
            new = None
        was, now = old["status"] if old else 404, (new or old)["status"]
        change, body = "unchanged", old and old["body"]
        if new:
            if (was, now) == (200, 200):
                known = new["content_hash"]
                same = (old["body"] is not None and sha(old["body"]) == known) if known is not None else old["body"] == new["body"]
                change = "unchanged" if same else "changed"
            elif was != now:
                change = "added" if now == 200 else "removed"
            body = body if change == "unchanged" else new["body"]
        row = new or old
        definition, tags, root, derived = brute.parse_page(now, body)
        yield (url, row["word"], now, new and new["edition"], row["fetched_at"], change, definition,
               None if tags is None else tuple(tags), root, derived)


def as_tuples(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_refresh_dictionary(spark, data_dir, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "snapshot"))
    report = PL.refresh_dictionary(spark, data_dir, store.root)
    assert as_tuples(report) == Counter(refreshed(data_dir))
    version, rows = store.version(), as_tuples(store.read("pages"))
    # Neither another run nor landing the first lookups again changes the snapshot.
    PL.refresh_dictionary(spark, data_dir, store.root)
    first = PL.latest_dictionary_pages(spark, data_dir, store.root)
    assert (store.version(), as_tuples(store.read("pages"))) == (version, rows)
    assert {r.url: r.fetch_id for r in first.collect()} == \
        {u: r["fetch_id"] for u, r in brute.latest(brute.table(data_dir, "dict_pages"), "url").items()}
    both = [(r["url"], r["fetched_at"], r["body"]) for t in ("dict_pages", "dict_refreshes") for r in brute.table(data_dir, t)
            if r["status"] in (200, 404)]
    newest = {}
    for url, at, body in both:
        newest[url] = max(newest.get(url, at), at)
    kept = {r.url: r.fetched_at for r in store.read("pages").where("conclusive").collect()}
    assert kept == newest


def test_each_kind_of_change(spark):
    old = [(1, "a", "a", 200, day(1), "A"), (2, "b", "b", 200, day(1), "B"), (3, "c", "c", 404, day(1), None),
           (4, "d", "d", 200, day(1), "D"), (5, "d", "d", 500, day(2), None), (6, "e", "e", 200, day(5), "E"),
           (7, "f", "f", 200, day(1), None), (8, "g", "g", 404, day(1), None), (9, "i", "i", 200, day(1), "I")]
    new = [(1, "a", "a", "6", 200, day(3), sha("A"), "A, other markup"), (2, "b", "b", "6", 200, day(3), None, "B2"),
           (3, "c", "c", "6", 200, day(3), None, "C"), (4, "d", "d", "6", 404, day(1), None, None),
           (5, "e", "e", "6", 200, day(4), None, "older"), (6, "f", "f", None, 200, day(3), None, None),
           (7, "g", "g", "6", 404, day(3), None, None), (8, "h", "h", "6", 404, day(3), None, None),
           (9, "a", "a", "6", None, day(9), None, None), (9, "a", "a", "6", None, day(9), None, None),
           (10, "i", "i", "6", 200, day(3), sha("I").upper(), "I")]
    got = D.page_changes(spark.createDataFrame(old, DICT_PAGES),
                         spark.createDataFrame(new, DICT_REFRESHES).withColumnRenamed("refresh_id", "fetch_id"))
    assert {r.url: (r.change, r.status, r.edition, r.body) for r in got.collect()} == {
        "a": ("unchanged", 200, "6", "A"), "b": ("changed", 200, "6", "B2"), "c": ("added", 200, "6", "C"),
        "d": ("removed", 404, "6", None), "e": ("unchanged", 200, None, "E"), "f": ("unchanged", 200, None, None),
        "g": ("unchanged", 404, "6", None), "h": ("unchanged", 404, "6", None), "i": ("changed", 200, "6", "I")}


def test_build_root_dictionary(spark, data_dir):
    pages, tokens = brute.pages_by_word(data_dir), brute.tokens(data_dir)
    listed = {}
    for word, p in pages.items():
        for item in p["kata_terbitan"].split(", ") if p["kata_terbitan"] != "-" else []:
            listed[item] = min(listed.get(item, word), word)
    forms, n, docs = defaultdict(set), Counter(), defaultdict(set)
    for doc, _, word in tokens:
        own = pages[word]["kata_dasar"] if word in pages else None
        root = own if own not in (None, "", "-") else listed.get(word, word)
        forms[root].add(word)
        n[root] += 1
        docs[root].add(doc)
    expected = {r: (pages[r]["definition"] if r in pages else "Definition not found",
                    pages[r]["pos_tags"] if r in pages else None, sorted(forms[r]), n[r], len(docs[r])) for r in forms}
    got = PL.build_root_dictionary(spark, data_dir)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected
    assert got.count() == len(expected)
    assert got.agg({"frequency": "sum"}).first()[0] == len(tokens)


def test_roots_are_not_traced_further(spark):
    pages = spark.createDataFrame(
        [("makanan", "makan", "-"), ("makan", "-", "makanan, pemakan"), ("ajar", "", "pelajar, pemakan"), ("pelajar", None, "-")],
        "word string, kata_dasar string, kata_terbitan string")
    vocab = spark.createDataFrame([(w, 1) for w in ("makanan", "makan", "pemakan", "pelajar", "lain")], "words string, n long")
    assert {r.words: r.root for r in RT.word_roots(vocab, pages).collect()} == {
        "makanan": "makan", "makan": "makan", "pemakan": "ajar", "pelajar": "ajar", "lain": "lain"}


def test_reload_articles_csv(spark, data_dir):
    got = PL.reload_articles_csv(spark, data_dir)
    assert got.dtypes == [("doc_id", "bigint"), ("url", "string"), ("category", "string"), ("article", "string"),
                          ("published_at", "timestamp_ntz"), ("crawled_at", "timestamp_ntz")]
    assert as_tuples(got) == Counter(tuple(r.values()) for r in brute.table(data_dir, "news_articles"))


def test_every_text_survives_csv(spark, tmp_path):
    texts = [None, "", "\\N", '""', '"', "a\rb", "a\r\nb", "a\nb", "\r", "\n", " x ", "\t", "a,b", "\\", '\\"', '"\\', "null",
             " x\x85\x0b", "x\x00", "﻿x", "-", "007"]
    rows = [(i, t, f"{i:03d}", day(0) + dt.timedelta(microseconds=i), None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, `a text` string, code string, at timestamp_ntz, nothing string")
    path = str(tmp_path / "csv")
    write_csv_quoted(df, path, rows_per_file=5)
    back = read_csv_quoted(spark, path, find_types=True)
    assert back.schema == df.schema and as_tuples(back) == Counter(rows)


def test_types_are_found_from_all_values(spark):
    columns = {"whole": ["1", "-20", None], "zeros": ["1", "02", "3"], "empty": ["1", "", "3"], "big": ["1", "9" * 19, "2"],
               "time": ["2026-01-02 03:04:05.000006", None, "2026-01-02 03:04:05"], "date": ["2026-01-02", None, None],
               "mixed": ["1", "2026-01-02 03:04:05", None], "plus": ["+1", "1", "1"], "none": [None, None, None]}
    df = spark.createDataFrame([*zip(*columns.values())], ", ".join(f"{c} string" for c in columns))
    assert dict(typed(df).dtypes) == {**dict.fromkeys(columns, "string"), "whole": "bigint", "time": "timestamp_ntz"}
    assert typed(df.limit(0)).schema == df.schema
