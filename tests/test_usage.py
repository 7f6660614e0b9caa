"""Trends, examples, tone and the dictionary history against plain Python, on whole tables and small made-up rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from sparklex.operators import usage as U
from sparklex.plans import serving, usage
from sparklex.sources.tables import LEXICON_COLUMNS, LEXICON_FEED
from sparklex.sources.versions import VersionedTables
from sparklex.sources.workspace import Workspace

SPACE = " \t\n\x0b\f\r"


def split_sentences(text):
    """Character by character, from the definition of a sentence."""
    out, start, i = [], 0, 0
    while i < len(text):
        end = text[i] == "\n"
        if text[i] in ".!?":
            j = i + 1
            while j < len(text) and text[j] in "\"')”’":
                j += 1
            if end := j < len(text) and text[j] in SPACE:
                i = j - 1
        i += 1
        if end:
            out.append(text[start:i].strip(SPACE))
            start = i
    return out + [text[start:].strip(SPACE)]


def test_sentences(spark):
    texts = ["Satu dua. Tiga (empat!) lima?\nEnam", 'Kata "ya." Dan 3.5 juta... habis.', "a.b c.' ) d", ".", "", "x!?\r\n\r\ny. ", "akhir.)”’"]
    got = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", U.sentences("t").alias("s")).collect()
    for r in got:
        assert [s for s in r.s if s] == [s for s in split_sentences(texts[r.i]) if s]


def test_usage_examples(spark, data_dir):
    looked_up = [r for r in brute.table(data_dir, "dict_pages", ["word", "status", "fetched_at", "fetch_id"]) if r["status"] in (200, 404)]
    expected = {w: (None, None) for w, r in brute.latest(looked_up, "word").items() if r["status"] == 200}
    best = {}
    for doc_id, text in brute.documents(data_dir).items():
        for i, sentence in enumerate(split_sentences(text or "")):
            words = brute.clean(sentence).split(" ")
            for w in set(words) & expected.keys() if len(words) >= 5 else ():
                best[w] = min(best.get(w, (len(words), doc_id, i, sentence)), (len(words), doc_id, i, sentence))
    expected |= {w: (b[3], b[1]) for w, b in best.items()}
    rows = usage.usage_examples(spark, data_dir).collect()
    assert {r.words: (r.sentence, r.doc_id) for r in rows} == expected and len(rows) == len(expected)


def test_examples_are_looked_for_once(spark):
    documents = spark.createDataFrame([(1, "Satu dua tiga empat lima enam. Satu dua.")], "doc_id long, article string")
    found = U.examples(documents, spark.createDataFrame([("dua",), ("tujuh",)], "words string"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("min(place") == 1
    assert {tuple(r) for r in found.collect()} == {("dua", "Satu dua tiga empat lima enam.", 1), ("tujuh", None, None)}


def test_word_trends(spark, data_dir):
    published = {r["doc_id"]: r["published_at"].date().replace(day=1) for r in brute.table(data_dir, "news_articles", ["doc_id", "published_at"])}
    counts = Counter((w, published[d]) for d, _, w in brute.tokens(data_dir))
    totals = Counter()
    for (_, month), n in counts.items():
        totals[month] += n
    rows = usage.word_trends(spark, data_dir).collect()
    assert {(r.words, r.month): r.n for r in rows} == dict(counts) and len(rows) == len(counts)
    for r in rows:
        before = (r.month - dt.timedelta(days=1)).replace(day=1)
        previous = counts[r.words, before] / totals[before] if before in totals else None
        assert r.share == pytest.approx(r.n / totals[r.month]) and r.previous_share == pytest.approx(previous)
        assert r.growth == (pytest.approx(r.share / previous) if previous else None)


def test_months_without_news(spark):
    day = lambda m: dt.date(2024, m, 1)
    counts = spark.createDataFrame([("a", day(1), 2), ("b", day(2), 4), ("a", day(3), 1), ("a", day(5), 3)], "words string, month date, n long")
    got = {(r.words, r.month.month): (r.share, r.previous_share, r.growth) for r in U.trends(counts).collect()}
    assert got == {("a", 1): (1, None, None), ("b", 2): (1, 0, None), ("a", 3): (1, 0, None), ("a", 5): (1, None, None)}


def test_article_tone(spark, data_dir):
    newest = {}
    for r in brute.table(data_dir, "lexicon_feed"):
        if r["words"]:
            at = (r["exported_at"], r["file_name"], -r["line_no"])
            newest[r["words"]] = max(newest.get(r["words"], (at, r["sentiment"])), (at, r["sentiment"]), key=lambda x: x[0])
    expected = defaultdict(Counter)
    for doc_id, _, w in brute.tokens(data_dir):
        label = newest[w][1] if w in newest else None
        expected[doc_id][label if label in U.LABELS else "unlabelled"] += 1
    rows = usage.score_article_tone(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        c = expected[r.doc_id]
        assert (r.positive, r.negative, r.neutral, r.unlabelled) == tuple(c[x] for x in (*U.LABELS, "unlabelled"))
        rated = r.positive + r.negative + r.neutral
        assert r.tone == (pytest.approx((r.positive - r.negative) / rated) if rated else None)


def plain_history(feed):
    """``(words, version): (fields, valid_from, valid_to, n_exports)`` row by row."""
    records = {}
    for r in sorted((r for r in feed if r["words"]), key=lambda r: r["line_no"]):
        record = records.setdefault((r["words"], r["file_name"]), [r["exported_at"], {c: r[c] for c in LEXICON_COLUMNS}, []])
        record[0] = max(record[0], r["exported_at"])
        if r["pos_tag"] and r["pos_tag"] not in record[2]:
            record[2].append(r["pos_tag"])
    by_word = defaultdict(list)
    for (word, file_name), (at, fields, tags) in records.items():
        by_word[word].append((at, file_name, fields | ({"pos_tag": ",".join(tags)} if tags else {})))
    out = {}
    for word, found in by_word.items():
        runs = []
        for at, _, fields in sorted(found, key=lambda x: x[:2]):
            if runs and runs[-1][0] == fields:
                runs[-1][2] += 1
            else:
                runs.append([fields, at, 1])
        for i, (fields, at, n) in enumerate(runs):
            out[word, i + 1] = (fields, at, runs[i + 1][1] if i + 1 < len(runs) else None, n)
    return out


def history(df):
    rows = df.collect()
    found = {(r.words, r.version): (r.fields, r.valid_from, r.valid_to, r.n_exports) for r in rows}
    assert len(found) == len(rows)
    return found


def test_dictionary_history(spark, data_dir, tmp_path):
    assert history(serving.dictionary_history(spark, data_dir, str(tmp_path))) == plain_history(brute.table(data_dir, "lexicon_feed"))


def test_late_exports_take_their_place_in_the_history(spark, tmp_path):
    """A late export splits a version that was whole before; a rerun changes nothing."""
    day = lambda d: dt.datetime(2026, 3, 1) + dt.timedelta(days=d)

    def row(file_name, line_no, exported, word, tag=None, definition=None):
        given = {"words": word, "pos_tag": tag, "definition": definition}
        return (file_name, line_no, day(exported), day(9), *[given.get(c) for c in LEXICON_COLUMNS])

    files = {"a": [row("a", 1, 1, "satu", "n", "x"), row("a", 2, 1, "lama"), row("a", 3, 1, None)],
             "b": [row("b", 1, 2, "satu", "v", "x"), row("b", 2, 2, "satu", "n", "x")],
             "c": [row("c", 1, 3, "satu", "n", "x"), row("c", 2, 3, "", "n")],
             "d": [row("d", 1, 3, "satu", "n", "x"), row("d", 2, 3, "baru", "")]}
    names = [f.name for f in LEXICON_FEED]
    expected = plain_history([dict(zip(names, r)) for rows in files.values() for r in rows])
    assert [expected["satu", i][3] for i in (1, 2, 3)] == [1, 1, 2]
    for i, order in enumerate((["abcd"], ["d", "ac", "b"])):
        store = VersionedTables(spark, str(tmp_path / str(i)))
        for part in order:
            feed = spark.createDataFrame([r for name in part for r in files[name]], LEXICON_FEED)
            got = serving.extend_history(feed, store, Workspace(spark))
        assert history(got) == expected
        version = store.version()
        assert history(serving.extend_history(feed, store, Workspace(spark))) == expected and store.version() == version
