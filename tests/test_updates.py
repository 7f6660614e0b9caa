"""Jobs that run again over new input: nothing is lost, nothing comes twice."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from sparklex.plans import serving
from sparklex.sources.tables import LEXICON_COLUMNS, LEXICON_FEED, NEWS_ARTICLES, WORD_KEYS
from sparklex.sources.versions import VersionedTables
from sparklex.sources.workspace import Workspace
from sparklex.streaming import jobs as streams


def test_late_articles_are_published_once(spark, tmp_path):
    """A second run on the same checkpoint brings a copy and a much older article."""
    newest = dt.datetime(2026, 8, 1)
    article = lambda i, days: (i, f"u{i}", "Semasa", f"teks {i}", newest, newest - dt.timedelta(days=days))
    tables = str(tmp_path / "tables")
    ws = Workspace(spark, root=str(tmp_path), name="topic")
    for rows, published in (([article(1, 0), article(1, 0)], {1}), ([article(1, 0), article(2, 200)], {1, 2})):
        folder = f"{tables}/news_articles.parquet"
        spark.createDataFrame(rows, NEWS_ARTICLES).coalesce(1).write.mode("append").parquet(folder)
        got = [r.doc_id for r in streams.publish_article_messages(spark, tables, ws).collect()]
        assert sorted(got) == sorted(published)


def test_store_is_updated_from_its_own_earlier_version(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "store"))
    record = lambda ids, value: spark.range(*ids).selectExpr(
        "concat('k', id) key", "concat('w', id) words", f"map('v', '{value}') fields").repartition(8)
    old = serving.publish_records(record((0, 3000), "old"), store)
    new = serving.publish_records(record((2000, 4000), "new"), store)
    assert new.count() == 4000 and old.count() == 3000
    assert new.where("fields['v'] = 'old'").count() == 2000


def test_failed_and_overtaken_loads_change_nothing(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "store"))
    assert store.version() == 0 and store.read("records") is None
    record = spark.createDataFrame([("k", "w", {"v": "1"})], "key string, words string, fields map<string,string>")
    serving.publish_records(record, store)
    with pytest.raises(Exception):
        serving.publish_records(record.withColumn("words", F.raise_error(F.lit("lost"))), store)
    with pytest.raises(RuntimeError, match="another load"):
        store.commit(0, records=record.limit(0))
    assert store.version() == 1 and [r.words for r in store.read("records").collect()] == ["w"]


def feed_row(file_name, line_no, exported, arrived, word, tag=None, definition=None):
    day = lambda d: dt.datetime(2026, 3, 1) + dt.timedelta(days=d)
    given = {"words": word, "pos_tag": tag, "definition": definition}
    return (file_name, line_no, day(exported), day(arrived), *[given.get(c) for c in LEXICON_COLUMNS])


def test_late_exports_never_replace_newer_records(spark, tmp_path):
    """Exports land one by one in any order; the last state is that of one load of all."""
    files = {
        "a": [feed_row("a", 1, 1, 9, "satu", "n", "old"), feed_row("a", 2, 1, 9, "lama", "", "only here")],
        "b": [feed_row("b", 1, 2, 2, "satu", None, "first"), feed_row("b", 2, 2, 2, "satu", "v", "second"),
              feed_row("b", 3, 2, 2, "satu", "n", "third"), feed_row("b", 4, 2, 2, "satu", "v", "again"),
              feed_row("b", 5, 2, 2, None, "n"), feed_row("b", 6, 2, 2, "", "n")],
        "c": [feed_row("c", 1, 2, 3, "dua"), feed_row("c", 2, 2, 3, "Dua", "a", "")]}
    keys = spark.createDataFrame([("dua", 7, "d_7")], WORD_KEYS)
    frame = lambda names: spark.createDataFrame([r for n in names for r in files[n]], LEXICON_FEED)

    def state(df):
        return {r.words: (r.key, r.file_name, r.fields["definition"], r.fields["pos_tag"]) for r in df.collect()}

    expected = {"satu": ("satu_8", "b", "first", "v,n"), "dua": ("dua_7", "c", None, None),
                "Dua": ("Dua_9", "c", "", "a"), "lama": ("lama_10", "a", "only here", "")}
    expected["dua"] = ("d_7", *expected["dua"][1:])
    expected["satu"], expected["lama"] = ("st_8", *expected["satu"][1:]), ("lm_10", *expected["lama"][1:])
    for i, order in enumerate((["abc"], ["b", "c", "a"], ["b", "c", "ab", "b"])):
        store = VersionedTables(spark, str(tmp_path / f"store_{i}"))
        for names in order:
            got = serving.merge_exports(frame(names), store, keys, Workspace(spark))
        assert state(got) == expected, order
        version = store.version()
        again = serving.merge_exports(frame("abc"), store, keys, Workspace(spark))
        assert state(again) == expected and store.version() == version
        assert {r.words for r in store.read("word_keys").collect()} == set(expected)


def test_update_word_store_on_whole_tables(spark, data_dir, tmp_path):
    feed = [r for r in brute.table(data_dir, "lexicon_feed") if r["words"]]
    newest = {}
    for r in feed:
        newest[r["words"]] = max(newest.get(r["words"], (r["exported_at"], r["file_name"])), (r["exported_at"], r["file_name"]))
    expected = {}
    for r in sorted(feed, key=lambda r: r["line_no"]):
        if newest[r["words"]] == (r["exported_at"], r["file_name"]):
            fields = expected.setdefault(r["words"], ({c: r[c] for c in LEXICON_COLUMNS}, []))
            if r["pos_tag"] and r["pos_tag"] not in fields[1]:
                fields[1].append(r["pos_tag"])
    for fields, tags in expected.values():
        fields["pos_tag"] = ",".join(tags) if tags else fields["pos_tag"]
    keys = {r["words"]: r["key"] for r in serving.load_word_store(spark, data_dir, str(tmp_path / "all")).collect()}
    got = serving.update_word_store(spark, data_dir, str(tmp_path / "newest"))
    assert {r.words: (r.key, r.fields, r.exported_at, r.file_name) for r in got.collect()} == \
        {w: (keys[w], f, *newest[w]) for w, (f, _) in expected.items()}
    rerun = serving.load_word_store(spark, data_dir, str(tmp_path / "all"))
    assert {r["words"]: r["key"] for r in rerun.collect()} == keys and rerun.count() == len(keys)
