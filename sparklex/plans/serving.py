"""Jobs that publish the lexicon: keys, key-value records, graph, validation,
plus corpus-level jobs (messages, sketches) and word families.

The exported dictionary arrives as a feed of TSV rows (``lexicon_feed``); the
jobs here read it in arrival order (``arrived_at, file_name, line_no``).
Record publishing writes to a table by default; ``publish_partitions`` sends
records to an external store through a client built once per task.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklex.operators import feed as FD
from sparklex.operators import graph as G
from sparklex.operators import history as H
from sparklex.operators import keys as K
from sparklex.operators import messages as M
from sparklex.operators import sketches as SK
from sparklex.operators.snapshot import newer, replaced
from sparklex.plans.lexicon import LexiconRun
from sparklex.sources.tables import read_table
from sparklex.sources.versions import VersionedTables, store_for
from sparklex.sources.workspace import Workspace

# SQL (DuckDB, raw tables as views) stating what some jobs return; plain SQL
# can state these results directly, and tests compare the jobs with them.
VALIDATE_LEXICON_FEED_SQL = """
SELECT file_name, line_no,
  CASE
    WHEN words IS NULL OR words = '' THEN 'no_word'
    WHEN num_variations IS NOT NULL AND num_variations <> '-'
         AND NOT regexp_full_match(num_variations, '[0-9]+') THEN 'bad_num_variations'
    ELSE 'bad_word_length'
  END AS reason
FROM lexicon_feed
WHERE words IS NULL OR words = ''
   OR (num_variations IS NOT NULL AND num_variations <> '-' AND NOT regexp_full_match(num_variations, '[0-9]+'))
   OR (word_length IS NOT NULL AND word_length <> '-' AND NOT regexp_full_match(word_length, '[0-9]+'))
"""

GRAPH_EDGES_SQL = """
SELECT DISTINCT 'words' AS src_label, words AS src, rel, dst_label, dst
FROM (
  SELECT words, 'CAN_BE' AS rel, 'kata_terbitan' AS dst_label, kata_terbitan AS dst FROM lexicon_feed
  UNION ALL
  SELECT words, 'IS_A', 'pos_tag', pos_tag FROM lexicon_feed
  UNION ALL
  SELECT words, 'HAS_A', 'word_length', word_length FROM lexicon_feed
) WHERE words IS NOT NULL AND dst IS NOT NULL
"""


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon_feed")


def _word_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_keys")


def key_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.key_stems(LexiconRun(spark, data_dir).vocabulary())


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys for every corpus word, keeping existing ones; writes the merged map."""
    run = LexiconRun(spark, data_dir)
    first = K.first_occurrences(run.tokens())
    return run.ws.stage("word_keys", lambda: K.assign_keys(
        first, _word_keys(spark, data_dir), ("first_doc", "first_pos"), run.ws))


def word_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.word_records(_feed(spark, data_dir))


def keyed_records(feed: DataFrame, word_keys: DataFrame, ws: Workspace) -> tuple:
    """``(records, key_map)`` for a feed: ``key, words, fields`` per word and the
    updated word-to-key table."""
    rows = K.loadable(feed)
    firsts = ws.write(K.first_rows(rows), "first_rows")
    keymap = ws.write(K.assign_keys(firsts.select("words", *K.FEED_ORDER), word_keys,
                                    K.FEED_ORDER, ws), "word_keys")
    recs = K.records(firsts, K.merged_tags(K.first_seen_tags(rows)))
    out = recs.join(keymap.select("words", "key"), "words").select("key", "words", "fields")
    return out, keymap


def publish_records(records: DataFrame, store: VersionedTables, **tables: DataFrame) -> DataFrame:
    """Write records under their keys into the next version of ``store``, with
    ``tables`` beside them; a new record replaces an older one. Returns all
    records that the store then has."""
    version = store.version()
    if version:
        records = replaced(store.read("records", version), records, ["key"])
    return store.read("records", store.commit(version, records=records, **tables))


def publish_partitions(records: DataFrame, client_factory: Callable) -> None:
    """Send each record to an external key-value store.

    ``client_factory()`` is called once per task and must return an object with
    ``put(key, fields)``; a ``close()`` method is called when present.
    """
    def send(rows):
        client = client_factory()
        try:
            for r in rows:
                client.put(r["key"], dict(r["fields"]))
        finally:
            if hasattr(client, "close"):
                client.close()

    records.foreachPartition(send)


def load_word_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Key every exported word and publish one merged record per word.

    ``store`` is the folder of the key-value store, by default the one kept for
    ``data_dir``. Words that it has keep their keys, and their records are
    replaced."""
    ws, kept = Workspace(spark), store_for(spark, "word_store", data_dir, store)
    known = kept.read("word_keys") or _word_keys(spark, data_dir)
    recs, keymap = keyed_records(_feed(spark, data_dir), known, ws)
    return publish_records(ws.write(recs, "records"), kept, word_keys=keymap.drop("is_new"))


def merge_exports(feed: DataFrame, store: VersionedTables, word_keys: DataFrame, ws: Workspace) -> DataFrame:
    """Load dictionary exports into ``store``: ``key, words, fields, file_name,
    exported_at`` of every word it then has.

    A record is replaced only by one from a newer export (greater
    ``exported_at``, then ``file_name``), whatever the order in which exports
    land. New words get keys, in order of their first row, after those in the
    store or, for the first load, in ``word_keys``. If the exports have nothing
    new, the store stays at its version."""
    version = store.version()
    found = K.newest_records(feed)
    if version:
        stored, word_keys = store.read("records", version), store.read("word_keys", version)
        found = newer(found, stored, ["words"], K.EXPORT_ORDER)
    fresh = ws.write(found, "newer_records")
    if version and fresh.isEmpty():
        return stored
    keymap = ws.write(K.assign_keys(K.first_places(feed), word_keys, K.FEED_ORDER, ws).drop("is_new"), "word_keys")
    records = fresh.join(keymap.select("words", "key"), "words").select("key", *fresh.columns)
    return publish_records(ws.write(records, "keyed_records"), store, word_keys=keymap)


def update_word_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every word's record from the newest dictionary export that has it, in a
    store that later exports update. ``store`` is its folder, by default the one
    kept for ``data_dir``."""
    return merge_exports(_feed(spark, data_dir), store_for(spark, "newest_word_store", data_dir, store),
                         _word_keys(spark, data_dir), Workspace(spark))


def extend_history(feed: DataFrame, store: VersionedTables, ws: Workspace) -> DataFrame:
    """Put the exports in ``feed`` into the dictionary history in ``store``, each at
    its date, whatever the order in which they land. Returns the whole history.

    A file that the history has is not read again. Only words with new records
    get their versions anew."""
    version = store.version()
    if version:
        feed = feed.join(store.read("exports", version), "file_name", "left_anti")
    exports = ws.write(feed.select("file_name").distinct(), "new_exports")
    if version and exports.isEmpty():
        return store.read("history", version)
    records = ws.write(H.export_records(feed), "new_export_records")
    if not version:
        return store.read("history", store.commit(0, exports=exports, records=records, history=H.versions(records)))
    all_records = store.read("records", version).unionByName(records)
    changed = ws.write(H.versions(all_records.join(records.select("words").distinct(), "words", "left_semi")), "new_versions")
    return store.read("history", store.commit(
        version, exports=store.read("exports", version).unionByName(exports), records=all_records,
        history=replaced(store.read("history", version), changed, ["words"])))


def dictionary_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every version of each word's dictionary record, with the time for which it
    was valid. ``store`` is the folder of the history, by default the one kept
    for ``data_dir``."""
    return extend_history(_feed(spark, data_dir), store_for(spark, "dictionary_history", data_dir, store), Workspace(spark))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vertices(_feed(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.edges(_feed(spark, data_dir))


def validate_lexicon_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that cannot be loaded; the passing rows are written too."""
    ws = Workspace(spark)
    feed = _feed(spark, data_dir)
    bad = ws.write(FD.quarantine(feed), "quarantine")
    ws.write(FD.passing(feed), "lexicon_feed_valid")
    return bad


def word_family_components(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LexiconRun(spark, data_dir)
    parsed = run.parsed_pages()
    labels = G.connected_components(G.family_members(parsed), G.family_edges(parsed), run.ws)
    return G.with_family_size(labels)


def article_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    arts = read_table(spark, data_dir, "news_articles").select("doc_id", "article")
    return M.article_messages(arts)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct corpus words (1 % RSD)."""
    return SK.approx_distinct(LexiconRun(spark, data_dir).tokens(), "words")


def approx_most_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that make up at least half a percent of all occurrences."""
    return SK.heavy_hitters(LexiconRun(spark, data_dir).tokens(), "words")
