"""Jobs that build the lexicon from the raw tables, stage by stage.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. A
``LexiconRun`` holds one run's workspace: each stage (tokens, vocabulary,
parsed dictionary pages, sentiment scores, word-tag table) is written once to
the shared workspace and read back, so later stages read Parquet rather than
recompute, and a lost executor costs one stage, not the whole lineage.

Stage flow::

    news_articles -> tokens (doc_id, pos, words) -> vocabulary (words, n)
    dict_pages -> latest page per url -> parsed fields (one parse per page)
    vocabulary + parsed pages by word + sentiment -> word table
    word table -> word x tag table with frequency bands
    word x tag table  --join on words-->  occurrences (the tagged lexicon)
"""

from __future__ import annotations

import logging
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklex.operators import dictionary as D
from sparklex.operators import lexicon as L
from sparklex.operators import reports as R
from sparklex.operators import roots as RT
from sparklex.operators import spelling as SP
from sparklex.operators import tokens as TK
from sparklex.operators.sentiment import hash_model_factory, score_words
from sparklex.operators.snapshot import newer, replaced
from sparklex.sources.files import export_single_file, read_csv_quoted, write_csv_quoted
from sparklex.sources.tables import deal_out, read_table, spread
from sparklex.sources.versions import VersionedTables, store_for
from sparklex.sources.workspace import Workspace

log = logging.getLogger(__name__)

# SQL (DuckDB, raw tables as views) stating what some jobs return; plain SQL
# can state these results directly, and tests compare the jobs with them.
DISTINCT_ARTICLES_SQL = """
SELECT article, min(doc_id) AS doc_id, count(*) AS n_rows
FROM news_articles
WHERE article IS NOT NULL
GROUP BY article
"""

LATEST_DICTIONARY_PAGES_SQL = """
SELECT fetch_id, url, word, status, fetched_at, body
FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM dict_pages
) WHERE rn = 1
"""


class LexiconRun:
    """One run of the lexicon build over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                 model_factory: Callable = hash_model_factory):
        self.spark = spark
        self.data_dir = data_dir
        self.ws = workspace or Workspace(spark)
        self.model_factory = model_factory

    # -- raw inputs ---------------------------------------------------------
    def articles(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "news_articles").select("doc_id", "article")

    def dict_pages(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "dict_pages")

    # -- stages -------------------------------------------------------------
    def documents(self) -> DataFrame:
        """Distinct articles, spread over the cluster for the regex work."""
        return TK.distinct_documents(deal_out(self.articles(), "doc_id"))

    def tokens(self) -> DataFrame:
        return self.ws.stage("tokens", lambda: TK.explode_words(TK.clean_articles(self.documents())))

    def vocabulary(self) -> DataFrame:
        return self.ws.stage("vocabulary", lambda: TK.vocabulary(self.tokens()))

    def parsed_pages(self) -> DataFrame:
        return self.ws.stage(
            "dictionary_pages_parsed",
            lambda: D.parse_pages(spread(D.latest_pages(self.dict_pages()), scan=self.dict_pages())),
        )

    def pages_by_word(self) -> DataFrame:
        return D.word_pages(self.parsed_pages())

    def sentiment(self) -> DataFrame:
        return self.ws.stage(
            "word_sentiment",
            lambda: score_words(self.vocabulary().select("words"), self.model_factory),
        )

    def words(self, with_sentiment: bool = False) -> DataFrame:
        """Every lexicon field per word: a vocabulary-sized join over written
        stages, recomputed where needed rather than written."""
        return L.word_table(self.vocabulary(), self.pages_by_word(),
                            self.sentiment() if with_sentiment else None)

    def word_tags(self, with_sentiment: bool = False) -> DataFrame:
        name = "lexicon_word_tags_scored" if with_sentiment else "lexicon_word_tags"
        return self.ws.stage(name, lambda: L.word_tag_table(self.words(with_sentiment)))

    def occurrences(self, columns, with_sentiment: bool = False) -> DataFrame:
        return L.to_occurrences(self.tokens(), self.word_tags(with_sentiment), columns, self.vocabulary())

    def export(self, df: DataFrame, file_name: str, sep: str = ",") -> str:
        return export_single_file(df, self.ws.path("exports"), file_name, sep=sep)


# -- query jobs ----------------------------------------------------------------


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's cleaned lower-case text before it is split into words."""
    run = LexiconRun(spark, data_dir)
    return TK.clean_articles(run.documents())


def clean_tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences ``(doc_id, pos, words)``; writes the token table and
    logs the token count."""
    run = LexiconRun(spark, data_dir)
    tokens = run.tokens()
    count = run.ws.write(R.token_count(tokens), "reports/token_count")
    log.info("token count: %d", count.first()[0])
    return tokens


def tokens_cased(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LexiconRun(spark, data_dir)
    return TK.explode_words(TK.clean_articles(run.documents(), lower=False))


def cased_text(run: LexiconRun) -> DataFrame:
    return TK.clean_articles(run.documents(), lower=False)


def entity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.entity_candidates(cased_text(LexiconRun(spark, data_dir)))


def candidate_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.candidate_phrases(cased_text(LexiconRun(spark, data_dir)))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return LexiconRun(spark, data_dir).vocabulary()


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.token_count(LexiconRun(spark, data_dir).tokens())


def distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct article text with its smallest doc_id and row count."""
    arts = read_table(spark, data_dir, "news_articles").select("doc_id", "article") \
        .where(F.col("article").isNotNull())
    return arts.groupBy("article").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_rows"))


def merge_into_snapshot(fetches: DataFrame, store: VersionedTables, ws: Workspace) -> DataFrame:
    """Merge rows of ``D.snapshot_rows`` into the page snapshot in ``store``; if
    none is newer than what it has, the snapshot stays at its version."""
    version = store.version()
    if version:
        stored = store.read("pages", version)
        fetches = ws.write(newer(fetches, stored, D.SNAPSHOT_KEYS, D.SNAPSHOT_ORDER), "newer_pages")
        if fetches.isEmpty():
            return stored
        fetches = replaced(stored, fetches, D.SNAPSHOT_KEYS)
    return store.read("pages", store.commit(version, pages=fetches))


def dictionary_snapshot(spark: SparkSession, data_dir: str, store: str | None = None) -> VersionedTables:
    """The folder ``store`` of the page snapshot, by default that kept for ``data_dir``."""
    return store_for(spark, "dictionary_snapshot", data_dir, store)


def latest_dictionary_pages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The latest fetch of every address among the landed dictionary pages, which
    are merged into the snapshot that later lookups refresh."""
    run = LexiconRun(spark, data_dir)
    merge_into_snapshot(D.snapshot_rows(run.dict_pages()), dictionary_snapshot(spark, data_dir, store), run.ws)
    return D.latest_pages(run.dict_pages()).select("fetch_id", "url", "word", "status", "fetched_at", "body")


def refresh_dictionary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge a later round of dictionary lookups into the page snapshot and report
    which entries it added, changed or removed, with their current fields."""
    run = LexiconRun(spark, data_dir)
    later = read_table(spark, data_dir, "dict_refreshes").withColumnRenamed("refresh_id", "fetch_id")
    snapshot, fetches = dictionary_snapshot(spark, data_dir, store), D.snapshot_rows(later, lookup_round=1)
    if not snapshot.version():
        merge_into_snapshot(D.snapshot_rows(run.dict_pages()), snapshot, run.ws)
    merge_into_snapshot(fetches, snapshot, run.ws)
    return D.parse_pages(spread(D.page_changes(run.dict_pages(), later), scan=run.dict_pages()),
                         ("url", "word", "status", "edition", "checked_at", "change"))


def reload_articles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the landed articles on as headed CSV and read them back, with column
    types found from the values."""
    path = Workspace(spark).path("news_articles_csv")
    write_csv_quoted(read_table(spark, data_dir, "news_articles"), path)
    return read_csv_quoted(spark, path, find_types=True)


def build_root_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dictionary with one entry per root word, its forms in the news and how
    often they occur."""
    run = LexiconRun(spark, data_dir)
    roots = run.ws.stage("word_roots", lambda: RT.word_roots(run.vocabulary(), run.pages_by_word()))
    return run.ws.stage("root_dictionary", lambda: RT.root_dictionary(
        run.tokens(), run.vocabulary(), roots, run.pages_by_word()))


def parse_dictionary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return LexiconRun(spark, data_dir).parsed_pages().select(
        "url", "word", "status", "fetched_at", "definition", "pos_tags", "kata_dasar",
        "kata_terbitan")


def definition_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dictionary_pages(spark, data_dir).select("url", "word", "definition")


def pos_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dictionary_pages(spark, data_dir).select("url", "word", "pos_tags")


def root_word_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dictionary_pages(spark, data_dir).select("url", "word", "kata_dasar")


def derived_words_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dictionary_pages(spark, data_dir).select("url", "word", "kata_terbitan")


def dictionary_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LexiconRun(spark, data_dir)
    return D.fetch_requests(run.vocabulary(), run.dict_pages())


def fetch_definitions(spark: SparkSession, data_dir: str, export: bool = True) -> DataFrame:
    """Every occurrence with its dictionary definition; writes the dictionary
    table and exports it as one named CSV file.

    The file repeats a definition for each occurrence of its word, so it is
    compressed: as plain text it is many times the size of the news."""
    run = LexiconRun(spark, data_dir)
    out = run.ws.stage("dictionary", lambda: L.attach_definitions(run.tokens(), run.words(), run.vocabulary()))
    if export:
        run.export(out, "dictionary.csv.gz")
    return out


def tag_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per occurrence and tag with the tag's frequency band; also
    writes the word-frequency and tag-distribution reports."""
    run = LexiconRun(spark, data_dir)
    tagged = run.ws.stage("dictionary_tagged", lambda: run.occurrences(L.TAG_COLUMNS))
    wt = run.word_tags()
    freq = R.word_frequency(wt)
    run.ws.write(freq, "reports/word_frequency")
    run.ws.write(R.most_common_words(freq), "reports/most_common_words")
    run.ws.write(R.least_common_words(freq), "reports/least_common_words")
    run.ws.write(R.pos_distribution(wt), "reports/pos_distribution")
    return tagged


def analyse_morphology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds root and derived words; also writes derivation coverage and the
    histogram of derived-word counts."""
    run = LexiconRun(spark, data_dir)
    morph = run.ws.stage("dictionary_morphology", lambda: run.occurrences(L.MORPHOLOGY_COLUMNS))
    wt = run.word_tags()
    run.ws.write(R.derivation_coverage(wt), "reports/derivation_coverage")
    run.ws.write(R.derivation_histogram(wt), "reports/derivation_histogram")
    return morph


def analyse_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds word length and band; the table is written longest first (range
    partitions in order, each sorted) and read back in this order."""
    run = LexiconRun(spark, data_dir)
    run.ws.stage("dictionary_length", lambda: L.sort_longest_first(run.occurrences(L.LENGTH_COLUMNS)))
    return run.ws.in_order("dictionary_length")


def word_sentiment(spark: SparkSession, data_dir: str, model_factory: Callable = hash_model_factory) -> DataFrame:
    """Each distinct corpus word scored once by the injected model."""
    return LexiconRun(spark, data_dir, model_factory=model_factory).sentiment()


def score_sentiment(spark: SparkSession, data_dir: str,
                    model_factory: Callable = hash_model_factory) -> DataFrame:
    run = LexiconRun(spark, data_dir, model_factory=model_factory)
    return run.ws.stage("dictionary_sentiment",
                        lambda: run.occurrences(L.SENTIMENT_COLUMNS, with_sentiment=True))


def pos_frequency_band(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LexiconRun(spark, data_dir)
    wt = run.word_tags()
    counts = wt.groupBy("pos_tag").agg(F.sum("n").cast("long").alias("n"))
    return L.frequency_bands(counts)


def _word_tags(spark: SparkSession, data_dir: str) -> tuple:
    run = LexiconRun(spark, data_dir)
    return run, run.word_tags()


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.word_frequency(_word_tags(spark, data_dir)[1])


def most_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_common_words(word_frequency(spark, data_dir))


def least_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.least_common_words(word_frequency(spark, data_dir))


def pos_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pos_distribution(_word_tags(spark, data_dir)[1])


def most_common_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_common_pos(pos_distribution(spark, data_dir))


def least_common_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.least_common_pos(pos_distribution(spark, data_dir))


def derivation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.derivation_coverage(_word_tags(spark, data_dir)[1])


def derivation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.derivation_histogram(_word_tags(spark, data_dir)[1])


def most_derived_words(spark: SparkSession, data_dir: str) -> DataFrame:
    run, wt = _word_tags(spark, data_dir)
    return R.most_derived_words(wt, run.tokens(), run.vocabulary())


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.average_word_length(_word_tags(spark, data_dir)[1])


def extreme_length_words(spark: SparkSession, data_dir: str) -> DataFrame:
    run, wt = _word_tags(spark, data_dir)
    return R.extreme_length_words(wt, run.tokens(), run.vocabulary())


def definition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary coverage of the corpus per news category.

    Each occurrence's word is ``defined`` (a non-empty cleaned definition),
    ``no_definition`` (page fetched, nothing usable), ``fetch_failed`` (latest
    fetch not 200) or ``no_page`` (never looked up). Returns ``category,
    lookup, occurrences, share`` where share is the fraction of the category's
    occurrences. Tokens are first reduced to (document, word) counts, so the
    joins run on far fewer rows than there are occurrences.
    """
    run = LexiconRun(spark, data_dir)
    pages = run.pages_by_word().select(F.col("word").alias("words"), "status", "definition")
    lookup = (F.when(F.col("status").isNull() & F.col("definition").isNull(), F.lit("no_page"))
              .when(~F.coalesce(F.col("status") == 200, F.lit(False)), F.lit("fetch_failed"))
              .when(F.col("definition").isin("-", ""), F.lit("no_definition"))
              .otherwise(F.lit("defined")))
    words = run.vocabulary().join(pages, "words", "left").select("words", lookup.alias("lookup"))
    per_doc = run.tokens().groupBy("doc_id", "words").agg(F.count(F.lit(1)).alias("k"))
    docs = TK.distinct_documents(read_table(spark, data_dir, "news_articles").select("doc_id", "category"))
    per_cat = per_doc.join(docs, "doc_id").groupBy("category", "words").agg(F.sum("k").alias("k"))
    counts = per_cat.join(words, "words").groupBy("category", "lookup") \
        .agg(F.sum("k").cast("long").alias("occurrences"))
    totals = counts.groupBy("category").agg(F.sum("occurrences").alias("_total"))
    return counts.join(totals, "category").select(
        "category", "lookup", "occurrences",
        (F.col("occurrences") / F.col("_total")).alias("share"))


def category_keywords(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 5) -> DataFrame:
    """The words most over-represented in each news category.

    lift = (share of the category's occurrences) / (share of all occurrences).
    Per category, the ``k`` words with the highest lift among those seen at
    least ``min_count`` times there (ties by word). Returns ``category, rank,
    words, category_count, corpus_count, lift``. The per-category top-k is a
    rank-limited window, which Spark limits on the map side.
    """
    run = LexiconRun(spark, data_dir)
    per_doc = run.tokens().groupBy("doc_id", "words").agg(F.count(F.lit(1)).alias("k"))
    docs = TK.distinct_documents(read_table(spark, data_dir, "news_articles").select("doc_id", "category"))
    per_cat = per_doc.join(docs, "doc_id").groupBy("category", "words") \
        .agg(F.sum("k").cast("long").alias("category_count"))
    cat_total = per_cat.groupBy("category").agg(F.sum("category_count").alias("_cat_total"))
    cat_words = per_cat.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    vocab = run.vocabulary()
    total = vocab.agg(F.sum("n").alias("_total"))
    scored = L.salted_join(per_cat.where(F.col("category_count") >= min_count), cat_total, "category", cat_words, ["words"]) \
        .join(vocab.withColumnRenamed("n", "corpus_count"), "words") \
        .crossJoin(F.broadcast(total)) \
        .withColumn("lift", (F.col("category_count") / F.col("_cat_total"))
                    / (F.col("corpus_count") / F.col("_total")))
    w = Window.partitionBy("category").orderBy(F.desc("lift"), F.asc("words"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("category", "rank", "words", "category_count", "corpus_count", "lift")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that stand next to each other more often than chance would have it."""
    run = LexiconRun(spark, data_dir)
    return TK.collocations(TK.clean_articles(run.documents()), run.ws)


def unlisted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the news uses but the dictionary doesn't have, with their spread
    and first use: candidates for new entries.

    Uses are added up per word before the dictionary is joined, so a frequent
    word is one row there."""
    run = LexiconRun(spark, data_dir)
    docs = TK.distinct_documents(read_table(spark, data_dir, "news_articles").select("doc_id", "published_at"))
    return TK.word_spread(run.tokens(), docs).join(D.missing_words(run.dict_pages()), "words", "left_semi")


def suggest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each news word that the dictionary doesn't have, the dictionary words
    that it may be a misspelling of, the most used first."""
    run = LexiconRun(spark, data_dir)
    unlisted = run.vocabulary().join(D.missing_words(run.dict_pages()), "words", "left_semi")
    return SP.suggestions(unlisted, D.words_by_lookup(run.dict_pages(), D.FOUND), run.vocabulary())


def infer_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely root of each news word for which the dictionary gives none, from
    the prefixes and suffixes that its derived words show."""
    run = LexiconRun(spark, data_dir)
    return RT.inferred_roots(run.vocabulary(), run.pages_by_word())
