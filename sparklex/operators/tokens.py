"""Clean landed articles and split them into word occurrences.

All work is per document and expressed with Spark expressions: the eight
regex cleaning rules, ``split`` and ``posexplode`` for occurrences, and array
functions for entity candidates and candidate phrases. Nothing here needs a
shuffle except removing repeated article rows, which is one aggregation on
``doc_id`` (partially aggregated on the map side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklex.functions import text as T
from sparklex.operators.lexicon import salted_join

MAX_PHRASE_WORDS = 5


def distinct_documents(articles: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document id: rows repeated in full count once.

    Rows that share ``key`` are copies of each other, so de-duplicating on the
    key alone is exact and hashes one long instead of every column.
    """
    return articles.dropDuplicates([key])


def clean_articles(articles: DataFrame, text_col: str = "article", lower: bool = True,
                   **rules) -> DataFrame:
    """``(doc_id, text)``: each non-null article after the cleaning rules."""
    return (
        articles.where(F.col(text_col).isNotNull())
        .select("doc_id", T.clean_text(F.col(text_col), lower=lower, **rules).alias("text"))
    )


def split_words(text: Column) -> Column:
    """The words of a cleaned text; an empty text has none."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))


def explode_words(cleaned: DataFrame, keys=("doc_id",)) -> DataFrame:
    """One row per word occurrence: ``*keys, pos (0-based), words``."""
    return cleaned.select(
        *keys, F.posexplode(split_words(F.col("text"))).alias("pos", "words")
    )


def tokenize(articles: DataFrame, lower: bool = True, **rules) -> DataFrame:
    """``(doc_id, pos, words)`` from landed articles, repeated rows counted once."""
    return explode_words(clean_articles(distinct_documents(articles), lower=lower, **rules))


def vocabulary(tokens: DataFrame) -> DataFrame:
    """``(words, n)``: distinct words with their number of occurrences."""
    return tokens.groupBy("words").agg(F.count(F.lit(1)).alias("n"))


def has_ascii_capital(c: Column) -> Column:
    return c.rlike("[A-Z]")


def candidate_arrays(cased: DataFrame) -> DataFrame:
    """``(doc_id, cands)``: per document, its capitalised words in text order as
    ``array<struct<pos, word>>``, built from the cleaned case-kept text. A table that
    has them is returned as it is, so they can be written once for several uses."""
    if "cands" in cased.columns:
        return cased
    words = split_words(F.col("text"))
    indexed = F.transform(words, lambda w, i: F.struct(i.alias("pos"), w.alias("word")))
    cands = F.filter(indexed, lambda x: has_ascii_capital(x["word"]))
    return cased.select("doc_id", cands.alias("cands"))


def entity_candidates(cased: DataFrame) -> DataFrame:
    """Case-kept occurrences containing an ASCII capital: ``(doc_id, pos, words)``."""
    return (
        candidate_arrays(cased)
        .select("doc_id", F.explode("cands").alias("c"))
        .select("doc_id", F.col("c.pos").alias("pos"), F.col("c.word").alias("words"))
    )


def phrase_windows(cased: DataFrame, max_words: int = MAX_PHRASE_WORDS) -> DataFrame:
    """``(doc_id, start_pos, run)``: for each candidate but a document's last, the
    title-cased words of the up to ``max_words`` candidates that begin with it."""
    titled = candidate_arrays(cased).withColumn("titles", F.transform("cands", lambda x: T.title_case(x["word"])))
    window = lambda c, i: F.struct(c["pos"].alias("start_pos"), F.slice("titles", i + 1, max_words).alias("run"))
    return titled.select("doc_id", F.explode(F.transform("cands", window)).alias("w")) \
        .select("doc_id", "w.*").where(F.size("run") >= 2)


def window_phrases(windows: DataFrame) -> DataFrame:
    """The phrases of two or more words that begin each window, joined by ``_``:
    ``(doc_id, start_pos, n_words, phrase)``."""
    phrases = F.transform(F.sequence(F.lit(2), F.size("run")), lambda k: F.struct(
        k.alias("n_words"), F.array_join(F.slice("run", 1, k), "_").alias("phrase")))
    return windows.select("doc_id", "start_pos", F.explode(phrases).alias("p")).select("doc_id", "start_pos", "p.*")


def candidate_phrases(cased: DataFrame, max_words: int = MAX_PHRASE_WORDS) -> DataFrame:
    """Every run of 2..``max_words`` consecutive candidates within a document.

    Runs are consecutive in the document's candidate list, so lower-case words
    between them are skipped; runs stop at the end of the document. Each word is
    title-cased and the words are joined by ``_``.
    Output: ``(doc_id, start_pos, n_words, phrase)``.
    """
    return window_phrases(phrase_windows(cased, max_words))


def phrases_for_titles(cased: DataFrame, titles: DataFrame, max_words: int = MAX_PHRASE_WORDS) -> DataFrame:
    """The candidate phrases that begin with the first word of a ``title``.

    The titles' first words are an index: a phrase is formed only where one of
    them stands, so most phrases are never built or shuffled. The places of a
    frequent first word are spread over several tasks."""
    first_word = lambda c: F.substring_index(F.replace(c, F.lit("_"), F.lit(" ")), " ", 1)
    index = titles.where(F.col("title").contains(" ")).select(first_word(F.col("title")).alias("first")).distinct()
    cands = candidate_arrays(cased)
    windows = phrase_windows(cands, max_words).withColumn("first", first_word(F.col("run")[0]))
    counts = entity_candidates(cands).groupBy(first_word(T.title_case(F.col("words"))).alias("first")) \
        .agg(F.count(F.lit(1)).alias("n"))
    # As one text, the words of a window take less room in the shuffle than as an array.
    found = salted_join(windows.withColumn("run", F.array_join("run", " ")), index, "first", counts, ["doc_id", "start_pos"])
    return window_phrases(found.withColumn("run", F.split("run", " ")))


def collocations(cleaned: DataFrame, workspace) -> DataFrame:
    """Ordered pairs of neighbouring words that occur more often than chance:
    ``first_word, second_word, n, expected, lift``.

    Pairs are formed inside each text's word array, so only their counts are
    shuffled. With ``total`` pairs, of which a start with the first word and b end
    with the second, chance gives a * b / total. The comparison is exact. The
    pairs of a word with very many partners are spread over several tasks.
    """
    words = cleaned.select(split_words(F.col("text")).alias("w")).where(F.size("w") > 1)
    n_pairs = F.size("w") - 1
    pairs = words.select(F.explode(F.arrays_zip(
        F.slice("w", 1, n_pairs).alias("first_word"), F.slice("w", 2, n_pairs).alias("second_word"))).alias("pair")).select("pair.*")
    counts = workspace.write(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")), "word_pairs")
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("a"), F.count(F.lit(1)).alias("partners"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("b"), F.count(F.lit(1)).alias("partners"))
    total = F.lit(counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    exact = lambda c: c.cast("decimal(18,0)")
    above = exact(F.col("n")) * exact(total) > exact(F.col("a")) * exact(F.col("b"))
    expected = F.col("a").cast("double") * F.col("b") / total
    with_a = salted_join(counts, firsts.drop("partners"), "first_word", firsts.select("first_word", F.col("partners").alias("n")), ["second_word"])
    with_b = salted_join(with_a, seconds.drop("partners"), "second_word", seconds.select("second_word", F.col("partners").alias("n")), ["first_word"])
    return with_b.where(above).select(
        "first_word", "second_word", "n", expected.alias("expected"), (F.col("n") / expected).alias("lift"))


def word_spread(tokens: DataFrame, documents: DataFrame) -> DataFrame:
    """Where and when each word is used: ``words, n, n_articles, first_used,
    last_used, first_doc_id``, from ``documents`` with one ``published_at`` each.

    Occurrences take little room in files, so one task may read a great many. They
    are dealt out by document first; then no task counts more than its share."""
    per_doc = tokens.select("doc_id", "words").repartition("doc_id") \
        .groupBy("doc_id", "words").agg(F.count(F.lit(1)).alias("k"))
    dated = F.when(F.col("published_at").isNotNull(), F.struct("published_at", "doc_id"))
    return per_doc.join(documents, "doc_id").groupBy("words").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("n_articles"), F.min("published_at").alias("first_used"),
        F.max("published_at").alias("last_used"), F.min(dated)["doc_id"].alias("first_doc_id"))
