"""How the news uses words: trends by month, example sentences and tone.

Occurrences are counted per document first, so joins carry one row for each
document and word, and the rows of frequent words are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklex.functions.text import clean_text
from sparklex.operators.lexicon import salted_join
from sparklex.operators.tokens import split_words

ASCII_SPACE = " \t\n\x0b\f\r"
# A full stop, exclamation or question mark with the closing marks after it.
SENTENCE_END = r"([.!?][\"')”’]*+)(?=[ \t\n\x0B\f\r])"
MIN_EXAMPLE_WORDS = 5
LABELS = ("positive", "negative", "neutral")


def words_per_document(tokens: DataFrame) -> DataFrame:
    """``doc_id, words, k``: how often each document uses each of its words."""
    return tokens.groupBy("doc_id", "words").agg(F.count(F.lit(1)).alias("k"))


def monthly_counts(tokens: DataFrame, documents: DataFrame) -> DataFrame:
    """``words, month, n`` from ``documents`` with one ``published_at`` each."""
    months = documents.select("doc_id", F.trunc(F.col("published_at").cast("date"), "month").alias("month"))
    return words_per_document(tokens).join(months.where(F.col("month").isNotNull()), "doc_id") \
        .groupBy("words", "month").agg(F.sum("k").alias("n"))


def trends(counts: DataFrame) -> DataFrame:
    """Each word's share of a month's occurrences, its share in the calendar month
    before and the growth between them, from ``words, month, n``.

    A month without any occurrence gives the next one no previous share.
    """
    totals = counts.groupBy("month").agg(F.sum("n").alias("total"))
    before = totals.select(F.add_months("month", 1).alias("month"), F.col("total").alias("total_before"))
    months = totals.join(before, "month", "left")
    last = F.lag(F.struct("month", "n")).over(Window.partitionBy("words").orderBy("month"))
    n_before = F.when(F.col("last.month") == F.add_months("month", -1), F.col("last.n")).otherwise(0)
    # Dates have at most 120,000 months, so their table is small.
    shares = counts.withColumn("last", last).join(F.broadcast(months), "month") \
        .withColumn("share", F.col("n") / F.col("total")) \
        .withColumn("previous_share", n_before / F.col("total_before"))
    growth = F.when(F.col("previous_share") > 0, F.col("share") / F.col("previous_share"))
    return shares.select("words", "month", "n", "share", "previous_share", growth.alias("growth"))


def sentences(article: Column) -> Column:
    """The sentences of a text, without white space at their ends."""
    parts = F.split(F.regexp_replace(article, SENTENCE_END, "$1\n"), "\n")
    return F.transform(parts, lambda s: F.btrim(s, F.lit(ASCII_SPACE)))


def examples(documents: DataFrame, listed: DataFrame) -> DataFrame:
    """``words, sentence, doc_id``: for each of the ``listed`` words the shortest
    sentence of at least five words that has it; nulls where there is none.

    First only the place of each word's example is found, which tasks combine
    before the shuffle; then the sentences at these places are read again.
    """
    placed = documents.where(F.col("article").isNotNull()) \
        .select("doc_id", F.posexplode(sentences(F.col("article"))).alias("at", "sentence"))
    words = placed.select("doc_id", "at", split_words(clean_text(F.col("sentence"))).alias("w"))
    # Filtered after the explode: a filter before it would clean each sentence twice.
    best = words.select(F.struct(F.size("w").alias("n"), "doc_id", "at").alias("place"), F.explode_outer(F.array_distinct("w")).alias("words")) \
        .where(F.col("words").isNotNull() & (F.col("place.n") >= MIN_EXAMPLE_WORDS)) \
        .groupBy("words").agg(F.min("place").alias("place"))
    # Only words that have an example are looked up, and "best" is used once: it
    # is the costly part.
    found = best.join(listed, "words", "left_semi").select("words", "place.doc_id", "place.at") \
        .join(placed, ["doc_id", "at"]).select("words", "sentence", "doc_id")
    return listed.join(found, "words", "left")


def tone(tokens: DataFrame, vocab: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, its occurrences by label and its tone, from -1 to 1.

    ``labels`` has ``words, label``. Words without one of the three labels count
    as unlabelled; a text with no other words has no tone.
    """
    known = vocab.select("words").join(labels.where(F.col("label").isin(*LABELS)), "words", "left")
    labelled = salted_join(words_per_document(tokens), known, "words", vocab, ["doc_id"])
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("k"))), F.lit(0))
    sums = labelled.groupBy("doc_id").agg(*[total(F.col("label") == x).alias(x) for x in LABELS],
                                          total(F.col("label").isNull()).alias("unlabelled"))
    rated = F.col("positive") + F.col("negative") + F.col("neutral")
    return sums.withColumn("tone", F.when(rated > 0, (F.col("positive") - F.col("negative")) / rated))
