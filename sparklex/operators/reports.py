"""Corpus and lexicon reports.

The tagged lexicon has one row per occurrence and tag. Every report here is a
sum over those rows, so it is computed from the word-and-tag table, where a
row stands for ``n`` occurrences: sums of ``n`` replace row counts and the
occurrence-sized table is never aggregated. Reports that list occurrences
(the extremes) filter the small table first and join only the survivors back
to the occurrences. Top-k reports use ``orderBy().limit()``, which Spark runs
as a map-side top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklex.operators.lexicon import NO_TAG, to_occurrences, with_rank


def token_count(tokens: DataFrame) -> DataFrame:
    return tokens.agg(F.count(F.lit(1)).alias("token_count"))


def word_frequency(word_tags: DataFrame) -> DataFrame:
    """Rows per word of the tagged lexicon: a word with two tags counts twice."""
    return word_tags.groupBy("words").agg(F.sum("n").cast("long").alias("frequency"))


def most_common_words(freq: DataFrame, k: int = 3) -> DataFrame:
    order = [F.desc("frequency"), F.asc("words")]
    return with_rank(freq.orderBy(*order).limit(k), order).select("rank", "words", "frequency")


def least_common_words(freq: DataFrame, k: int = 3) -> DataFrame:
    order = [F.asc("frequency"), F.asc("words")]
    return with_rank(freq.orderBy(*order).limit(k), order).select("rank", "words", "frequency")


def pos_distribution(word_tags: DataFrame) -> DataFrame:
    return (word_tags.groupBy("pos_tag").agg(F.sum("n").cast("long").alias("count"))
            .orderBy(F.desc("count"), F.asc("pos_tag")))


def most_common_pos(dist: DataFrame) -> DataFrame:
    return dist.where(F.col("pos_tag") != NO_TAG).orderBy(F.desc("count"), F.asc("pos_tag")).limit(1)


def least_common_pos(dist: DataFrame) -> DataFrame:
    return dist.where(F.col("pos_tag") != NO_TAG).orderBy(F.asc("count"), F.asc("pos_tag")).limit(1)


def derivation_coverage(word_tags: DataFrame) -> DataFrame:
    kt = F.trim(F.col("kata_terbitan"))
    return word_tags.agg(
        F.coalesce(F.sum(F.when(kt != "-", F.col("n"))), F.lit(0)).cast("long").alias("with_derived"),
        F.coalesce(F.sum(F.when(kt == "-", F.col("n"))), F.lit(0)).cast("long").alias("without_derived"),
    )


def derivation_histogram(word_tags: DataFrame) -> DataFrame:
    return (word_tags.groupBy("num_variations").agg(F.sum("n").cast("long").alias("frequency"))
            .orderBy("num_variations"))


def most_derived_words(word_tags: DataFrame, tokens: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Occurrence rows whose word has the most derived forms (none if that is 0).

    ``vocab`` (``words, n``) lets the fan-out to occurrences salt frequent words."""
    top = word_tags.agg(F.max("num_variations").alias("_max"))
    # one-row table: broadcasting it is bounded.
    best = word_tags.crossJoin(F.broadcast(top)) \
        .where((F.col("num_variations") == F.col("_max")) & (F.col("_max") > 0)) \
        .select("words", "pos_tag", "kata_terbitan", "num_variations")
    return to_occurrences(tokens, best, ("pos_tag", "kata_terbitan", "num_variations"), vocab).select(
        "doc_id", "pos", "pos_tag", "words", "kata_terbitan", "num_variations")


def average_word_length(word_tags: DataFrame) -> DataFrame:
    """Characters without spaces, words split on single spaces, and their ratio."""
    w = F.col("words")
    chars = F.char_length(F.regexp_replace(w, " ", "")) * F.col("n")
    pieces = F.size(F.split(w, " ")) * F.col("n")
    totals = word_tags.agg(
        F.coalesce(F.sum(chars), F.lit(0)).cast("long").alias("total_characters"),
        F.coalesce(F.sum(F.when(w.isNotNull(), pieces)), F.lit(0)).cast("long").alias("total_words"),
    )
    return totals.select(
        "total_characters", "total_words",
        F.coalesce(F.try_divide(F.col("total_characters").cast("double"), F.col("total_words")),
                   F.lit(0.0)).alias("average"),
    )


def extreme_length_words(word_tags: DataFrame, tokens: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Occurrence rows at the greatest and at the smallest word length.

    ``vocab`` (``words, n``) lets the fan-out to occurrences salt frequent words."""
    ext = word_tags.agg(F.max("word_length").alias("longest"), F.min("word_length").alias("shortest"))
    tagged = F.explode(F.array(
        F.struct(F.lit("longest").alias("extreme"), F.col("longest").alias("len")),
        F.struct(F.lit("shortest").alias("extreme"), F.col("shortest").alias("len")),
    ))
    # two-row table: broadcasting it is bounded.
    targets = F.broadcast(ext.select(tagged.alias("e")).select("e.extreme", "e.len"))
    hits = word_tags.join(targets, word_tags["word_length"] == targets["len"]) \
        .select("extreme", "words", "pos_tag", "word_length")
    return to_occurrences(tokens, hits, ("extreme", "pos_tag", "word_length"), vocab).select(
        "extreme", "doc_id", "pos", "pos_tag", "words", "word_length")
