"""Order the corpus vocabulary by root word, as Malay dictionaries are.

A word's root is on its own page, or else on the page of a word that lists it
among its derived words. The lists are turned round once into an index from
derived word to root, so every word finds its root by a join on the word. Where no
page gives a root, the affixes that other words show can tell it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklex.operators.lexicon import NOT_FOUND, salted_join


def listed_roots(pages: DataFrame) -> DataFrame:
    """``words, listed_root``: the smallest word whose page lists ``words`` among
    its derived words."""
    listed = pages.where(F.col("kata_terbitan") != "-") \
        .select("word", F.explode(F.split("kata_terbitan", ", ")).alias("words"))
    return listed.groupBy("words").agg(F.min("word").alias("listed_root"))


def word_roots(vocab: DataFrame, pages: DataFrame) -> DataFrame:
    """``words, n, root`` for the vocabulary ``words, n``: the root on the word's
    own page, else the word that lists it, else the word itself. Roots are not
    traced further."""
    return known_roots(vocab, pages).select("words", "n", F.coalesce("root", "words").alias("root"))


def known_roots(vocab: DataFrame, pages: DataFrame) -> DataFrame:
    """``words, n, root`` as in ``word_roots``, but null where no page gives a root."""
    own = pages.where(~F.col("kata_dasar").isin("", "-")).select(F.col("word").alias("words"), "kata_dasar")
    return vocab.join(own, "words", "left").join(listed_roots(pages), "words", "left") \
        .select("words", "n", F.coalesce("kata_dasar", "listed_root").alias("root"))


def affix_pairs(pages: DataFrame) -> DataFrame:
    """``affixes, support``: the text before and after a word inside its own derived
    words (``struct<prefix, suffix>``), and how many pairs of word and derived word
    show it."""
    derived = pages.where((F.col("word") != "") & (F.col("kata_terbitan") != "-")) \
        .select("word", F.explode(F.array_distinct(F.split("kata_terbitan", ", "))).alias("item")) \
        .where(F.col("item").contains(F.col("word")) & (F.col("item") != F.col("word")))
    word, item, n = F.col("word"), F.col("item"), F.length("word")
    places = F.filter(F.sequence(F.lit(1), F.length(item) - n + 1), lambda i: F.substring(item, i, n) == word)
    around = F.transform(places, lambda i: F.struct(
        F.substring(item, F.lit(1), i - 1).alias("prefix"), F.substring(item, i + n, F.length(item)).alias("suffix")))
    return derived.select(F.explode(around).alias("affixes")).groupBy("affixes").agg(F.count(F.lit(1)).alias("support"))


def inferred_roots(vocab: DataFrame, pages: DataFrame) -> DataFrame:
    """``words, n, root, prefix, suffix, support`` for each word of the vocabulary
    whose root no page gives.

    A dictionary word is its root if some pair of affixes around it gives the word.
    The pair with the most support wins, then the longest root, the smallest root
    and the shortest prefix; without any, the four columns are null. A word is taken
    apart only as far as known affixes are long. Frequent parts and affixes are
    spread over several tasks."""
    open_words = known_roots(vocab, pages).where(F.col("root").isNull()).select("words", "n")
    affixes = affix_pairs(pages)
    longest = affixes.agg(*[F.coalesce(F.max(F.length(f"affixes.{a}")), F.lit(-1)).alias(a) for a in ("prefix", "suffix")])
    n, word = F.length("words"), F.col("words")
    # One row: broadcasting it is bounded.
    starts = open_words.where(n > 0).crossJoin(F.broadcast(longest)).where(F.col("prefix") >= 0) \
        .select("words", "suffix", F.explode(F.sequence(F.lit(0), F.least("prefix", n - 1))).alias("before"))
    parts = starts.select("words", "before", F.explode(F.sequence(F.lit(0), F.least("suffix", n - F.col("before") - 1))).alias("after")) \
        .where("before + after > 0").select(
            "words", F.substring(word, F.col("before") + 1, n - F.col("before") - F.col("after")).alias("root"),
            F.struct(F.substring(word, F.lit(1), F.col("before")).alias("prefix"),
                     F.substring(word, n - F.col("after") + 1, F.col("after")).alias("suffix")).alias("affixes"))
    count = lambda rows, key: rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    with_affixes = salted_join(parts, affixes, "affixes", count(parts, "affixes"), ["words"])
    listed = pages.where((F.col("status") == 200) & (F.col("word") != "")).select(F.col("word").alias("root"))
    fits = salted_join(with_affixes, listed, "root", count(with_affixes, "root"), ["words"])
    best = fits.groupBy("words").agg(F.min_by(
        F.struct("root", "affixes", "support"),
        F.struct(-F.col("support"), -F.length("root"), "root", F.length("affixes.prefix"))).alias("best"))
    return open_words.join(best, "words", "left").select(
        "words", "n", "best.root", "best.affixes.prefix", "best.affixes.suffix", "best.support")


def root_dictionary(tokens: DataFrame, vocab: DataFrame, roots: DataFrame, pages: DataFrame) -> DataFrame:
    """One entry per root: ``root, definition, pos_tags, forms, frequency,
    n_articles``.

    ``forms`` are the corpus words with this root and ``frequency`` is how often
    they occur, so the frequencies add up to the number of tokens. ``pages`` has
    the parsed page of each word. Words are reduced to one row per article before
    they meet their roots, and the frequent ones are spread over several tasks."""
    entries = roots.groupBy("root").agg(
        F.array_sort(F.collect_list("words")).alias("forms"), F.sum("n").alias("frequency"))
    used = tokens.select("doc_id", "words").distinct()
    articles = salted_join(used, roots.select("words", "root"), "words", vocab, ["doc_id"]) \
        .groupBy("root", "doc_id").agg(F.lit(1).alias("one")).groupBy("root").agg(F.count("one").alias("n_articles"))
    page = pages.select(F.col("word").alias("root"), F.struct("definition", "pos_tags").alias("page"))
    definition = F.when(F.col("page").isNull(), NOT_FOUND).otherwise(F.col("page.definition"))
    return entries.join(articles, "root").join(page, "root", "left").select(
        "root", definition.alias("definition"), F.col("page.pos_tags").alias("pos_tags"), "forms", "frequency", "n_articles")
