"""Enrich the corpus vocabulary into the lexicon and fan it back out.

Every field of the lexicon except the part-of-speech frequency band is a
function of the word alone, so all enrichment happens on the vocabulary
``(words, n)``: one join to the parsed dictionary pages and one model pass.
The band of a tag depends on how many tagged occurrences it has, which is the
sum of ``n`` over the words carrying it, so it is also computed at word grain.
Only the final step joins the word-level table back to the occurrences; that
join is skewed (a handful of words hold a large share of all tokens), so the
few frequent words are salted across several join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklex.operators.dictionary import variation_count

NOT_FOUND = "Definition not found"
NO_TAG = "-"


def word_length(words: Column) -> Column:
    """Length in characters (Unicode code points)."""
    return F.char_length(words).cast("int")


def length_category(n: Column) -> Column:
    """Up to 4 is ``short``, 5-8 ``medium``, anything else (null too) ``long``."""
    return (F.when(n <= 4, F.lit("short")).when(n <= 8, F.lit("medium"))
            .otherwise(F.lit("long")))


def word_table(vocab: DataFrame, pages_by_word: DataFrame, sentiment: DataFrame | None = None) -> DataFrame:
    """Every lexicon field of each vocabulary word.

    ``vocab`` is ``(words, n)``; ``pages_by_word`` the latest parsed page per
    word (``word, status, definition, pos_tags, kata_dasar, kata_terbitan``);
    ``sentiment`` is ``(words, sentiment)``. Output columns: ``words, n,
    lookup_definition`` (as first attached), ``definition`` (``-`` when null or
    empty), ``pos_tags`` (``['-']`` when none), ``kata_dasar, kata_terbitan,
    num_variations, word_length, length_category[, sentiment]``.
    """
    pages = pages_by_word.select(
        F.col("word").alias("words"), F.lit(True).alias("_has_page"), "definition",
        "pos_tags", "kata_dasar", "kata_terbitan",
    )
    joined = vocab.join(pages, "words", "left")
    has_page = F.coalesce(F.col("_has_page"), F.lit(False))
    lookup_def = F.when(has_page, F.col("definition")).otherwise(F.lit(NOT_FOUND))
    defn = F.when(lookup_def.isNull() | (lookup_def == ""), F.lit("-")).otherwise(lookup_def)
    tags = F.when(F.coalesce(F.size("pos_tags"), F.lit(0)) > 0, F.col("pos_tags")) \
        .otherwise(F.array(F.lit(NO_TAG)))
    kd = F.when(has_page, F.col("kata_dasar")).otherwise(F.lit("-"))
    kt = F.when(has_page, F.col("kata_terbitan")).otherwise(F.lit("-"))
    out = joined.select(
        "words", "n", lookup_def.alias("lookup_definition"), defn.alias("definition"),
        tags.alias("pos_tags"), kd.alias("kata_dasar"), kt.alias("kata_terbitan"),
        variation_count(kt).alias("num_variations"),
        word_length(F.col("words")).alias("word_length"),
    ).withColumn("length_category", length_category(F.col("word_length")))
    if sentiment is not None:
        out = out.join(sentiment, "words", "left")
    return out


def frequency_bands(tag_counts: DataFrame) -> DataFrame:
    """``(pos_tag, n, freq_of_use)`` from ``(pos_tag, n)``.

    Tag ``-`` gets ``-`` and takes no part in the extremes; among the other tags
    the largest count is ``High``, the smallest ``Low``, the rest ``Moderate``,
    and all are ``High`` when largest equals smallest.
    """
    real = tag_counts.where(F.col("pos_tag") != NO_TAG)
    extremes = real.agg(F.max("n").alias("_hi"), F.min("n").alias("_lo"))
    band = (F.when(F.col("pos_tag") == NO_TAG, F.lit("-"))
            .when(F.col("n") == F.col("_hi"), F.lit("High"))
            .when(F.col("n") == F.col("_lo"), F.lit("Low"))
            .otherwise(F.lit("Moderate")))
    # extremes is a single row, so broadcasting it is bounded.
    return tag_counts.crossJoin(F.broadcast(extremes)).select(
        "pos_tag", "n", band.alias("freq_of_use"))


def word_tag_table(words: DataFrame) -> DataFrame:
    """One row per (word, tag) with the tag's frequency band.

    ``n`` stays the word's occurrence count, so every (word, tag) row stands for
    ``n`` tagged occurrences.
    """
    exploded = words.select("*", F.explode("pos_tags").alias("pos_tag")).drop("pos_tags")
    counts = exploded.groupBy("pos_tag").agg(F.sum("n").alias("n"))
    bands = frequency_bands(counts).select("pos_tag", "freq_of_use")
    return exploded.join(bands, "pos_tag", "left")


HOT_SHARE = 0.001
SHARES_PER_SCAN = 8


def hot_keys(counts: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """``key, salts`` for keys holding more than ``share`` of all rows; ``counts``
    has the rows ``n`` of each key.

    There are fewer than ``1 / share`` such keys, so the table is small by
    construction and safe to broadcast. A key gets one salt per ``share`` of
    the rows it holds.
    """
    total = counts.agg(F.sum("n").alias("_total"))
    # one-row table: broadcasting it is bounded.
    return counts.crossJoin(F.broadcast(total)) \
        .where(F.col("n") > F.col("_total") * share) \
        .select(key, F.ceil(F.col("n") / (F.col("_total") * share)).cast("int").alias("salts"))


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, counts: DataFrame, spread_by,
                shares: int | None = None) -> DataFrame:
    """Inner join on ``key`` in which no task receives all rows of one key.

    The rows of frequent keys (by ``counts``: ``key, n``) are spread over
    several join keys by a hash of their columns ``spread_by``, and what
    ``lookup`` has for such a key is repeated for each. With ``shares``, the join
    has at least that many tasks; else Spark chooses by the bytes.
    """
    hot = F.broadcast(hot_keys(counts, key))
    salted_rows = rows.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(*spread_by), F.col("salts")).cast("int")))
    salted_lookup = lookup.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("salts").isNull(), F.array(F.lit(0)))
                           .otherwise(F.sequence(F.lit(0), F.col("salts") - 1)))).withColumnRenamed(key, "_key")
    # Both sides are sorted by one number, which is much faster than by text.
    # Different keys with the same number are told apart by their order.
    number = lambda c: F.xxhash64(c, "_salt").alias("_number")
    fields = [c for c in lookup.columns if c != key]
    left = salted_rows.select(number(key), *rows.columns)
    right = salted_lookup.select(number("_key").alias("_key_number"), "_key", *[F.col(c).alias(f"_of_{c}") for c in fields])
    if shares:
        left, right = left.repartition(shares, "_number"), right.repartition(shares, "_key_number")
    same = (F.col("_number") == F.col("_key_number")) & (F.col(key) <= F.col("_key")) & (F.col(key) >= F.col("_key"))
    return left.join(right, same).select(
        key, *[c for c in rows.columns if c != key], *[F.col(f"_of_{c}").alias(c) for c in fields])


def to_occurrences(tokens: DataFrame, word_level: DataFrame, columns,
                   vocab: DataFrame | None = None) -> DataFrame:
    """Join word-level fields back to every occurrence ``(doc_id, pos, words)``.

    With ``vocab`` (``words, n``), the occurrences of frequent words are spread
    over several join tasks. There are several such tasks for each that reads
    ``tokens``, a written table: rows grow by this join, and each task sorts fewer
    of them at a time.
    """
    cols = [c for c in columns if c not in ("doc_id", "pos", "words")]
    words = word_level.select("words", *cols)
    if vocab is None:
        return tokens.join(words, "words", "inner").select("doc_id", "pos", "words", *cols)
    shares = SHARES_PER_SCAN * max(tokens.rdd.getNumPartitions(), 1)
    return salted_join(tokens, words, "words", vocab, ["doc_id", "pos"], shares) \
        .select("doc_id", "pos", "words", *cols)


COPIES_AT_ONCE = 10_000


def repeat_per_occurrence(word_level: DataFrame) -> DataFrame:
    """Each row of ``word_level`` as often as its word occurs (``n``), without ``n``.

    These are the rows of ``to_occurrences`` but for ``doc_id`` and ``pos``. Where
    nobody asks for the places, no occurrence has to be moved or sorted. The
    copies of a frequent word are made by several tasks.
    """
    fields = [c for c in word_level.columns if c != "n"]
    made = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(COPIES_AT_ONCE))).alias("_made")
    # A fixed number of tasks: by their size before they are copied, all rows would go to one.
    shares = word_level.where(F.col("n") > 0).select("*", made) \
        .repartition(2 * word_level.sparkSession.sparkContext.defaultParallelism)
    copies = F.least(F.col("n") - F.col("_made"), F.lit(COPIES_AT_ONCE)).cast("int")
    return shares.select(*fields, F.explode(F.array_repeat(F.lit(True), copies)).alias("_copy")).drop("_copy")


DEFINITION_COLUMNS = ("doc_id", "pos", "words", "definition")
TAG_COLUMNS = ("doc_id", "pos", "words", "definition", "pos_tag", "freq_of_use")
MORPHOLOGY_COLUMNS = TAG_COLUMNS + ("kata_dasar", "kata_terbitan", "num_variations")
LENGTH_COLUMNS = MORPHOLOGY_COLUMNS + ("word_length", "length_category")
SENTIMENT_COLUMNS = LENGTH_COLUMNS + ("sentiment",)
LEXICON_COLUMNS = SENTIMENT_COLUMNS[2:]


def attach_definitions(tokens: DataFrame, words: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    return to_occurrences(
        tokens, words.withColumnRenamed("definition", "_d")
        .withColumnRenamed("lookup_definition", "definition"),
        DEFINITION_COLUMNS, vocab)


def sort_longest_first(df: DataFrame) -> DataFrame:
    """Order by word length descending, then word; the occurrence keys break
    remaining ties so that range partitioning can split a frequent word."""
    keys = [F.desc("word_length"), F.asc("words")]
    keys += [F.asc(c) for c in ("doc_id", "pos", "pos_tag") if c in df.columns]
    return df.orderBy(*keys)


def with_rank(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already limited result 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
