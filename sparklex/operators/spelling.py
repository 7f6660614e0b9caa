"""Find the dictionary words that a word may be a misspelling of.

Two words at an edit distance of d or less become equal once up to d characters
are deleted from each. Every word is therefore listed under all of its shortened
forms, and an equality join brings possible neighbours together; the exact distance
decides. Long words have too many shortened forms. They are cut into three pieces
instead, one of which two edits must leave whole, at most two places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_EDITS = 2
SHORT = 5  # words of up to so many characters may differ by one edit only
LONG = 24  # words of more characters are compared by pieces


def allowed_edits(word: Column) -> Column:
    return F.when(F.length(word) > SHORT, MOST_EDITS).otherwise(1)


def _without(word: Column, i: Column) -> Column:
    """``word`` without its ``i``-th character, counted from 1."""
    return F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))


def _up_to(start, end: Column) -> Column:
    """The numbers from ``start`` to ``end``, none if ``end`` is smaller."""
    return F.when(end >= start, F.sequence(F.lit(start) if isinstance(start, int) else start, end)) \
        .otherwise(F.array().cast("array<int>"))


def shortened(word: Column, edits: int) -> Column:
    """The different forms of ``word`` with at most ``edits`` (1 or 2) characters less."""
    n = F.length(word)
    forms = F.concat(F.array(word), F.transform(_up_to(1, n), lambda i: _without(word, i)))
    if edits == 2:
        forms = F.concat(forms, F.flatten(F.transform(_up_to(1, n - 1), lambda i: F.transform(
            _up_to(i, n - 1), lambda j: _without(_without(word, i), j)))))
    return F.array_distinct(F.transform(forms, lambda form: F.concat(F.lit(f"{edits} "), form)))


def _piece(word: Column, length: Column, i: int, shift: Column) -> Column:
    """Where the ``i``-th third of a word of ``length`` characters would be in
    ``word``, moved by ``shift`` places, with what it belongs to."""
    start = F.floor(length * i / 3).cast("int")
    size = F.floor(length * (i + 1) / 3).cast("int") - start
    return F.concat_ws(" ", F.lit("piece"), length, F.lit(i), F.substring(word, start + shift + 1, size))


def keys_of_listed(word: Column) -> Column:
    """What a dictionary word is found by."""
    n, none = F.length(word), F.array().cast("array<string>")
    return F.concat(
        F.when(n <= SHORT + 1, shortened(word, 1)).otherwise(none),
        F.when((n > SHORT - MOST_EDITS) & (n <= LONG + MOST_EDITS), shortened(word, 2)).otherwise(none),
        F.when(n > LONG - MOST_EDITS, F.array(*[_piece(word, n, i, F.lit(0)) for i in range(3)])).otherwise(none))


def keys_of_unlisted(word: Column) -> Column:
    """What the dictionary words near a word are looked up by."""
    n = F.length(word)
    places = range(-MOST_EDITS, MOST_EDITS + 1)
    pieces = F.array_distinct(F.array(*[
        _piece(word, n + longer, i, F.lit(shift)) for longer in places for i in range(3) for shift in places]))
    return F.when(n <= SHORT, shortened(word, 1)).when(n <= LONG, shortened(word, 2)).otherwise(pieces)


def suggestions(unlisted: DataFrame, listed: DataFrame, vocab: DataFrame) -> DataFrame:
    """``words, suggestion, distance, frequency, rank`` for the words in ``unlisted``.

    Suggestions are all words of ``listed`` at the smallest distance that any has,
    if that is at most 1, or 2 for a word of more than ``SHORT`` characters. They
    are ranked by how often the corpus uses them (``vocab``: ``words, n``)."""
    wanted = unlisted.select("words", F.explode(keys_of_unlisted(F.col("words"))).alias("key"))
    found = listed.where(F.col("words") != "").select(
        F.col("words").alias("suggestion"), F.explode(keys_of_listed(F.col("words"))).alias("key"))
    near = wanted.join(found, "key").select("words", "suggestion", F.levenshtein("words", "suggestion", MOST_EDITS).alias("distance")) \
        .where((F.col("distance") >= 0) & (F.col("distance") <= allowed_edits(F.col("words")))).distinct()
    closest = near.withColumn("least", F.min("distance").over(Window.partitionBy("words"))).where("distance = least")
    used = closest.join(vocab.select(F.col("words").alias("suggestion"), "n"), "suggestion", "left") \
        .withColumn("frequency", F.coalesce("n", F.lit(0)).cast("long"))
    rank = F.row_number().over(Window.partitionBy("words").orderBy(F.desc("frequency"), "suggestion"))
    return used.select("words", "suggestion", "distance", "frequency", rank.alias("rank"))
