"""Validate exported dictionary rows before they are loaded.

A row cannot be loaded when it has no word, or when ``num_variations`` or
``word_length`` holds something other than ``-`` or a plain decimal integer.
Failing rows go to a quarantine table with the first failing check; the rest
pass on unchanged. Both are plain filters over the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bad_int(c: Column) -> Column:
    return c.isNotNull() & (c != "-") & ~c.rlike(r"\A[0-9]+\z")


def failure_reason(df: DataFrame) -> Column:
    w = F.col("words")
    return (F.when(w.isNull() | (w == ""), F.lit("no_word"))
            .when(_bad_int(F.col("num_variations")), F.lit("bad_num_variations"))
            .when(_bad_int(F.col("word_length")), F.lit("bad_word_length")))


def quarantine(feed: DataFrame) -> DataFrame:
    """``file_name, line_no, reason`` of every failing row."""
    return feed.select("file_name", "line_no", failure_reason(feed).alias("reason")) \
        .where(F.col("reason").isNotNull())


def passing(feed: DataFrame) -> DataFrame:
    """The rows that pass every check, unchanged."""
    return feed.where(failure_reason(feed).isNull())
