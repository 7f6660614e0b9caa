"""Remove passages of whole lines that occurred before, within or across documents.

Documents are read as sequences of line ids. Prefix doubling ranks the suffixes
of all sequences together: after each round, equal ranks mean that twice as many
lines from there on are equal, and ranks sort like the lines' ids. Suffixes that
agree on a whole passage form one interval of the suffix array (their common
prefix is at least that long); in each interval the first copy stays and later
ones are deleted. Every repeated run of lines is covered by its shortest
passages of ``min_words`` words from each line on and up to each line.

Suffixes that start with a line found nowhere else drop out at once, so each
round works on repeated text only. Blank lines are neither compared nor removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklex.sources.workspace import Workspace

NEW_LINE = "\n"
WORDS = r"[^\x20\x09-\x0D]+"


def _sequences(docs: DataFrame) -> DataFrame:
    """Each line with a word: its place among them, its words and those before."""
    lines = docs.select("doc", F.posexplode(F.split("text", NEW_LINE, -1)).alias("line", "content")) \
        .select("doc", "line", F.xxhash64("content").alias("id"), F.regexp_count("content", F.lit(WORDS)).cast("long").alias("words")) \
        .where("words > 0").distinct()
    before = Window.partitionBy("doc").orderBy("line")
    return lines.select("*", (F.row_number().over(before) - 1).alias("at"),
                        (F.sum("words").over(before) - F.col("words")).alias("start"))


def _passages(lines: DataFrame, min_words: int) -> DataFrame:
    """``doc, at, n``: the shortest runs of n lines with ``min_words`` words that
    start at, or end with, each line."""
    ahead = Window.partitionBy("doc").orderBy("start").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc").orderBy("stop").rangeBetween(1 - min_words, 0)
    sized = lines.withColumn("stop", F.col("start") + F.col("words")).select(
        "doc", "at",
        F.count(F.lit(1)).over(ahead).alias("n_ahead"), F.sum("words").over(ahead).alias("words_ahead"),
        F.count(F.lit(1)).over(back).alias("n_back"), F.sum("words").over(back).alias("words_back"))
    runs = F.array_compact(F.array(
        F.when(F.col("words_ahead") >= min_words, F.struct(F.col("at").alias("at"), F.col("n_ahead").alias("n"))),
        F.when(F.col("words_back") >= min_words, F.struct((F.col("at") - F.col("n_back") + 1).alias("at"), F.col("n_back").alias("n")))))
    return sized.select("doc", F.inline(F.array_distinct(runs)))


def _ranked(pairs: DataFrame, by: list[str], work: Workspace, name: str) -> DataFrame:
    """``doc, at, rank`` of the rows whose ``by`` values occur more than once;
    ranks sort like these values. Ids grow along the sorted partitions."""
    order = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n") \
        .orderBy(*by).withColumn("new_rank", F.monotonically_increasing_id())
    ranks = work.write(order, f"order_{name}")
    return work.write(pairs.join(ranks, by).select("doc", "at", F.col("new_rank").alias("rank")), f"ranks_{name}")


def repeated_lines(docs: DataFrame, min_words: int, work: Workspace) -> DataFrame:
    """``doc, line``: the lines to delete from ``docs`` (``doc, text``)."""
    lines = work.write(_sequences(docs), "lines")
    ranks = _ranked(lines, ["id"], work, "1")
    # A passage can only repeat if its first line does.
    passages = work.write(_passages(lines, min_words).join(ranks.select("doc", "at"), ["doc", "at"], "left_semi"), "passages")
    longest = passages.agg(F.max("n")).first()[0] or 0
    copies, length = None, 1
    while length <= longest:
        # Two runs of `length` lines, the second shifted to the end, cover a passage.
        due = passages.where(F.col("n").between(length, 2 * length - 1))
        ends = ranks.select("doc", F.col("at").alias("end"), F.col("rank").alias("end_rank"))
        known = due.join(ranks, ["doc", "at"]).withColumn("end", F.col("at") + F.col("n") - length) \
            .join(ends, ["doc", "end"]).select("doc", "at", "n", "rank", "end_rank")
        first = known.groupBy("n", "rank", "end_rank").agg(
            F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
        later = known.join(first, ["n", "rank", "end_rank"]).where(F.struct("doc", "at") > F.col("first")).select("doc", "at", "n")
        later = work.write(later, f"copies_{length}")
        copies = later if copies is None else copies.union(later)
        if 2 * length <= longest:
            shifted = ranks.select("doc", (F.col("at") - length).alias("at"), F.col("rank").alias("next"))
            ranks = _ranked(ranks.join(shifted, ["doc", "at"]), ["rank", "next"], work, str(2 * length))
        length *= 2
    if copies is None:
        return lines.select("doc", "line").limit(0)
    covered = copies.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at")).distinct()
    return covered.join(lines, ["doc", "at"]).select("doc", "line")


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, workspace: Workspace | None = None) -> DataFrame:
    """``docs`` with all columns, without later copies of passages of at least
    ``min_words`` words; ``removed_lines`` (replaced if there is one) lists the
    deleted lines by number, from 0.

    Documents are ordered by ``doc_id``: the copy in the smallest one stays. A
    document whose lines are all copies keeps its row with an empty text, a null
    text stays null. Rows equal in ``doc_id`` and text are edited alike."""
    work = workspace or Workspace(docs.sparkSession)
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_id")).alias("doc")
    found = repeated_lines(docs.select(key, "text").where(F.col("text").isNotNull()), min_words, work)
    removed = work.write(found.groupBy("doc").agg(F.array_sort(F.collect_list("line")).alias("removed_lines")), "removed")
    columns = [c for c in docs.columns if c != "removed_lines"]
    lines = F.split("text", NEW_LINE, -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines"))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")) \
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), NEW_LINE))
    # What to remove grows with the documents, so it isn't left to a broadcast.
    packed = docs.select(key, F.struct(*columns).alias("row"), "text").join(removed.hint("merge"), "doc", "left")
    return packed.select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in columns],
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
