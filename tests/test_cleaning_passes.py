"""Cleaning in few passes gives what one rule at a time gives."""

import random

from pyspark.sql import functions as F

from sparklex.functions import text as T
from sparklex.operators import tokens as TK
from sparklex.sources.tables import deal_out


def one_rule_at_a_time(c, lower):
    """The first five cleaning rules, each as a pass of its own."""
    c = F.regexp_replace(c, "[0-9]", " ")
    c = F.lower(c) if lower else c
    word = r"\p{L}\p{M}\p{Nd}_"
    c = F.regexp_replace(c, f"(?<![{word}])[A-Za-z0-9_](?![{word}])", " ")
    c = F.regexp_replace(c, r"\([^)]*\)", " ")
    c = F.regexp_replace(c, "[" + "".join("\\" + x for x in T.DEFAULT_DELIMITERS) + "]", " ")
    c = T.fuse_prefix(T.blank_loose_delimiters(c))
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def test_cleaning_equals_one_rule_at_a_time(spark):
    # Random texts, made up for the test from characters that the rules treat differently.
    pick = random.Random(7)
    parts = list("aAbkKeE-_ 09('),.\n\t\r’“)(²é١") + ["ke-", "K", "İ", "\U0001d49c", "́", "Σ", "\x0b", "\x85", " "]
    texts = [("".join(pick.choices(parts, k=pick.randrange(25))),) for _ in range(20_000)]
    df = spark.createDataFrame(texts, "t string")
    for lower in (True, False):
        differ = df.where(T.clean_text(F.col("t"), lower=lower) != one_rule_at_a_time(F.col("t"), lower))
        assert differ.collect() == []


def test_cleaning_takes_few_passes(spark):
    cleaned = spark.createDataFrame([("a",)], "t string").select(T.clean_text(F.col("t")).alias("c"))
    assert cleaned._jdf.queryExecution().analyzed().toString().count("regexp_replace(") <= 5


def test_plain_words_are_left_alone(spark):
    df = spark.createDataFrame([("-Ini (satu\ndua) e-mel, ke-dua\tmana-mana covid-",)], "t string")
    cleaned = df.select(T.clean_text(F.col("t")).alias("c"))
    assert cleaned.first().c == "ini -mel kedua mana-mana covid"
    # One pass goes over the whole text, the others over its pieces.
    assert "transform(split(regexp_replace(lower(t#" in cleaned._jdf.queryExecution().analyzed().toString()


def test_articles_are_dealt_out_evenly(spark):
    articles = spark.range(2000, numPartitions=1).selectExpr("id AS doc_id", "repeat('kata ', 50) AS article")
    cores = spark.sparkContext.defaultParallelism
    sizes = [r["count"] for r in TK.distinct_documents(deal_out(articles, "doc_id"))
             .groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 * cores and max(sizes) < 2 * 2000 / len(sizes)
