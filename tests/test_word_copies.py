"""Word rows repeated for each occurrence."""

from collections import Counter

from pyspark.sql import functions as F

from sparklex.operators import lexicon as L
from sparklex.operators import tokens as TK


def test_word_rows_are_repeated_without_moving_occurrences(spark):
    words = ["yang"] * 25_001 + ["di"] * 10_000 + ["satu"]
    tokens = spark.createDataFrame([(1, i, w) for i, w in enumerate(words)], "doc_id long, pos int, words string")
    tags = TK.vocabulary(tokens).withColumn("pos_tag", F.explode(F.array(F.lit("a"), F.lit(None))))
    got = L.repeat_per_occurrence(tags)
    joined = L.to_occurrences(tokens, tags, ("pos_tag",)).select("words", "pos_tag")
    assert got.columns == joined.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, joined.collect()))
    assert max(got.groupBy(F.spark_partition_id()).count().toDF("p", "n").agg(F.max("n")).first()) < 50_000
