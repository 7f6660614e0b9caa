"""Jobs that run the corpus operators over the ``documents`` table.

Each takes the session and the folder that holds the tables as Parquet. Where
documents are held out, they are chosen by a checksum of their id, and models
learn from the others only. Tokenizers are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklex.llm import (alignment, bpe, fingerprints, katz, language, linededup, packing, phrases, quality, rules, sharding,
                          simhash, toxicity)
from sparklex.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
TOXIC_THRESHOLD = 0.5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is in one of ``parts`` equal parts by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as checksums."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    return documents(spark, data_dir).select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("found")).select("doc_id", "found.*")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", held_out(5, 0).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language.predict(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-edited version of it, to show
    how they tell an edited copy from an unrelated text."""
    docs = fingerprints.with_next_text(documents(spark, data_dir))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("next_text").substr(F.lit(1), half))
    sketched = docs.select("doc_id", "text", "next_text", edited.alias("edited")).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint("text").alias("fingerprint"), fingerprints.fingerprint("edited").alias("edited_fingerprint"),
        fingerprints.fingerprint("next_text").alias("next_fingerprint"))
    return sketched.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                           fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                           fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sharded = sharding.shard_by_bytes(documents(spark, data_dir), 16, size)
    return sharded.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures behind the quality rules and their verdict, for every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    ordered = rules.ranked(docs)
    measured = docs.select("doc_id", rules.measures("text").alias("m"), rules.passes(F.col("text"), ordered).alias("passes")) \
        .select("doc_id", "m.*", "passes")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select("doc_id", *rules.MEASURES, failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return pack_texts(documents(spark, data_dir))


def pack_texts(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return packing.pack(packing.pieces(docs, f.read(), capacity), capacity)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(documents(spark, data_dir)) \
        .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model | None:
    """Learn from the labels of three quarters of the documents."""
    return quality.train(docs, labels.where(~held_out(4, 2)))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = documents(spark, data_dir)
    model = train_quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), quality.score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 50 words or more that occurred before."""
    return linededup.remove_repeated_lines(documents(spark, data_dir))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scores = katz.score(docs, ~held_out(7, 2))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.best_phrases(documents(spark, data_dir))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f, open(tokenizer_file("piece_bpe_32k.model"), "rb") as g:
        return alignment.alignment(documents(spark, data_dir), f.read(), g.read())


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    model = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(5, 0)))
    return docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity.score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_THRESHOLD).cast("int"))
