"""Read and write the article message topic.

The topic is Kafka in production (``read_kafka``/``kafka_options``; needs the
Spark Kafka connector on the cluster) or a folder of Parquet files with the
same columns (``topic, kafka_partition, kafka_offset, ts, value``), which the
file stream source reads exactly once per file with offsets tracked in the
query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklex.functions.text import clean_text
from sparklex.operators import messages as M
from sparklex.operators import tokens as TK
from sparklex.sources.tables import BROKER_MESSAGES


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic messages from Parquet files under ``path`` (folder or glob)."""
    reader = spark.readStream.schema(BROKER_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"), "value")


def utf8_text(value: Column) -> Column:
    """Decode UTF-8 bytes; each invalid sequence becomes U+FFFD.

    (``decode`` raises on malformed input under Spark 4 defaults; the cast
    keeps the bytes and ``make_valid_utf8`` repairs them.)
    """
    return F.make_valid_utf8(value.cast("string"))


def decoded(messages: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, ts, text`` for every message."""
    return messages.select("kafka_partition", "kafka_offset", "ts", utf8_text(F.col("value")).alias("text"))


def message_tokens(decoded_messages: DataFrame) -> DataFrame:
    """Word occurrences of each message, tokenized like landed articles."""
    body = clean_text(M.message_body(F.col("text")))
    cleaned = decoded_messages.where(F.col("text").isNotNull()).select(
        "kafka_partition", "kafka_offset", body.alias("text"))
    return TK.explode_words(cleaned, keys=("kafka_partition", "kafka_offset"))


def to_messages(articles: DataFrame) -> DataFrame:
    """``doc_id, value``: the UTF-8 message of each article row (no end marker)."""
    msg = M.message_text(F.col("doc_id"), F.col("article"))
    return articles.where(F.col("article").isNotNull()).select(
        "doc_id", msg.alias("message")).where(F.col("message") != M.END_MARKER) \
        .select("doc_id", F.col("message").cast("binary").alias("value"))


def publish_kafka(messages: DataFrame, servers: str, topic: str, checkpoint: str, trigger: dict | None = None):
    """Publish ``doc_id, value`` messages to a Kafka topic (key = doc_id).

    Needs the Spark Kafka connector on the cluster; works for batch and
    streaming DataFrames (a stream needs ``checkpoint``).
    """
    out = messages.select(F.col("doc_id").cast("string").alias("key"), "value")
    if not out.isStreaming:
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return None
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
