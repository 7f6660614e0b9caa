"""Structured Streaming jobs of the lexicon workload.

Every job checkpoints its progress under the run's workspace, so a restart
with the same checkpoint neither skips nor repeats input. The functions that
take ``(spark, data_dir)`` read the topic, article and feed tables of
``data_dir`` as file streams; ``*_from_feed`` read TSV files as they land.
By default a job processes everything available and stops (``availableNow``);
pass a trigger to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklex.sources.tables import LEXICON_FEED, NEWS_ARTICLES, read_table, table_path
from sparklex.sources.workspace import Workspace
from sparklex.streaming import topic as TP
from sparklex.streaming.feed import GraphSink, RecordSink, read_feed_files, run_feed
from sparklex.streaming.logs import BatchLog, run_available


def stream_glob(data_dir: str, name: str) -> str:
    """A file-stream path for one table file (a glob, since the file stream
    source lists folders or globs)."""
    return table_path(data_dir, name) + "*"


def _to_table(stream: DataFrame, ws: Workspace, name: str, trigger: dict | None = None) -> DataFrame:
    """Append a stream to a Parquet table (exactly once via the file sink log)."""
    writer = (stream.writeStream.format("parquet").option("path", ws.path(name))
              .option("checkpointLocation", ws.path(f"checkpoints/{name}"))
              .trigger(**(trigger or {"availableNow": True})))
    if trigger and "availableNow" not in trigger:
        return writer.start()
    run_available(writer)
    return stream.sparkSession.read.parquet(ws.path(name))


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.read_topic_files(spark, stream_glob(data_dir, "broker_messages"))


def consume_article_messages(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Every message of the topic, decoded to text (re-sent copies included)."""
    ws = workspace or Workspace(spark)
    return _to_table(TP.decoded(topic_stream(spark, data_dir)), ws, "messages_text")


def stream_message_tokens(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Word occurrences of every message, tokenized as it arrives."""
    ws = workspace or Workspace(spark)
    tokens = TP.message_tokens(TP.decoded(topic_stream(spark, data_dir)))
    return _to_table(tokens, ws, "message_tokens")


WORD_COUNTS_LOG = T.StructType([T.StructField("words", T.StringType()),
                                T.StructField("frequency", T.LongType())])


def stream_word_counts(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Running word frequencies over the topic.

    Counts are Spark-held streaming state; each micro-batch's updated counts go
    to a replay-safe log, and the current table is the latest count per word.
    """
    ws = workspace or Workspace(spark)
    tokens = TP.message_tokens(TP.decoded(topic_stream(spark, data_dir)))
    counts = tokens.groupBy("words").agg(F.count(F.lit(1)).alias("frequency"))
    log = BatchLog(spark, ws.path("word_counts"), WORD_COUNTS_LOG)
    writer = (counts.writeStream.outputMode("update").foreachBatch(lambda df, i: log.write(df, i))
              .option("checkpointLocation", ws.path("checkpoints/word_counts"))
              .trigger(availableNow=True))
    run_available(writer)
    return log.read().groupBy("words").agg(F.max_by("frequency", "batch_id").alias("frequency"))


def publish_article_messages(spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                             stream: bool = True) -> DataFrame:
    """Publish one message per distinct article to the topic folder.

    As a stream, copies of an article are dropped however late they land: the
    state holds the ids published so far, one number per article (use the
    RocksDB state store for large topics). The file sink's commit log makes the
    publish exactly once across restarts. Returns the published messages read
    back: ``doc_id, value``.
    """
    ws = workspace or Workspace(spark)
    if stream:
        arts = spark.readStream.schema(NEWS_ARTICLES).parquet(stream_glob(data_dir, "news_articles")) \
            .dropDuplicates(["doc_id"])
        return _to_table(TP.to_messages(arts), ws, "article_topic")
    arts = read_table(spark, data_dir, "news_articles").dropDuplicates(["doc_id"])
    TP.to_messages(arts).write.mode("overwrite").parquet(ws.path("article_topic"))
    return spark.read.parquet(ws.path("article_topic"))


def feed_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table as a stream, all columns strings like in the feed's files.
    Everything available is one micro-batch, so its files may be in any order."""
    rows = spark.readStream.schema(LEXICON_FEED).parquet(stream_glob(data_dir, "lexicon_feed"))
    return rows.select(*[F.col(c).cast("string") for c in LEXICON_FEED.names])


def _merge_graph(rows: DataFrame, ws: Workspace, trigger: dict | None = None) -> DataFrame:
    sink = GraphSink(rows.sparkSession, ws.path("graph"))
    run_feed(rows, sink.merge, ws.path("checkpoints/graph"), trigger)
    return sink.graph()


def _merge_records(rows: DataFrame, word_keys: DataFrame, ws: Workspace, trigger: dict | None = None) -> DataFrame:
    sink = RecordSink(rows.sparkSession, ws.path("records"), word_keys)
    run_feed(rows, sink.merge, ws.path("checkpoints/records"), trigger)
    return sink.records()


def stream_lexicon_graph(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The property graph that the feed table adds up to, merged as a stream."""
    return _merge_graph(feed_table_stream(spark, data_dir), workspace or Workspace(spark))


def stream_word_records_upsert(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The current record of every word in the feed table, upserted as a stream."""
    keys = read_table(spark, data_dir, "word_keys")
    return _merge_records(feed_table_stream(spark, data_dir), keys, workspace or Workspace(spark))


def lexicon_graph_from_feed(spark: SparkSession, feed_path: str, workspace: Workspace | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Merge a stream of feed TSV files into the property graph; returns the
    graph as ``kind, src_label, src, rel, dst_label, dst, properties``."""
    return _merge_graph(read_feed_files(spark, feed_path), workspace or Workspace(spark), trigger)


def word_records_from_feed(spark: SparkSession, feed_path: str, word_keys: DataFrame,
                           workspace: Workspace | None = None, trigger: dict | None = None) -> DataFrame:
    """Upsert per-word key-value records from a stream of feed TSV files;
    returns the current ``key, words, fields``."""
    return _merge_records(read_feed_files(spark, feed_path), word_keys, workspace or Workspace(spark), trigger)
