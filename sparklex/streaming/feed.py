"""Stream exported dictionary rows into the property graph and the record store.

The feed is a folder of headed TSV files read with an all-string schema. Each
micro-batch is merged through ``foreachBatch`` into replay-safe batch logs
(see ``logs``):

* graph: per batch, the last properties of each vertex (with the order of the
  row that set them) and the distinct edges; the graph is the log compacted by
  ``max_by`` over that order and by ``distinct``. Stream and batch agree
  whatever the micro-batch boundaries.
* records: per batch, the first rows of words and the first rows of their tags as
  far as they are new or earlier than those seen before, keys for the new words
  (numbered after the largest key so far, in order of first row), and the upserted
  records of the words the batch touched. The fields of a record are the same in
  whatever order files land. A key, once given, is never changed by a later batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklex.operators import graph as G
from sparklex.operators import keys as K
from sparklex.sources.files import NULL_MARKER
from sparklex.sources.tables import LEXICON_FEED
from sparklex.sources.workspace import Workspace
from sparklex.streaming.logs import BatchLog, run_available

FEED_STRINGS = T.StructType([T.StructField(f.name, T.StringType()) for f in LEXICON_FEED.fields])


def read_feed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream headed TSV feed files (all columns strings), oldest file first."""
    reader = spark.readStream.schema(FEED_STRINGS).option("header", True).option("sep", "\t") \
        .option("escape", "\\").option("multiLine", True).option("nullValue", NULL_MARKER) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def typed_feed(rows: DataFrame) -> DataFrame:
    """Give the order columns their types; lexicon fields stay strings."""
    return rows.withColumn("line_no", F.col("line_no").cast("int")) \
        .withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz")) \
        .withColumn("exported_at", F.col("exported_at").cast("timestamp_ntz"))


S = T.StringType()
ORDER_TYPE = T.StructType([T.StructField("arrived_at", T.TimestampNTZType()),
                           T.StructField("file_name", S), T.StructField("line_no", T.IntegerType())])
PROPS = T.MapType(S, S)


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


VERTEX_LOG = _fields(("label", S), ("value", S), ("properties", PROPS), ("_order", ORDER_TYPE))
EDGE_LOG = _fields(("src_label", S), ("src", S), ("rel", S), ("dst_label", S), ("dst", S))


class GraphSink:
    """Vertex and edge tables kept as batch logs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.vertex_log = BatchLog(spark, f"{root}/vertices", VERTEX_LOG)
        self.edge_log = BatchLog(spark, f"{root}/edges", EDGE_LOG)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        rows = typed_feed(batch)
        cands = G.vertex_candidates(rows)
        last = cands.groupBy("label", "value").agg(
            F.max_by("properties", "_order").alias("properties"), F.max("_order").alias("_order"))
        self.vertex_log.write(last, batch_id)
        self.edge_log.write(G.edges(rows), batch_id)

    def compact(self, through: int) -> None:
        """Snapshot the graph as of committed batch ``through`` so later reads
        skip the older deltas."""
        self.vertex_log.compact(lambda df: df.groupBy("label", "value").agg(
            F.max_by("properties", "_order").alias("properties"), F.max("_order").alias("_order")), through)
        self.edge_log.compact(lambda df: df.drop("batch_id").distinct(), through)

    def vertices(self) -> DataFrame:
        return self.vertex_log.read().groupBy("label", "value").agg(
            F.max_by("properties", "_order").alias("properties"))

    def edges(self) -> DataFrame:
        return self.edge_log.read().drop("batch_id").distinct()

    def graph(self) -> DataFrame:
        """Vertices and edges as one table: ``kind, src_label, src, rel,
        dst_label, dst, properties``."""
        null = F.lit(None).cast("string")
        v = self.vertices().select(
            F.lit("vertex").alias("kind"), F.col("label").alias("src_label"),
            F.col("value").alias("src"), null.alias("rel"), null.alias("dst_label"),
            null.alias("dst"), "properties")
        e = self.edges().select(
            F.lit("edge").alias("kind"), "src_label", "src", "rel", "dst_label", "dst",
            F.lit(None).cast("map<string,string>").alias("properties"))
        return v.unionByName(e)


FIRSTS_LOG = _fields(("words", S), *[(f.name, f.dataType) for f in ORDER_TYPE.fields],
                     *[(c, S) for c in K.LEXICON_COLUMNS if c != "words"])
TAGS_LOG = _fields(("words", S), ("pos_tag", S), ("first", ORDER_TYPE))
KEYS_LOG = _fields(("words", S), ("seq", T.LongType()), ("key", S))
RECORDS_LOG = _fields(("key", S), ("words", S), ("fields", PROPS))


def _earlier(found: DataFrame, seen: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """The rows of ``found`` whose keys aren't in ``seen``, or only with a later ``order``."""
    known = seen.groupBy(*keys).agg(F.min(order).alias("_known")).hint("merge")
    return found.join(known, keys, "left").where(F.col("_known").isNull() | (order < F.col("_known"))).select(*found.columns)


class RecordSink:
    """Word keys and key-value records kept as batch logs under ``root``."""

    def __init__(self, spark: SparkSession, root: str, existing_keys: DataFrame):
        self.spark = spark
        self.root = root
        self.existing = existing_keys.select("words", "seq", "key")
        self.firsts = BatchLog(spark, f"{root}/first_rows", FIRSTS_LOG)
        self.tags = BatchLog(spark, f"{root}/tags", TAGS_LOG)
        self.keys = BatchLog(spark, f"{root}/keys", KEYS_LOG)
        self.records_log = BatchLog(spark, f"{root}/records", RECORDS_LOG)

    def known_keys(self, before: int | None = None) -> DataFrame:
        return self.existing.unionByName(self.keys.read(before).drop("batch_id"))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch; a replay of ``batch_id`` rewrites the same deltas.

        Only first rows of new words and new (word, tag) pairs are logged, and
        those that a late file brings although they come before the known ones.
        So both logs grow with the state and late files, not with the history.
        Words, keys and tags grow with the feed, so no join may broadcast them.
        """
        rows = K.loadable(typed_feed(batch))
        seen = self.firsts.read(before=batch_id)
        self.firsts.write(_earlier(K.first_rows(rows), seen, ["words"], F.struct(*K.FEED_ORDER)), batch_id)
        seen_tags = self.tags.read(before=batch_id)
        self.tags.write(_earlier(K.first_seen_tags(rows), seen_tags, ["words", "pos_tag"], F.col("first")), batch_id)
        ws = Workspace(self.spark, root=f"{self.root}/scratch", name=f"batch-{batch_id}")
        known = self.known_keys(before=batch_id)
        keyed = K.assign_keys(self.firsts.read(before=batch_id + 1).where(F.col("batch_id") == batch_id)
                              .select("words", *K.FEED_ORDER), known, K.FEED_ORDER, ws)
        self.keys.write(keyed.where("is_new"), batch_id)
        touched = rows.select("words").distinct().hint("merge")
        all_firsts = K.first_rows(self.firsts.read(before=batch_id + 1).drop("batch_id")
                                  .join(touched, "words", "left_semi"))
        all_tags = self.tags.read(before=batch_id + 1).drop("batch_id").join(touched, "words", "left_semi")
        tags = all_tags.groupBy("words", "pos_tag").agg(F.min("first").alias("first"))
        recs = K.records(all_firsts, K.merged_tags(tags))
        keys = self.known_keys(before=batch_id + 1).join(touched, "words", "left_semi")
        self.records_log.write(recs.join(keys.hint("merge"), "words").select("key", "words", "fields"), batch_id)

    def compact(self, through: int) -> None:
        """Snapshot the current records as of committed batch ``through``."""
        latest = F.max_by(F.struct("key", "fields"), "batch_id").alias("r")
        self.records_log.compact(lambda df: df.groupBy("words").agg(latest).select(
            F.col("r.key").alias("key"), "words", F.col("r.fields").alias("fields")), through)

    def records(self) -> DataFrame:
        """The current record of every word: its latest upsert."""
        latest = F.max_by(F.struct("key", "fields"), "batch_id").alias("r")
        return self.records_log.read().groupBy("words").agg(latest).select(
            F.col("r.key").alias("key"), "words", F.col("r.fields").alias("fields"))

    def key_map(self) -> DataFrame:
        return self.known_keys()


def run_feed(stream: DataFrame, merge, checkpoint: str, trigger: dict | None = None,
             name: str | None = None):
    """Run ``merge(batch_df, batch_id)`` for every micro-batch of ``stream``.

    The default trigger processes everything available and stops; pass e.g.
    ``{"processingTime": "1 minute"}`` to keep running.
    """
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if trigger and "availableNow" not in trigger:
        return writer.start()
    return run_available(writer)
