"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents
that its predecessor kept and the folder with the other tables; all but the
last return the columns of ``documents``. ``run`` applies them to the
``documents`` table and writes each stage's result as Parquet, in the shared
folder that ``spark.checkpoint.dir`` names, for the next one to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklex.llm import jobs, linededup, quality, rules, simhash
from sparklex.sources.tables import table_path
from sparklex.sources.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the compression classifier takes for bad."""
    model = jobs.train_quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    if model is None:
        return docs
    return docs.where(quality.score(F.col("text"), model) >= jobs.QUALITY_THRESHOLD)


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that any quality rule rejects."""
    return docs.where(rules.passes(F.col("text"), rules.ranked(docs)))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of passages; documents of which nothing is left go."""
    # Other columns travel as one, so that none clashes with what is added.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = linededup.remove_repeated_lines(docs.select("doc_id", "text", F.struct(*others or ["doc_id"]).alias("others")))
    return cut.where((F.size("removed_lines") == 0) | (F.trim("text") != "")) \
        .select([F.col("others")[c].alias(c) if c in others else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the
    smallest id, or any if none has an id. Of repeated rows one stays."""
    kind = f"struct<no_id: boolean, id: {docs.schema['doc_id'].dataType.simpleString()}, text_id: long>"
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(kind)
    keyed = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    # There are too many to broadcast. The join leaves equal keys together, so
    # dropping repeated rows needs no exchange of its own.
    return keyed.join(kept.hint("merge"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of at most 2048."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", apply_rules),
    ("line dedup", remove_repeated_passages),
    ("simhash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack),
]


BATCH_SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1_000


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages. Meanwhile Python gets ``TEXTS_PER_BATCH`` texts at a time, or
    fewer if the session says so: texts are large, and every core holds a batch."""
    docs, work, before = jobs.documents(spark, data_dir), Workspace(spark), spark.conf.get(BATCH_SIZE)
    # Zero or less stands for no limit.
    spark.conf.set(BATCH_SIZE, min(TEXTS_PER_BATCH, int(before)) if int(before) > 0 else TEXTS_PER_BATCH)
    try:
        for i, (_, stage) in enumerate(STAGES):
            docs = work.write(stage(spark, docs, data_dir), f"stage_{i}")
    finally:
        spark.conf.set(BATCH_SIZE, before)
    return docs
