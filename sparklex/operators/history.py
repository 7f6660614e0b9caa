"""Versions of each word's dictionary record across exports.

An export holds one record for each of its words. Records in a row that agree
in all fields are one version, valid from the first of them until the next
version begins. A word has at most one record per export, so even the most
frequent word brings few rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklex.operators.keys import loadable, record_fields
from sparklex.sources.tables import LEXICON_COLUMNS


def export_records(feed: DataFrame) -> DataFrame:
    """``words, file_name, exported_at, fields``: the record of each word in each
    export, from its first line there, with all of its tags in line order."""
    cols = [c for c in LEXICON_COLUMNS if c not in ("words", "pos_tag")]
    by_tag = loadable(feed).groupBy("words", "file_name", "pos_tag").agg(
        F.max("exported_at").alias("exported_at"), F.min("line_no").alias("at"),
        F.min_by(F.struct(*cols), "line_no").alias("row"))
    grouped = by_tag.groupBy("words", "file_name").agg(
        F.max("exported_at").alias("exported_at"), F.min_by(F.struct("pos_tag", "row"), "at").alias("first"),
        F.collect_list(F.when(F.col("pos_tag") != "", F.struct("at", "pos_tag"))).alias("tags"))
    tags = F.transform(F.sort_array("tags"), lambda t: t["pos_tag"])
    return grouped.select("words", "file_name", "exported_at", record_fields(tags).alias("fields"))


def versions(records: DataFrame) -> DataFrame:
    """``words, version, fields, valid_from, valid_to, n_exports`` from records of
    any number of exports, ordered by date, then file name."""
    by_date = Window.partitionBy("words").orderBy("exported_at", "file_name")
    values = F.map_values("fields")  # all records name their fields in the same order
    numbered = records.select(
        "words", "file_name", "exported_at", "fields", F.row_number().over(by_date).alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy("words")).alias("n"),
        values.eqNullSafe(F.lag(values).over(by_date)).alias("same"))
    return numbered.where(~F.col("same")).select(
        "words", F.row_number().over(by_date).alias("version"), "fields", F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_date).alias("valid_to"),
        (F.coalesce(F.lead("i").over(by_date), F.col("n") + 1) - F.col("i")).alias("n_exports"))
