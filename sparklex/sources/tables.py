"""Explicit schemas and readers for the raw tables of the lexicon workload.

Every reader takes the folder holding the tables and returns a DataFrame with
a declared schema, so no job pays for schema inference and every job sees the
same types. Callers select only the columns they need; Parquet then reads only
those columns (``ReadSchema`` in the plan) and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NEWS_ARTICLES = _schema(
    ("doc_id", L), ("url", S), ("category", S), ("article", S),
    ("published_at", TS), ("crawled_at", TS),
)
SITE_PAGES = _schema(
    ("fetch_id", L), ("url", S), ("crawl_id", L), ("status", I),
    ("fetched_at", TS), ("body", S),
)
DICT_PAGES = _schema(
    ("fetch_id", L), ("url", S), ("word", S), ("status", I),
    ("fetched_at", TS), ("body", S),
)
DICT_REFRESHES = _schema(
    ("refresh_id", L), ("url", S), ("word", S), ("edition", S), ("status", I),
    ("fetched_at", TS), ("content_hash", S), ("body", S),
)
ENCYCLOPEDIA_RESPONSES = _schema(
    ("request_id", L), ("requested_at", TS), ("titles", T.ArrayType(S)),
    ("status", I), ("response", S),
)
LEXICON_COLUMNS = (
    "words", "definition", "pos_tag", "freq_of_use", "kata_dasar", "kata_terbitan",
    "num_variations", "word_length", "length_category", "sentiment", "entity_type",
)
LEXICON_FEED = _schema(
    ("file_name", S), ("line_no", I), ("exported_at", TS), ("arrived_at", TS),
    *[(c, S) for c in LEXICON_COLUMNS],
)
WORD_KEYS = _schema(("words", S), ("seq", L), ("key", S))
BROKER_MESSAGES = _schema(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("ts", TS),
    ("value", T.BinaryType()),
)

SCHEMAS = {
    "news_articles": NEWS_ARTICLES,
    "site_pages": SITE_PAGES,
    "dict_pages": DICT_PAGES,
    "dict_refreshes": DICT_REFRESHES,
    "encyclopedia_responses": ENCYCLOPEDIA_RESPONSES,
    "lexicon_feed": LEXICON_FEED,
    "word_keys": WORD_KEYS,
    "broker_messages": BROKER_MESSAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame, scan: DataFrame | None = None, min_partitions: int | None = None) -> DataFrame:
    """Give work over a narrow input enough partitions to keep every core busy.

    Large Parquet inputs split into many row groups; a table stored as one row
    group scans as one task, and after a shuffle adaptive execution coalesces
    such a small input into a few partitions, which would serialize the
    CPU-heavy regex and parse work that follows. The decision looks at the raw
    ``scan`` (``df`` itself when it is a scan): counting a scan's partitions
    plans file splits only, whereas counting them on a plan with a shuffle
    would run that shuffle. Only a narrow scan gets a round-robin repartition.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if (scan if scan is not None else df).rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


SHARES_PER_CORE = 4


def deal_out(scan: DataFrame, key: str) -> DataFrame:
    """The rows of ``scan`` in equal shares by ``key``, several for each core.

    Adaptive execution merges small shares to about one for each core; if one is
    left over, all cores but one wait for it. Larger tables get at least as many
    shares as their scan has."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(max(SHARES_PER_CORE * cores, scan.rdd.getNumPartitions()), key)
