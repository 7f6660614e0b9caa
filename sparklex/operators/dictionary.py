"""Parse dictionary lookup pages into lexicon fields, once per page.

Each latest page is parsed exactly once by an Arrow-batched pandas UDF that
returns the raw fields of the page as a struct; definition cleaning, tag
normalisation, root and derived-word rules are then plain Spark expressions
over that struct. Lexicon stages join on a word-level table built from the
parsed pages, so a word is looked up once however often it occurs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklex.functions import html
from sparklex.functions import text as TX
from sparklex.operators.snapshot import latest_by

DICTIONARY_URL_PREFIX = "https://kamus.selaran.example/carian?k="

PAGE_FIELDS = T.StructType([
    T.StructField("definition", T.StringType()),
    T.StructField("no_thesaurus", T.BooleanType()),
    T.StructField("pos_raw", T.ArrayType(T.StringType())),
    T.StructField("bold", T.ArrayType(T.StringType())),
    T.StructField("has_derived", T.BooleanType()),
    T.StructField("derived", T.ArrayType(T.StringType())),
])

_EMPTY = {"definition": None, "no_thesaurus": None, "pos_raw": None, "bold": None,
          "has_derived": None, "derived": None}


def _page_fields(bodies: pd.Series) -> pd.DataFrame:
    """Raw dictionary fields of each page body (null body -> null fields)."""
    rows = [html.dictionary_fields(b) if isinstance(b, str) else _EMPTY for b in bodies]
    return pd.DataFrame(rows, columns=[f.name for f in PAGE_FIELDS.fields])


# Pure, but declared non-deterministic so that the optimizer never copies the
# parse into another expression (each page is parsed exactly once).
page_fields = F.pandas_udf(_page_fields, PAGE_FIELDS).asNondeterministic()


def is_ok(status: Column) -> Column:
    """HTTP 200; a failed request (null status) is not."""
    return F.coalesce(status == 200, F.lit(False))


def definition_field(status: Column, p: Column) -> Column:
    return (F.when(~is_ok(status) | p["definition"].isNull(), F.lit("-"))
            .otherwise(TX.clean_definition(p["definition"])))


def pos_tags_field(status: Column, p: Column) -> Column:
    tags = F.transform(p["pos_raw"], lambda t: TX.strip_trailing(TX.strip_trailing(t, ","), ":"))
    return (F.when(~is_ok(status) | F.coalesce(p["no_thesaurus"], F.lit(False)),
                   F.lit(None).cast("array<string>"))
            .otherwise(F.array_sort(F.array_distinct(F.coalesce(tags, F.array().cast("array<string>"))))))


def root_word_field(status: Column, p: Column) -> Column:
    n = F.coalesce(F.size(p["bold"]), F.lit(0))
    return (F.when(~is_ok(status), F.lit("-"))
            .when(n == 0, F.lit("-"))
            .when(n == 1, TX.clean_headword(p["bold"][0]))
            .otherwise(F.lit(None).cast("string")))


def derived_words_field(status: Column, p: Column) -> Column:
    return (F.when(~is_ok(status) | ~F.coalesce(p["has_derived"], F.lit(False)), F.lit("-"))
            .when(F.coalesce(F.size(p["derived"]), F.lit(0)) == 0, F.lit("-"))
            .otherwise(F.array_join(p["derived"], ", ")))


def parse_pages(latest_pages: DataFrame, columns=("fetch_id", "url", "word", "status", "fetched_at")) -> DataFrame:
    """Parse each latest page once into every lexicon field.

    Output: ``columns``, then ``definition, pos_tags, kata_dasar,
    kata_terbitan``. Only pages with status 200 reach the parser.
    """
    parsed = latest_pages.select(*columns, page_fields(F.when(is_ok(F.col("status")), F.col("body"))).alias("p"))
    st, p = F.col("status"), F.col("p")
    return parsed.select(
        *columns,
        definition_field(st, p).alias("definition"),
        pos_tags_field(st, p).alias("pos_tags"),
        root_word_field(st, p).alias("kata_dasar"),
        derived_words_field(st, p).alias("kata_terbitan"),
    )


def latest_pages(dict_pages: DataFrame) -> DataFrame:
    """The latest fetch of every dictionary address."""
    return latest_by(dict_pages, "url")


def word_pages(parsed: DataFrame) -> DataFrame:
    """The latest parsed page of every looked-up word (exact, case-sensitive)."""
    return latest_by(parsed, "word")


def variation_count(derived: Column) -> Column:
    """Number of comma-separated derived words; 0 for '-' or null."""
    return (F.when(derived.isNull() | (derived == "-"), F.lit(0))
            .otherwise(F.size(F.split(derived, ","))).cast("int"))


def dictionary_url(word: Column, prefix: str = DICTIONARY_URL_PREFIX) -> Column:
    """Lookup address: the prefix plus the word's UTF-8 bytes percent-encoded
    with upper-case hex, leaving ASCII letters, digits and ``- _ . ~`` as is.

    ``url_encode`` follows form encoding (space as ``+``, ``*`` kept, ``~``
    encoded); the three replacements turn it into plain percent-encoding.
    """
    enc = F.url_encode(word)
    enc = F.regexp_replace(enc, r"\+", "%20")
    enc = F.regexp_replace(enc, r"\*", "%2A")
    enc = F.regexp_replace(enc, "%7E", "~")
    return F.concat(F.lit(prefix), enc)


def fetch_requests(vocab: DataFrame, dict_pages: DataFrame,
                   prefix: str = DICTIONARY_URL_PREFIX) -> DataFrame:
    """Which corpus words still need a dictionary fetch.

    ``words, url, latest_status, to_fetch``: the status of the latest fetch of
    the word's address, and whether a fetch is still needed (anything but a
    200 or a 404, including never fetched and failed requests).
    """
    latest = latest_by(dict_pages.select("url", "status", "fetched_at", "fetch_id"), "url") \
        .select("url", F.col("status").alias("latest_status"))
    req = vocab.select("words", dictionary_url(F.col("words"), prefix).alias("url"))
    return req.join(latest, "url", "left").select(
        "words", "url", "latest_status",
        (~F.coalesce(F.col("latest_status").isin(200, 404), F.lit(False))).alias("to_fetch"),
    )


FOUND, NOT_THERE = 200, 404


def words_by_lookup(dict_pages: DataFrame, status: int) -> DataFrame:
    """``words`` whose latest conclusive lookup (found or not found) has ``status``;
    failed fetches prove nothing."""
    last = F.max_by("status", F.struct("fetched_at", "fetch_id"))
    return dict_pages.where(F.col("status").isin(FOUND, NOT_THERE)).groupBy(F.col("word").alias("words")) \
        .agg(last.alias("status")).where(F.col("status") == status).select("words")


def missing_words(dict_pages: DataFrame) -> DataFrame:
    """``words`` that the dictionary doesn't have."""
    return words_by_lookup(dict_pages, NOT_THERE)


# A snapshot keeps two rows of an address at most: its latest conclusive fetch
# and its latest failed one. At equal times a later round of lookups wins.
SNAPSHOT_KEYS = ("url", "conclusive")
SNAPSHOT_ORDER = ("fetched_at", "lookup_round", "fetch_id")


def snapshot_rows(fetches: DataFrame, lookup_round: int = 0) -> DataFrame:
    """What a snapshot keeps of ``fetches``; without an ``edition`` it is null."""
    edition = F.col("edition") if "edition" in fetches.columns else F.lit(None).cast("string").alias("edition")
    rows = fetches.select(
        "url", F.coalesce(F.col("status").isin(FOUND, NOT_THERE), F.lit(False)).alias("conclusive"),
        "fetched_at", F.lit(lookup_round).alias("lookup_round"), "fetch_id", "word", "status", edition, "body")
    return latest_by(rows, SNAPSHOT_KEYS, SNAPSHOT_ORDER)


def page_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """How a later round of lookups changed the dictionary, one row per address:
    ``url, word, status, edition, checked_at, change, body``.

    Only conclusive fetches count, of each round the latest. An address that the
    new round lacks, or fetched before the old one, is as the old round has it.
    ``change`` is ``added``, ``removed``, ``changed`` or ``unchanged``; pages
    count as unchanged if the new ``content_hash`` is the old body's SHA-256, or
    if the bodies are equal where there is no hash. Either round is shuffled by
    address once.
    """
    conclusive = F.col("status").isin(FOUND, NOT_THERE)
    before = latest_by(old.where(conclusive), "url") \
        .select("url", F.struct("word", "status", "fetched_at", "body").alias("old"))
    after = latest_by(new.where(conclusive), "url") \
        .select("url", F.struct("word", "status", "edition", "fetched_at", "content_hash", "body").alias("new"))
    both = before.join(after, "url", "full_outer") \
        .withColumn("new", F.when(F.col("old").isNull() | (F.col("new.fetched_at") >= F.col("old.fetched_at")), F.col("new")))
    was = F.coalesce(F.col("old.status"), F.lit(NOT_THERE))
    hashed = F.coalesce(F.col("new.content_hash") == F.sha2("old.body", 256), F.lit(False))
    same = F.when(F.col("new.content_hash").isNotNull(), hashed).otherwise(F.col("new.body").eqNullSafe(F.col("old.body")))
    change = (F.when(F.col("new").isNull() | ((was == NOT_THERE) & (F.col("new.status") == NOT_THERE)), "unchanged")
              .when(was == NOT_THERE, "added").when(F.col("new.status") == NOT_THERE, "removed")
              .when(same, "unchanged").otherwise("changed"))
    latest = lambda c: F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}"))
    return both.select(
        "url", latest("word").alias("word"), latest("status").alias("status"), F.col("new.edition").alias("edition"),
        latest("fetched_at").alias("checked_at"), change.alias("change"),
        F.when(change == "unchanged", F.col("old.body")).otherwise(F.col("new.body")).alias("body"))
