"""Collapse repeated fetches of the same address into the latest one.

Crawls retry failures and repeat lookups, so a snapshot holds several fetches
per address. The latest fetch (greatest ``fetched_at``, then greatest
``fetch_id``) is chosen with one ``max_by`` aggregation per key. Unlike a
``row_number`` window, the aggregation is combined on the map side first, so
an address fetched millions of times never lands in a single task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_ORDER = ("fetched_at", "fetch_id")


def latest_by(df: DataFrame, keys, order=FETCH_ORDER) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest")[c].alias(c) for c in rest]) \
        .select(*df.columns)


def first_by(df: DataFrame, keys, order) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("_first")[c].alias(c) for c in rest]) \
        .select(*df.columns)


def newer(found: DataFrame, stored: DataFrame, keys, order) -> DataFrame:
    """The rows of ``found`` that come after the stored row of their ``keys`` or
    have none. Of the stored rows only the keys and the order are read."""
    known = stored.select(*keys, F.struct(*order).alias("_known"))
    return found.join(known, [*keys], "left") \
        .where(F.col("_known").isNull() | (F.struct(*order) > F.col("_known"))).select(*found.columns)


def replaced(stored: DataFrame, fresh: DataFrame, keys) -> DataFrame:
    """``stored`` with the rows of ``fresh`` in place of those with equal ``keys``."""
    return stored.join(fresh.select(*keys), [*keys], "left_anti").unionByName(fresh)
