"""Near-duplicate documents by SimHash, linked at a few differing bits.

A fingerprint's 64 bits are cut into two halves. Fingerprints at most three
bits apart have a half with at most one differing bit, so they agree on that
half once the right bit is left out. Every fingerprint is therefore indexed
under each half without each of its bits; those that meet are compared in full.
Copies share one fingerprint, which is indexed once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklex.sources.workspace import Workspace

MAX_BITS = 3
# Fingerprints under one index key that are compared at once; larger sets are
# split by a second key of the same kind.
COMPARED_AT_ONCE = 2_000
_BLOCK = 1 << 16
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: str | None, shingle: int) -> int:
    """Bit by bit the majority of the hashes of all word shingles, repeats
    included. A-Z are lower-cased; white space is ASCII's. A text with fewer
    words is one shingle, one without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else iter([words])
    n, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    hashes = map(_hash, map(b" ".join, runs))
    for i in range(0, n, _BLOCK):
        block = np.fromiter(hashes, ">u8", min(_BLOCK, n - i))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(text, shingle: int = 3):
    """``long`` column with the fingerprint of each whole text."""
    return F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle) for t in texts], dtype="int64"), T.LongType())(text)


def _masks(start: int, width: int) -> list[int]:
    """The bits of either half of ``width`` bits from ``start``, each without one."""
    half = width // 2
    return [((1 << half) - 1 << at) & ~(1 << at + bit) for at in (start, start + half) for bit in range(half)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
def _links(sets: pd.Series) -> pd.Series:
    """Enough of the links within each set to connect all that belong together."""
    out = []
    for found in sets:
        x, links = np.asarray(found, np.int64), []
        part = np.arange(len(x))
        for i in range(len(x) - 1):
            near = np.flatnonzero(np.bitwise_count((x[i + 1:] ^ x[i]).view(np.uint64)) <= MAX_BITS) + i + 1
            parts, first = np.unique(part[near], return_index=True)
            new = parts != part[i]
            links += [{"a": int(x[i]), "b": int(x[j])} for j in near[first[new]]]
            if new.any():
                part[np.isin(part, parts[new])] = part[i]
        out.append(links)
    return pd.Series(out)


def indexed(distinct: DataFrame) -> DataFrame:
    """``f, key, n``: each fingerprint under the keys that it shares with others,
    and how many have the key.

    A key is a half without one bit, above it the number of that bit (0 to 63).
    Rows are shuffled by key once, and those whose key nothing shares end there."""
    keys = [F.shiftrightunsigned("f", bit // 32 * 32).bitwiseAND(F.lit(0xFFFFFFFF & ~(1 << bit % 32))).bitwiseOR(F.lit(bit << 32))
            for bit in range(64)]
    return distinct.select("f", F.explode(F.array(*keys)).alias("key")) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")


def links(distinct: DataFrame, work: Workspace) -> DataFrame:
    """``a, b``: links between the distinct fingerprints in column ``f``."""
    met = work.write(indexed(distinct), "candidates")
    found = met.where(F.col("n") <= COMPARED_AT_ONCE).groupBy("key").agg(F.collect_list("f").alias("set"))
    large = met.where(F.col("n") > COMPARED_AT_ONCE)
    if not large.isEmpty():
        # The halves of the other half: at most 2^18 fingerprints agree on both keys.
        low = F.array(*[F.lit(_signed(m)) for m in _masks(0, 32)])
        high = F.array(*[F.lit(_signed(m)) for m in _masks(32, 32)])
        upper = F.shiftright("key", 37) != 0
        again = large.select("key", "f", F.explode(F.when(upper, low).otherwise(high)).alias("mask_2")) \
            .groupBy("key", "mask_2", F.col("f").bitwiseAND(F.col("mask_2"))).agg(F.collect_list("f").alias("set"))
        found = found.select("set").union(again.where(F.size("set") > 1).select("set"))
    return found.select(F.inline(_links("set"))).distinct()


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``node, root``: one root for all nodes that the edges ``a, b`` connect.

    Each round replaces every node by the least of itself and its neighbours,
    which at least halves most groups, until no edge is left."""
    edges = work.write(edges, "edges_0")
    roots, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        both = edges.select("a", "b").union(edges.select("b", "a"))
        step = work.write(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), f"steps_{turn}")
        ends = step.withColumnsRenamed({"a": "b", "to": "b_to"})
        moved = edges.join(step, "a").join(ends, "b").select(F.col("to").alias("a"), F.col("b_to").alias("b"))
        edges = work.write(moved.where("a != b").distinct(), f"edges_{turn}")
        named = step.select(F.col("a").alias("root"), "to")
        roots = step.select(F.col("a").alias("node"), F.col("to").alias("root")) if roots is None else \
            roots.join(named, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = work.write(roots, f"roots_{turn}")
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, workspace: Workspace | None = None) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Null and empty texts have fingerprint 0 and link
    like any other; rows that share an id keep a row each."""
    work = workspace or Workspace(docs.sparkSession)
    prints = work.write(docs.select("doc_id", fingerprints("text", shingle).alias("f")), "fingerprints")
    distinct = work.write(prints.groupBy("f").agg(F.min("doc_id").alias("first")), "distinct")
    groups = components(links(distinct, work), work)
    rooted = distinct.join(groups.withColumnRenamed("node", "f"), "f", "left") \
        .select("f", "first", F.coalesce("root", "f").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("f", "component_id")
    return prints.join(named, "f").select("doc_id", F.col("f").alias("fingerprint"), "component_id")
