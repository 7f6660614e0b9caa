"""Document fingerprints from closed syncmers.

A k-mer (23 bytes) is an anchor if the smallest hash among its inner 8-byte
substrings lies at either edge. The choice depends on the k-mer alone, so the
same passage has the same anchors in any document. A fingerprint holds one in
32 anchors, those with the smallest hashes, but at least 64, and where each
stands; two fingerprints are compared by the anchors they share in the same
order. So a shared passage shows in long texts too.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INNER, WINDOW = 8, 16
K = INNER + WINDOW - 1
ANCHORS = 64
# Hashes (of 32 bits) below this are kept in any text: one in 32.
ALWAYS_KEPT = 1 << 27
_BLOCK = 1 << 17
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    return (x ^ x >> np.uint64(29)) * _MIX


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors. A text shorter than a k-mer is its
    own anchor; an empty one has none."""
    if len(text) < K:
        whole = [xxhash.xxh64_intdigest(text)] if text else []
        return np.zeros(len(whole), np.int64), np.array(whole, np.uint64)
    # Block by block, so that a long text takes little more memory than a short one.
    found = [(start, *_anchors(text[start:start + _BLOCK + K - 1])) for start in range(0, len(text) - K + 1, _BLOCK)]
    return np.concatenate([start + at for start, at, _ in found]), np.concatenate([hashes for *_, hashes in found])


def _anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    x = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):  # the 8 bytes from each position on
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    x = _mix(x)
    least = x
    for step in (1, 2, 4, 8):  # the least of 16 neighbours
        least = np.minimum(least[:-step], least[step:])
    at = np.flatnonzero((x[:len(least)] == least) | (x[WINDOW - 1:] == least))
    return at, _mix(x[at] ^ _mix(x[at + INNER] ^ _mix(x[at + WINDOW - 1])))


def sketch(text: str | None) -> str:
    """The fingerprint in hexadecimal: 32 bits of hash and 32 of position for
    each of the kept anchors, by hash. A null or empty text gives ''."""
    at, hashes = anchors((text or "").encode())
    hashes, first = np.unique(hashes >> np.uint64(32), return_index=True)
    n = max(min(len(hashes), ANCHORS), int(np.searchsorted(hashes, np.uint64(ALWAYS_KEPT))))
    kept = np.empty((n, 2), ">u4")
    kept[:, 0], kept[:, 1] = hashes[:n], at[first[:n]]
    return kept.tobytes().hex()


def _known_below(kept: dict[int, int]) -> int:
    """Below which hash a fingerprint has every anchor of its text."""
    return 1 << 32 if len(kept) < ANCHORS else max(ALWAYS_KEPT, max(kept) + 1)


def compare(a: str, b: str) -> float:
    """Estimated share of anchors that two texts have in common, in the same
    order: 1 for equal texts, 0 without a shared anchor."""
    if a == b:
        return 1.0
    one, two = ({int(x[i:i + 8], 16): int(x[i + 8:i + 16], 16) for i in range(0, len(x), 16)} for x in (a, b))
    known = min(_known_below(one), _known_below(two))
    union = [h for h in one.keys() | two.keys() if h < known]
    ends: list[int] = []  # of the longest rising runs of positions
    for _, at in sorted((one[h], two[h]) for h in union if h in one and h in two):
        i = bisect_left(ends, at)
        ends[i:i + 1] = [at]
    return len(ends) / len(union) if union else 0.0


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of each whole text. Texts leave the Arrow batch one by one."""
    return pa.array([sketch(t.as_py()) for t in text], pa.string())


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1."""
    return pd.Series([compare(x, y) for x, y in zip(a, b)], dtype="float64")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each document's text and that of the next
    one by descending id; the first follows the last. Rows that share an id are
    ordered by text; a single document follows itself.

    Documents are exchanged once, by ranges of ids. The first document of each
    range is sent to the range before as well, so every range can look ahead.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0] or []
    range_of = F.size(F.filter(F.lit(sorted(set(bounds))).cast("array<long>"), lambda b: b < F.col("doc_id")))
    docs = docs.withColumn("range", range_of)
    firsts = sorted(docs.groupBy("range").agg(F.max("doc_id")).collect())  # a row for each range
    before = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}
    lookup = F.lit(None).cast("int")
    if before:
        lookup = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("doc_id"))
    copies = F.array_compact(F.array(F.struct(F.lit(0).alias("ahead"), F.col("range")),
                                     F.when(lookup.isNotNull(), F.struct(F.lit(1).alias("ahead"), lookup.alias("range")))))
    order = Window.partitionBy("range").orderBy("ahead", F.desc("doc_id"), "text")
    return docs.select("doc_id", "text", F.inline(copies)) \
        .withColumn("next_text", F.lead("text").over(order)) \
        .where("ahead = 0").select("doc_id", "text", "next_text")
