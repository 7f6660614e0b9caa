"""Shards of nearly equal bytes by histogram sort.

The boundaries between shards are found before any document moves: each round
counts the exact bytes and rows below a set of candidate ids, then draws new
candidates between the two that enclose each ideal boundary, until every
boundary is within ``tolerance`` of a shard's bytes. Documents are then
exchanged once.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklex.sources.workspace import Workspace

PROBES = 8


def _piece(key: Column, cuts: list[int]) -> Column:
    """The number of cuts at or below ``key``."""
    return F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c <= key))


def _histogram(sizes: DataFrame, cuts: list[int]) -> tuple[list[int], list[int]]:
    """Exact bytes and rows below each of the sorted cuts, and in all."""
    found = {r[0]: r for r in sizes.groupBy(_piece(F.col("key"), cuts).alias("piece"))
             .agg(F.sum("size"), F.count(F.lit(1))).collect()}
    return tuple(list(accumulate(found[i][k] if i in found else 0 for i in range(len(cuts) + 1))) for k in (1, 2))


def boundaries(sizes: DataFrame, n_shards: int, tolerance: float = 0.001) -> tuple[list[int], list[int]]:
    """The first key of each shard but the first, and all cuts that were counted.

    ``sizes`` has ``key`` and ``size``. Candidates are drawn from the keys
    themselves, so the search ends with neighbouring keys at the latest."""
    want = max(PROBES * n_shards, int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    total, rows = sizes.agg(F.sum("size"), F.count(F.lit(1))).first()
    targets = [total * i / n_shards for i in range(1, n_shards)] if rows else []
    inside, left, cuts, below, drawn = F.lit(True), rows, [], [], 0
    while left:
        drawn += 1
        lot = F.pmod(F.xxhash64("key", F.lit(drawn)), F.lit(1 << 30))
        new = sizes.where(inside & (lot < (1 << 30) * want / left)).select("key").distinct().collect()
        cuts = sorted({*cuts, *(r[0] for r in new)})
        below, _ = _histogram(sizes, cuts)
        wide = set()
        for t in targets:
            i = bisect_left(below, t)  # the ideal boundary lies between cuts i - 1 and i
            if min(t - (below[i - 1] if i else 0), below[i] - t) > tolerance * total / n_shards:
                wide.add(i)
        inside = F.lit(False)
        for i in wide:
            inside |= (F.lit(i == 0) | (F.col("key") > cuts[i - 1])) & (F.lit(i == len(cuts)) | (F.col("key") < cuts[min(i, len(cuts) - 1)]))
        left = sizes.where(inside).count() if wide else 0  # none once all keys there were drawn
    nearest = [min(range(len(cuts)), key=lambda i, t=t: abs(below[i] - t)) for t in targets if cuts]
    return [cuts[i] for i in nearest], cuts


def shard_by_bytes(docs: DataFrame, n_shards: int, size: Column, workspace: Workspace | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0 within
    each shard) to every document; columns of these names are replaced.

    Shards hold ascending ranges of ``doc_id``; rows that share an id (or have
    none) stay in one shard. ``size`` is a document's number of bytes.
    Numbering works on the counted pieces between cuts, not on whole shards,
    so its tasks stay small however few shards there are.
    """
    key = F.coalesce("doc_id", F.lit(-1 << 63)).cast("long")
    work = workspace or Workspace(docs.sparkSession)
    sizes = work.write(docs.select(key.alias("key"), size.cast("long").alias("size")), "sizes")
    starts, cuts = boundaries(sizes, n_shards)
    _, rows = _histogram(sizes, cuts)
    before = [0, *rows]  # rows before each piece
    first = [before[bisect_left(cuts, s) + 1] for s in starts]
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("doc"),
                         key.alias("key"), _piece(key, cuts).alias("piece"))
    place = F.row_number().over(Window.partitionBy("piece").orderBy("key")) - 1 \
        + F.get(F.lit(before).cast("array<long>"), F.col("piece"))
    shard = F.size(F.filter(F.lit(starts).cast("array<long>"), lambda s: s <= F.col("key")))
    return packed.select("doc", shard.alias("shard"), place.alias("place")) \
        .select("doc.*", "shard", (F.col("place") - F.get(F.lit([0, *first]).cast("array<long>"), F.col("shard"))).alias("slot"))
