"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut; nothing else is. The pieces are dealt
out to partitions of bounded size, each packed by best-fit decreasing. Lower
bounds from dual feasible functions certify a partition whose number of
sequences can't be improved; the others exchange their pieces and are packed
again for as long as that saves sequences. Only lengths move between machines.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklex.llm.bpe import SPLIT_PATTERN, WordMemo, packed
from sparklex.sources.workspace import Workspace

PIECES_PER_PARTITION = 20_000


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordMemo:
    """The byte-level BPE of a tokenizer.json; its special tokens aren't used.

    The file writes bytes as characters: printable ones as themselves, the
    rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    spec = json.loads(definition)
    special = {x["content"] for x in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("tokenizer", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return WordMemo(lambda text: packed(encoding.encode_ordinary(text)))


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's tokens,
    closed by ``end_id``. Of a document that is too long, the first piece takes
    what full pieces leave over. ``tokenizer`` is the content of a
    tokenizer.json; a null text counts as empty."""

    def cut(batches):
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = _tokenizer(tokenizer).encode(text or "") + np.int32(end_id).tobytes()
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // capacity)):
                    stop = start + ((n - 1) % capacity + 1 if piece == 0 else capacity)
                    rows.append(row)
                    found.append((piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            columns = zip(*found) if found else [()] * 4
            yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())),
                                   *(pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that ``lengths`` need.

    Dual feasible functions rescale lengths so that whatever fits in a sequence
    still sums to one at most; the largest sum over both families is the bound.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    if not len(sizes):
        return 0
    best = -(-int((sizes * counts).sum()) // capacity)
    # Leave out what is at most t; what fits only beside such counts as full.
    for t in np.unique(np.minimum(sizes, capacity - sizes)):
        if t < capacity / 2:
            value = np.where(sizes >= capacity - t, capacity, np.where(sizes > t, sizes, 0))
            best = max(best, -(-int((value * counts).sum()) // capacity))
    # Round to k-ths of a sequence.
    for k in range(1, 30):
        whole = (k + 1) * sizes % capacity == 0
        value = np.where(whole, k * sizes, (k + 1) * sizes // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each into the fullest
    sequence that still has room. Bit s of ``rooms`` is set if one has room s."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, n = capacity, n, n + 1
        sequence[i], offset[i] = at, capacity - room
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return sequence, offset


def pack(items: DataFrame, capacity: int, workspace: Workspace | None = None) -> DataFrame:
    """Add ``sequence_id`` (unique, not dense) and ``offset`` to every row of
    ``items``, whose ``length`` is 1 to ``capacity``; offsets are gapless."""
    work = workspace or Workspace(items.sparkSession)
    items = work.write(items.withColumn("item", F.monotonically_increasing_id()), "pieces")

    def deal(rows: DataFrame, n: int, turn: int, name: str) -> DataFrame:
        partitions = max(1, -(-n // PIECES_PER_PARTITION))

        def pack_partition(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            lengths = pdf["length"].to_numpy()
            sequence, offset = best_fit(lengths, capacity)
            used = int(sequence.max()) + 1
            return pd.DataFrame({"item": pdf["item"], "length": lengths, "offset": offset,
                                 "sequence_id": (turn << 54) + (key[0] << 27) + sequence,
                                 "certified": used == least_sequences(lengths, capacity)})

        dealt = F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(partitions))
        return work.write(rows.select("item", "length", dealt.alias("partition")).groupBy("partition").applyInPandas(
            pack_partition, "item long, length long, offset long, sequence_id long, certified boolean"), name)

    now, turn, done = deal(items, items.count(), 0, "packed_0"), 0, []
    count = lambda rows: rows.agg(F.count(F.lit(1)), F.count_if(F.col("offset") == 0)).first()
    while True:
        done.append(now.where("certified"))
        left = now.where("not certified")
        n, used = count(left)
        if n == 0:
            break
        turn += 1
        again = deal(left, n, turn, f"packed_{turn}")
        if count(again)[1] >= used:
            done.append(left)
            break
        now = again
    placed = done[0]
    for part in done[1:]:
        placed = placed.union(part)
    return items.join(placed.select("item", "sequence_id", "offset"), "item").drop("item")
