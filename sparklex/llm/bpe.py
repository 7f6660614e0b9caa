"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern. A pre-token
that is itself a vocabulary entry is resolved by one probe of a minimal
perfect hash; any other is merged pair by pair, lowest rank first, with a heap
over its linked bytes. Both give the ids of the standard algorithm.

``encode`` and ``decode`` are column functions: a null text counts as empty,
an empty text has no ids, and a text of any length takes memory in proportion
to it. The vocabulary is passed as the content of a rank file (lines of
base64 token and rank), so executors need no access to the driver's files.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct words (and as many pre-tokens) whose ids a Python worker remembers, in
# two generations of half that size; a million take about 200 MB.
REMEMBERED_WORDS = 1_200_000
# Characters, or ids, of a long text that are taken apart at once.
BLOCK = 1 << 18

_MASK = (1 << 64) - 1
_STEP, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class PerfectHash:
    """A minimal perfect hash: each of n distinct keys gets its own slot below n.

    Keys fall into small buckets; each bucket, largest first, gets the first
    displacement that moves its keys to free slots. A bucket with one key
    stores its slot directly, as a negative number. If a bucket finds no room in
    ``TRIES`` displacements, all keys are hashed anew with the next seed.
    """

    TRIES = 1 << 20

    def __init__(self, keys: list[bytes]):
        self.n, self.n_buckets, self.seed = len(keys), len(keys) // 4 + 1, 0
        while (shift := self._place(np.array([xxhash.xxh64_intdigest(k, self.seed) for k in keys], np.uint64))) is None:
            self.seed += 1
        self.shift = shift

    def _place(self, hashes: np.ndarray) -> list[int] | None:
        """The displacement of each bucket, or None if one found no room."""
        bucket = (hashes % np.uint64(self.n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=self.n_buckets)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        free = np.ones(self.n, bool)
        shift = np.zeros(self.n_buckets, np.int64)
        for b in np.argsort(-sizes, kind="stable"):
            if sizes[b] < 2:
                break
            own = hashes[order[starts[b]:starts[b + 1]]]
            first, step = 0, 256
            while first < self.TRIES:
                slots = self._slots(own[:, None], np.arange(first, first + step, dtype=np.uint64))
                good = free[slots].all(axis=0)
                slots = np.sort(slots[:, good], axis=0)
                apart = (np.diff(slots, axis=0) > 0).all(axis=0)
                if apart.any():
                    free[slots[:, apart.argmax()]] = False
                    shift[b] = first + np.flatnonzero(good)[apart.argmax()]
                    break
                first, step = first + step, min(2 * step, 1 << 14)
            else:
                return None
        shift[sizes == 1] = -1 - np.flatnonzero(free)
        return shift.tolist()

    def _slots(self, hashes: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        """``slot`` for many hashes and displacements. The product after the
        exclusive or scatters a bucket's keys anew with every displacement."""
        mixed = (hashes ^ displacement * np.uint64(_STEP)) * np.uint64(_MIX)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(_STEP)
        return ((mixed >> np.uint64(32)) % np.uint64(self.n)).astype(np.int64)

    def slot(self, key: bytes) -> int:
        """The slot of ``key``; a key that was not given gets any slot."""
        h = xxhash.xxh64_intdigest(key, self.seed)
        d = self.shift[h % self.n_buckets]
        if d < 0:
            return -1 - d
        mixed = (h ^ d * _STEP & _MASK) * _MIX & _MASK
        return (((mixed ^ mixed >> 32) * _STEP & _MASK) >> 32) % self.n


class Codec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: bytes):
        entries = [line.split() for line in ranks.splitlines() if line]
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        self.hash = PerfectHash(list(self.tokens.values()))
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * len(self.tokens)
        for rank, token in self.tokens.items():
            self.slots[self.hash.slot(token)] = (token, rank)
        ranks = {token: rank for rank, token in self.tokens.items()}
        self.bytes = [ranks[bytes([x])] for x in range(256)]
        self.pairs = {(ranks[token[:i]], ranks[token[i:]]): rank for token, rank in ranks.items()
                      for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.merged = Memo(self.ids_of_piece)
        self.encode = WordMemo(self.ids).encode

    def rank(self, token: bytes) -> int:
        """The rank of ``token``, or -1."""
        found, rank = self.slots[self.hash.slot(token)]
        return rank if found == token else -1

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token outside the vocabulary.

        Parts are linked by where they start: ``end[i]`` is where the part at
        ``i`` ends and the next begins, 0 once it was merged into its left
        neighbour. The heap holds adjacent pairs by rank, then position.
        """
        n, pairs = len(piece), self.pairs
        end, before = [*range(1, n + 1), 0], [*range(-1, n)]
        ids = [self.bytes[x] for x in piece]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := pairs.get((ids[i], ids[i + 1]))) is not None]
        heapify(heap)
        while heap:
            rank, i, j = heappop(heap)
            middle = end[i]
            if not i < middle < n or end[middle] != j:
                continue  # one of the two parts has changed since
            ids[i], end[i], end[middle], before[j] = rank, j, 0, i
            if j < n and (r := pairs.get((rank, ids[j]))) is not None:
                heappush(heap, (r, i, end[j]))
            if i and (r := pairs.get((ids[before[i]], rank))) is not None:
                heappush(heap, (r, before[i], j))
        return [x for x, e in zip(ids, end) if e]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(b"".join(map(self.tokens.__getitem__, ids[i:i + BLOCK].tolist())) for i in range(0, len(ids), BLOCK))

    def ids_of_piece(self, piece: str) -> bytes:
        """Ids of one pre-token: its own, or those of its merged bytes."""
        token = piece.encode()
        known = self.rank(token)
        return packed([known] if known >= 0 else self.merge(token))

    def ids(self, text: str) -> bytes:
        """Ids of a text, pre-token by pre-token."""
        return b"".join(map(self.merged.__getitem__, self.split(text)))


def packed(ids: list[int]) -> bytes:
    """Ids as 32-bit integers in the machine's byte order."""
    return array("i", ids).tobytes()


class Memo(dict):
    """Remembers what ``find`` gave for recent keys of up to 64 characters.

    When half the room is used, the entries become the old generation, and what
    was not asked for since the last such change is forgotten."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find, self.old = find, {}

    def __missing__(self, key: str) -> bytes:
        found = self.old.get(key)
        if found is None:
            found = self.find(key)
        if len(key) <= 64:
            if len(self) >= REMEMBERED_WORDS // 2:
                self.old = dict(self)
                self.clear()
            self[key] = found
        return found


class WordMemo(Memo):
    """Encodes texts word by word with ``ids_of`` and remembers recent words.

    The split pattern cuts before every space that a word follows, so each word
    with its space has the same ids in any text."""

    def __init__(self, ids_of: Callable[[str], bytes]):
        super().__init__(lambda word: ids_of(" " + word))
        self.ids_of = ids_of
        self.wide_gap = regex.compile(r"\s \s").search
        self.word_start = regex.compile(r" (?=\S)")

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        out, start = [], 0
        while start < len(text):
            cut = self.word_start.search(text, start + BLOCK)
            stop = cut.start() if cut else len(text)
            block, start = text[start:stop], stop
            first, *rest = self.word_start.split(block) if block[-1] == " " or self.wide_gap(block) else block.split(" ")
            out.append(self.ids_of(first) + b"".join(map(self.__getitem__, rest)))
        return b"".join(out)


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    """One codec for each vocabulary and Python worker."""
    return Codec(ranks)


def encode(text: Column, ranks: bytes) -> Column:
    """``array<int>``: the ids of each whole text."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        use = codec(ranks)
        parts = [use.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(parts), np.int32))

    # Spark would otherwise repeat the encoding for every use of its result.
    return ids.asNondeterministic()(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """``binary``: the bytes that the ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        use = codec(ranks)
        return pa.array([b"" if x.values is None else use.decode(x.values.to_numpy()) for x in lists], pa.binary())

    return text(ids)


def round_trip(text: Column, ranks: bytes) -> Column:
    """Encode each whole text and decode its ids again, in one Python worker:
    ``n_tokens`` and the SHA-256 of the ids (as little-endian 32-bit integers)
    and of the decoded bytes."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def checksums(texts: pa.Array) -> pa.Array:
        use, rows = codec(ranks), []
        for t in texts:
            ids = np.frombuffer(use.encode(t.as_py() or ""), np.int32)
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(use.decode(ids)).hexdigest()))
        n, encoded, decoded = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    # Spark would otherwise repeat the work for every field that is read.
    return checksums.asNondeterministic()(text)
