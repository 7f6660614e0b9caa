"""Align the tokens that two tokenizers give the same texts.

Both tokenizers cut a text's bytes; wherever a token of either ends, a new segment
begins, and each segment links the two tokens that hold it. Documents are taken in
blocks. For every pair of linked token ids a block keeps an inverted bitmap of the
documents that hold the pair and, where a document holds it more than once, further
bitmaps (planes) with the binary digits of the number of links.

A bitmap's set bits count a pair's documents. Blocks share no document, so the
counts of a pair add up over all blocks. The counts then go back to the blocks that
hold the pair, whose bitmaps tell which documents they belong to. Only what has to
do with distinct pairs moves between machines, never tokens or texts.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklex.llm.packing import _tokenizer as byte_tokenizer
from sparklex.sources.workspace import Workspace

DOCS = 4_096  # documents in a block; with fewer bits set than a sixteenth, their numbers are stored instead
_BYTES = 1_500_000  # bytes of text in a block, or a single longer text
_DOC_SUMS = ("n_a", "n_b", "n_groups", "n_links")


class Tokenizers(NamedTuple):
    """Both tokenizers with the length of A's tokens and the bytes of B's."""

    encode_a: object
    lengths_a: np.ndarray
    encode_b: object
    bytes_b: list[bytes]
    lengths_b: np.ndarray
    numbers: list[str]  # every id followed by each of the signs in ``_SIGNS``


_SIGNS = (",", "|", ";", "")


@lru_cache(maxsize=1)
def _load(byte_bpe: str, piece_model: bytes) -> Tokenizers:
    vocab = json.loads(byte_bpe)["model"]["vocab"]
    lengths_a = np.zeros(max(vocab.values()) + 1, np.int64)
    lengths_a[list(vocab.values())] = [len(token) for token in vocab]  # one character stands for one byte
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    ids = max(len(lengths_a), len(bytes_b))
    return Tokenizers(byte_tokenizer(byte_bpe).encode, lengths_a, lambda texts: pieces.encode(texts, num_threads=1), bytes_b,
                      np.array([len(b) for b in bytes_b]), [f"{i}{sign}" for i in range(ids) for sign in _SIGNS])


class Block(NamedTuple):
    """``sums`` has a row for each of ``_DOC_SUMS``; a link has a pair of ids,
    as one number, and a document."""

    sums: np.ndarray
    groups: list[str]
    pair: np.ndarray
    doc: np.ndarray


def align(texts: list[str | None], use: Tokenizers) -> Block:
    """Tokens, groups and links of some documents.

    Groups are the runs of tokens between two places where tokens of both end,
    written ``a1,a2|b1;a3|b2,b3`` and hashed. A text has no tokens if it is null
    or empty, or if B's tokens don't add up to the text after a space."""
    found_a, found_b = [], []
    for text, b in zip(texts, use.encode_b([t or "" for t in texts])):
        given = f" {text}"
        # A's tokens always add up to the text.
        same = bool(text) and b"".join(map(use.bytes_b.__getitem__, b)) == given.encode()
        found_a.append(np.frombuffer(use.encode_a(given) if same else b"", np.int32))
        found_b.append(b if same else [])
    n_a, n_b = (np.array([len(x) for x in found]) for found in (found_a, found_b))
    a = np.concatenate(found_a).astype(np.int64)
    b = np.fromiter((i for ids in found_b for i in ids), np.int64, n_b.sum())
    end_a, end_b = np.cumsum(use.lengths_a[a]), np.cumsum(use.lengths_b[b])
    ends = np.union1d(end_a, end_b)
    in_a, in_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
    both = ends[(end_a[in_a] == ends) & (end_b[in_b] == ends)]
    of_a = np.repeat(np.arange(len(texts)), n_a)
    doc = of_a[in_a]
    sums = np.stack([n_a, n_b, np.bincount(of_a[np.searchsorted(end_a, both)], minlength=len(texts)), np.bincount(doc, minlength=len(texts))])
    return Block(sums, _written(a, b, np.searchsorted(both, end_a), np.searchsorted(both, end_b), n_a + n_b, use.numbers),
                 a[in_a] << 32 | b[in_b], doc)


def _written(a, b, group_a, group_b, tokens, numbers) -> list[str]:
    """The hash of every document's groups, given the group of each token."""
    keys = np.empty(len(a) + len(b), np.int64)
    last = lambda group: np.diff(group, append=-1) != 0
    # A token comes after A's tokens before it and B's of earlier groups; B's after A's of its own group too.
    keys[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a * 4 + last(group_a)
    keys[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b * 4 + 2 * last(group_b)
    stops = np.cumsum(tokens)
    keys[stops[tokens > 0] - 1] += 1  # nothing follows a document's last token
    return [hashlib.sha256("".join(map(numbers.__getitem__, keys[stop - n:stop].tolist())).encode()).hexdigest() if n else ""
            for stop, n in zip(stops.tolist(), tokens.tolist())]


def invert(pair: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes], list[bytes]]:
    """Each distinct pair with its number of documents, its bitmap and its planes.

    A plane has a bit for every document of the pair, in order; together they are
    the binary digits of the number of links after the first."""
    pairs, code = np.unique(pair, return_inverse=True)
    held, links = np.unique(code * DOCS + doc, return_counts=True)
    owner, docs = held // DOCS, (held % DOCS).astype("<u2")
    n = np.bincount(owner, minlength=len(pairs))
    stops = np.cumsum(n)
    data = docs.tobytes()
    bitmaps = [data[2 * (stop - k):2 * stop] for stop, k in zip(stops.tolist(), n.tolist())]
    for i in np.flatnonzero(n >= DOCS // 16):
        bits = np.zeros(DOCS, bool)
        bits[docs[stops[i] - n[i]:stops[i]]] = True
        bitmaps[i] = np.packbits(bits).tobytes()
    planes = [b""] * len(pairs)
    for i in np.unique(owner[links > 1]):
        more = links[stops[i] - n[i]:stops[i]] - 1
        planes[i] = np.packbits(more >> np.arange(int(more.max()).bit_length())[:, None] & 1, axis=1).tobytes()
    return pairs, n, bitmaps, planes


def postings(bitmap: bytes, planes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a pair and how many links each has."""
    docs = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))) if len(bitmap) == DOCS // 8 else np.frombuffer(bitmap, "<u2")
    if not planes:
        return docs, np.ones(len(docs), np.int64)
    digits = np.unpackbits(np.frombuffer(planes, np.uint8).reshape(-1, -(-len(docs) // 8)), axis=1, count=len(docs)).astype(np.int64)
    return docs, 1 + (digits << np.arange(len(digits))[:, None]).sum(0)


def _held(batches):
    """Blocks of rows, with the place of the first in its batch."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for row, text in enumerate(batch.column("text"), 1):
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= _BYTES or len(texts) == DOCS or row == batch.num_rows:
                yield batch, start, texts
                start, size, texts = row, 0, []


def alignment(docs: DataFrame, byte_bpe: str, piece_model: bytes, workspace: Workspace | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``
    for every row of ``docs``.

    ``byte_bpe`` is the content of a byte-level tokenizer.json (A), which reads a
    space and the text, and ``piece_model`` that of a sentencepiece model (B),
    which adds the space itself. A pair of ids counts the rows that link it.
    ``count_sum`` adds up these counts over all links of the document; ``n_best``
    is how many of its links have the highest count that their id of A has with
    any. Rows without tokens (see ``align``) have zeros and no hash."""
    work, kind = workspace or Workspace(docs.sparkSession), docs.schema["doc_id"].dataType.simpleString()
    names = ["block", "row", "doc_id", *_DOC_SUMS, "groups_sha256", "a", "b", "n_docs", "bitmap", "planes"]

    def encode(batches):
        use, number = _load(byte_bpe, piece_model), count()
        for batch, start, texts in _held(batches):
            found, block = align(texts, use), batch.column("task")[0].as_py() << 32 | next(number)
            pairs, n, bitmaps, planes = invert(found.pair, found.doc)
            for length, columns in (
                    (len(texts), {"row": np.arange(len(texts), dtype=np.int32), "doc_id": batch.column("doc_id").slice(start, len(texts)),
                                  **dict(zip(_DOC_SUMS, found.sums)), "groups_sha256": found.groups}),
                    (len(pairs), {"a": (pairs >> 32).astype(np.int32), "b": (pairs & 0xFFFFFFFF).astype(np.int32),
                                  "n_docs": n, "bitmap": pa.array(bitmaps, pa.binary()), "planes": pa.array(planes, pa.binary())})):
                columns["block"] = np.full(length, block)
                yield pa.record_batch([columns[c] if isinstance(columns.get(c), pa.Array) else pa.array(columns[c]) if c in columns
                                       else pa.nulls(length, types[c]) for c in names], names)

    schema = f"block long, row int, doc_id {kind}, {', '.join(f'{c} long' for c in _DOC_SUMS)}, groups_sha256 string, " \
             "a int, b int, n_docs long, bitmap binary, planes binary"
    types = {f.name: f.type for f in docs.sparkSession.createDataFrame([], schema).toArrow().schema}
    encoded = work.write(docs.select("doc_id", "text", F.spark_partition_id().alias("task")).mapInArrow(encode, schema), "aligned")
    inverted = encoded.where("a is not null").select("block", "a", "b", "n_docs", "bitmap", "planes")
    counts = work.write(inverted.groupBy("a", "b").agg(F.sum("n_docs").alias("n")), "pair_counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))
    known = counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))

    def give_back(table):
        """Add up what each document of a block has in its pairs."""
        total, best = np.zeros(DOCS, np.int64), np.zeros(DOCS, np.int64)
        n, is_best = table.column("n").to_numpy(), table.column("best").to_numpy()
        for i, (bitmap, planes) in enumerate(zip(table.column("bitmap").to_pylist(), table.column("planes").to_pylist())):
            held, links = postings(bitmap, planes)
            total[held] += n[i] * links
            if is_best[i]:
                best[held] += links
        rows = np.flatnonzero(total)
        return pa.table([np.full(len(rows), table.column("block")[0].as_py()), rows.astype(np.int32), best[rows], total[rows]],
                        ["block", "row", "n_best", "count_sum"])

    # Pairs grow with the corpus, so their counts are never broadcast.
    given = inverted.join(known.hint("merge"), ["a", "b"]).select("block", "bitmap", "planes", "n", "best") \
        .groupBy("block").applyInArrow(give_back, "block long, row int, n_best long, count_sum long")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return encoded.where("row is not null").join(given, ["block", "row"], "left") \
        .select("doc_id", *_DOC_SUMS, zero("n_best"), zero("count_sum"), "groups_sha256")
