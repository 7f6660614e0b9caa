"""Score texts with a Katz backoff language model trained on the corpus.

A text is its words, lower-cased from A to Z, and an end mark. Words and pairs of
words are counted in all training documents. Counts of five or fewer get
Good-Turing discounts, and each history's backoff weight spreads exactly what its
discounts set free over the words not seen after it.

Pairs are dealt out by their history, packed as one compressed block for each task
and part, and stored as one row a part. Scores add up where the pairs are counted,
so only sums for each document travel back. The most common histories (each at
least one in ``CONTEXT`` tokens) are spread over all parts, and what their backoff
weights need is summed. Words that make up at least one in ``COMMON`` tokens (hence
at most ``COMMON`` words) go to every task; the counts of others are joined.
Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklex.sources.workspace import Workspace

COMMON, CONTEXT = 10_000_000, 10_000
DISCOUNTED = 5  # the largest count that is discounted
_BLOCK = 1_000_000
_PART = 2_000_000  # tokens that a task can hold at once
END = int(np.uint64(xxhash.xxh64_intdigest(b"")).astype(np.int64))
LEARN, SCORE = 1, 2  # what a document is for


class Common(NamedTuple):
    """Common words, the most frequent first. ``hashes`` are in order and ``ranks``
    are the places of their words; the first ``spread`` are spread over all parts."""

    hashes: np.ndarray
    ranks: np.ndarray
    n: np.ndarray
    spread: int

    def code(self, tokens: np.ndarray) -> np.ndarray:
        """Ranks of common words, and the hashes of others."""
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, self.ranks[at], tokens)

    def has(self, codes: np.ndarray) -> np.ndarray:
        return (codes >= 0) & (codes < len(self.n))

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Counts of common words, 0 for others."""
        return np.where(self.has(codes), self.n[np.where(self.has(codes), codes, 0)], 0)

    def part(self, before: np.ndarray, words: np.ndarray, parts: int) -> np.ndarray:
        """The part that counts each pair."""
        spread = (before >= 0) & (before < self.spread)
        return (_mix(before, np.where(spread, words, 0)).view(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts))


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair."""
    x = a.view(np.uint64)
    for y in (b.view(np.uint64), np.uint64(0)):
        x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + y
    return (x ^ x >> np.uint64(32)).view(np.int64)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed byte by byte of the numbers."""
    packed = [pa.compress(np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True) for c in columns]
    return b"".join([np.array([len(columns[0]), *map(len, packed)], np.int64).tobytes(), *packed])


def _unpack(data: bytes, columns: int) -> np.ndarray:
    n, *sizes = np.frombuffer(data, np.int64, columns + 1).tolist()
    out, start = np.empty((columns, n), np.int64), 8 * (columns + 1)
    for column, size in zip(out, sizes):
        planes = pa.decompress(data[start:start + size], n * 8, "zstd", asbytes=True)
        column.view(np.uint8).reshape(n, 8)[:] = np.frombuffer(planes, np.uint8).reshape(8, n).T
        start += size
    return out


def _blocks(batches):
    """Whole documents, some at a time: their rows in the batch, all tokens, and
    where each document starts."""
    for batch in batches:
        rows, parts, n = [], [], 0
        for row, text in enumerate(batch.column("text")):
            words = [*(text.as_py() or "").encode().lower().split(), b""]
            parts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64))
            rows.append(row)
            n += len(words)
            if n >= _BLOCK or row == batch.num_rows - 1:
                yield batch, np.array(rows), np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
                rows, parts, n = [], [], 0


def _good_turing(of: dict[int, int]) -> np.ndarray:
    """Discounts of the counts 0 to 6, the last for all above 5, from how many
    entries have each count. Where these are too uneven to give a discount
    between 0 and 1, r / (r + 1) is taken."""
    of = [of.get(r, 0) for r in range(DISCOUNTED + 2)]
    shared = (DISCOUNTED + 1) * of[-1] / of[1] if of[1] else 1.0
    out = [1.0]
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * of[r + 1] / (r * of[r]) - shared) / (1 - shared) if of[r] and shared < 1 else 0.0
        out.append(d if 0 < d < 1 else r / (r + 1))
    return np.array([*out, 1.0])


def _discounted(n: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return n * discounts[np.minimum(n, DISCOUNTED + 1)]


def _count_words(batches):
    for _, _, tokens, _ in _blocks(batches):
        yield pa.record_batch(list(np.unique(tokens, return_counts=True)), ["word", "n"])


class Pairs(NamedTuple):
    """The different pairs of a part: history, word, counts of the pair and of the
    word in training, and the place of each token's pair."""

    before: np.ndarray
    word: np.ndarray
    n: np.ndarray
    n_word: np.ndarray
    at: np.ndarray


def _pairs(before, word, use, n_word) -> Pairs:
    _, first, at = np.unique(_mix(before, word), return_index=True, return_inverse=True)
    n = np.bincount(at[use & LEARN > 0], minlength=len(first))
    return Pairs(before[first], word[first], n, n_word[first], at)


def score(docs: DataFrame, training: DataFrame | Column, workspace: Workspace | None = None) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for ``docs``.

    ``training`` has the documents to learn from, or is a condition that selects
    them from ``docs``, which reads each text once for both.
    ``n_known`` counts tokens that training has; ``base_score`` is the log10
    probability under single-word counts plus one, ``score`` that of the model.
    A null text counts as empty: it has the end mark only. Rows that share an id
    are scored together. Without training documents every token is unknown."""
    spark, work = docs.sparkSession, workspace or Workspace(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    if isinstance(training, Column):
        used = docs.select("doc_id", "text", F.when(training, LEARN | SCORE).otherwise(SCORE).alias("use"))
        training = docs.where(training)
    else:
        used = docs.select("doc_id", "text", F.lit(SCORE).alias("use")).union(
            training.select(F.lit(None).cast(kind), "text", F.lit(LEARN)))
    used = used.withColumn("task", F.spark_partition_id())

    words = work.write(training.select("text").mapInArrow(_count_words, "word long, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    of = dict(words.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect())
    word_discounts = _good_turing(of)
    # Discounts only lower counts of five or fewer.
    unseen = 1 + sum(r * of.get(r, 0) * (1 - word_discounts[r]) for r in range(1, DISCOUNTED + 1))
    is_common = (F.col("n") >= total / COMMON) | (F.col("word") == END)
    known = words.where(is_common).toPandas().sort_values(["n", "word"], ascending=[False, True])
    if known.empty:
        known = pd.DataFrame({"word": [END], "n": [0]})
    order = np.argsort(known["word"].to_numpy())
    common = Common(known["word"].to_numpy()[order], order, known["n"].to_numpy(), int((known["n"] >= max(total, 1) / CONTEXT).sum()))
    shared = spark.sparkContext.broadcast(tuple(common))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _PART)

    def ask(batches):
        """Which parts need the count of which less common word."""
        common = Common(*shared.value)
        for _, _, tokens, starts in _blocks(batches):
            codes = common.code(tokens)
            before = np.concatenate([codes[-1:], codes[:-1]])  # every document ends with the end mark
            rare = ~common.has(codes)
            part = common.part(before[rare], codes[rare], parts)
            asked = pd.DataFrame({"part": part.astype(np.int32), "word": codes[rare]}).drop_duplicates()
            yield pa.RecordBatch.from_pandas(asked, preserve_index=False)

    def deal(batches):
        """Each block's tokens for each part, and a row with its documents."""
        common, number = Common(*shared.value), count()
        for batch, rows, tokens, starts in _blocks(batches):
            block = batch.column("task")[0].as_py() << 20 | next(number)
            codes = common.code(tokens)
            before = np.concatenate([codes[-1:], codes[:-1]])
            lengths = np.diff([*starts, len(codes)])
            use = batch.column("use").to_numpy()[rows].astype(np.int64)
            n = common.counts(codes)
            part = common.part(before, codes, parts)
            by_part = np.argsort(part, kind="stable")
            columns = [x[by_part] for x in (np.repeat(block << 24 | np.arange(len(rows)), lengths), before, codes, np.repeat(use, lengths))]
            ends = np.cumsum(np.bincount(part, minlength=parts))
            filled = np.flatnonzero(np.diff([0, *ends]))
            data = [_pack(*(x[ends[p - 1] if p else 0:ends[p]] for x in columns)) for p in filled]
            own = _pack(use, lengths, np.add.reduceat((n > 0).astype(np.int64), starts), np.add.reduceat(np.log10(n + 1.0), starts).view(np.int64))
            ids = batch.column("doc_id").take(pa.array(rows))
            m = len(filled)
            yield pa.record_batch([
                pa.array([*filled, block % parts], pa.int32()), pa.array([None] * m + [block], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0] * (m + 1) + [len(ids)], pa.int32()), ids, mask=pa.array([True] * m + [False])),
                pa.nulls(m + 1, pa.int64()), pa.nulls(m + 1, pa.int64()), pa.array([*data, own], pa.binary())],
                ["part", "block", "ids", "word", "n", "data"])

    def learn(batches):
        """Store a part's tokens in one row, with how many pairs have each count
        (history -1) and the sums for histories that are spread."""
        common, tokens, words, counts = Common(*shared.value), [], [], []
        columns = ["block", "ids", "data", "sums"]
        sums_type = pa.list_(pa.struct([("before", pa.int32()), ("r", pa.int32()), ("n", pa.int64()), ("p", pa.float64())]))
        for batch in batches:
            whole = batch.filter(batch.column("ids").is_valid())
            if whole.num_rows:
                yield pa.record_batch([*(whole.column(c) for c in columns[:3]), pa.nulls(whole.num_rows, sums_type)], columns)
            asked = batch.filter(batch.column("word").is_valid())
            words.append(asked.column("word").to_numpy())
            counts.append(asked.column("n").to_numpy())
            tokens += [_unpack(x.as_py(), 4) for x in batch.filter(batch.column("block").is_null()).column("data") if x.is_valid]
        if not tokens:
            return
        doc, before, word, use = np.concatenate(tokens, axis=1)
        tokens.clear()
        n_word = common.counts(word)
        rare, first = np.unique(np.concatenate(words), return_index=True)
        if len(rare):
            at = np.minimum(np.searchsorted(rare, word), len(rare) - 1)
            n_word = np.where((rare[at] == word) & ~common.has(word), np.concatenate(counts)[first][at], n_word)
        pairs = _pairs(before, word, use, n_word)
        seen = pairs.n > 0
        r = np.minimum(pairs.n, DISCOUNTED + 2)
        sums = pd.DataFrame({"before": -1, "r": r[seen], "n": 1, "p": 0.0}).groupby(["before", "r"], as_index=False).sum()
        hot = seen & (pairs.before >= 0) & (pairs.before < common.spread)
        by_history = pd.DataFrame({"before": pairs.before[hot], "r": np.minimum(r[hot], DISCOUNTED + 1), "n": pairs.n[hot],
                                   "p": _discounted(pairs.n_word[hot], word_discounts) / (total + 1)})
        sums = pd.concat([sums, by_history.groupby(["before", "r"], as_index=False).sum()])
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(ids_type)), pa.array([_pack(doc, before, word, use, np.where(common.has(word), 0, n_word))], pa.binary()),
                               pa.array([sums.to_dict("records")], sums_type)], columns)

    ids_type = spark.createDataFrame([], f"id {kind}").toArrow().schema.field("id").type
    rare = used.select("text").mapInArrow(ask, "part int, word long").join(words.where(~is_common), "word")
    dealt = used.mapInArrow(deal, f"part int, block long, ids array<{kind}>, word long, n long, data binary").unionByName(
        rare.select("part", "word", "n"), allowMissingColumns=True)
    stored = work.write(dealt.repartitionById(parts, "part").mapInArrow(
        learn, f"block long, ids array<{kind}>, data binary, sums array<struct<before int, r int, n long, p double>>"), "pairs")

    sums = stored.select(F.inline("sums")).groupBy("before", "r").agg(F.sum("n").alias("n"), F.sum("p").alias("p")).toPandas()
    discounts = _good_turing({r: n for b, r, n in zip(sums["before"], sums["r"], sums["n"]) if b < 0})
    sums = sums[sums["before"] >= 0]
    at, r = sums["before"].to_numpy(int), sums["r"].to_numpy(int)
    spent = np.bincount(at, sums["n"] * discounts[r], common.spread) / (common.n[:common.spread] + 1)
    hot_back = np.log10((1 - spent) / (1 - np.bincount(at, sums["p"], common.spread)))

    def sum_part(data):
        """The sums of a part's tokens for each document, by block."""
        common = Common(*shared.value)
        doc, before, word, use, n_word = _unpack(data.as_py(), 5)
        rare_n = n_word[use & SCORE > 0]
        pairs = _pairs(before, word, use, n_word + common.counts(word))
        del before, word, n_word
        p_word = np.where(pairs.n_word > 0, _discounted(pairs.n_word, word_discounts), unseen) / (total + 1)
        history, own = np.unique(pairs.before, return_inverse=True)
        spread = (history >= 0) & (history < common.spread)
        kept = _discounted(pairs.n, discounts)
        n = np.where(spread, common.counts(history), np.bincount(own, pairs.n))
        back = np.log10(np.where(spread, 1, 1 - np.bincount(own, kept) / (n + 1)) / np.where(spread, 1, 1 - np.bincount(own, p_word * (pairs.n > 0))))
        back = np.where(n > 0, back, 0.0)
        back[spread] = hot_back[history[spread]]
        log_p = np.where(pairs.n > 0, np.log10(np.where(pairs.n > 0, kept, 1) / (n[own] + 1)), back[own] + np.log10(p_word))
        scored = use & SCORE > 0
        docs, of = np.unique(doc[scored], return_inverse=True)
        sums = [docs & 0xFFFFFF, np.bincount(of, rare_n > 0, len(docs)).astype(np.int64),
                np.bincount(of, np.log10(rare_n + 1.0), len(docs)).view(np.int64),
                np.bincount(of, log_p[pairs.at][scored], len(docs)).view(np.int64)]
        blocks, starts = np.unique(docs >> 24, return_index=True)
        ends = [*starts[1:], len(docs)]
        return pa.record_batch([pa.array(blocks), pa.array([_pack(*(x[a:b] for x in sums)) for a, b in zip(starts, ends)], pa.binary())],
                               ["block", "data"])

    def look_up(batches):
        for batch in batches:
            for data in batch.column("data"):
                yield sum_part(data)

    def add_up(table):
        """Each scored document of a block with the sums of all parts."""
        whole = table.filter(table.column("ids").is_valid())
        use, n_tokens, n_known, base = _unpack(whole.column("data")[0].as_py(), 4)
        n_known, base, total_score = n_known.copy(), base.view(np.float64).copy(), np.zeros(len(use))
        for data in table.filter(table.column("ids").is_null()).column("data"):
            doc, known, rare_base, part_score = _unpack(data.as_py(), 4)
            n_known[doc] += known
            base[doc] += rare_base.view(np.float64)
            total_score[doc] += part_score.view(np.float64)
        ids = whole.column("ids").combine_chunks().flatten()
        return pa.table([ids, n_tokens, n_known, base, total_score], ["doc_id", "n_tokens", "n_known", "base", "score"]) \
            .filter(pa.array(use & SCORE > 0))

    sums = stored.where("ids is null").select("data").mapInArrow(look_up, "block long, data binary")
    found = stored.where("ids is not null").select("block", "ids", "data").unionByName(sums, allowMissingColumns=True) \
        .groupBy("block").applyInArrow(add_up, f"doc_id {kind}, n_tokens long, n_known long, base double, score double")
    return found.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.sum("base") - F.sum("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), F.sum("score").alias("score"))
