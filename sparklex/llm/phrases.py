"""The phrases of each language whose words belong together, best first.

A phrase scores by how seldom its parts occur without each other. Phrases grow
word by word from those that are frequent. What a phrase's own count allows at
best for all its extensions (its count against that of its first word) bounds
their scores, so only phrases are extended whose bound reaches the score that the
best phrases have so far. The search ends once enough phrases survive at or above
that score; where too few do, it goes on with a lower one.

Each step counts longer phrases over all texts. Tasks count their own texts first,
so only distinct phrases are shuffled. Which phrases to extend goes to the tasks
as a bitmap of fixed size; two phrases that share a bit only cause one to be
counted that isn't needed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklex.llm.words import split, table
from sparklex.operators.lexicon import salted_join
from sparklex.sources.workspace import Workspace

UNKNOWN = "und"
_PLAIN = table(breaks=b".,;:!?\n\x0b\x0c\r", gaps=b"\t")  # phrases end at punctuation and line breaks
_BLOCK = 3_000_000  # bytes of text whose words a task counts at once
_PLACES = 1 << 26
_COUNTS = "lang string, size int, phrase string, n long"


def _blocks(batches):
    """Texts of one language, up to ``_BLOCK`` bytes or a single longer text."""
    for batch in batches:
        texts = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            size, held = texts.setdefault(lang, (0, []))
            held.append(text.as_py())
            texts[lang] = size + len(held[-1]), held
            if texts[lang][0] >= _BLOCK:
                yield lang, texts.pop(lang)[1]
        for lang, (_, held) in texts.items():
            yield lang, held


def _place(lang: str, hashes: list[np.ndarray]) -> np.ndarray:
    """The bit that stands for a phrase of these words."""
    at = np.full(len(hashes[0]), xxhash.xxh64_intdigest(lang.encode()), np.uint64)
    for h in hashes:
        at = (at ^ h) * np.uint64(0x9E3779B97F4A7C15)
        at ^= at >> np.uint64(29)
    return (at % np.uint64(_PLACES)).astype(np.int64)


def _hashes(words) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))


def _counted(lang: str, size: int, words, codes: list[np.ndarray]) -> pa.RecordBatch:
    """How often each phrase occurs, given the codes of its first words, its second ..."""
    key = codes[0]
    for c in codes[1:]:
        _, key = np.unique(key * len(words) + c, return_inverse=True)
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    parts = [words.take(pa.array(c[first])) for c in codes]
    joined = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if size > 1 else parts[0]
    return pa.record_batch([pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)),
                            joined.cast(pa.binary()).cast(pa.string()), pa.array(n)], ["lang", "size", "phrase", "n"])


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def count_short(texts: DataFrame) -> DataFrame:
    """``lang, size, phrase, n`` of all words and pairs of words, and with size 0
    the number of words of each language."""
    def count(batches):
        for lang, held in _blocks(batches):
            words, codes, piece = split(held, _PLAIN)
            if len(codes):
                together = np.flatnonzero(piece[1:] == piece[:-1])
                yield pa.record_batch([[lang], pa.array([0], pa.int32()), [""], [len(codes)]], ["lang", "size", "phrase", "n"])
                yield _counted(lang, 1, words, [codes])
                yield _counted(lang, 2, words, [codes[together], codes[together + 1]])

    return _total(texts.mapInArrow(count, _COUNTS))


def bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for every phrase, in 8 MB however many there are."""
    def places(batches):
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            parts = [p.encode().split(b" ") for p in batch.column("phrase").to_pylist()]
            found = [_place(lang, [_hashes([w]) for w in words])[0] for lang, words in zip(langs, parts)]
            yield pa.record_batch([pa.array(found, pa.int64())], ["at"])

    at = F.col("at") + 1
    filled = phrases.select("lang", "phrase").mapInArrow(places, "at long") \
        .groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros((_PLACES // 32768, 4096), np.uint8)
    for part, bits in filled.collect():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def count_long(texts: DataFrame, size: int, wanted: list[tuple[int, int, np.ndarray]]) -> DataFrame:
    """``lang, size, phrase, n`` of the phrases of ``size`` words that hold one of
    ``wanted``: at which word it starts, its number of words, and its bitmap."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        for lang, held in _blocks(batches):
            words, codes, piece = split(held, _PLAIN)
            if len(codes) < size:
                continue
            hashes, last = _hashes(words.to_pylist())[codes], len(codes) - size + 1
            kept = np.zeros(last, bool)
            for start, length, bits in shared.value:
                at = _place(lang, [hashes[start + i:start + i + last] for i in range(length)])
                kept |= (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            kept = np.flatnonzero(kept & (piece[size - 1:] == piece[:last]))
            yield _counted(lang, size, words, [codes[kept + i] for i in range(size)])

    return _total(texts.mapInArrow(count, _COUNTS))


def _part(start, length) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _look_up(rows: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Add the count of the phrase in column ``part``. Common words are part of
    many phrases, so their rows are spread over several tasks."""
    # Phrases hold no tab, so the key has one reading.
    key = lambda c: F.concat("lang", F.lit("\t"), c)
    rows = rows.withColumn("key", key(part))
    known = counts.select(key("phrase").alias("key"), F.col("n").alias(name))
    return salted_join(rows, known, "key", rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")), ["phrase"]).drop("key")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, size, phrase, n`` with ``l, r, score`` of the cut that scores least
    and ``bound``, which no extension's score exceeds. Phrases with a part that
    ``counts`` lacks are left out."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")) \
        .select("*", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    found = _look_up(_look_up(cuts, counts, "first", "l"), counts, "rest", "r")
    exact = lambda c: c.cast("decimal(20,0)")
    against = lambda both: F.call_function("div", exact(F.col("n")) * F.lit(2_000_000).cast("decimal(7,0)"), both)
    return found.withColumn("score", against(exact(F.col("l")) + exact(F.col("r")))) \
        .withColumn("bound", against(exact(F.col("l")) + exact(F.col("n")))) \
        .groupBy("lang", "size", "phrase", "n").agg(
            F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.min("bound").alias("bound"), F.count(F.lit(1)).alias("cuts")) \
        .where(F.col("cuts") == F.col("size") - 1).select("lang", "size", "phrase", "n", "cut.l", "cut.r", "cut.score", "bound")


def _survivors(texts: DataFrame, counts: DataFrame, pairs: DataFrame, least: DataFrame, longest: int, common: int,
               cover: int, work: Workspace, turn: int) -> DataFrame:
    """All phrases that score at least their language's ``least`` and that no
    longer phrase covers."""
    reached = lambda df, c: df.join(least, "lang").where(F.col(c) >= F.col("least")).drop("least")
    found, grown = reached(pairs, "score"), reached(pairs, "bound")
    kept = []
    for size in range(3, longest + 1):
        wanted = [(0, size - 1, bitmap(grown)), (1, size - 1, bitmap(found))]
        name = f"{turn}_{size}"
        longer = work.write(count_long(texts, size, wanted).where(F.col("n") >= common), f"phrases_{name}")
        covers = longer.select("lang", "n", F.explode(F.array(_part(F.lit(1), F.lit(size - 1)), _part(F.lit(2), F.lit(size - 1)))).alias("phrase")) \
            .groupBy("lang", "phrase").agg(F.max("n").alias("most"))
        kept.append(found.join(covers, ["lang", "phrase"], "left")
                    .where(F.col("most").isNull() | (100 * F.col("most") < cover * F.col("n"))).drop("most"))
        for rest in range(3, size):  # shorter ones are all known
            missing = work.write(longer.select("lang", _part(F.lit(size - rest + 1), F.lit(rest)).alias("phrase")).distinct()
                                 .join(counts, ["lang", "phrase"], "left_anti"), f"missing_{name}_{rest}")
            if not missing.isEmpty():
                counts = counts.unionByName(work.write(count_long(texts, rest, [(0, rest, bitmap(missing))])
                                                 .join(missing, ["lang", "phrase"], "left_semi").select(*counts.columns), f"rests_{name}_{rest}"))
        counts = counts.unionByName(longer)
        known = work.write(scored(longer, counts), f"scored_{name}")
        found, grown = reached(known, "score"), reached(known, "bound")
    return reduce(DataFrame.unionByName, kept, found)


def best_phrases(docs: DataFrame, top: int = 2000, longest: int = 4, common: int = 30, cover: int = 80,
                 workspace: Workspace | None = None) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). A phrase has 2
    to ``longest`` words and occurs ``a`` times, ``common`` at least; ``n`` is the
    number of words in its language. Of its cuts into two parts, which occur ``l``
    and ``r`` times, the one with the lowest score counts: 2,000,000 a / (l + r),
    rounded down; of equal ones the first. A phrase is left out if a longer one
    around it occurs at least ``cover`` percent as often. Equal scores are ordered
    by ``a``, then by the phrase's bytes."""
    work = workspace or Workspace(docs.sparkSession)
    texts = docs.where(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counts = work.write(count_short(texts).where((F.col("n") >= common) | (F.col("size") == 0)), "short")
    pairs = work.write(scored(counts.where("size = 2"), counts), "pairs")
    done, aim = [], 2 * top
    while True:
        turn = len(done)
        place = F.expr("row_number() over (partition by lang order by score desc)")
        # A language with fewer pairs is searched whole.
        least = work.write(pairs.withColumn("place", place).where(F.col("place") <= aim).groupBy("lang").agg(
            F.when(F.count(F.lit(1)) == aim, F.min("score")).otherwise(0).alias("least")), f"least_{turn}")
        found = work.write(_survivors(texts, counts, pairs, least, longest, common, cover, work, turn), f"found_{turn}")
        enough = found.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        unsettled = work.write(least.join(enough, "lang", "left").where((F.col("least") > 0) & (F.coalesce("found", F.lit(0)) < top))
                               .select("lang"), f"unsettled_{turn}")
        done.append(found.join(unsettled, "lang", "left_anti"))
        if unsettled.isEmpty():
            break
        texts, counts, pairs = (x.join(unsettled, "lang", "left_semi") for x in (texts, counts, pairs))
        aim *= 8
    order = F.expr("row_number() over (partition by lang order by score desc, n desc, phrase)")
    totals = work.spark.read.parquet(work.path("short")).where("size = 0").select("lang", F.col("n").alias("words"))
    return reduce(DataFrame.unionByName, done).withColumn("rank", order.cast("long")).where(F.col("rank") <= top) \
        .join(totals, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
