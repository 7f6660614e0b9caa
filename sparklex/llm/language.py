"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts, up to three bytes long, holds how
often each byte followed. A byte that never followed a context costs an escape
to the next shorter one; bytes the longer context knows are then excluded, so
each context's probabilities add up to one. The statistics are frozen after
training, hence the code length of every (context, byte) is worked out once
and scoring a text is a table lookup per byte. The language whose model
encodes the whole text in the fewest bits wins.

Training uses a bounded sample: about ``docs_per_language`` labelled texts of
each language, chosen by hash. A language without labelled text is not learned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
UNKNOWN = "und"
_START = b"\n" * ORDER  # the context of a text's first bytes
_BLOCK = 1 << 18


class Model(NamedTuple):
    """``child[node, byte]`` extends a context by the byte before it (the last
    row means none); ``bits[node, byte, language]`` is the code length."""

    languages: list[str]
    symbol: np.ndarray
    child: np.ndarray
    bits: np.ndarray


def _grams(text: bytes) -> np.ndarray:
    """Each byte with the three before it, as one number."""
    b = np.frombuffer(_START + text, np.uint8).astype(np.int64)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def _count(batches):
    for pdf in batches:
        for lang, texts in pdf.groupby("lang")["text"]:
            for i in range(0, len(texts), 200):
                grams, n = np.unique(np.concatenate([_grams(t.encode()) for t in texts[i:i + 200]]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})


def train(labelled: DataFrame, docs_per_language: int = 1500, max_contexts: int = 12_000) -> Model:
    """Learn from the columns ``lang`` and ``text``; rows with a null in either,
    or an empty text, teach nothing. Of the contexts of each length the most frequent
    ``max_contexts`` are kept, which bounds the model that every task holds; where a
    context is missing, the next shorter one predicts."""
    known = labelled.select("lang", "text").where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    share = known.groupBy("lang").agg((docs_per_language / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    # Every task holds a model of each language, so a row for each is small.
    sample = known.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")
    counts = sample.mapInPandas(_count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return _build(counts, max_contexts)


def _build(counts: pd.DataFrame, max_contexts: int) -> Model:
    languages = sorted(counts["lang"].unique())
    lang = np.searchsorted(languages, counts["lang"]) if languages else np.zeros(0, int)
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    seen = np.unique(np.concatenate([gram >> s & 255 for s in (0, 8, 16, 24)]))
    # Bytes never seen in training share the last symbol.
    symbol = np.full(256, len(seen), np.uint8 if len(seen) < 256 else np.int16)
    symbol[seen] = np.arange(len(seen))
    width = len(seen) + 1
    weight = np.ones(width)
    weight[-1] = 256 - len(seen)
    last = symbol[gram & 255].astype(np.int64)
    contexts = gram >> 8
    # Level by level: contexts of 0, 1, 2, 3 bytes, each below its shorter one.
    keys, first, p = [np.zeros(1, np.int64)], [0], []
    for level in range(ORDER + 1):
        own = contexts & (1 << 8 * level) - 1
        if level:
            found, at = np.unique(own, return_inverse=True)
            often = np.bincount(at, n, len(found))
            kept = np.sort(np.argsort(-often, kind="stable")[:max_contexts])
            kept = kept[np.isin(found[kept] & (1 << 8 * (level - 1)) - 1, keys[-1])]
            keys.append(found[kept])
            first.append(first[-1] + len(keys[-2]))
        node = np.searchsorted(keys[level], own)
        node[node == len(keys[level])] = 0
        real = keys[level][node] == own
        c = np.zeros((len(keys[level]), width, len(languages)))
        np.add.at(c, (node[real], last[real], lang[real]), n[real])
        if level:
            shorter = p[-1][np.searchsorted(keys[level - 1], keys[level] & (1 << 8 * (level - 1)) - 1)]
        else:
            shorter = np.full((1, width, len(languages)), 1 / 256)
        total, distinct = c.sum(1, keepdims=True), (c > 0).sum(1, keepdims=True)
        rest = (shorter * (c == 0) * weight[:, None]).sum(1, keepdims=True)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
        p.append(np.where(c > 0, c / np.maximum(total + distinct, 1), escape * shorter / np.maximum(rest, 1e-12)))
    nodes = first[-1] + len(keys[-1])
    child = np.full((nodes + 1, width), nodes, np.int32)
    for level in range(1, ORDER + 1):
        parent = np.searchsorted(keys[level - 1], keys[level] & (1 << 8 * (level - 1)) - 1) + first[level - 1]
        child[parent, symbol[keys[level] >> 8 * (level - 1)]] = np.arange(len(keys[level])) + first[level]
    return Model(languages, symbol, child, -np.log2(np.concatenate(p)).astype(np.float32))


def code_lengths(model: Model, text: bytes) -> np.ndarray:
    """Bits that each language's model needs for the whole text."""
    total, none = np.zeros(len(model.languages)), len(model.child) - 1
    symbols = model.symbol[np.frombuffer(_START + text, np.uint8)]
    for i in range(ORDER, len(symbols), _BLOCK):
        now = symbols[i:i + _BLOCK]
        node = reached = np.zeros(len(now), np.int32)
        for back in range(1, ORDER + 1):
            reached = model.child[reached, symbols[i - back:i - back + len(now)]]
            node = np.where(reached == none, node, reached)
        total += model.bits[node, now].sum(0, dtype=np.float64)
    return total


def predict(text: Column, model: Model) -> Column:
    """``struct<lang, score>``: the language and the model's certainty, 0 to 1.

    A text that is null or has no letter, or any text if no language was
    learned, gives ``und`` with score 0. Of equally good languages the first
    in alphabetical order is taken."""

    @F.pandas_udf("lang string, score double")
    def languages(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            if not t or not model.languages or not any(map(str.isalpha, t)):
                out.append((UNKNOWN, 0.0))
                continue
            bits = code_lengths(model, t.encode())
            best = int(bits.argmin())
            out.append((model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
        return pd.DataFrame(out, columns=["lang", "score"])

    return languages(text)
