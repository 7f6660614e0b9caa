"""A quality classifier that compares how well good and bad text compress.

One zstandard dictionary is built from blocks of good labelled text, one from
bad. A text is cut into blocks, every block is compressed with either
dictionary, and the difference of the two total sizes, as a share of their sum,
is turned into the probability of good text by logistic regression.

Training uses a bounded sample of labelled documents, chosen by hash: about
``docs_per_label`` for each label. Half of them give the dictionaries' blocks,
the other half, as whole texts, calibrates the score.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1_000
LEVEL = 3


class Model(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    loaded = zstd.ZstdCompressionDict(dictionary)
    loaded.precompute_compress(level=LEVEL)
    return zstd.ZstdCompressor(dict_data=loaded, write_content_size=False, write_dict_id=False)


def difference(text: str | None, good: bytes, bad: bytes) -> float:
    """Above 0 if good text's dictionary compresses the whole text better."""
    data = (text or "").encode()
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    a, b = (sum(len(compress(x)) for x in blocks) for compress in (_compressor(good).compress, _compressor(bad).compress))
    return (b - a) / (a + b) if blocks else 0.0


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = 4_000, dictionary_bytes: int = 100_000,
          blocks_per_doc: int = 20) -> Model | None:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``:
    1 good, 0 bad); rows with a null or an empty text are left out. None unless
    there is text of both kinds in both halves of the sample.

    A dictionary learns from about ``blocks_per_doc`` blocks of a longer text, evenly
    spread over it, so that no long text dominates; the calibration reads whole texts."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(F.col("quality").isin(0, 1))
    n = dict(known.groupBy("quality").count().collect())
    if len(n) < 2:
        return None
    # Drawn from the labels alone, so the texts needn't move: the sample is
    # small enough to go to every task.
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = known.where(lot < F.when(F.col("quality") == 1, docs_per_label / n[1]).otherwise(docs_per_label / n[0]))
    sample = docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(drawn), "doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))

    def cut(batches):
        for pdf in batches:
            for q, text in zip(pdf["quality"], pdf["text"]):
                data = text.encode()
                starts = range(0, len(data), BLOCK * max(1, len(data) // (blocks_per_doc * BLOCK)))
                yield pd.DataFrame({"quality": q, "block": [data[i:i + BLOCK] for i in starts]})

    blocks = sample.where(half == 0).select("quality", "text").mapInPandas(cut, "quality int, block binary").toPandas()
    kinds = [[bytes(x) for x in blocks["block"][blocks["quality"] == q]] for q in (1, 0)]
    good, bad = (_dictionary(x, dictionary_bytes) for x in kinds)

    @F.pandas_udf("double")
    def differences(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: difference(t, good, bad))

    held = sample.where(half == 1).select("quality", differences("text").alias("x")).toPandas()
    y = held["quality"].to_numpy(float)
    if not all(kinds) or len(set(y)) < 2:
        return None
    # Weigh the sample back to the labels' true shares.
    weight = np.where(y == 1, max(1, n[1] / docs_per_label), max(1, n[0] / docs_per_label))
    return Model(good, bad, *_logistic(held["x"].to_numpy(), y, weight))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on the samples, or their text if they are too few."""
    try:
        return zstd.train_dictionary(size, samples).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[-size:].rjust(8)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a slight pull towards zero."""
    features, w = np.column_stack([x * 100, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (y - p)) - 1e-3 * w
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] * 100), float(w[1])


def score(text: Column, model: Model | None) -> Column:
    """Probability, 0 to 1, that a text is good; an empty or null text has the
    score of an undecided one. Without a model every text scores 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        x = np.array([difference(t, model.good, model.bad) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -500, 500))))

    return probability(text)
