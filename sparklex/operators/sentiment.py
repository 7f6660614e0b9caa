"""Score words with an injected three-class sentiment model.

The model is passed in as a factory (a zero-argument callable returning an
object with ``predict(list[str]) -> list[str]``). It is built once per task
inside ``mapInPandas`` and applied to Arrow batches of distinct words, so the
model loads once per task, never per row, and each word is scored once.

``HashSentimentModel`` is a deterministic baseline for offline runs and tests:
it labels a word by a stable hash of its text. Plug a real pretrained
classifier in through ``model_factory`` for meaningful labels.
"""

from __future__ import annotations

import hashlib
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

LABELS = ("negative", "neutral", "positive")


class HashSentimentModel:
    """Deterministic stand-in classifier: label = md5(word) mod 3."""

    def predict(self, texts: list) -> list:
        out = []
        for t in texts:
            if t is None:
                out.append(None)
            else:
                h = int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16)
                out.append(LABELS[h % 3])
        return out


def hash_model_factory():
    return HashSentimentModel()


def score_words(words: DataFrame, model_factory: Callable = hash_model_factory,
                column: str = "words") -> DataFrame:
    """``(words, sentiment)`` for each row of ``words`` (distinct words expected)."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            texts = pdf[column].tolist()
            yield pd.DataFrame({column: texts, "sentiment": model.predict(texts)})

    return words.select(column).mapInPandas(score, f"{column} string, sentiment string")
