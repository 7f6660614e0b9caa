"""Rules that reject low-quality text, applied as a short-circuit cascade.

Each rule looks at a text alone. ``ranked`` runs every rule on a sample and
orders them by rejected texts per second spent, so that ``passes`` decides most
bad texts with the cheapest tests; the order never changes the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 5


def words(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.encode().split()


def word_chars(text: str) -> int:
    """Code points inside words."""
    return len(text) - sum(map(text.count, WHITE_SPACE))


def symbols(text: str) -> int:
    return sum(map(text.count, SYMBOLS))


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def repeated_words(found: list[bytes]) -> int:
    """Words inside five-word windows that the text has at least twice."""
    if len(found) <= WINDOW:
        return 0
    ids = np.fromiter(map(hash, found), np.int64, len(found)).astype(np.uint64)
    n = len(ids) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (ids[i:i + n] ^ ids[i:i + n] >> np.uint64(31))
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(ids), bool)
    for i in range(WINDOW):
        covered[i:i + n] |= twice
    return int(covered.sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[str], bool]


def too_few_words(text: str) -> bool:
    return len(words(text)) < 10


def too_repetitive(text: str) -> bool:
    found = words(text)
    return 100 * repeated_words(found) > 20 * len(found)


def too_many_symbols(text: str) -> bool:
    """More than one symbol for every ten words."""
    return 10 * symbols(text) > len(words(text))


def repeats_lines(text: str) -> bool:
    """Over 30 % of the lines with words are copies of earlier ones."""
    return 10 * duplicate_lines(text) > 3 * sum(1 for line in text.split("\n") if line.strip(WHITE_SPACE))


def odd_word_length(text: str) -> bool:
    """Words of fewer than 3 or more than 10 characters on average."""
    return not 3 * len(words(text)) <= word_chars(text) <= 10 * len(words(text))


def shouts(text: str) -> bool:
    """More capitals than small letters, of those with both forms."""
    capitals = len(re.findall("[A-Z]", text))
    return capitals > len(text) / 4 and capitals > len(re.findall("[a-z]", text))


RULES = (
    Rule("too_few_words", too_few_words),
    Rule("too_repetitive", too_repetitive),
    Rule("too_many_symbols", too_many_symbols),
    Rule("repeats_lines", repeats_lines),
    Rule("odd_word_length", odd_word_length),
    Rule("shouts", shouts),
)


def ranked(texts: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000) -> list[Rule]:
    """The rules by rejections per second on about ``sample_rows`` rows of the
    column ``text``. Without rows they keep the order given."""

    def measure(batches):
        for pdf in batches:
            for i, rule in enumerate(rules):
                start = time.perf_counter()
                rejected = sum(map(rule.rejects, pdf["text"]))
                yield pd.DataFrame({"rule": [i], "rejected": [rejected], "seconds": [time.perf_counter() - start]})

    share = min(1.0, sample_rows / max(1, texts.count()))
    sample = texts.select(F.coalesce("text", F.lit("")).alias("text")).sample(share, seed=1)
    rates = sample.mapInPandas(measure, "rule int, rejected long, seconds double").groupBy("rule") \
        .agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect()
    by_rule = {r["rule"]: r["rate"] or 0 for r in rates}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -by_rule.get(i, 0))]


def passes(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether no rule rejects the text; later rules see only what is left.
    A null text counts as empty."""

    @F.pandas_udf("boolean")
    def verdict(texts: pd.Series) -> pd.Series:
        left = texts.fillna("")
        for rule in rules:
            left = left[[not rule.rejects(t) for t in left]]
        return pd.Series(texts.index.isin(left.index), texts.index)

    return verdict(text)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    """The counts that the rules build on, for every text; null counts as empty."""
    rows = []
    for text in texts.fillna(""):
        found = words(text)
        rows.append((len(found), word_chars(text), symbols(text), duplicate_lines(text), repeated_words(found)))
    return pd.DataFrame(rows, columns=list(MEASURES))
