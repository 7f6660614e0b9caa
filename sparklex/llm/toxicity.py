"""Toxicity by a small recurrent network that reads every text in windows.

A word enters as three numbers: how much more often toxic documents have the word
itself, and the highest and the mean such figure of its runs of four characters,
so that unknown forms of known insults count too. A bidirectional gated recurrent
network reads windows of ``WINDOW`` words, each half overlapping the next; attention
weighs its states, and the weighted sum gives the window's log odds. A document is
as toxic as its worst window.

Training uses a bounded sample, chosen by hash: about ``docs_per_label`` documents
of each label. Word figures for one half of them come from the other half, so the
network never sees a figure that its own document has shaped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklex.llm.words import split, table

WINDOW, STEP = 32, 16
HIDDEN = 8
_WORDS, _RUNS = 1 << 17, 1 << 16  # places for words and for runs of characters
_BLOCK = 2_000_000  # bytes of text scored at once
_WINDOWS = 4_096
# Words are runs of ASCII letters, digits and all other characters beyond ASCII.
_PLAIN = table(breaks=b"", gaps=bytes(i for i in range(128) if i != 10 and not chr(i).isalnum()))


class Model(NamedTuple):
    """``odds`` of words, then of character runs; ``net`` as in ``start``."""

    odds: np.ndarray
    net: dict[str, np.ndarray]


def _read(texts: list[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """The distinct words, and for every word its place among them and its text."""
    return split([t.replace(b"\n", b" ") for t in texts], _PLAIN)


def _places(words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place of each word, those of all its runs of four bytes (a space marks
    either end), and where each word's runs start."""
    listed = words.to_pylist()
    own = np.fromiter((xxhash.xxh32_intdigest(w) for w in listed), np.uint32, len(listed)).astype(np.int64) % _WORDS
    letters = np.frombuffer(b" " + b"  ".join(listed) + b"  ", np.uint8).astype(np.uint32)
    n = np.fromiter(map(len, listed), np.int64, len(listed))
    counts = np.maximum(n - 1, 1)
    starts = np.cumsum(counts) - counts
    at = np.repeat(np.cumsum(n + 2) - (n + 2) - starts, counts) + np.arange(counts.sum())
    runs = letters[at] | letters[at + 1] << 8 | letters[at + 2] << 16 | letters[at + 3] << 24
    return own, (runs * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64) % _RUNS + _WORDS, starts


def inputs(words: pa.LargeBinaryArray, odds: np.ndarray) -> np.ndarray:
    """Three numbers for every word."""
    own, runs, starts = _places(words)
    values = odds[runs]
    n = np.diff([*starts, len(runs)])
    return np.stack([odds[own], np.maximum.reduceat(values, starts), np.add.reduceat(values, starts) / n], 1).astype(np.float32)


def _odds(n: np.ndarray, docs: np.ndarray, weight: float = 1.0) -> np.ndarray:
    """Log odds of toxic against clean documents for each place, 0 where there is
    no evidence; ``n`` and ``docs`` count clean, then toxic documents."""
    share = docs / docs.sum()
    clean, toxic = (np.log((n[i] + weight * share[i]) / share[i]) for i in (0, 1))
    return (toxic - clean).astype(np.float32)


def windows(doc: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and documents of all windows, given the document of every word.
    Every word is in a window; a document without words has none."""
    n = np.bincount(doc, minlength=n_docs)
    per_doc = np.where(n > 0, np.maximum(-(-(n - STEP) // STEP), 1), 0)
    owner = np.repeat(np.arange(n_docs), per_doc)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    return (np.cumsum(n) - n)[owner] + place * STEP, owner


def start(seed: int = 7) -> dict[str, np.ndarray]:
    """Weights for both directions: of the inputs, of the states and the offsets
    of the update, reset and candidate gates; then attention and output."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape: (draw.normal(size=shape) * 0.3).astype(np.float32)
    return {"x": normal(2, 3, 3 * HIDDEN), "h": normal(2, HIDDEN, 3 * HIDDEN), "b": normal(2, 1, 3 * HIDDEN),
            "attention": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "offset": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _gru(x, weights: np.ndarray, trace: list | None = None) -> list[np.ndarray]:
    """States after each of the inputs ``x``, which the gates' weights have met."""
    h, out = np.zeros((len(x[0]), HIDDEN), np.float32), []
    for now in x:
        a = h @ weights
        zr = _sigmoid(now[:, :2 * HIDDEN] + a[:, :2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        new = np.tanh(now[:, 2 * HIDDEN:] + r * a[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((h, z, r, new, a[:, 2 * HIDDEN:]))
        h = new + z * (h - new)
        out.append(h)
    return out


def _pool(states: np.ndarray, real: np.ndarray, net) -> tuple[np.ndarray, np.ndarray]:
    """Attention over the real words' ``states`` (step, window, unit), and its sum."""
    e = np.where(real, states @ net["attention"], -1e9)
    e = np.exp(e - e.max(0))
    weights = e / e.sum(0)
    return weights, (weights[:, :, None] * states).sum(0)


def log_odds(projected: np.ndarray, codes: np.ndarray, real: np.ndarray, net) -> np.ndarray:
    """Of each window in ``codes`` (step, window), whose words have the rows of
    ``projected`` (direction, word, gate)."""
    ahead = _gru([projected[0][c] for c in codes], net["h"][0])
    back = _gru([projected[1][c] for c in codes[::-1]], net["h"][1])[::-1]
    _, pooled = _pool(np.concatenate([np.stack(ahead), np.stack(back)], 2), real, net)
    return pooled @ net["out"] + net["offset"]


def gradient(x: np.ndarray, real: np.ndarray, y: np.ndarray, weight: np.ndarray, net) -> tuple[float, dict[str, np.ndarray]]:
    """Weighted log loss of windows ``x`` (step, window, input) and its gradient."""
    traces, states = ([], []), []
    for d, seq in enumerate((x, x[::-1])):
        found = np.stack(_gru(seq @ net["x"][d] + net["b"][d], net["h"][d], traces[d]))
        states.append(found if d == 0 else found[::-1])
    states = np.concatenate(states, 2)
    attention, pooled = _pool(states, real, net)
    odds = pooled @ net["out"] + net["offset"]
    loss = float((weight * (np.logaddexp(0, odds) - y * odds)).sum())
    to_odds = weight * (_sigmoid(odds) - y)
    to_pooled = to_odds[:, None] * net["out"]
    to_weight = (states * to_pooled).sum(2)
    to_e = attention * (to_weight - (attention * to_weight).sum(0))
    to_states = attention[:, :, None] * to_pooled + to_e[:, :, None] * net["attention"]
    out = {"out": pooled.T @ to_odds, "offset": to_odds.sum(keepdims=True), "attention": (to_e[:, :, None] * states).sum((0, 1))}
    grads = {"x": [], "h": [], "b": []}
    for d in (0, 1):
        seq = x if d == 0 else x[::-1]
        given = to_states[:, :, :HIDDEN] if d == 0 else to_states[::-1, :, HIDDEN:]
        later, to_h, to_gates = np.zeros_like(given[0]), np.zeros_like(net["h"][d]), []
        for (h, z, r, new, a), g in zip(reversed(traces[d]), given[::-1]):
            g = g + later
            to_new = g * (1 - z) * (1 - new * new)
            to_z, to_r = g * (h - new) * z * (1 - z), to_new * a * r * (1 - r)
            to_a = np.concatenate([to_z, to_r, to_new * r], 1)
            to_h += h.T @ to_a
            later = g * z + to_a @ net["h"][d].T
            to_gates.append(np.concatenate([to_z, to_r, to_new], 1))
        to_gates = np.stack(to_gates[::-1])
        grads["x"].append(np.tensordot(seq, to_gates, ((0, 1), (0, 1))))
        grads["h"].append(to_h)
        grads["b"].append(to_gates.sum((0, 1))[None])
    return loss, out | {k: np.stack(v) for k, v in grads.items()}


def fit(x: np.ndarray, real: np.ndarray, y: np.ndarray, weight: np.ndarray, passes: int = 30, batch: int = 256) -> dict[str, np.ndarray]:
    """Train the network by Adam on windows ``x`` (window, step, input)."""
    net, draw = start(), np.random.default_rng(3)
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    turn, turns = 0, max(passes * -(-len(x) // batch), 400)
    while turn < turns:
        for at in np.array_split(draw.permutation(len(x)), -(-len(x) // batch)):
            turn += 1
            _, grads = gradient(x[at].transpose(1, 0, 2), real[at].T, y[at], weight[at] / weight[at].sum(), net)
            rate = 0.02 * (1 - turn / (turns + 1))
            for k, g in grads.items():
                g = g + 1e-4 * net[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                step = first[k] / (1 - 0.9 ** turn) / (np.sqrt(second[k] / (1 - 0.99 ** turn)) + 1e-6)
                net[k] = (net[k] - rate * step).astype(np.float32)
    return net


def _window_codes(first: np.ndarray, owner: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of each window are (step, window), and which are real."""
    at = first + np.arange(WINDOW)[:, None]
    inside = np.minimum(at, len(doc) - 1)
    return inside, (at < len(doc)) & (doc[inside] == owner)


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = 3_000) -> Model | None:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``: 1
    toxic, 0 clean); rows with a null or an empty text are left out. None unless
    there are labelled texts of both kinds in both halves of the sample."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    n = dict(known.groupBy("toxic").count().collect())
    if len(n) < 2:
        return None
    # Drawn from the labels alone, so the sample is small enough to go to every task.
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = known.where(lot < F.when(F.col("toxic") == 1, docs_per_label / n[1]).otherwise(docs_per_label / n[0]))
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    sample = docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(drawn), "doc_id") \
        .select("text", "toxic", half.alias("half"))

    def count(batches):
        """How many documents of each half and label have each word or run; place -1 counts all."""
        for pdf in batches:
            for (toxic, part), texts in pdf.groupby(["toxic", "half"])["text"]:
                found = [np.array([-1])]
                for text in texts:
                    words, _, _ = _read([text.encode()])
                    own, runs, _ = _places(words) if len(words) else ([], [], None)
                    found += [np.unique(own), np.unique(runs), [-1]]
                places, times = np.unique(np.concatenate(found[1:]).astype(np.int64), return_counts=True)
                yield pd.DataFrame({"toxic": toxic, "half": part, "place": places, "n": times})

    counts = sample.mapInPandas(count, "toxic int, half int, place int, n long").groupBy("toxic", "half", "place").agg(F.sum("n").alias("n")) \
        .where("n > 1 or place < 0").toPandas()
    seen = np.zeros((2, 2, _WORDS + _RUNS + 1))  # half, label, place; the last counts documents
    np.add.at(seen, (counts["half"], counts["toxic"], counts["place"]), counts["n"])
    if not seen[:, :, -1].all():
        return None
    of_other = [_odds(seen[1 - h, :, :-1], seen[1 - h, :, -1]) for h in (0, 1)]

    def cut(batches):
        """The window with the highest word figures of every text, and of clean ones another."""
        for pdf in batches:
            for toxic, part, text in zip(pdf["toxic"], pdf["half"], pdf["text"]):
                words, codes, doc = _read([text.encode()])
                if not len(codes):
                    continue
                x = inputs(words, of_other[part])[codes]
                first, owner = windows(doc, 1)
                at, real = _window_codes(first, owner, doc)
                heat = np.where(real, x[at].max(2), -9).max(0)
                chosen = [int(heat.argmax())] + [len(text) % len(first)] * (toxic == 0)
                yield pd.DataFrame({"toxic": toxic, "x": [(x[at[:, i]] * real[:, i, None]).tobytes() for i in chosen],
                                    "words": [int(real[:, i].sum()) for i in chosen]})

    cuts = sample.mapInPandas(cut, "toxic int, x binary, words int").toPandas()
    y = cuts["toxic"].to_numpy(np.float32)
    if len(set(y)) < 2:
        return None
    x = np.stack([np.frombuffer(b, np.float32).reshape(WINDOW, 3) for b in cuts["x"]])
    real = np.arange(WINDOW) < cuts["words"].to_numpy()[:, None]
    # Weigh the sample back to the labels' true shares.
    weight = np.where(y == 1, max(1, n[1] / docs_per_label), max(1, n[0] / docs_per_label)).astype(np.float32)
    return Model(_odds(seen[:, :, :-1].sum(0), seen[:, :, -1].sum(0)), fit(x, real, y, weight))


def score_texts(texts: list[bytes], model: Model) -> np.ndarray:
    """Log odds of each text's worst window; those of an empty window without words."""
    net, found = model.net, np.full(len(texts), -np.inf)
    words, codes, doc = _read(texts)
    if len(codes):
        x = inputs(words, model.odds)
        projected = np.stack([x @ net["x"][d] + net["b"][d] for d in (0, 1)])
        first, owner = windows(doc, len(texts))
        projected = np.concatenate([projected, net["b"]], 1)  # the last row is for steps after a text's end
        for i in range(0, len(first), _WINDOWS):
            at, real = _window_codes(first[i:i + _WINDOWS], owner[i:i + _WINDOWS], doc)
            odds = log_odds(projected, np.where(real, codes[at], len(words)), real, net)
            np.maximum.at(found, owner[i:i + _WINDOWS], odds)
    return np.where(np.isneginf(found), net["offset"][0], found)


def score(text: Column, model: Model | None) -> Column:
    """Probability, 0 to 1, that a text is toxic. A null or empty text, or one
    without words, has the network's score of nothing read; without a model
    every text scores 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        out, held, size = [], [], 0
        for i, text in enumerate(texts, 1):
            held.append((text or "").encode())
            size += len(held[-1])
            if size >= _BLOCK or i == len(texts):
                out.append(score_texts(held, model))
                held, size = [], 0
        return pd.Series(_sigmoid(np.concatenate(out)) if out else [], dtype="float64")

    return probability(text)
