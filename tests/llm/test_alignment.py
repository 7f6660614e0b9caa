"""Token alignment against a plain comparison of both tokenizers' tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sparklex.llm import alignment


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f, \
            open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as g:
        return f.read(), g.read()


def spans(tokens):
    """Each token id with where its bytes start and end."""
    end = 0
    for i, data in tokens:
        end += len(data)
        yield i, end - len(data), end


def plain(rows, byte_bpe, piece_model):
    first, second = Tokenizer.from_str(byte_bpe), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    docs, holders = [], Counter()
    for text in rows:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or any(b"".join(x for _, x in t) != f" {text}".encode() for t in (a, b)):
            docs.append(None)
            continue
        a, b = [*spans(a)], [*spans(b)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[[str(i) for i, _, e in tokens if low < e <= high] for tokens in (a, b)] for low, high in zip([0, *ends], ends)]
        docs.append((len(a), len(b), len(groups), links, ";".join("|".join(map(",".join, g)) for g in groups)))
        holders.update(set(links))
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    for d in docs:
        yield (0, 0, 0, 0, 0, 0, "") if d is None else (
            *d[:3], len(d[3]), sum(holders[x] == most[x[0]] for x in d[3]), sum(holders[x] for x in d[3]),
            hashlib.sha256(d[4].encode()).hexdigest())


def test_alignment(spark, texts, files):
    draw = random.Random(5)
    words = ["the", "unbelievable", "kucing", "größer", "日本語", "😀", "12,345", "don't", "<|endoftext|>", "</s>", "x_y", "ing", "\n", "(a)"]
    rows = [None, "", " ", "a", "  two  spaces ", "tab\there", "ﬁ ½ ①", "▁", "same text", "same text", "\x00", "a " * 700]
    rows += [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(120)]
    got = alignment.alignment(texts(rows).repartition(3), *files)
    assert {r.doc_id: tuple(r[1:]) for r in got.collect()} == dict(enumerate(plain(rows, *files)))
    assert got.count() == len(rows)
    assert alignment.alignment(texts(rows).where("doc_id < 0"), *files).count() == 0


def test_long_texts_keep_all_tokens(spark, texts, files):
    row, = alignment.alignment(texts(["one two three " * 40_000]), *files).collect()
    assert row.n_links >= row.n_a >= 120_000 and row.count_sum == row.n_links == row.n_best


def test_bitmaps_hold_all_links():
    draw = np.random.default_rng(2)
    pair = np.minimum(draw.geometric(0.05, 60_000), 200)
    doc = np.where(pair < 20, draw.integers(0, alignment.DOCS, len(pair)), draw.integers(0, 30, len(pair)))
    pairs, n, bitmaps, planes = alignment.invert(pair, doc)
    got = {(p, d): k for p, *held in zip(pairs.tolist(), bitmaps, planes) for d, k in zip(*(x.tolist() for x in alignment.postings(*held)))}
    assert got == Counter(zip(pair.tolist(), doc.tolist()))
    assert n.tolist() == [len({d for p, d in got if p == q}) for q in pairs.tolist()]
    assert {len(b) == alignment.DOCS // 8 for b in bitmaps} == {True, False}
