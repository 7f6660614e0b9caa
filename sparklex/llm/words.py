"""Split many texts into words at once, with numpy over their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LETTERS = bytes(range(65, 91)), bytes(range(97, 123))


def table(breaks: bytes, gaps: bytes) -> bytes:
    """A translation that lower-cases A to Z and turns ``breaks`` into line feeds
    and ``gaps`` into spaces."""
    return bytes.maketrans(breaks + gaps + LETTERS[0], b"\n" * len(breaks) + b" " * len(gaps) + LETTERS[1])


def split(texts: list[bytes], plain: bytes) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """The distinct words, and for every word of the texts its place among them
    and how many line feeds come before it. Texts are joined by a line feed and
    translated by ``plain``; line feeds and spaces stand between words."""
    data = np.frombuffer(b"\n".join(texts).translate(plain), np.uint8)
    gap = (data == 32) | (data == 10)
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])])
    coded = found.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.searchsorted(np.flatnonzero(data == 10), starts)
