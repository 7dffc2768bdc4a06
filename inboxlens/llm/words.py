"""Words of many texts at once, as 64-bit hashes.

Operators on word sequences need every word of every document.  Here one
Arrow batch of texts is cut into words with numpy over its bytes, with no
Python object per word.  A word is a maximal run of characters other than
space and the control characters 9 to 13; A to Z count as a to z unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text worked on at once; a longer text is taken alone.  numpy needs
# about 40 times this much memory meanwhile.
CHUNK_BYTES = 2_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Spaces, signs and control characters; everything but ASCII letters, digits and other scripts.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C13  # odd, so that its powers have inverses modulo 2**64
INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    return _powers(1 << max(n, CHUNK_BYTES).bit_length(), base)[:n]


@dataclass
class Words:
    """Words of some texts: ``text`` is each word's row, ``start``/``end`` its bytes in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words at the end."""
        return np.searchsorted(self.text, np.arange(len(self.offsets)))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``n`` words within a text, and the index of its first word."""
        if len(self.hash) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        last = len(self.hash) - n + 1
        out = np.zeros(last, np.uint64)
        for k in range(n):
            out = mix(out + self.hash[k:k + last])
        at = np.flatnonzero(self.text[:last] == self.text[n - 1:])
        return out[at], at


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to all rows of ``docs``, some texts (column ``text``) at a time."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                yield work(piece)
    return docs.mapInArrow(each, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (NULL counts as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most ``limit`` bytes of text; a longer text comes alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words(texts: pa.Array, breaks: np.ndarray = SPACE, fold_case: bool = True) -> Words:
    """All words of the texts, in order; ``breaks`` tells for each byte whether it ends a word."""
    data, offsets = text_bytes(texts)
    n = len(data)
    data = LOWER[data] if fold_case else data
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < n)]
    first[edge] = inside[edge + 1]  # neighbouring texts are not one word
    last[edge - 1] = inside[edge]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers(n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(n + 1, INVERSE)[start])
    return Words(data, offsets, start, end, np.searchsorted(offsets, start, "right") - 1, hashes)
