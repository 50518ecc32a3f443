"""Words of many texts at once, as NumPy arrays.

A word is a longest run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Splitting and hashing
work on the UTF-8 bytes of a whole slice of texts, without a Python loop over
words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
HEAD_BYTES = 6
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[np.uint64, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES), base)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


@dataclass
class Words:
    """The words of ``n_texts`` texts: text number, byte span and hash of each,
    and the hash of its first HEAD_BYTES bytes."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    head: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets between them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(at[-1] - at[0])
    if not size:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8, size, int(at[0])), at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or of one longer text."""
    _, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last
        first = last


def split_words(texts: pa.Array) -> Words:
    data, at = text_bytes(texts)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BLANKS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    back = powers(_INVERSE, len(data) + 1)[start]
    whole, head = (mix((sums[x] - sums[start]) * back) for x in (end, np.minimum(end, start + HEAD_BYTES)))
    return Words(data, np.searchsorted(at, start, "right") - 1, start, end, whole, head, len(texts))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and the offsets between texts.

    A text with fewer words, but at least one, has its whole sequence as one run.
    """
    counts = words.counts()
    firsts = np.concatenate([[0], np.cumsum(counts)])
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(words.n_texts), runs)
    begin = np.arange(at[-1]) - at[owner] + firsts[owner]
    out = np.full(at[-1], _BASE)
    for k in range(size):
        here = begin + k < firsts[owner + 1]
        out[here] = mix(out[here] * np.uint64(3) + words.hash[begin[here] + k])
    return out, at
