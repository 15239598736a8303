"""Hashing the words and word shingles of many texts at once with NumPy.

Words are maximal runs of characters other than ASCII white space, with A-Z
lower-cased.  A whole slice of texts is hashed in one pass over its UTF-8
bytes: prefix sums of a polynomial in an odd base modulo 2**64 give every
word's hash by one subtraction, because odd numbers have inverses there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_SLICE_BYTES = 1_000_000
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse, kept per worker process."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, count: int) -> None:
        if len(cls.up) < count:
            count = max(count, _SLICE_BYTES + 1)
            cls.up = _powers(_BASE, count)
            cls.down = _powers(pow(_BASE, -1, 1 << 64), count)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and len+1 offsets; null is empty."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8, at[-1] - at[0], at[0]), at - at[0]


def slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) of consecutive rows of about ``limit`` bytes, to bound memory."""
    _, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def hash_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that ``at`` bounds in ``data``, and where they begin."""
    _Powers.reach(len(data) + 1)
    inside = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a text begins or ends here
    edge[at] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _Powers.up[:len(data)], out=sums[1:])
    words = (sums[ends] - sums[starts]) * _Powers.down[starts]
    return mix64(words + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), starts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A text of fewer words gives its whole word sequence as one shingle, and a
    text without words an empty set.
    """
    for _, part in slices(texts):
        data, edges = text_bytes(part)
        words, starts = hash_words(data, edges)
        at = np.searchsorted(starts, edges)
        factors = _powers(0xC2B2AE3D27D4EB4F, width + 1)[1:]
        joined = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for j in range(width):
            joined += words[j:len(joined) + j] * factors[j]
        joined = mix64(joined)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(joined[a:b - width + 1])
            elif b > a:
                short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64)
                yield mix64(np.array([short + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
