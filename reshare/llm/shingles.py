"""Hashes of word n-grams for many texts at once.

Words are maximal runs of bytes other than ASCII white space.  A word's hash
is a polynomial over its bytes, taken from one running sum over the whole
buffer, so the work per byte does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # a dozen temporary arrays take eight bytes a byte each
_RANDOM = np.random.default_rng(20_240_229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES = (_powers(_BASE, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES))


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """``texts`` in runs of about ``limit`` bytes, each with its first index."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) + 1 > limit:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def shares(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The bytes of ``texts`` in runs of about ``limit``, each with its first
    index; null is empty.  Only one run at a time leaves Arrow's memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        part = texts.slice(first, stop - first)
        yield first, [t or b"" for t in part.cast(pa.large_binary()).to_pylist()]
        first = stop


def long_text_parts(text: bytes, n: int, limit: int = CHUNK_BYTES) -> Iterator[bytes]:
    """``text`` in parts of about ``limit`` bytes that together have the same
    ``n``-word shingles: each repeats the last words of the one before."""
    start, tail = 0, b""
    while start < len(text):
        end = start + limit
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        part = text[start:end]
        if not start or part.strip():
            part = tail + part
            yield part
            tail = b" ".join(part.rsplit(None, n - 1)[-(n - 1):]) + b" " if n > 1 else b""
        start = end


def prefix_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Running hash sums and factors: ``(total[b] - total[a]) * back[a]`` is
    the hash of ``data[a:b]`` wherever it stands."""
    buf = np.frombuffer(data, np.uint8)
    forward, back = _TABLES
    if len(buf) >= len(forward):
        forward, back = _powers(_BASE, len(buf) + 1), _powers(_INVERSE, len(buf) + 1)
    sums = np.cumsum(_BYTE_CODES[buf] * forward[:len(buf)], dtype=np.uint64)
    return np.concatenate((np.zeros(1, np.uint64), sums)), back


def shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word shingles and, for each text, the end of its
    share.  A text of fewer than ``n`` words, but at least one, has a single
    shingle of all its words."""
    data = b" ".join(texts) + b" "
    ends = np.cumsum([len(t) + 1 for t in texts])
    total, back = prefix_hashes(data)
    space = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
    starts, stops = edges[0::2], edges[1::2]
    words = mix((total[stops] - total[starts]) * back[starts])
    last_word = np.searchsorted(starts, ends)  # words before the end of each text
    text_of = np.repeat(np.arange(len(texts)), np.diff(last_word, prepend=0))
    room = last_word[text_of] - np.arange(len(words)) if len(words) else np.zeros(0, int)
    first_word = np.diff(text_of, prepend=-1) != 0
    keep = (room >= n) | first_word
    out = np.zeros(len(words), np.uint64)
    for k in range(n):
        reach = room > k
        out[reach] += words[np.flatnonzero(reach) + k] * _PLACES[k]
    return mix(out[keep]), np.cumsum(np.bincount(text_of[keep], minlength=len(texts)))
