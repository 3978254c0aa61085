"""Words and word shingles of Arrow string columns as 64-bit hashes, computed with whole-array steps.

Words are the maximal runs of characters other than space and the control characters 9 to 13,
with A-Z lower-cased. A document's shingles are its runs of `width` words; a document with fewer
words has its whole word sequence as its only shingle, and one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once, which bounds the memory of a task (about 60 bytes per text byte).
CHUNK_BYTES = 2_000_000

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers.get(kind, ())) < n:
        steps = np.full(n, base, _U)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of whole rows of at most `limit` bytes, or one longer row.

    Nulls count as empty texts.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first word (with the word count at the end).

    `breaks` says of each byte value whether it lies between words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~breaks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside[:-1] & (~inside[1:] | first[1:])
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A hash for every span of bytes; with `lower`, A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * _power("up", _BASE, len(data) + 1)[:-1], out=sums[1:])
    down = _power("down", pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and each row's first word (with the word count at the end)."""
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(data, starts, ends), rows


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Every row's shingles in text order, repeats included, and each row's first shingle."""
    words, rows = word_hashes(data, offsets)
    counts = np.diff(rows)
    padded = np.concatenate([words, np.zeros(width, _U)])
    held = np.repeat(np.minimum(counts, width), counts)  # words in each shingle
    total = np.zeros(len(words), _U)
    for k in range(width):
        part = padded[k:k + len(words)] * _U(pow(_BASE, 3 * k + 1, 1 << 64))
        total += np.where(held > k, part, _U(0))
    place = np.arange(len(words)) - np.repeat(rows[:-1], counts)
    keep = place < np.maximum(np.repeat(counts, counts) - width + 1, 1)
    per_row = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return mix(total[keep] + held[keep].astype(_U)), np.concatenate([[0], np.cumsum(per_row)])


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingles sorted within each row, row offsets) for runs of rows."""
    for start, data, offsets in text_chunks(texts):
        hashes, rows = shingle_hashes(data, offsets, width)
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        hashes, owner = hashes[new], owner[new]
        yield start, hashes, np.searchsorted(owner, np.arange(len(rows)))
