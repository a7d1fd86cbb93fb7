"""Word shingles of whole texts as sorted 64-bit hashes, computed batch by batch.

Words are runs of bytes other than space and the five control blanks (tab to
carriage return), with A-Z folded to a-z. A text of fewer words than the shingle
width has one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHUNK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def row_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about a megabyte.

    Nulls count as empty texts. A longer single row forms a chunk of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _BLANK
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and the number of words of each row.

    ``between`` tells for each of the 256 bytes whether it stands between words.
    """
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets) - 1, dtype=np.int64)
    blank = between[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    after_blank = np.concatenate(([True], blank[:-1])) | edge[:-1]
    before_blank = np.concatenate((blank[1:], [True])) | edge[1:]
    starts = np.flatnonzero(~blank & after_blank)
    ends = np.flatnonzero(~blank & before_blank) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_FOLD[data] + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, n)[starts]
    counts = np.diff(np.searchsorted(starts, offsets))
    return mix(hashes), counts


def distinct_shingles(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, and how many it has."""
    words, counts = word_hashes(data, offsets)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.empty(int(sizes.sum()), dtype=np.uint64)
    factors = _powers(np.uint64(0xD6E8FEB86659FD93), width + 1)
    rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for i in range(width):
        rolled += words[i : i + len(rolled)] * factors[i]
    rolled = mix(rolled)
    kept = np.zeros(len(counts), dtype=np.int64)
    at = 0
    for row in np.flatnonzero(counts):
        begin, end = bounds[row], bounds[row + 1]
        if counts[row] >= width:
            values = np.sort(rolled[begin : end - width + 1])
        else:
            short = words[begin:end] * factors[: end - begin]
            values = mix(short.sum(dtype=np.uint64, keepdims=True) + factors[width])
        fresh = np.concatenate(([True], values[1:] != values[:-1]))
        kept[row] = np.count_nonzero(fresh)
        out[at : at + kept[row]] = values[fresh]
        at += kept[row]
    return out[:at], kept
