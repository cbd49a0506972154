"""Word and shingle hashes of Arrow text columns, computed a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_STEP = _rng.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_FAR = np.uint64(0x9E3779B97F4A7C15)

# Bytes that belong to words: letters, digits, underscore and all of UTF-8's
# multi-byte characters.
_IN_WORD = np.zeros(256, dtype=bool)
for _c in b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_":
    _IN_WORD[_c] = True
_IN_WORD[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of at most ``rows`` rows with at most ``limit`` bytes
    of text each, or one row if its text alone is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        to = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + limit, side="right"))))
        yield batch.slice(at, to - at)
        at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each row begins (one more at the end)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, start and length of every word, in text order."""
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = at[:-1][at[:-1] < len(data)]
    first[begins] = inside[begins]
    places = np.flatnonzero(inside)
    begin = np.flatnonzero(first[places])
    if not len(begin):
        empty = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), empty, empty, empty
    length = np.diff(np.append(begin, len(places)))
    start = places[begin]
    nth = np.arange(len(places)) - np.repeat(begin, length)
    value = _PLACE[nth & 63]
    if length.max() > 64:
        value = value + (nth >> 6).astype(np.uint64) * _FAR
    h = mix(np.add.reduceat(_BYTE[data[places]] * value, begin))
    return h, np.searchsorted(at, start, side="right") - 1, start, length


def shingles(h: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words. A row with fewer words has
    one shingle of all its words."""
    n = len(h)
    if not n:
        return h, row
    total = h * _STEP[0]
    whole = np.zeros(n, dtype=bool)
    for k in range(1, min(size, n)):
        same = np.zeros(n, dtype=bool)
        same[: n - k] = row[k:] == row[: n - k]
        total[: n - k] += np.where(same[: n - k], h[k:] * _STEP[k], np.uint64(0))
        whole = same
    if size == 1:
        whole = np.ones(n, dtype=bool)
    begins = np.ones(n, dtype=bool)
    begins[1:] = row[1:] != row[:-1]
    keep = whole | begins
    return mix(total[keep]), row[keep]


def runs(row: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    if not len(row):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.append(True, row[1:] != row[:-1]))
