"""Vectorised splitting and hashing of words in Arrow string columns.

A word is a maximal run of bytes other than space and the control characters 9 to 13, with A-Z
lower-cased. Words and word sequences are represented by 64-bit hashes, so whole batches are
handled by NumPy without a Python object per word.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once: small enough that the working arrays stay in the CPU's cache.
SPAN = 1 << 14

_rng = np.random.default_rng(20240229)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = _rng.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offset in them (one more than rows); null
    counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and each row's offset in them."""
    data, rows = utf8(column)
    letter = ~_IS_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = letter[:-1], letter[1:]
    cuts = rows[(rows > 0) & (rows < len(data))]
    before[cuts] = after[cuts - 1] = False
    starts, ends = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SPAN, "right")))
        low, high = starts[first], ends[last - 1]
        size = SPAN if high - low <= SPAN else 1 << int(high - low).bit_length()
        up, down = _powers(size)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[low:high]] * up[: high - low], out=total[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((total[e] - total[s]) * down[s])
        first = last
    return hashes, np.searchsorted(starts, rows)


def sequences(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word sequences inside rows, and each row's offset in them. A row of fewer
    words gives one hash of all its words; a row without words gives none."""
    count = np.diff(rows)
    full = max(0, len(words) - n + 1)
    total = np.zeros(full, np.uint64)
    for k in range(n):
        total += words[k : k + full] * _PLACE[k]
    row_of = np.repeat(np.arange(len(count)), count)
    inside = row_of[:full] == row_of[n - 1 :] if full else np.empty(0, bool)
    made = np.where(count >= n, count - n + 1, count > 0)
    offsets = np.concatenate([[0], np.cumsum(made)]).astype(np.int64)
    out = np.empty(offsets[-1], np.uint64)
    long_row = np.repeat(count >= n, made)
    out[long_row] = mix(total[inside])
    for i in np.flatnonzero((count > 0) & (count < n)):
        own = words[rows[i] : rows[i + 1]]
        total = (own * _PLACE[: len(own)]).sum(keepdims=True) + _PLACE[15 - len(own)]
        out[offsets[i]] = mix(total)[0]
    return out, offsets


def distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and each row's offset in them."""
    values = values.copy()
    for low, high in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        values[low:high].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[rows[:-1][rows[:-1] < len(values)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[rows]
