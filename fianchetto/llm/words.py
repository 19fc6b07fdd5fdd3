"""Words of Arrow text columns as numpy arrays over the column's UTF-8 bytes.

A word is a run of bytes other than space and 0x09-0x0D. These bytes never
occur inside a multi-byte character, so words can be found, hashed and joined
into windows without decoding, for a whole record batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def by_size(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of
    ``column``, or a single row that is longer; bounds the memory of a task."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
        # Idle workers keep what Arrow has freed unless it is given back.
        pa.default_memory_pool().release_unused()


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts behind each other, and where each text starts
    (one more entry than texts). A null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z as a-z; other characters stay."""
    return np.where(data - np.uint8(65) < 26, data + np.uint8(32), data)


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of
    each text (one more entry than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & (data - np.uint8(9) >= 5)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd number and of its inverse, modulo
    2**64. Only the longest tables are kept."""
    def table(factor):
        out = np.full(1 << max(size - 1, 1).bit_length(), factor, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    if base not in _POWERS or len(_POWERS[base][0]) < size:
        _POWERS[base] = table(base), table(pow(base, -1, 1 << 64))
    return _POWERS[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; one-to-one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every pair of bounds, from
    one running sum: equal slices get equal hashes wherever they stand."""
    power, inverse = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the words at which a window of ``length`` words of one text
    starts."""
    last = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(hashes))
    return at[at + length <= last]


def owner(first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Number of the text that each word belongs to."""
    return np.searchsorted(first, words, side="right") - 1
