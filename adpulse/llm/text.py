"""Words and hashes of whole texts, computed on the bytes of an Arrow column at once.

Words are runs of anything but ASCII white space. A batch is worked through in
slices of about half a megabyte, so memory depends on the longest single text
and not on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_BYTES, np.frombuffer(b" \t\n\v\f\r", np.uint8))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit values over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = _BYTES + np.uint8(32) * ((_BYTES >= 65) & (_BYTES <= 90))
_LOWER_CODE = _CODE[_LOWER]
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if len(_POWERS[0]) < length:
        size = max(length, 2 * SLICE_BYTES)
        for k, base in enumerate((int(_ODD), pow(int(_ODD), -1, 1 << 64))):
            _POWERS[k] = np.full(size, base, np.uint64)
            _POWERS[k][0] = 1
            np.cumprod(_POWERS[k], out=_POWERS[k])
    return _POWERS[0][:length], _POWERS[1][:length]


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which `span_hashes` takes the hash of any span of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODE if lower else _CODE)[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about SLICE_BYTES of text, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together and the offset at which each begins (and the last ends); null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a column of texts: byte spans, hashes, and `first[row] : first[row + 1]` as each row's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of texts given by `text_bytes`; `lower` ignores the case of A-Z in the hashes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    hashes = span_hashes(prefix_hashes(data, lower), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `size` words that lies in one text, and the index of its first word."""
    rows = found.rows()
    last = len(rows) - size + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(last, np.uint64)
    for k in range(size):
        total = total * _ODD + found.hashes[k : k + last]
    at = np.flatnonzero(rows[:last] == rows[size - 1 :])
    return mix(total[at]), at
