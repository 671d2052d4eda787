"""Vectorised scanning of text columns.

A slice of an Arrow text column is one byte array with document offsets. Words, their hashes and the hashes of
all fixed-length windows are computed for the whole slice at once with numpy, so no Python object is made per word.

Hashes are polynomials modulo 2**64 over random-looking symbol values, finished with a bit mixer. A window hash is the
difference of two running sums, so its cost does not depend on the window's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Bit mixer (the finisher of SplitMix64): a bijection on 64-bit values that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTERS = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in _LOWER.tolist()], dtype=np.uint8)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size, base, np.uint64))])
                                  for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def running_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of value times base**position; ``span_hashes`` turns them into hashes of spans."""
    up, _ = _POWERS.upto(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal spans have equal hashes wherever they lie."""
    _, down = _POWERS.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` symbols, by start."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    _, down = _POWERS.upto(n)
    return mix((sums[length:] - sums[:n]) * down)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in a constant number of passes."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    if width == 1:
        return x
    out, reach = x, 1
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    return np.minimum(out[:n], out[width - reach:width - reach + n]) if reach < width else out


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or one of the controls from tab to carriage return."""
    return _SPACE[data]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


@dataclass
class Slice:
    """Some documents of a batch: their rows, their bytes one after another, and each document's offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``size`` bytes; a longer document is a slice of its own. Null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield Slice(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


@dataclass
class Words:
    """Words of a slice: byte spans, hashes and each document's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def words(part: Slice, lower: bool = False, letters: bool = False) -> Words:
    """Runs of bytes other than space and the controls from tab to carriage return; never across documents.

    ``lower`` folds A-Z; ``letters`` also takes ASCII punctuation for space.
    """
    data = _LETTERS[part.data] if letters else _LOWER[part.data] if lower else part.data
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[part.offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = span_hashes(running_sums(_BYTE_VALUES[data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def byte_sums(part: Slice) -> np.ndarray:
    """Running sums over the bytes of a slice."""
    return running_sums(_BYTE_VALUES[part.data])


def within(offsets: np.ndarray, n: int, length: int) -> np.ndarray:
    """For every start of a window of ``length`` symbols, whether the window stays inside one document."""
    ok = np.ones(max(0, n - length + 1), dtype=bool)
    for back in (offsets[1:-1],):
        if len(back) and len(ok):
            marks = np.zeros(len(ok) + 1, dtype=np.int32)
            np.add.at(marks, np.clip(back - length + 1, 0, len(ok)), 1)
            np.add.at(marks, np.clip(back, 0, len(ok)), -1)
            ok = np.cumsum(marks[:-1]) == 0
    return ok


def as_long(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as a signed number, as Spark stores them."""
    return x.view(np.int64)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the number of values of each row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))
