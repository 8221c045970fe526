"""Words of whole texts as numpy arrays, straight from Arrow's UTF-8 buffers.

A word is a maximal run of characters other than space and ``\\t \\n \\v \\f \\r``. Those six are
single bytes that never occur inside a longer UTF-8 character, so words can be cut and hashed on
bytes. One pass over a slice of texts gives every word's document, place and 64-bit hash; the
slices hold about a megabyte, so memory stays bounded however many texts a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# What parts words that consist of ASCII letters and digits and of all characters beyond ASCII.
NOT_LETTER_OR_DIGIT = np.ones(256, dtype=bool)
NOT_LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, name: str, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; kept for slices of the usual size."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 4 * SLICE_BYTES:
            _powers[name] = table
    return table[:size]


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each span of per-byte ``values`` that begins at ``starts`` and ends at the next."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.add.reduceat(values * _power_table(_BASE, "base", len(values)), starts)
    return mix(sums * _power_table(_INVERSE, "inverse", len(values))[starts])


@dataclass
class TextSlice:
    """Some consecutive texts of a batch: their bytes, one after the other."""

    first_row: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, fold_case: bool = True, separators: np.ndarray = IS_SPACE) -> Words:
        """All words of the slice; ``fold_case`` hashes A-Z as a-z. ``separators`` tells which bytes part words."""
        space = separators[self.data]
        begins = ~space
        begins[1:] &= space[:-1]
        bounds = self.offsets[:-1]
        inner = bounds[bounds < len(self.data)]
        begins[inner] = ~space[inner]  # a text's first byte starts a word even after another text's last
        starts = np.flatnonzero(begins)
        byte_values = np.where(separators, np.uint64(0), _BYTE_VALUES)
        values = (byte_values[LOWER] if fold_case else byte_values)[self.data]
        return Words(starts, span_hashes(values, starts), np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Words of a slice in order. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray  # byte at which each word begins
    hashes: np.ndarray  # uint64
    bounds: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; a longer text is a slice of its own.

    A null text counts as empty.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        if not len(chunk):
            continue
        if chunk.null_count:
            chunk = chunk.fill_null("")
        wide = pa.types.is_large_string(chunk.type)
        _, offset_buffer, data_buffer = chunk.buffers()
        offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
        offsets = offsets[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(chunk))
            yield TextSlice(row + first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last
        row += len(chunk)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in order (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out = out * _BASE + hashes[i : i + n]
    return mix(out)
