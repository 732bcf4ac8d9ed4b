"""Words of whole texts and their hashes, computed for many documents at once with numpy.

A word is a run of bytes other than space and 0x09 to 0x0D. Hashes of byte and word
sequences are differences of prefix sums modulo 2**64, so the hash of any span costs the same.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SOLID = np.ones(256, dtype=bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes of letters and digits; those of all non-ASCII characters count as such.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on after a task, also while other stages run; what Arrow and the C library keep for them adds up.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to n - 1."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


class SpanHasher:
    """Hashes of any span of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray, base: int):
        self._inverse = powers(pow(base, -1, 2**64), len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers(base, len(codes)), out=self._sums[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[begin]) * self._inverse[begin])


@dataclass
class Slice:
    """The words of consecutive documents ``rows`` of an Arrow batch."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word."""
        return SpanHasher(_BYTE_CODES[self.data], 0x9E3779B97F4A7C15)(self.starts, self.ends)

    def documents(self) -> np.ndarray:
        """For each word, its document's place in the slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(
    texts: pa.Array, lower: bool = False, slice_bytes: int = SLICE_BYTES, solid_bytes: np.ndarray = SOLID,
) -> Iterator[Slice]:
    """Cut a column of texts into groups of whole documents, of about ``slice_bytes`` each.

    A longer document makes a group of its own; a null text has no words. ``solid_bytes`` marks
    the bytes that words are made of.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + slice_bytes, side="right")) - 1)
        hi = min(hi, len(texts))
        piece = data[offsets[lo] : offsets[hi]]
        at = offsets[lo : hi + 1] - offsets[lo]
        solid = solid_bytes[piece]
        cut = np.zeros(len(piece) + 1, dtype=bool)
        cut[at] = True
        begins, stops = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1] | cut[1:-1]
        stops[:-1] &= ~solid[1:] | cut[1:-1]
        starts = np.flatnonzero(begins)
        yield Slice(
            slice(lo, hi), LOWER[piece] if lower else piece, at, starts, np.flatnonzero(stops) + 1,
            np.searchsorted(starts, at),
        )
        lo = hi
    give_back_memory()


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[: len(values) - rest], values[rest:]) if rest else values
