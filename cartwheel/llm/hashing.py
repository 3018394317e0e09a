"""Vectorised hashes of the words and byte strings of many texts at once.

A text column arrives in tasks as Arrow arrays. These helpers look at the
joined bytes of a few texts through numpy, so that no Python code runs per
word. A string's hash is a polynomial over a random value of each byte,
modulo 2**64, finished by a mixing step; equal strings have equal hashes
anywhere. Words are the runs of bytes other than blank, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
_random = np.random.default_rng(20_240_501)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
STEPS = _random.integers(1, 2**63, 64, dtype=np.uint64) | U(1)
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        have[0] = 1
        have = _powers[base] = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all bits (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@dataclass
class Texts:
    """Some consecutive texts: joined bytes, and where each text begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def pieces(column: pa.Array, size: int = 1 << 18) -> Iterator[Texts]:
    """The texts of a column in order, about ``size`` bytes at a time; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string() if not pa.types.is_binary(column.type)
                         else pa.large_binary()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield Texts(at, data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


@dataclass
class Words:
    """Words of some texts: hash, byte range, and for each text its first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """For each word, the place of its text among the texts."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(texts: Texts, lower: bool = False) -> Words:
    """Find and hash all words; ``lower`` treats A-Z as a-z."""
    data, n = texts.data, len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts.bounds), np.int64))
    word = ~BLANK[data]
    before = np.empty(n, bool)
    before[0], before[1:] = False, word[:-1]
    edges = texts.bounds[1:-1]
    before[edges[edges < n]] = False
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, word[1:]
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    hashes = spans(data, starts, ends, LOWER_VALUES if lower else BYTE_VALUES)
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.bounds))


def sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running sums from which ``cut`` takes the hash of any byte range."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=total[1:])
    return total


def cut(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, from the running sums."""
    return mix((total[ends] - total[starts]) * powers(INVERSE, len(total))[starts])


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
          values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hashes of the byte ranges of the data."""
    return cut(sums(data, values), starts, ends)


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of each k consecutive values, by first value (k up to 64)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total += hashes[i:i + n] * STEPS[i]
    return mix(total)


def whole_runs(bounds: np.ndarray, k: int) -> np.ndarray:
    """First positions of the runs of k that lie within one text."""
    lengths = np.maximum(np.diff(bounds) - k + 1, 0)
    skipped = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return np.arange(lengths.sum()) + skipped


def least(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive values, the position of the (first) smallest.

    Compares the upper 32 bits. Every window spans the end of one block of
    ``width`` values and the start of the next, so running minima from both
    ends of each block give all windows in a few passes.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = U(0xFFFFFFFF)
    both = np.full(-(-len(hashes) // width) * width, 2**64 - 1, np.uint64)
    both[:len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    blocks = both.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & low).astype(np.int64)


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's 64-bit integers."""
    return x.view(np.int64)
