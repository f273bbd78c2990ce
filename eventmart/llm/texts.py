"""Vectorised work on the texts of an Arrow batch.

Tasks receive texts as Arrow columns. The helpers here look at a column as
one run of UTF-8 bytes and find words, hash them and combine the hashes with
a few numpy passes, so no Python code runs per word. Memory stays bounded:
a column is worked on in slices of a few megabytes, and only a single text
longer than that makes a slice larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A-Z to a-z; other scripts keep their case


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for the byte values in the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Letters and digits, and every byte of a character beyond ASCII.
WORD_BYTES = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Slice(NamedTuple):
    """Rows `first` to `last` of a column: their bytes, and where each row begins and ends."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte positions, the row of each, its hash, and each row's word range."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def column(batch: pa.RecordBatch | pa.Table, name: str) -> pa.Array:
    """A string column with nulls as empty texts."""
    values = batch.column(name)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.fill_null("") if values.null_count else values


def slices(values: pa.Array, size: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[Slice]:
    """Consecutive rows of a string column, about `size` bytes and at most `rows` rows at a time."""
    if not len(values):
        return
    width = np.int64 if pa.types.is_large_string(values.type) else np.int32
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, width)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(values):
        last = min(max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1), first + rows)
        yield Slice(first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, min(2 * n, SLICE_BYTES + 1))
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(part: Slice, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """The maximal runs of `word_bytes` within each row, hashed with A-Z read as a-z."""
    data, bounds = part.data, part.bounds
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(starts, ends, row, span_hashes(data, starts, ends), first)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = FOLD) -> np.ndarray:
    """A 64-bit hash of each byte span, whatever its position; `fold` says which bytes read alike."""
    return prefix_hashes(data, fold)(starts, ends)


def prefix_hashes(data: np.ndarray, fold: np.ndarray = FOLD) -> Callable[..., np.ndarray]:
    """A function that hashes byte spans of `data`, optionally without the bytes from `cut` to `on`.

    Spans with the same bytes have the same hash, wherever they are and
    whatever was cut out of them.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_CODES[fold][data], _power_table(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    back = _power_table(_INVERSE, len(data) + 1)

    def hashes(starts: np.ndarray, ends: np.ndarray, cut: np.ndarray | None = None,
               on: np.ndarray | None = None) -> np.ndarray:
        if cut is None:
            return mix((sums[ends] - sums[starts]) * back[starts])
        return mix((sums[cut] - sums[starts] + (sums[ends] - sums[on]) * back[on - cut]) * back[starts])

    return hashes


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `k` consecutive words of a row, and where each row's hashes begin and end.

    A row of fewer words, but not none, has one shingle of all its words.
    """
    total, n = np.diff(found.bounds), len(found.hash)
    left = found.bounds[1:][found.row] - np.arange(n)
    keep = (left >= k) | (np.arange(n) == found.bounds[:-1][found.row])
    at, left = np.flatnonzero(keep), left[keep]
    out = np.zeros(len(at), np.uint64)
    for i in range(k):
        there = found.hash[np.minimum(at + i, n - 1)] if n else out
        out = out * np.uint64(_BASE) + np.where(left > i, there, np.uint64(0))
    counts = np.where(total >= k, total - k + 1, np.minimum(total, 1))
    return mix(out), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def run_hashes(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that hashes runs of words: where they begin, and how many words they have."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power_table(_BASE, len(words) + 1)[:len(words)], out=sums[1:])
    back = _power_table(_INVERSE, len(words) + 1)
    return lambda at, size: mix((sums[at + size] - sums[at]) * back[at])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row's values; rows may be empty."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return values.view(np.int64)
