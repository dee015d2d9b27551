"""Whole Arrow batches of texts as numpy arrays: bytes, words and their hashes.

Nothing here loops over words or characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


def unused(name: str, columns: list[str]) -> str:
    """The name, longer if one of the columns has it."""
    while name in {c.lower() for c in columns}:
        name = f"_{name}"
    return name


def pieces(texts: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``limit`` bytes, always whole: first row, bytes, offsets.

    ``texts`` holds no nulls. A text longer than the limit comes alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def slices(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` bytes, and how many lie before each text.

    A run never crosses from one text into the next.
    """
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, for positions below ``n``."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 21)
        tables = []
        for x in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if n > 1 << 22:  # a very long text: don't keep its tables
            return tables
        _powers[:] = tables
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of the bytes, alike for equal slices anywhere."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def counts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flagged positions each text has."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def shingles(data: np.ndarray, offsets: np.ndarray, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words (by default in lower case), and how many lie before each text.

    Words are split at ASCII white space. A text with fewer words has its whole
    sequence as one shingle; one without words has none.
    """
    low = LOWER[data] if lower else data
    starts, ends, before = slices(~SPACE[low], offsets)
    words, n = hashes(low, starts, ends), np.diff(before)
    many = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    edges = np.concatenate([[0], np.cumsum(many)])
    first = np.arange(edges[-1]) + np.repeat(before[:-1] - edges[:-1], many)
    stop = np.repeat(before[1:], many)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = mixed(total + np.uint64(k + 1))
        inside = first + k < stop
        total[inside] += words[first[inside] + k] if not inside.all() else words[first + k]
    return mixed(total), edges


def within(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The values changed so that they are alike only within one text; ``edges`` count the values before each."""
    owner = np.repeat(np.arange(len(edges) - 1, dtype=np.uint64), np.diff(edges))
    return mixed(values + owner * np.uint64(_BASE))


def first_of_each(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Flags one place of each value within each text."""
    flags = np.zeros(len(values), bool)
    flags[np.unique(within(values, edges), return_index=True)[1]] = True
    return flags
