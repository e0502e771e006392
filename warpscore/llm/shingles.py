"""Word shingles of whole texts as 64-bit hashes, a batch of texts at a time in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_AT_ONCE = 2_000_000
_random = np.random.default_rng(20_24)
#: A random number for each byte; capital letters share that of their small form.
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of runs of texts of about 2 MB; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BYTES_AT_ONCE, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z as a-z) and where each text's words begin."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; a text of fewer words has its whole sequence as one."""
    hashes, bounds = word_hashes(data, offsets)
    weights = mixed(np.arange(1, width + 1, dtype=np.uint64))
    runs = max(0, len(hashes) - width + 1)
    joined = np.zeros(runs, np.uint64)
    for k in range(width):
        joined += hashes[k : k + runs] * weights[k]
    joined = mixed(joined)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            sets.append(np.unique(joined[start : end - width + 1]))
        elif end > start:
            words = hashes[start:end]
            sets.append(mixed((words * weights[: len(words)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(words))))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
