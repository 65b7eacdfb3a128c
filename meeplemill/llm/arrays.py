"""NumPy utilities for flat arrays of concatenated runs."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Number of 64-bit values that fit in a per-core cache along with a few same-size temporaries.
_CACHE_CHUNK_SIZE = 1 << 14


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of the given integer columns. Column order matters."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = column.astype(np.uint64, copy=False) + hashes
        hashes += _INCREMENT
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            hashes ^= hashes >> shift
            hashes *= multiplier
        hashes ^= hashes >> 31
    return hashes


def cache_sized_slices(length: int) -> Iterator[slice]:
    """Return consecutive slices small enough to be processed in the CPU cache."""
    return (
        slice(start, start + _CACHE_CHUNK_SIZE)
        for start in range(0, length, _CACHE_CHUNK_SIZE)
    )


def hash_rows_chunked(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Apply ``hash_rows`` in cache-sized chunks, which is faster for long columns."""
    hashes = np.empty(len(columns[0]), np.uint64)
    for chunk in cache_sized_slices(len(hashes)):
        hashes[chunk] = hash_rows(column[chunk] for column in columns)
    return hashes


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def approximate_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers by the high bits that fit beside an index.

    NumPy's sort is several times faster than its argsort, so each value is packed with its index
    into one 64-bit integer. For a million values, the order is exact for values of up to 44 bits.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = np.arange(len(values), dtype=np.uint64)
    for chunk in cache_sized_slices(len(values)):
        packed[chunk] |= (
            values[chunk].astype(np.uint64, copy=False) >> dropped_bits << index_bits
        )
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers ascending; return the values and their original indices."""
    order = approximate_argsort(values)
    ordered = values.take(order)
    if is_ascending(ordered):
        return ordered, order
    # The stable sort is a merge sort, which is fast on nearly sorted input.
    exact_order = np.argsort(ordered, kind="stable")
    return ordered.take(exact_order), order.take(exact_order)


def is_ascending(values: np.ndarray) -> bool:
    """Return whether the values are in non-decreasing order."""
    return not (values[1:] < values[:-1]).any()


def release_memory() -> None:
    """Release unused memory to the OS, as Arrow and NumPy cannot reuse each other's."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
