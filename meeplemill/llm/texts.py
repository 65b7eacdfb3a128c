"""Executor-side helpers for Arrow text columns: slicing by size, padding and word hashing."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from meeplemill.functions.batches import sizes_to_offsets, concat_ranges
from meeplemill.llm.arrays import hash_rows, run_starts

SLICE_BYTES = 4 << 20
_BYTES_PER_ROW = 16
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``slice_bytes`` each, never splitting a text."""
    starts = sizes_to_offsets(np.asarray(pc.binary_length(texts)) + _BYTES_PER_ROW)[:-1]
    boundaries = [*run_starts(starts // slice_bytes).tolist(), len(texts)]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices. Texts must be non-null."""

    @arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in text_slices(texts, slice_bytes)]
        )

    return map_slices


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a leading and a trailing space to each text."""
    return pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and a flat array of 64-bit word hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased before hashing.
    """
    padded = pad_with_spaces(pc.ascii_lower(texts))
    text_offsets = sizes_to_offsets(np.asarray(pc.binary_length(padded)))
    data = np.full(text_offsets[-1] + 8, ord(" "), np.uint8)
    data[:-8] = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = run_starts(is_space)[1:]
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def read_u64(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return u64_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]

    long_words = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_words] - 1) // 8
    words = np.repeat(long_words, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_rows(
        [read_u64(starts[words] + offsets, sizes[words] - offsets), offsets]
    )
    tail_sums = sizes.astype(np.uint64)
    np.add.at(tail_sums, words, tail_hashes)
    return np.diff(np.searchsorted(starts, text_offsets)), hash_rows(
        [read_u64(starts, sizes), tail_sums]
    )
