"""Convert between Arrow batches and NumPy arrays inside a task, without per-row Python objects."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the run lengths."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    indices = np.arange(sizes.sum())
    indices += np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return indices


def flatten_lists(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each list (0 for null) and the flattened values."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0)
    return np.asarray(sizes), np.asarray(pc.list_flatten(lists))


def flatten_sparse_vectors(
    vectors: ArrowColumn,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sparse vector's entry count, and the flattened positions and weights."""
    sizes, positions = flatten_lists(pc.struct_field(vectors, "positions"))
    return sizes, positions, flatten_lists(pc.struct_field(vectors, "weights"))[1]


def to_matrix(lists: ArrowColumn, width: int, fill_value: float = 0.0) -> np.ndarray:
    """Convert equal-length lists to float64 matrix rows, filling null lists with ``fill_value``."""
    sizes, values = flatten_lists(lists)
    if sizes.all():
        return values.reshape(len(sizes), width).astype(np.float64)
    matrix = np.full((len(sizes), width), fill_value)
    matrix[sizes > 0] = values.reshape(-1, width)
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix.astype(np.float64), axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_vectors(matrix: np.ndarray) -> pa.StructArray:
    """Convert matrix rows to sparse vectors."""
    row_indices, positions = np.nonzero(matrix)
    offsets = np.searchsorted(row_indices, np.arange(len(matrix) + 1)).astype(np.int32)
    fields = {
        "positions": positions.astype(np.int32),
        "weights": matrix[row_indices, positions],
    }
    lists = [pa.ListArray.from_arrays(offsets, values) for values in fields.values()]
    return pa.StructArray.from_arrays(lists, list(fields))


def group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of runs of equal keys. Requires a non-empty table and non-null keys."""
    key_changes = [
        np.asarray(pc.not_equal(table[key][1:], table[key][:-1])) for key in keys
    ]
    return np.concatenate(
        [[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1, [len(table)]]
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches.

    Yields each table with its ``group_offsets``. Unlike ``applyInArrow``, this yields thousands of
    small groups at a time. At most one batch and one group are held in memory.
    """
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        offsets = group_offsets(table, keys)[:-1]
        pending_batches = table.slice(offsets[-1]).to_batches()
        if offsets[-1] > 0:
            yield table.slice(0, offsets[-1]), offsets
    if pending_batches:
        last_group = pa.Table.from_batches(pending_batches)
        yield last_group, np.array([0, len(last_group)])
