"""A large read-only map from 64-bit hashes to counts, stored as memory-mapped sorted arrays.

Each shard is one uncompressed Arrow file, written by the task that computed its counts. A hash's
upper 32 bits select a bucket of about eight entries, so each entry only needs to store the lower
32 bits. Most entries share the same small counts, so counts are dictionary-encoded as indices
into a palette.
"""

import os
import uuid
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from meeplemill.functions.batches import sizes_to_offsets
from meeplemill.llm.arrays import (
    cache_sized_slices,
    hash_rows_chunked,
    downcast_unsigned,
    approximate_argsort,
    run_starts,
    sort_with_indices,
)
from meeplemill.sources.files import arrow_file_system, digest

_ENTRIES_PER_BUCKET = 8
# Keeps a worker well within the operating system's limit on memory-mapped files.
_MAX_MAPPED_SHARDS = 4096
# Lookups are sorted by this many leading hash bits so that each shard is accessed sequentially.
_ORDERED_BITS = 24


class Shard(NamedTuple):
    """A shard's bucket offsets, per-entry stored hashes and palette indices, and count palette."""

    bucket_starts: np.ndarray
    checks: np.ndarray
    codes: np.ndarray
    palette: list[np.ndarray]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the input hashes found in the shard and their palette indices."""
        if not len(self.checks):
            return np.empty(0, np.int64), self.codes
        buckets = _bucket_indices(hashes, len(self.bucket_starts) - 1)
        queries = hashes.astype(self.checks.dtype)
        low = self.bucket_starts.take(buckets).astype(np.int64)
        high = self.bucket_starts[1:].take(buckets).astype(np.int64) - 1
        for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probe = np.minimum(low + (1 << power), high)
            probe *= self.checks.take(probe, mode="clip") <= queries
            np.maximum(low, probe, out=low)
        present = np.flatnonzero(
            (low <= high) & (self.checks.take(low, mode="clip") == queries)
        )
        return present, self.codes.take(low[present])


@dataclass(frozen=True)
class HashArrays:
    """A sharded map in a folder that all executors must be able to access.

    Hash ``h`` is stored in shard ``h % shards``. With ``check_bits=32``, the false positive rate
    is about 1 in 500 million.
    """

    folder: str
    shards: int
    fields: int
    check_bits: int = 32
    _mapped: dict[int, Shard] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def write(self, shard: int, hashes: np.ndarray, counts: list[np.ndarray]) -> None:
        """Write a shard's distinct hashes and their counts. Idempotent across task retries."""
        bucket_count = len(hashes) // _ENTRIES_PER_BUCKET + 1
        buckets = _bucket_indices(hashes, bucket_count)
        checks = hashes.astype(f"uint{self.check_bits}")
        _, order = sort_with_indices(
            hashes if self.check_bits == 64 else buckets << 32 | checks
        )
        count_hashes = hash_rows_chunked(counts)
        codes = np.searchsorted(distinct := np.unique(count_hashes), count_hashes)
        palette_rows = np.zeros(len(distinct), np.int64)
        palette_rows[codes] = np.arange(len(codes))
        starts = downcast_unsigned(
            sizes_to_offsets(np.bincount(buckets, minlength=bucket_count))
        )
        arrays = [
            starts,
            checks[order],
            downcast_unsigned(codes)[order],
            *(c[palette_rows] for c in counts),
        ]
        lists = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(lists, [str(index) for index in range(len(lists))])

        file_system, path = arrow_file_system(self._path(shard))
        file_system.create_dir(os.path.dirname(path))
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with (
            file_system.open_output_stream(temp_path) as file,
            pa.ipc.new_file(file, batch.schema) as writer,
        ):
            writer.write(batch)
        file_system.move(temp_path, path)

    def read(self, shard: int) -> Shard:
        """Memory-map a shard's arrays, so that workers on the same machine share pages."""
        if shard not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            with pa.memory_map(_ensure_local_file(self._path(shard))) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            arrays = [column.values.to_numpy() for column in batch.columns]
            self._mapped[shard] = Shard(*arrays[:3], arrays[3:])
        return self._mapped[shard]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for each hash, with one row per field and zeros for missing hashes."""
        counts, column_indices = self.entries(hashes)
        return counts.take(column_indices, axis=1)

    def entries(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a dictionary-encoded ``lookup``: count columns and each hash's column index.

        Duplicate hashes share a search. If a shard has more matches than palette entries, the
        palette is used as the columns, so callers process far fewer columns than hashes.
        """
        columns = [np.zeros((self.fields, 1), np.int64)]
        width = 1
        if not self.shards:
            return columns[0], np.zeros(len(hashes), np.int64)
        queries, query_indices = self._in_stored_order(hashes)
        shard_ids = queries % self.shards
        column_indices = np.zeros(len(queries), np.int64)
        for start, end in pairwise([*run_starts(shard_ids).tolist(), len(queries)]):
            shard = self.read(int(shard_ids[start]))
            present, codes = shard.find(queries[start:end])
            palette = shard.palette
            if len(palette[0]) > len(codes):
                palette, codes = [counts.take(codes) for counts in palette], np.arange(
                    len(codes)
                )
            column_indices[start:end][present] = codes.astype(np.int64) + width
            columns.append(np.array(palette, np.int64))
            width += len(palette[0])
        return np.concatenate(columns, axis=1), downcast_unsigned(column_indices).take(
            query_indices
        )

    def _in_stored_order(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort hashes by shard and bucket, dropping adjacent duplicates.

        Returns the sorted hashes and the index of each input hash among them.
        """
        keys = hashes >> (64 - _ORDERED_BITS)
        for rows in cache_sized_slices(len(keys)):
            keys[rows] |= (hashes[rows] % self.shards) << _ORDERED_BITS
        order = approximate_argsort(keys)
        ordered = hashes.take(order)
        inverse = np.zeros(len(hashes), np.min_scalar_type(len(hashes)))
        inverse[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1], dtype=inverse.dtype)
        return ordered.take(run_starts(ordered)), inverse

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard}.arrow"


def _bucket_indices(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * buckets >> 32).view(np.int64)


def _ensure_local_file(uri: str) -> str:
    """Return a local path for ``uri``, downloading a remote file once to the executor's folder."""
    file_system, path = arrow_file_system(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return path
    local_path = os.path.abspath(
        os.path.join(SparkFiles.getRootDirectory(), f"{digest(uri)}.arrow")
    )
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}.draft"
        fs.copy_files(path, temp_path, source_filesystem=file_system)
        os.replace(temp_path, local_path)
    return local_path
