"""Build sets of hashed word shingles and count the shingles unique to each document."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meeplemill.functions.batches import (
    sizes_to_offsets,
    concat_ranges,
    sizes_to_run_ids,
)
from meeplemill.llm.arrays import hash_rows, run_starts
from meeplemill.llm.tallies import (
    BLOCKS_SCHEMA,
    Tally,
    estimate_word_count,
    map_shards,
    shard_count,
    to_blocks,
)
from meeplemill.llm.texts import text_slices, word_hashes
from meeplemill.operators.joins import lookup_join

SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, size bigint, unshared bigint, digest binary, shingles array<bigint>"
)

# Shorter hashes shuffle faster. A collision only makes an unshared shingle look shared.
_COUNTED_BITS = 48


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a flat array of 64-bit hashes, sorted per text.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    word_counts, hashes = word_hashes(texts)
    starts = sizes_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    sizes = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    window_hashes = hash_rows(
        padded[shift : shift - shingle_size] for shift in range(shingle_size)
    )
    shingles = window_hashes[concat_ranges(starts[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles), bool)
    is_first[run_starts(shingles)] = is_first[offsets[:-1][sizes > 0]] = True
    return (
        np.bincount(sizes_to_run_ids(sizes)[is_first], minlength=len(sizes)),
        shingles[is_first],
    )


def linkable_sets(texts: DataFrame, shingle_size: int, threshold_pct: int) -> DataFrame:
    """Return each document's shingle set, its size, and a lower bound on its unshared shingles.

    The output follows ``SHINGLE_SETS_SCHEMA``. A document can only be similar to another if it
    shares at least ``threshold_pct`` percent of its shingles. All other documents, which make up
    most of a corpus, have null ``shingles`` and a null set ``digest``.
    """

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes, shingles in _shingle_batches(batches, shingle_size):
            is_candidate = (sizes > 0) & (
                100 * (sizes - batch["unshared"]) >= threshold_pct * sizes
            )
            hashes, offsets = shingles[
                np.repeat(is_candidate, sizes)
            ], sizes_to_offsets(sizes * is_candidate)
            digests = [
                (
                    hashlib.blake2b(hashes[start:end], digest_size=16).digest()
                    if end > start
                    else None
                )
                for start, end in pairwise(offsets)
            ]
            hash_lists = pa.ListArray.from_arrays(
                offsets, hashes.view(np.int64), mask=pa.array(~is_candidate)
            )
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    sizes,
                    batch["unshared"],
                    pa.array(digests, pa.binary()),
                    hash_lists,
                ],
                ["doc_id", "size", "unshared", "digest", "shingles"],
            )

    with_counts = lookup_join(
        texts, _unshared_counts(texts, shingle_size), "doc_id", "left"
    )
    return with_counts.fillna({"unshared": 0}).mapInArrow(
        build_sets, SHINGLE_SETS_SCHEMA
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    chunks = (batch[rows] for batch in batches for rows in text_slices(batch["text"]))
    return ((chunk, *shingle_sets(chunk["text"], shingle_size)) for chunk in chunks)


def _unshared_counts(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Count the shingles unique to each document.

    Each text slice emits each distinct shingle once, with its document id or flagged as shared.
    """
    num_shards = shard_count(texts.sparkSession, estimate_word_count(texts))

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes, shingles in _shingle_batches(batches, shingle_size):
            shingles >>= 64 - _COUNTED_BITS
            indices, is_unique = _unique_indices(shingles)
            doc_ids = np.repeat(np.asarray(batch["doc_id"]).view(np.uint64), sizes)[
                indices
            ]
            local_keys, shard_ids = np.divmod(shingles[indices], num_shards)
            yield to_blocks(
                [local_keys, doc_ids * is_unique, is_unique], shard_ids, num_shards
            )

    def count_per_shard(_: int, records: list[np.ndarray]) -> pa.RecordBatch:
        shingles, doc_ids, unique_in_slice = records
        indices, is_unique = _unique_indices(shingles)
        return Tally.of(
            [doc_ids[indices[is_unique & (unique_in_slice[indices] > 0)]]]
        ).blocks(num_shards)

    def sum_counts(_: int, records: list[np.ndarray]) -> pa.RecordBatch:
        _, (doc_ids,), (counts,) = Tally.of(records[:1], records[1:])
        columns = [doc_ids.astype(np.int64), counts.astype(np.int64)]
        return pa.record_batch(columns, ["doc_id", "unshared"])

    partial_counts = map_shards(
        texts.mapInArrow(emit_shingles, BLOCKS_SCHEMA),
        num_shards,
        3,
        count_per_shard,
        BLOCKS_SCHEMA,
    )
    return map_shards(
        partial_counts, num_shards, 2, sum_counts, "doc_id bigint, unshared bigint"
    )


def _unique_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index for each distinct value, and whether that value occurs exactly once."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    return order[starts], np.diff(starts, append=len(values)) == 1
