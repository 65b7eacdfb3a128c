"""Count billions of small integer records using Spark's shuffle.

Shuffling one row per record would take several times the size of the corpus. Instead, each task
pre-aggregates its records and sends one compressed block to each shard. Records are stored in
columnar form, as one unsigned array per field.

With very many shards these blocks would be tiny, so each task sends to at most ``FAN_OUT`` others.
Records then reach their shard through relay tasks, each of which narrows the range of shards.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from meeplemill.functions.batches import sizes_to_offsets
from meeplemill.llm.arrays import (
    hash_rows_chunked,
    is_ascending,
    downcast_unsigned,
    approximate_argsort,
    run_starts,
    sort_with_indices,
)
from meeplemill.session import rows_per_task, task_count

BLOCKS_SCHEMA = "shard int, block binary"
FAN_OUT = 1024

_BYTES_PER_WORD = 6
# Number of hash bits that map-side aggregation uses to distinguish keys with the same first field.
_GROUPING_BITS = 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Tally(NamedTuple):
    """Distinct keys and their summed counts, sorted by 64-bit key hash."""

    hashes: np.ndarray
    keys: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(
        cls, keys: list[np.ndarray], counts: list[np.ndarray] | None = None
    ) -> "Tally":
        """Sum the counts by key. By default, each record counts once."""
        return cls(*_merged(*sort_with_indices(hash_rows_chunked(keys)), keys, counts))

    def blocks(self, shards: int) -> pa.RecordBatch:
        """Encode the keys and counts as ``BLOCKS_SCHEMA`` rows, sharded by key hash."""
        return to_blocks([*self.keys, *self.counts], self.hashes % shards, shards)


def shard_count(spark: SparkSession, records: int) -> int:
    """Return a shard count that uses every task and keeps shards within ``rows_per_task``."""
    return max(task_count(spark), math.ceil(records / rows_per_task(spark)))


def estimate_word_count(texts: DataFrame) -> int:
    """Estimate the number of words in the ``text`` column, for sizing shards."""
    return (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD


def map_shards(
    blocks: DataFrame,
    shards: int,
    num_fields: int,
    func: Callable[[int, list[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle ``BLOCKS_SCHEMA`` rows and call ``func(shard_id, records)`` in one task per shard."""

    def relay(span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *records, shard_ids = from_blocks(batches, num_fields + 1)
        yield _route_blocks(records, shard_ids, shards, span)

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield func(TaskContext.get().partitionId(), from_blocks(batches, num_fields))

    for span in _shuffle_spans(shards)[1:]:
        blocks = blocks.repartitionById(shards, "shard").mapInArrow(
            partial(relay, span), BLOCKS_SCHEMA
        )
    return blocks.repartitionById(shards, "shard").mapInArrow(process_shard, schema)


def sum_across_shards(per_shard: DataFrame) -> list[int]:
    """Sum each column, cleaning up shuffle files immediately instead of at garbage collection."""
    conf = per_shard.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return list(per_shard.groupBy().sum().first())
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def aggregate_to_blocks(
    keys: list[np.ndarray], counts: list[np.ndarray] | None, shards: int
) -> pa.RecordBatch:
    """Aggregate and encode like ``Tally.of(keys, counts).blocks(shards)``, with a single sort.

    Aggregation is partial: a key occasionally spans several records, which its shard then sums.
    """
    if len(keys) == 1 and not counts:
        distinct, key_counts = np.unique(keys[0], return_counts=True)
        return to_blocks(
            [distinct, downcast_unsigned(key_counts)],
            hash_rows_chunked([distinct]) % shards,
            shards,
        )
    hashes = hash_rows_chunked(keys)
    sort_keys = keys[0].astype(np.uint64)
    sort_keys <<= _GROUPING_BITS
    sort_keys |= hashes >> (64 - _GROUPING_BITS)
    order = approximate_argsort(sort_keys)
    hashes, keys, counts = _merged(hashes.take(order), order, keys, counts)
    return to_blocks([*keys, *counts], hashes % shards, shards)


def to_blocks(
    fields: list[np.ndarray], shard_ids: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Encode records as ``BLOCKS_SCHEMA`` rows that ``map_shards`` routes to ``shard_ids``."""
    return _route_blocks(fields, shard_ids, shards, _shuffle_spans(shards)[0])


def from_blocks(batches: Iterable[pa.RecordBatch], num_fields: int) -> list[np.ndarray]:
    """Decode ``BLOCKS_SCHEMA`` rows into one concatenated array per field.

    Blocks with the same field widths are decoded together.
    """
    decompressor = zstandard.ZstdDecompressor()
    by_widths = defaultdict(list)
    for block in (block for batch in batches for block in batch["block"].to_pylist()):
        widths = block[:num_fields]
        planes = np.frombuffer(decompressor.decompress(block[num_fields:]), np.uint8)
        by_widths[widths].append(planes.reshape(sum(widths), -1))
    decoded = [[np.empty(0, np.uint8)] * num_fields]
    decoded += [
        _decode_blocks(widths, by_widths.pop(widths)) for widths in list(by_widths)
    ]
    return [np.concatenate(parts) for parts in zip(*decoded)]


def _merged(
    hashes: np.ndarray,
    order: np.ndarray,
    keys: list[np.ndarray],
    counts: list[np.ndarray] | None,
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return the hash, keys and summed counts of each run of equal hashes.

    ``order`` maps each position in ``hashes`` to its record in ``keys`` and ``counts``.
    """
    starts = run_starts(hashes)
    first_rows = order.take(starts)
    distinct = hashes.take(starts), [key.take(first_rows) for key in keys]
    if not counts:
        return *distinct, [downcast_unsigned(np.diff(starts, append=len(hashes)))]
    # Most keys occur once, so start from the first record of each run and add only the duplicates.
    duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
    run_ids = duplicates - np.arange(len(duplicates))
    duplicate_rows = order[1:].take(duplicates)

    def sum_by_run(field: np.ndarray) -> np.ndarray:
        totals = field.take(first_rows)
        increments = field.take(duplicate_rows)
        sum_dtype = np.min_scalar_type(
            int(totals.max(initial=0)) + int(increments.sum())
        )
        totals = totals.astype(sum_dtype, copy=False)
        np.add.at(totals, run_ids, increments.astype(sum_dtype, copy=False))
        return downcast_unsigned(totals)

    return *distinct, [sum_by_run(field) for field in counts]


def _shuffle_spans(shards: int) -> list[int]:
    """Return the size of the shard range each shuffle routes a record to. The last is always 1."""
    num_shuffles = next(hops for hops in count(1) if FAN_OUT**hops >= shards)
    fan_out = math.ceil(shards ** (1 / num_shuffles))
    return [fan_out**power for power in reversed(range(num_shuffles))]


def _route_blocks(
    fields: list[np.ndarray], shard_ids: np.ndarray, shards: int, span: int
) -> pa.RecordBatch:
    """Encode blocks for one task per span of shards, chosen by the sender's partition id."""
    if span == 1:
        return _encode_blocks(fields, shard_ids)
    span_starts = shard_ids.astype(np.int64) // span * span
    relays = span_starts + TaskContext.get().partitionId() % np.minimum(
        span, shards - span_starts
    )
    return _encode_blocks([*fields, shard_ids], relays)


def _decode_blocks(widths: bytes, blocks: list[np.ndarray]) -> list[np.ndarray]:
    """Decode the fields of decompressed blocks, each a matrix with one row per byte plane."""
    by_field = np.split(np.concatenate(blocks, axis=1), np.cumsum(list(widths))[:-1])
    deltas, *rest = (
        np.stack(planes, axis=1).view(f"u{len(planes)}")[:, 0] for planes in by_field
    )
    sizes = [block.shape[1] for block in blocks]
    starts = sizes_to_offsets(sizes)[:-1]
    first_field = np.cumsum(deltas, dtype=np.uint64)
    # Delta encoding restarts at zero in each block. The sum and the subtraction both wrap modulo
    # 2**64, so the result is exact.
    first_field -= np.repeat(first_field[starts] - deltas[starts], sizes)
    return [downcast_unsigned(first_field), *rest]


def _encode_blocks(fields: list[np.ndarray], shard_ids: np.ndarray) -> pa.RecordBatch:
    """Encode one block per non-empty shard.

    Each block is sorted by its first field, which is delta-encoded. It stores the field widths,
    followed by each field's byte planes, compressed separately.
    """
    shard_ids = downcast_unsigned(shard_ids)
    if is_ascending(fields[0]):
        order = np.argsort(shard_ids, kind="stable")
    else:
        _, order = sort_with_indices(fields[0])
        order = order[np.argsort(shard_ids[order], kind="stable")]
    starts = run_starts(shard_ids[order])
    first_field = fields[0][order]
    deltas = np.diff(first_field, prepend=first_field[:1])
    deltas[starts] = first_field[starts]
    encoded = [
        downcast_unsigned(deltas),
        *(downcast_unsigned(field)[order] for field in fields[1:]),
    ]
    widths = bytes(field.itemsize for field in encoded)
    planes = [
        plane.copy() for field in encoded for plane in field[:, None].view(np.uint8).T
    ]
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_block(start: int, end: int) -> bytes:
        stream = compressor.compressobj(len(planes) * (end - start))
        parts = [widths]
        for plane in planes:
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            parts.append(stream.compress(plane[start:end]))
        return b"".join([*parts, stream.flush()])

    blocks = [
        compress_block(*bounds) for bounds in pairwise([*starts.tolist(), len(order)])
    ]
    shards = shard_ids[order[starts]].astype(np.int32)
    return pa.record_batch({"shard": shards, "block": pa.array(blocks, pa.binary())})
