"""Pack documents into training sequences of several context lengths.

Documents are hashed into pools of a fixed target size, which also mixes their sources. A single
shuffle colocates each pool, and its task tokenizes and packs it as described in ``tiers``. Only the
last sequence of a pool has padding, and the result does not depend on the input partitioning.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    struct,
)

from meeplemill.functions.batches import flatten_lists, rebatch_by_group
from meeplemill.llm.arrays import downcast_unsigned, release_memory
from meeplemill.llm.corpus import document_texts
from meeplemill.llm.texts import text_slices
from meeplemill.llm.tiers import balanced_steps, pack_windows
from meeplemill.operators.joins import hash_block_id
from meeplemill.session import task_count

# Maps the text slices of one pool to the token ids of each slice.
Encoder = Callable[[Sequence[pa.Array]], Iterable[pa.ListArray]]

CONTEXTS = (512, 1024, 2048, 4096)
PIECES_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, context bigint, step_id bigint, device bigint, ids binary"""

# Per-document overhead added to the text size, which bounds the number of documents in a pool.
_BYTES_PER_DOCUMENT = 128
_PIECES_PER_BATCH = 1024


def pack_documents(
    docs: DataFrame,
    encode: Encoder,
    eos_id: int,
    context_lengths: Sequence[int] = CONTEXTS,
    *,
    devices: int = 8,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and return its packed pieces (``PIECES_SCHEMA``).

    A piece is ``length`` tokens from ``start`` in its document, placed at ``offset`` in a sequence
    of ``context`` tokens; ``ids`` holds them as little-endian 32-bit integers. ``step_id`` and
    ``device`` assign the sequence to a training step, in which each device's token budget is the
    maximum context length. Sequence and step ids are unique but not consecutive.

    A null or empty text yields only ``eos_id``, and a text longer than every context is split.
    Pieces of equal length are ordered by ``doc_id``. Rows with a null id are dropped, duplicate ids
    are packed once, other columns are ignored, and an empty input yields no pieces.
    """
    context_lengths, texts = sorted(context_lengths), document_texts(docs)
    (total_bytes,) = texts.agg(
        F.sum(octet_length("text") + _BYTES_PER_DOCUMENT)
    ).first()
    num_pools = max(1, math.ceil((total_bytes or 0) / pool_bytes))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, ["pool"]):
            for start, end in pairwise(offsets):
                pool = rows[start:end]
                yield from _pieces(
                    pool, _tokenize_pool(pool, encode, eos_id), context_lengths, devices
                )
                release_memory()

    return (
        texts.withColumn("pool", hash_block_id(num_pools, "doc_id"))
        .repartitionById(min(num_pools, task_count(docs.sparkSession)), "pool")
        .sortWithinPartitions("pool", "doc_id")
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``lengths`` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id", "context", "step_id", "device")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        sequences.agg(sorted_pieces.alias("pieces"))
        .withColumns({"lengths": col("pieces.length"), "ids": ids})
        .drop("pieces")
    )


def _tokenize_pool(pool: pa.Table, encode: Encoder, eos_id: int) -> list[np.ndarray]:
    tokens = []
    for id_lists in encode(
        [chunk[rows] for chunk in pool["text"].chunks for rows in text_slices(chunk)]
    ):
        sizes, ids = flatten_lists(id_lists)
        ids_with_eos = downcast_unsigned(np.insert(ids, np.cumsum(sizes), eos_id))
        tokens += np.split(ids_with_eos, np.cumsum(sizes + 1)[:-1])
    return tokens


def _pieces(
    pool: pa.Table,
    tokens: list[np.ndarray],
    context_lengths: Sequence[int],
    devices: int,
) -> Iterator[pa.RecordBatch]:
    doc_ids = pool["doc_id"].to_pylist()
    doc_lengths = list(map(len, tokens))
    sequence_id = base_id = pool["pool"][0].as_py() << 32
    steps = balanced_steps(
        pack_windows(doc_lengths, context_lengths), devices, context_lengths[-1]
    )
    rows = []
    for step_id, step in enumerate(steps, base_id):
        if len(rows) >= _PIECES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows = []
        for device, window in step:
            offset = 0
            for length, doc_index, start in window.pieces:
                rows.append(
                    {
                        "doc_id": doc_ids[doc_index],
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_lengths[doc_index],
                        "sequence_id": sequence_id,
                        "offset": offset,
                        "context": window.context,
                        "step_id": step_id,
                        "device": device,
                        "ids": tokens[doc_index][start : start + length]
                        .astype("<u4")
                        .tobytes(),
                    }
                )
                offset += length
            sequence_id += 1
    yield pa.RecordBatch.from_pylist(rows)
