"""Byte-level BPE: encode texts to token IDs and decode IDs to bytes.

Each task pre-tokenises its texts into pieces and encodes each distinct piece once. Pieces of
similar length are batched into a padded matrix, and each iteration merges the leftmost
lowest-ranked pair in every row. There is no shuffle, and only the vocabulary is sent to tasks.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from meeplemill.functions.batches import sizes_to_offsets, concat_ranges
from meeplemill.llm.arrays import hash_rows
from meeplemill.llm.corpus import text_or_empty
from meeplemill.llm.splitting import SPLIT_PATTERN, Splitter
from meeplemill.llm.texts import make_text_udf

# Sentinel used both to pad rows of IDs and as the rank of a pair that cannot be merged.
_NONE = np.iinfo(np.int32).max
_MATRIX_WIDTHS = np.array(
    [4, 6, 8, 10, 12, 16, 24, *(1 << power for power in range(5, 14))]
)


class PairRanks:
    """An open-addressing hash table that maps adjacent token ID pairs to their merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merge_ranks = np.array(merges, np.int64).reshape(-1, 3).T
        self._mask = (1 << (3 * len(merges)).bit_length()) - 1
        self._pairs = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, _NONE, np.int32)
        pairs, slots = self._locate(left, right)
        while len(pairs):
            is_empty = self._pairs[slots] < 0
            self._pairs[slots[is_empty]] = pairs[is_empty]
            inserted = self._pairs[slots] == pairs
            self._ranks[slots[inserted]] = merge_ranks[inserted]
            pairs = pairs[~inserted]
            merge_ranks = merge_ranks[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair."""
        pairs, slots = self._locate(left.ravel(), right.ravel())
        probing = np.flatnonzero(self._holds_another(slots, pairs))
        while len(probing):
            slots[probing] = next_slots = (slots[probing] + 1) & self._mask
            probing = probing[self._holds_another(next_slots, pairs[probing])]
        return self._ranks[slots].reshape(left.shape)

    def _holds_another(self, slots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        stored_pairs = self._pairs.take(slots)
        return (stored_pairs >= 0) & (stored_pairs != pairs)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = left.astype(np.int64) << 32 | right
        return pairs, hash_rows([pairs]).view(np.int64) & self._mask


class ByteBpe:
    """A byte-level BPE vocabulary that uses ranks as token IDs. It must contain all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = PairRanks(ranks)
        self._splitter = Splitter(pattern)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a ``.tiktoken`` file: one Base64 token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to lists of token IDs."""
        pieces = self._splitter.pieces(texts)
        distinct = pieces.values.dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ID lists to bytes. A null list, or one with a null or unknown ID, yields null."""
        flat_ids = pc.list_flatten(ids)
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_known, flat_ids, None))
        offsets = sizes_to_offsets(
            np.asarray(pc.fill_null(pc.list_value_length(ids), 0))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece, writing its IDs at its byte offset in a padded buffer."""
        sizes = np.asarray(pc.binary_length(pieces))
        starts = sizes_to_offsets(sizes)
        unmerged = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, starts[-1])
        ]
        merged = np.full(len(unmerged), _NONE, np.int32)

        vocab_ids = np.asarray(pc.fill_null(pc.index_in(pieces, self._tokens), -1))
        merged[starts[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_MATRIX_WIDTHS, sizes))
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[piece_indices], sizes[piece_indices])
            in_use = np.arange(width + 1) < sizes[piece_indices, None]
            matrix = np.full(in_use.shape, _NONE, np.int32)
            matrix[in_use] = unmerged[positions]
            merged[positions] = _merge_rows(matrix, self._pair_ranks)[in_use]
        for piece in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            ids = _merge_long_row(
                unmerged[starts[piece] : starts[piece + 1]], self._pair_ranks
            )
            merged[starts[piece] : starts[piece] + len(ids)] = ids

        is_id = merged != _NONE
        return pa.ListArray.from_arrays(sizes_to_offsets(is_id)[starts], merged[is_id])


def encode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add ``ids``, the token IDs of each row's full ``text``, matching tiktoken's output.

    Null or empty text yields no IDs, and special tokens are treated as ordinary text. Invalid
    UTF-8 bytes are encoded as is. All rows are preserved, including duplicates, and an existing
    ``ids`` column is replaced.

    Spark recomputes the encoding for each Python UDF that reads ``ids`` in the same plan,
    including ``decode_documents``, so materialize the result first if there are several.
    """
    return docs.withColumn(
        "ids", make_text_udf(vocabulary.encode, "array<int>")(text_or_empty())
    )


def decode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add or replace ``decoded``, the bytes of each row's ``ids``; see ``ByteBpe.decode``."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return docs.withColumn("decoded", decode("ids"))


def _merge_rows(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply all BPE merges to each row. The last column is padding, so index -1 wraps safely."""
    result = np.full_like(ids, _NONE)
    source_rows = np.arange(len(ids))
    ranks = pair_ranks.of(ids, np.roll(ids, -1, axis=1))
    while len(ids):
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ids)), pos]
        done = min_ranks == _NONE
        result[source_rows[done], : ids.shape[1]] = ids[done]

        keep_mask = np.repeat(~done[:, None], ids.shape[1], axis=1)
        keep_mask[np.arange(len(ids)), pos + 1] = False
        ids, ranks = (
            matrix[keep_mask].reshape(-1, matrix.shape[1] - 1)
            for matrix in (ids, ranks)
        )
        source_rows = source_rows[~done]
        pos = pos[~done]
        min_ranks = min_ranks[~done]
        rows = np.arange(len(ids))
        ids[rows, pos] = min_ranks
        ranks[rows, pos] = pair_ranks.of(min_ranks, ids[rows, pos + 1])
        ranks[rows, pos - 1] = pair_ranks.of(ids[rows, pos - 1], min_ranks)
    return result


def _merge_long_row(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply the same merges as ``_merge_rows`` to a piece too long for one iteration per merge.

    Each iteration merges all occurrences of the lowest rank from left to right. It stops early
    after a merge that creates an even lower-ranked pair, since that pair takes priority.
    """
    ids = np.append(ids, np.int32(_NONE))
    ranks = pair_ranks.of(ids, np.roll(ids, -1))
    while (min_rank := ranks.min()) != _NONE:
        pos = np.flatnonzero(ranks == min_rank)
        overlap_start = np.maximum.accumulate(
            np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
        )
        pos = pos[(pos - overlap_start) % 2 == 0]
        merged = np.full(len(pos), min_rank)
        left_ids = np.where(np.diff(pos, prepend=-3) == 2, min_rank, ids[pos - 1])
        new_ranks = np.minimum(
            pair_ranks.of(left_ids, merged), pair_ranks.of(merged, ids[pos + 2])
        )
        pos = pos[: np.append(new_ranks < min_rank, True).argmax() + 1]

        ids[pos] = min_rank
        ids = np.delete(ids, pos + 1)
        ranks = np.delete(ranks, pos + 1)
        pos -= np.arange(len(pos))
        ranks[pos] = pair_ranks.of(ids[pos], ids[pos + 1])
        ranks[pos - 1] = pair_ranks.of(ids[pos - 1], ids[pos])
    return ids[:-1]
