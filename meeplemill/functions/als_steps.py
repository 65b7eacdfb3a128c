"""Per-task steps of ``meeplemill.operators.als`` that operate on user and game blocks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meeplemill.functions import least_squares
from meeplemill.functions.batches import (
    group_offsets,
    flatten_lists,
    sizes_to_offsets,
    to_lists,
    to_matrix,
)

# A user block's ratings for one game. Users are dictionary-encoded per block in order of first
# appearance when sorted by game, and `new_users` lists the usernames first seen in this row.
PACKED_SCHEMA = """
    user_block int, game_id bigint, users array<int>, strengths array<double>,
    new_users array<string>"""

# A message from user blocks to a game block. `equations` holds `sizes` rows per game, and `sums`
# the aggregated equations for `summed_ids`. `gram` and `loss` are the sender's partial user Gram
# matrix and partial loss. Between tasks, `compress_messages` compresses `equations` and `sums`.
EQUATIONS_SCHEMA = """
    game_block int, sender int, game_ids array<bigint>, sizes array<bigint>,
    positives array<bigint>, equations binary, gram binary, loss double, summed_ids array<bigint>,
    sums binary"""

# A game block's updated factors, with its partial game Gram matrix and partial loss.
SOLVED_SCHEMA = """
    games array<struct<game_id: bigint, factor: array<{precision}>>>, gram binary, loss double"""

# Merge blocks in batches, since updating a sum costs about the same for one equation as for several.
_BLOCKS_PER_BATCH = 2
# Growing sums and equations fragment the heap, leaving gaps of their own size that the worker
# retains. Release that memory to the OS each time this many game blocks have been merged.
_MERGES_PER_MEMORY_RELEASE = 8


def pack_ratings(ratings: pa.Table) -> pa.Table:
    """Pack one user block's ratings into ``PACKED_SCHEMA``, independent of input row order."""
    ratings = ratings.sort_by([("game_id", "ascending"), ("username", "ascending")])
    offsets = group_offsets(ratings, ["game_id"]).astype(np.int32)
    users = pc.dictionary_encode(ratings["username"].combine_chunks())
    num_users_seen = np.append(0, np.maximum.accumulate(users.indices) + 1)
    strengths = ratings["implicit_strength"].combine_chunks()
    return (
        ratings.select(["user_block", "game_id"])
        .take(offsets[:-1])
        .append_column("users", pa.ListArray.from_arrays(offsets, users.indices))
        .append_column("strengths", pa.ListArray.from_arrays(offsets, strengths))
        .append_column(
            "new_users",
            pa.ListArray.from_arrays(num_users_seen[offsets], users.dictionary),
        )
    )


def user_factors(
    block: pa.Table, gram: np.ndarray, ridge: float, dtype: type
) -> pa.Table:
    """Solve a block's user factors given the game factors; return ``username`` and ``taste``."""
    block = block.sort_by("game_id")
    factors = to_lists(_tastes(block, gram, ridge, dtype, stored_as=np.float32)[0])
    return pa.table({"username": pc.list_flatten(block["new_users"]), "taste": factors})


class SolvedBlock:
    """A solved user block that acts as a lazy table with one message per game block.

    A message needs one equation row per rating, so messages are built on demand. Until then, the
    block stores only one factor vector per user.
    """

    def __init__(
        self,
        block: pa.Table,
        gram: np.ndarray,
        ridge: float,
        dtype: type,
        receivers: int,
    ):
        block = block.sort_by([("game_block", "ascending"), ("game_id", "ascending")])
        rating_counts, self._users = flatten_lists(block["users"])
        self._strengths = strengths = flatten_lists(block["strengths"])[1]
        game_indices = np.repeat(np.arange(len(block)), rating_counts)
        is_positive = strengths > 0
        self._per_game = (
            np.asarray(block["game_id"]),
            rating_counts,
            np.bincount(game_indices, is_positive),
        )
        self._cuts = np.searchsorted(block["game_block"], np.arange(receivers + 1))
        self._rating_cuts = sizes_to_offsets(rating_counts)[self._cuts]
        self._sender = block["user_block"][0].as_py()

        factors, user_ridge = _tastes(block, gram, ridge, dtype)
        self._tastes = factors.astype(dtype, copy=False)
        self._gram = factors.T @ factors
        # Baseline loss with all game factors at zero; each game block subtracts its loss reduction.
        self._loss = np.sum(1 + strengths[is_positive]) + user_ridge @ np.vecdot(
            factors, factors
        )

    def __len__(self) -> int:
        return len(self._cuts) - 1

    def slice(self, offset: int, length: int) -> pa.Table:
        """Build the messages for ``length`` consecutive game blocks, starting at ``offset``."""
        return pa.concat_tables(map(self._message_to, range(offset, offset + length)))

    def _message_to(self, game_block: int) -> pa.Table:
        game_slice = slice(*self._cuts[game_block : game_block + 2])
        rating_slice = slice(*self._rating_cuts[game_block : game_block + 2])
        game_ids, rating_counts, positives = (
            values[game_slice] for values in self._per_game
        )
        rows = least_squares.LazyEquations(
            self._tastes, self._users[rating_slice], self._strengths[rating_slice]
        )
        rows, sizes = least_squares.compress(rows, rating_counts)
        game_stats = [game_ids, sizes, positives]
        return _build_message(
            (game_block, self._sender),
            game_stats,
            rows,
            self._gram,
            self._loss / len(self),
        )


def solve_users(
    block: pa.Table, gram: np.ndarray, ridge: float, dtype: type, receivers: int
) -> pa.Table:
    """Solve a block's user factors given the game factors; return one message per game block."""
    return SolvedBlock(block, gram, ridge, dtype, receivers).slice(0, receivers)


def split_by_game_block(messages: SolvedBlock | pa.Table | list) -> list[pa.Table]:
    """Split messages into single-row tables, one per game block."""
    return [messages.slice(game_block, 1) for game_block in range(len(messages))]


def merge_equations(
    messages: pa.Table, width: int, dtype: type, senders: int, summing: bool = True
) -> pa.Table:
    """Merge a game block's messages into an equivalent one, with a sender id modulo ``senders``.

    With ``summing=False`` the result is larger but stays accurate for strengths of any magnitude.
    """
    messages = _sort_by_sender(messages)
    sums = _extract_sums(messages, width, dtype)
    return _with_sums(_folded(messages, sums, dtype, summing), sums, dtype, senders)


def merge_blocks(
    per_block: Iterable[SolvedBlock | pa.Table],
    width: int,
    dtype: type,
    senders: int,
    most_equations: int,
    summing: bool = True,
) -> Iterator[pa.Table]:
    """Merge the messages from all of a task's blocks, grouped by game block.

    Memory per game is bounded by the size of one sum, regardless of the number of blocks. Merged
    messages are flushed early on reaching ``most_equations``, counting each sum as ``width + 1``.
    """
    blocks = iter(per_block)
    while merged := split_by_game_block(next(blocks, [])):
        sums = [least_squares.Sums(width, dtype) for _ in merged]
        while batch := list(islice(blocks, _BLOCKS_PER_BATCH)):
            for game_block, block_sums in enumerate(sums):
                incoming = (messages.slice(game_block, 1) for messages in batch)
                merged[game_block] = _folded(
                    pa.concat_tables([merged[game_block], *incoming]),
                    block_sums,
                    dtype,
                    summing,
                )
                if game_block % _MERGES_PER_MEMORY_RELEASE == 0:
                    pa.system_memory_pool().release_unused()
            batch.clear()
            num_sums = sum(len(block_sums.ids) for block_sums in sums)
            if (
                sum(map(_count_equations, merged)) + (width + 1) * num_sums
                >= most_equations
            ):
                break
        yield pa.concat_tables(
            _with_sums(*pair, dtype, senders) for pair in zip(merged, sums)
        )


def trimmed(
    message: pa.Table, width: int, dtype: type, ridge: float, senders: int
) -> pa.Table:
    """Quantize a message to the precision of its games' linear systems so it compresses well.

    The Gram matrix is the sum of the partial matrices from all ``senders``. Their rounding errors
    are independent, so the total grows with ``sqrt(senders)`` and is comparable to rounding once.
    """
    (game_ids, sizes, positives), rows = _group_by_game(message, width, dtype)
    min_eigenvalue = max(np.linalg.eigvalsh(sum_gram_matrices(message, width))[0], 0)
    floors = np.sqrt(senders) * min_eigenvalue + ridge * positives
    summed_indices = game_ids.searchsorted(flatten_lists(message["summed_ids"])[1])
    sums = np.frombuffer(message["sums"][0].as_buffer(), dtype)
    sums = sums.reshape(len(summed_indices), (width + 1) * (width + 2) // 2)
    quantized_columns = {
        "equations": _to_single_binary_array(
            least_squares.quantize_equations(rows, sizes, floors)
        ),
        "sums": _to_single_binary_array(
            least_squares.quantize_sums(sums, width, floors[summed_indices])
        ),
    }
    return _replace_columns(message, quantized_columns)


def compress_messages(messages: pa.Table, dtype: type) -> pa.Table:
    """Losslessly compress the ``equations`` and ``sums`` columns for a shuffle.

    Spark's codec finds no repeated patterns in raw floats. Splitting them into byte planes (all
    first bytes, then all second bytes, and so on) lets exponents and trailing zeros compress well.
    """

    def compress(buffer: pa.Buffer) -> np.ndarray:
        byte_planes = (
            np.frombuffer(buffer, np.uint8).reshape(-1, np.dtype(dtype).itemsize).T
        )
        return np.frombuffer(
            pa.compress(byte_planes.ravel(), "zstd", asbytes=True), np.uint8
        )

    return _recode_messages(messages, compress)


def decompress_messages(messages: pa.Table, dtype: type) -> pa.Table:
    """Decompress messages produced by ``compress_messages``."""

    def decompress(buffer: pa.Buffer) -> np.ndarray:
        byte_planes = np.frombuffer(
            pa.input_stream(buffer, compression="zstd").read(), np.uint8
        )
        return np.column_stack(np.split(byte_planes, np.dtype(dtype).itemsize))

    return _recode_messages(messages, decompress)


def solve_games(
    messages: pa.Table, width: int, dtype: type, ridge: float, factor_type: type
) -> pa.Table:
    """Solve one game block's factors from the messages sent by all user blocks."""
    messages = _sort_by_sender(messages)
    (game_ids, sizes, positives), rows = _group_by_game(messages, width, dtype)
    gram = sum_gram_matrices(messages, width)
    sums = _extract_sums(messages, width, dtype)
    rows, sizes = sums.absorb(game_ids, rows, sizes, admit=False)
    solution, loss_reduction = least_squares.solve(
        rows, sizes, ridge * positives * (sizes > 0), gram
    )
    summed_indices = game_ids.searchsorted(sums.ids)
    solution[summed_indices], summed_loss_reduction = sums.solve(
        ridge * positives[summed_indices], gram
    )
    factors = solution.astype(factor_type)
    games = pa.StructArray.from_arrays(
        [game_ids, to_lists(factors)], ["game_id", "factor"]
    )
    factors_f64 = factors.astype(np.float64)
    return pa.table(
        {
            "games": pa.ListArray.from_arrays([0, len(games)], games),
            "gram": [(factors_f64.T @ factors_f64).tobytes()],
            "loss": [
                pc.sum(messages["loss"]).as_py()
                - loss_reduction
                - summed_loss_reduction
            ],
        }
    )


def solve_user_factors(
    ratings: pa.Table, offsets: np.ndarray, gram: np.ndarray, ridge: float
) -> pa.ListArray:
    """Solve one factor vector per group of ratings. Each row must include its game's ``factor``."""
    strengths = np.asarray(ratings["implicit_strength"])
    rows = least_squares.equations(to_matrix(ratings["factor"], len(gram)), strengths)
    positives = np.add.reduceat(strengths > 0, offsets[:-1], dtype=np.int64)
    return to_lists(
        least_squares.solve(rows, np.diff(offsets), ridge * positives, gram)[0]
    )


def sum_gram_matrices(partials: pa.Table, width: int) -> np.ndarray:
    """Sum the partial Gram matrices in a table's ``gram`` column."""
    values = np.frombuffer(b"".join(partials["gram"].to_pylist()))
    return values.reshape(-1, width, width).sum(axis=0)


def _tastes(
    block: pa.Table,
    gram: np.ndarray,
    ridge: float,
    dtype: type,
    stored_as: type = np.float64,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's least-squares factor vector and the ridge penalty used to solve it."""
    rating_counts, user_indices = flatten_lists(block["users"])
    strengths = flatten_lists(block["strengths"])[1]
    user_order = np.argsort(user_indices, kind="stable")
    game_indices = np.repeat(np.arange(len(block)), rating_counts)[user_order]
    game_factors = (
        flatten_lists(block["factor"])[1]
        .reshape(len(block), -1)
        .astype(dtype, copy=False)
    )
    rows = least_squares.LazyEquations(
        game_factors, game_indices, strengths[user_order]
    )
    user_ridge = ridge * np.bincount(user_indices, strengths > 0)
    return (
        least_squares.solve(
            rows, np.bincount(user_indices), user_ridge, gram, stored_as
        )[0],
        user_ridge,
    )


def _build_message(
    routing_key: tuple[int, int],
    game_stats: list[np.ndarray],
    rows: np.ndarray,
    gram: np.ndarray,
    loss: float,
) -> pa.Table:
    game_ids, sizes, positives = map(_to_single_list_array, game_stats)
    return pa.table(
        {
            "game_block": pa.array([routing_key[0]], pa.int32()),
            "sender": pa.array([routing_key[1]], pa.int32()),
            "game_ids": game_ids,
            "sizes": sizes,
            "positives": positives,
            "equations": _to_single_binary_array(rows),
            "gram": _to_single_binary_array(gram),
            "loss": pa.array([loss], pa.float64()),
            "summed_ids": _to_single_list_array(np.empty(0)),
            "sums": _to_single_binary_array(np.empty(0)),
        }
    )


def _to_single_list_array(values: np.ndarray) -> pa.ListArray:
    return to_lists(values.astype(np.int64)[None])


def _to_single_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Wrap a matrix's bytes in a single-element binary array without copying."""
    buffers = np.array([0, matrix.nbytes], np.int32), matrix.ravel()
    return pa.Array.from_buffers(pa.binary(), 1, [None, *map(pa.py_buffer, buffers)])


def _count_equations(messages: pa.Table) -> int:
    return flatten_lists(messages["sizes"])[1].sum()


def _folded(
    messages: pa.Table, sums: least_squares.Sums, dtype: type, summing: bool
) -> pa.Table:
    """Merge messages into one, omitting the equations that are accumulated into ``sums``."""
    (game_ids, sizes, positives), rows = _group_by_game(messages, sums.width, dtype)
    rows, sizes = least_squares.compress(
        *sums.absorb(game_ids, rows, sizes, admit=summing)
    )
    routing_key = messages["game_block"][0].as_py(), messages["sender"][0].as_py()
    gram = sum_gram_matrices(messages, sums.width)
    loss = pc.sum(messages["loss"]).as_py()
    return _build_message(routing_key, [game_ids, sizes, positives], rows, gram, loss)


def _with_sums(
    message: pa.Table, sums: least_squares.Sums, dtype: type, senders: int
) -> pa.Table:
    updated_columns = {
        "sender": pa.array([message["sender"][0].as_py() % senders], pa.int32()),
        "summed_ids": _to_single_list_array(sums.ids),
        "sums": _to_single_binary_array(sums.values.astype(dtype, copy=False)),
    }
    return _replace_columns(message, updated_columns)


def _recode_messages(
    messages: pa.Table, recode: Callable[[pa.Buffer], np.ndarray]
) -> pa.Table:
    recoded_columns = {
        name: pa.chunked_array(
            [
                _to_single_binary_array(recode(value.as_buffer()))
                for value in messages[name]
            ]
        )
        for name in ("equations", "sums")
    }
    return _replace_columns(messages, recoded_columns)


def _replace_columns(messages: pa.Table, columns: dict) -> pa.Table:
    return pa.table(dict(zip(messages.column_names, messages.columns)) | columns)


def _extract_sums(messages: pa.Table, width: int, dtype: type) -> least_squares.Sums:
    sums = least_squares.Sums(width, np.float64)
    for ids, values in zip(messages["summed_ids"], messages["sums"]):
        sums.add(np.asarray(ids.values), np.frombuffer(values.as_buffer(), dtype))
    return sums


def _sort_by_sender(messages: pa.Table) -> pa.Table:
    """Sort by sender so task retries are bit-identical despite nondeterministic shuffle order."""
    return pa.concat_tables(
        messages.slice(row, 1) for row in np.argsort(messages["sender"])
    )


def _group_by_game(
    messages: pa.Table, width: int, dtype: type
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return distinct game ids with total sizes and positives, and the equations sorted by game."""
    game_ids, game_indices = np.unique(
        flatten_lists(messages["game_ids"])[1], return_inverse=True
    )
    sizes, positives = (
        flatten_lists(messages[name])[1] for name in ("sizes", "positives")
    )
    buffers = (message.as_buffer() for message in messages["equations"])
    rows = np.concatenate([np.frombuffer(buffer, dtype) for buffer in buffers])
    sorted_rows = rows.reshape(-1, width + 1)[
        np.argsort(np.repeat(game_indices, sizes), kind="stable")
    ]
    totals = (
        np.bincount(game_indices, values).astype(np.int64)
        for values in (sizes, positives)
    )
    return [game_ids, *totals], sorted_rows
