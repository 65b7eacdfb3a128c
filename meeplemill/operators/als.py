"""Implicit-feedback matrix factorization by alternating least squares.

The loss matches MLlib's implicit ALS. MLlib's trainer is not used because it cannot warm-start from
saved factors or report its loss, takes only 32-bit ids, and solves a game with the factors of all
its raters in one task, which fails once a single game has a third of the ratings.

Here ratings are partitioned once into user blocks. An iteration joins the game factors to the
blocks and solves for each block's user factors. Each task pre-aggregates its blocks' equations by
game, and only those sums are shuffled to solve for the game factors. This bounds the shuffle by the
number of tasks times the catalog size, and a task's memory by one block plus the catalog.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_repeat,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    forall,
    inline,
    lit,
    sequence,
    transform,
)

from meeplemill.functions import als_steps
from meeplemill.functions.als_steps import (
    EQUATIONS_SCHEMA,
    PACKED_SCHEMA,
    SOLVED_SCHEMA,
)
from meeplemill.functions.batches import group_offsets, to_matrix, rebatch_by_group
from meeplemill.functions.hashing import DEFAULT_SEED, seeded_uniform
from meeplemill.functions.vectors import dense_dot
from meeplemill.operators.joins import (
    hash_block_id,
    lookup_join,
    repartition_by_key_hash,
)
from meeplemill.session import (
    broadcast_limit,
    freed_shuffles,
    rows_per_task,
    task_count,
    wide_rows_per_task,
)
from meeplemill.workspace import materialize, get_materialized_size

# Upper bound on the number of game blocks, and on the user blocks whose equations one task merges.
FAN_IN = 256

_MIN_BLOCK_ROWS = 5_000
# One block has too few ratings of most games to benefit from pre-aggregation. With more blocks than
# cores, a task solves up to this many in sequence, buffering a few times `rows_per_task` equations.
_BLOCKS_PER_TASK, _HELD_TASKS = 128, 3
# Approximate size of one game's aggregated sum, measured in equations.
_SUM_ROWS = 32
# Equations with strengths outside this range need double precision, regardless of the settings.
_MODERATE_STRENGTH_RANGE = (1e-3, 1e3)
_DTYPES = {"float": np.float32, "double": np.float64}


@dataclass(frozen=True)
class AlsSettings:
    """Model size and training hyperparameters.

    Linear systems are always solved in double precision. ``precision`` applies to the factors and
    equations passed between steps: 'float' halves the shuffle size. Use 'double' to reproduce a run
    in which most games start from zeros, because such runs are sensitive to rounding errors.
    """

    factors: int = 50
    iterations: int = 10
    regularization: float = 0.1
    seed: int = DEFAULT_SEED
    precision: Literal["float", "double"] = "float"

    def __post_init__(self) -> None:
        if min(self.factors, self.iterations, self.regularization) <= 0:
            raise ValueError("factors, iterations and regularization must be positive.")


DEFAULT_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class GameFactors:
    """A (game_id, factor) table with its Gram matrix, the sum of y y' over all factors."""

    table: DataFrame
    gram: np.ndarray
    table_bytes: int

    @classmethod
    def of(cls, factors_df: DataFrame, width: int) -> "GameFactors":
        """Materialize factors of length ``width`` and sum their per-partition Gram matrices."""

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((width, width))
            for batch in batches:
                factors = to_matrix(batch["factor"], width)
                gram += factors.T @ factors
            yield pa.record_batch({"gram": [gram.tobytes()]})

        materialized = materialize(factors_df)
        partial_grams = (
            materialized.select("factor")
            .coalesce(FAN_IN)
            .mapInArrow(compute_partial_gram, "gram binary")
        )
        return cls(
            materialized,
            als_steps.sum_gram_matrices(partial_grams.toArrow(), width),
            get_materialized_size(materialized).bytes,
        )

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add each game's ``factor`` by joining on ``game_id``."""
        return lookup_join(
            df, self.table, "game_id", how, lookup_bytes=self.table_bytes
        )


@dataclass(frozen=True)
class Iteration:
    """The game factors before and after one iteration, and the resulting loss."""

    number: int
    loss: float
    before: GameFactors
    after: GameFactors


@dataclass(frozen=True)
class AlsModel:
    """Fitted user and game factors. ``users`` has the columns (username, taste)."""

    users: DataFrame
    games: GameFactors
    settings: AlsSettings

    def materialized(self) -> "AlsModel":
        """Return a copy with the user factors materialized, for jobs that reuse them."""
        return replace(self, users=materialize(self.users))

    def with_tastes(self, df: DataFrame) -> DataFrame:
        """Add each known user's ``taste``. The result is partitioned by user across all tasks."""
        num_tasks = task_count(df.sparkSession)
        df, users = (
            side.repartition(num_tasks, "username") for side in (df, self.users)
        )
        return df.join(users.hint("merge"), "username")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``prediction`` for each (username, game_id), dropping unseen users and games."""
        joined = self.games.join_to(self.with_tastes(pairs))
        return joined.select(
            *pairs.columns, dense_dot("taste", "factor").alias("prediction")
        )


class AlsTrainer:
    """Trains ALS on materialized clean ratings, partitioned once into reusable user blocks."""

    def __init__(self, ratings: DataFrame):
        spark = ratings.sparkSession
        strength = F.abs("implicit_strength")
        is_extreme = (strength > 0) & ~strength.between(*_MODERATE_STRENGTH_RANGE)
        num_ratings, num_games, self._has_extremes, self._has_huge = ratings.agg(
            count("*"),
            approx_count_distinct("game_id"),
            bool_or(is_extreme),
            bool_or(strength > _MODERATE_STRENGTH_RANGE[1]),
        ).first()
        num_cores = spark.sparkContext.defaultParallelism
        rows_per_block = wide_rows_per_task(spark)
        num_blocks = max(
            math.ceil(num_ratings / rows_per_block),
            min(num_cores, num_ratings // _MIN_BLOCK_ROWS),
            1,
        )
        self._tasks = max(
            math.ceil(num_blocks / _BLOCKS_PER_TASK), min(num_blocks, num_cores)
        )
        blocks_per_task = math.ceil(num_blocks / self._tasks)
        self._user_blocks = self._tasks * blocks_per_task
        shuffle_rows = min(num_ratings, self._tasks * num_games * _SUM_ROWS)
        self._game_blocks = min(
            max(self._tasks, math.ceil(shuffle_rows / rows_per_block)), FAN_IN
        )
        user_block = hash_block_id(self._user_blocks, "username").alias("user_block")
        by_user = ratings.select("username", "game_id", "implicit_strength", user_block)
        # Give each block its own partition, adjacent to the others that the same task will solve.
        partition_id = expr(
            f"user_block % {self._tasks} * {blocks_per_task} + user_block DIV {self._tasks}"
        )
        partitioned = by_user.repartitionById(
            self._user_blocks, partition_id.cast("int")
        )
        packed = _map_block_partitions(
            partitioned, als_steps.pack_ratings, PACKED_SCHEMA
        )
        game_block = hash_block_id(self._game_blocks, "game_id")
        with freed_shuffles(spark):
            self._blocks = materialize(packed.withColumn("game_block", game_block))

    def fit(self, settings: AlsSettings = DEFAULT_SETTINGS) -> AlsModel:
        """Run all iterations from a seeded random initialization."""
        (last_iteration,) = deque(self.iterate(settings), maxlen=1)
        user_step = partial(
            als_steps.user_factors,
            **self._user_step_inputs(last_iteration.before, settings),
        )
        blocks = _join_game_factors(
            self._blocks, last_iteration.before, self._user_blocks
        )
        users = _map_user_blocks(
            blocks, partial(map, user_step), "username string, taste array<float>"
        )
        return AlsModel(users, last_iteration.after, settings)

    def iterate(
        self, settings: AlsSettings, start: DataFrame | None = None, first: int = 1
    ) -> Iterator[Iteration]:
        """Run iterations from ``first`` onward, each solving all users and then all games.

        Game factors are initialized from ``start``, with zeros for missing games. If ``start`` is
        None, seeded random factors are used. Every iteration ends in a checkpoint.
        """
        games = GameFactors.of(
            self._starting_factors(settings, start), settings.factors
        )
        for iteration in range(first, settings.iterations + 1):
            with freed_shuffles(games.table.sparkSession):
                solved = materialize(self._next_factors(games, settings))
            totals = solved.select("gram", "loss").toArrow()
            gram = als_steps.sum_gram_matrices(totals, settings.factors)
            updated_games = GameFactors(
                solved.select(inline("games")),
                gram,
                get_materialized_size(solved).bytes,
            )
            yield Iteration(
                iteration, sum(sorted(totals["loss"].to_pylist())), games, updated_games
            )
            games = updated_games

    def _starting_factors(
        self, settings: AlsSettings, start: DataFrame | None
    ) -> DataFrame:
        rated_games = (
            self._blocks.select("game_id")
            .repartition(self._game_blocks, "game_id")
            .distinct()
        )
        if start is None:
            unit_norm_scale = math.sqrt(12 / settings.factors)
            factor = transform(
                sequence(lit(1), lit(settings.factors)),
                lambda index: (seeded_uniform(settings.seed, "game_id", index) - 0.5)
                * unit_norm_scale,
            )
        else:
            rated_games = rated_games.join(start, "game_id", "left")
            factor = coalesce("factor", array_repeat(lit(0.0), settings.factors))
        return rated_games.select(
            "game_id", factor.cast(f"array<{settings.precision}>").alias("factor")
        )

    def _user_step_inputs(self, games: GameFactors, settings: AlsSettings) -> dict:
        dtype = np.float64 if self._has_extremes else _DTYPES[settings.precision]
        return {"gram": games.gram, "ridge": settings.regularization, "dtype": dtype}

    def _next_factors(self, games: GameFactors, settings: AlsSettings) -> DataFrame:
        inputs = self._user_step_inputs(games, settings)
        dtype = inputs["dtype"]
        ridge = inputs["ridge"]
        factor_type = _DTYPES[settings.precision]
        layout_kwargs = {"width": settings.factors, "dtype": dtype}
        merge_kwargs = layout_kwargs | {"summing": not self._has_huge}
        num_game_blocks = self._game_blocks
        num_senders = self._tasks
        blocks = _join_game_factors(self._blocks.drop("new_users"), games, self._tasks)
        needs_merge = self._user_blocks > self._tasks
        solve = als_steps.SolvedBlock if needs_merge else als_steps.solve_users
        user_step = partial(solve, receivers=num_game_blocks, **inputs)
        merge = partial(
            als_steps.merge_blocks,
            senders=self._user_blocks,
            most_equations=_HELD_TASKS * rows_per_task(blocks.sparkSession),
            **merge_kwargs,
        )
        trim = partial(
            als_steps.trimmed, ridge=ridge, senders=num_senders, **layout_kwargs
        )

        def emit_messages(task_blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
            for merged in merge(map(user_step, task_blocks)):
                for message in als_steps.split_by_game_block(merged):
                    if needs_merge and dtype is np.float32:
                        message = trim(message)
                    yield als_steps.compress_messages(message, dtype)

        def merge_messages(compressed: pa.Table, senders: int) -> pa.Table:
            messages = als_steps.decompress_messages(compressed, dtype)
            merged = als_steps.merge_equations(
                messages, senders=senders, **merge_kwargs
            )
            return als_steps.compress_messages(merged, dtype)

        def solve_game_block(compressed: pa.Table) -> pa.Table:
            messages = als_steps.decompress_messages(compressed, dtype)
            return als_steps.solve_games(
                messages, ridge=ridge, factor_type=factor_type, **layout_kwargs
            )

        equations = _map_user_blocks(blocks, emit_messages, EQUATIONS_SCHEMA)
        while num_senders > FAN_IN:
            num_senders = math.ceil(num_senders / FAN_IN)
            partition_id = col("sender") % num_senders * num_game_blocks + col(
                "game_block"
            )
            partitioned = equations.repartitionById(
                num_senders * num_game_blocks, partition_id
            )
            equations = _map_block_partitions(
                partitioned,
                partial(merge_messages, senders=num_senders),
                EQUATIONS_SCHEMA,
            )
        by_game = equations.repartitionById(num_game_blocks, "game_block")
        return _map_block_partitions(
            by_game,
            solve_game_block,
            SOLVED_SCHEMA.format(precision=settings.precision),
        )


def fold_in(
    ratings: DataFrame, games: GameFactors, key: str, regularization: float
) -> DataFrame:
    """Return (key, taste), the best-fit factor for each key's ratings given fixed game factors.

    ``ratings`` has one ``implicit_strength`` per key and game. Games without a factor are
    skipped, and keys with no remaining games are omitted. Used to score users unseen in training.
    """
    gram = games.gram

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, [key]):
            user_factors = als_steps.solve_user_factors(
                batch, offsets, gram, regularization
            )
            yield from pa.table(
                {key: batch[key].take(offsets[:-1]), "taste": user_factors}
            ).to_batches()

    # Spark skips the second shuffle unless the factors are too large to broadcast.
    projected = repartition_by_key_hash(
        ratings.select(key, "game_id", "implicit_strength"), key
    )
    grouped = repartition_by_key_hash(
        games.join_to(projected), key
    ).sortWithinPartitions(key, "game_id")
    return grouped.mapInArrow(
        solve_partition, f"{key} {dict(ratings.dtypes)[key]}, taste array<double>"
    )


def filter_valid_factors(
    saved_factors: DataFrame, catalog: DataFrame, width: int
) -> DataFrame:
    """Keep the saved (game_id, factor) rows of catalog games with ``width`` finite values."""
    all_finite = forall("factor", lambda value: F.abs(value) < math.inf)
    valid_factors = saved_factors.filter((array_size("factor") == width) & all_finite)
    return valid_factors.join(catalog.select("game_id"), "game_id", "left_semi")


def _join_game_factors(
    blocks: DataFrame, games: GameFactors, num_tasks: int
) -> DataFrame:
    """Join game factors to the user blocks, keeping each block contiguous in one partition."""
    if games.table_bytes <= broadcast_limit(blocks.sparkSession):
        return games.join_to(blocks.coalesce(num_tasks))
    partitioned = games.join_to(blocks).repartitionById(num_tasks, "user_block")
    return partitioned.sortWithinPartitions("user_block")


def _map_user_blocks(
    df: DataFrame, func: Callable[[Iterator[pa.Table]], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of complete user blocks."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(_group_batches_by_block(batches)):
            yield from result.to_batches()
        # The worker outlives the task and would otherwise retain freed memory during later steps.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def _group_batches_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    slices = (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in pairwise(group_offsets(batch, ["user_block"]))
    )
    by_block = groupby(
        slices, key=lambda batch_slice: batch_slice["user_block"][0].as_py()
    )
    return (pa.Table.from_batches(block_slices) for _, block_slices in by_block)


def _map_block_partitions(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition of a table that has one bounded block per partition."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := list(filter(len, batches)):
            yield from func(pa.Table.from_batches(block)).to_batches()

    return blocks.mapInArrow(map_partition, schema)
