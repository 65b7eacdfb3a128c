"""Top-k game ranking over the full catalog, without materializing a query-game cross join.

A query is a request, a stored list, a user or a game. Its row holds a key, ``top_k``, the
``excluded`` game ids and optionally the session filters ``players``, ``max_duration_minutes`` and
``mode``. A blend is a weighted combination of any of these components:

- ``content_score``: cosine similarity of the query's ``profile`` and the game's ``vector``
- ``raw_score``: dot product of the query's ``taste`` and the game's ``factor``
- ``als_score``: ``raw_score`` min-max scaled over the query's candidates; 0 without a factor
- ``popularity``: ``bayes_average`` scaled the same way; 0 where it is null
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meeplemill.functions import scoring
from meeplemill.functions.scoring import (
    SCALED_COMPONENTS,
    SESSION_COLUMNS,
    BlendWeights,
    GameBlock,
)
from meeplemill.operators.joins import (
    hash_block_id,
    explode_block_ids,
    repartition_by_key_hash,
)
from meeplemill.operators.requests import FILTER_COLUMNS
from meeplemill.session import broadcast_limit, rows_per_task, task_count
from meeplemill.workspace import CheckpointSize, materialize, get_materialized_size

_GAME_COLUMNS = ("game_id", *FILTER_COLUMNS, "bayes_average", "vector", "factor")
_CALLER_COLUMNS = ("top_k", "excluded", *SESSION_COLUMNS, "profile", "taste")
_TILE_SIDE_BYTES = 32 << 20
# Each query expands to `top_k` rows per blend, so batches are sliced to bound the output size.
_CALLER_BATCH_SIZE = 1024
_BOUND_AGGREGATES = {"low": F.min, "high": F.max}

Kernel = Callable[[GameBlock, pa.RecordBatch], pa.RecordBatch]


class GameRanker:
    """Prepares a games table once and ranks it for any number of query tables.

    If the games fit the broadcast limit, they are indexed once and broadcast, and queries are
    scored in batches. Otherwise games are split into shards and queries into groups. Each
    (group, shard) pair is scored as a tile of bounded size, and a window merges the per-tile top-k
    results. With an exact block type, both strategies return the same rows.
    """

    def __init__(self, games: DataFrame, block_type: type[GameBlock] = GameBlock):
        self._spark = games.sparkSession
        self._block_type = block_type
        materialized = materialize(games)
        self._size = get_materialized_size(materialized)
        self._games = materialized.select(
            _existing_columns(materialized, _GAME_COLUMNS)
        )
        self._shared = None
        if self._size.bytes <= broadcast_limit(self._spark):
            pickled_block = cloudpickle.dumps(block_type(self._games.toArrow()))
            if len(pickled_block) <= broadcast_limit(self._spark):
                self._shared = self._spark.sparkContext.broadcast(pickled_block)

    def rank(
        self,
        queries: DataFrame,
        key: str,
        *blends: BlendWeights,
        is_spread: bool = False,
    ) -> DataFrame:
        """Return (key, blend, rank, game_id, score, components...) for each query's ``top_k``.

        ``blend`` is the 0-based blend index; all blends must have the same components. Games are
        ranked by score rounded to 6 decimals, with ties broken by game id. Set ``is_spread`` to
        skip a shuffle when the queries are already evenly distributed across enough partitions.
        """
        queries = queries.select(key, *_existing_columns(queries, _CALLER_COLUMNS))
        score_ddl = ", ".join(
            f"{name} double" for name in ("rounded_score", "score", *blends[0])
        )
        schema = _keyed_schema(
            queries, key, f"blend int, rank int, game_id bigint, {score_ddl}"
        )
        kernel = partial(scoring.best_games, key=key, blends=blends)
        if self._shared is not None:
            partitioned = queries if is_spread else _partition_callers(queries, key)
            ranked = self._on_shared_games(partitioned, kernel, schema)
        else:
            ranked = self._on_shards(queries, key, kernel, schema)
        return ranked.drop("rounded_score")

    def _on_shared_games(
        self, queries: DataFrame, kernel: Kernel, schema: StructType
    ) -> DataFrame:
        broadcast_block = self._shared

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = None
            for batch in _slice_batches(batches):
                block = block or cloudpickle.loads(broadcast_block.value)
                yield kernel(block, batch)

        return queries.mapInArrow(score_batches, schema)

    def _on_shards(
        self, queries: DataFrame, key: str, kernel: Kernel, schema: StructType
    ) -> DataFrame:
        queries = materialize(queries)
        num_groups = max(
            self._pieces(get_materialized_size(queries)),
            math.ceil(task_count(self._spark) / self._pieces(self._size)),
        )
        if to_scale := [name for name in SCALED_COMPONENTS if name in schema.names]:
            queries_with_bounds = queries.join(
                self._bounds(queries, key, num_groups, to_scale), key
            )
        else:
            queries_with_bounds = queries
        rank_window = Window.partitionBy(key, "blend").orderBy(
            desc("rounded_score"), "game_id"
        )
        return (
            self._on_tiles(queries_with_bounds, key, num_groups, kernel, schema)
            .join(queries.select(key, "top_k"), key)
            .withColumn("rank", row_number().over(rank_window))
            .where("rank <= top_k")
            .select(schema.names)
        )

    def _bounds(
        self, queries: DataFrame, key: str, num_groups: int, components: Sequence[str]
    ) -> DataFrame:
        """Compute each component's min and max across shards, so all tiles scale consistently."""
        aggs = {
            f"{name}_{bound}": fn
            for name in components
            for bound, fn in _BOUND_AGGREGATES.items()
        }
        schema = _keyed_schema(
            queries, key, ", ".join(f"{name} double" for name in aggs)
        )
        kernel = partial(scoring.component_bounds, key=key, components=components)
        tile_bounds = self._on_tiles(
            queries.drop("profile"), key, num_groups, kernel, schema
        )
        return tile_bounds.groupBy(key).agg(
            *(fn(name).alias(name) for name, fn in aggs.items())
        )

    def _on_tiles(
        self,
        queries: DataFrame,
        key: str,
        num_groups: int,
        kernel: Kernel,
        schema: StructType,
    ) -> DataFrame:
        num_shards = self._pieces(self._size)
        block_type = self._block_type
        arrow_schema = to_arrow_schema(schema)

        def score_tile(tile_queries: pa.Table, tile_games: pa.Table) -> pa.Table:
            block = block_type(tile_games)
            scored = [
                kernel(block, batch) for batch in filter(len, tile_queries.to_batches())
            ]
            return (
                pa.Table.from_batches(scored) if scored else arrow_schema.empty_table()
            )

        inputs = [
            queries.select(
                "*", hash_block_id(num_groups, key).alias("group")
            ).withColumn("shard", explode_block_ids(num_shards)),
            self._games.select(
                "*", hash_block_id(num_shards, "game_id").alias("shard")
            ).withColumn("group", explode_block_ids(num_groups)),
        ]
        num_tasks = min(num_groups * num_shards, 4 * task_count(self._spark))
        left, right = (
            df.repartition(num_tasks, "group", "shard").groupBy("group", "shard")
            for df in inputs
        )
        return left.cogroup(right).applyInArrow(score_tile, schema)

    def _pieces(self, size: CheckpointSize) -> int:
        splits_by_rows = size.rows / rows_per_task(self._spark)
        return math.ceil(max(size.bytes / _TILE_SIDE_BYTES, splits_by_rows, 1))


def _partition_callers(queries: DataFrame, key: str) -> DataFrame:
    """Repartition by key and sort by session filters, so shared filters are evaluated once."""
    return repartition_by_key_hash(queries, key).sortWithinPartitions(
        *_existing_columns(queries, SESSION_COLUMNS), key
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _CALLER_BATCH_SIZE):
            yield batch.slice(offset, _CALLER_BATCH_SIZE)


def _existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name in df.columns]


def _keyed_schema(queries: DataFrame, key: str, columns_ddl: str) -> StructType:
    return StructType.fromDDL(f"{key} {dict(queries.dtypes)[key]}, {columns_ddl}")
