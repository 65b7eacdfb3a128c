"""Validate rules questions and retrieve the most similar chunks from each game's rulebook."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from meeplemill.functions.batches import rebatch_by_group
from meeplemill.functions.encoders import HASHED_TERMS, Encoder
from meeplemill.functions.neighbours import (
    SCORE_FIELDS,
    chunk_cells,
    group_vectors,
    list_results,
    search_tiles,
)
from meeplemill.operators.joins import (
    hash_block_id,
    explode_block_ids,
    lookup_join,
    repartition_by_key_hash,
)
from meeplemill.operators.top_k import top_per_group
from meeplemill.session import rows_per_task
from meeplemill.workspace import materialize, get_materialized_size

# Inclusive bounds on question length and requested chunk count, and the default chunk count.
QUESTION_LENGTH_RANGE = (3, 500)
CHUNKS_RANGE = (1, 8)
DEFAULT_CHUNKS = 4

_TILE = ("game_slug", "question_block", "chunk_block")
_QUESTION_COLUMNS = ("question_id", "top_k_chunks")
_CHUNK_COLUMNS = ("chunk_id", "page", "chunk_index")
_SHARED_COLUMNS = ("game_slug", "embedding")
_RESULT_COLUMNS = ("rank", "chunk_id", "page", "similarity")


def compute_rulebook_sizes(registry: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return (game_slug, pages, chunks, mean_tokens) for every registered slug, indexed or not."""
    sizes = chunks.groupBy("game_slug").agg(
        count_if(col("chunk_index") == 0).alias("pages"),
        count("*").alias("chunks"),
        avg("token_count").alias("mean_tokens"),
    )
    slugs = registry.selectExpr("slug AS game_slug")
    return slugs.join(sizes, "game_slug", "left").fillna(0, ["pages", "chunks"])


def check_questions(questions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deduplicate questions, apply the default chunk count and add a validation ``status``.

    The status is the first of 'invalid', 'unknown_slug', 'not_indexed' and 'ok' that applies.
    ``sizes`` holds the number of ``pages`` with text for every registered ``game_slug``.
    """
    deduped = questions.select(
        "question_id", "game_slug", "question", "top_k_chunks"
    ).distinct()
    well_formed = (
        (col("game_slug") != "")
        & length("question").between(*QUESTION_LENGTH_RANGE)
        & col("top_k_chunks").between(*CHUNKS_RANGE)
    )
    status = (
        when(~well_formed.eqNullSafe(True), "invalid")
        .when(isnull("pages"), "unknown_slug")
        .when(col("pages") == 0, "not_indexed")
        .otherwise("ok")
    )
    with_defaults = deduped.fillna(DEFAULT_CHUNKS, ["top_k_chunks"])
    with_pages = lookup_join(
        with_defaults, sizes, "game_slug", "left", columns=["pages"]
    )
    return with_pages.select(*deduped.columns, status.alias("status"))


def with_cells(chunks: DataFrame) -> DataFrame:
    """Assign each chunk an index ``cell`` within its rulebook, which makes searches approximate."""
    block_keys = ["game_slug", "chunk_block"]

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in rebatch_by_group(batches, block_keys):
            cells = np.concatenate(
                list(map(chunk_cells, group_vectors(table, offsets)))
            )
            yield from table.append_column("cell", pa.array(cells)).to_batches()

    block_counts = chunks.groupBy("game_slug").agg(
        _blocks(chunks).alias("chunk_blocks")
    )
    with_blocks = lookup_join(chunks, block_counts, "game_slug").select(
        *chunks.columns,
        hash_block_id(col("chunk_blocks"), "chunk_id").alias("chunk_block"),
    )
    sorted_chunks = repartition_by_key_hash(
        with_blocks, *block_keys
    ).sortWithinPartitions(*block_keys, "page", "chunk_index")
    return sorted_chunks.mapInArrow(
        assign_cells, f"{with_blocks.schema.toDDL()}, cell bigint"
    ).drop("chunk_block")


class Retriever:
    """Similarity search over embedded chunks, reusable across batches of questions.

    ``load_chunks`` takes a DataFrame with ``game_slug`` and returns at least those slugs' chunks.
    """

    def __init__(
        self,
        registry: DataFrame,
        load_chunks: Callable[[DataFrame], DataFrame],
        encoder: Encoder = HASHED_TERMS,
    ):
        self._registry = registry
        self._chunks_near = load_chunks
        self._encoder = encoder

    def check(self, questions: DataFrame) -> DataFrame:
        """Run ``check_questions`` against this retriever's rulebooks."""
        return self._check(questions, self._chunks_near(questions))

    def nearest(
        self, checked: DataFrame, carry: Sequence[str] = (), keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return (question_id, rank, chunk_id, page, similarity) and the ``carry`` chunk columns.

        Every 'ok' question is compared with its slug's chunks, and each tile emits only its top k.
        Ranking is by cosine similarity rounded to 6 decimals, then by position in the rulebook.
        The ``keep`` question columns are passed through after the id, which avoids a later join.
        """
        chunks = self._chunks_near(checked)
        question_columns = ["question_id", *keep]
        unsplit_grid, split_grid = _plan_tile_grids(checked, chunks)
        tile_results = self._nearest(
            checked, chunks, unsplit_grid, question_columns, [*_RESULT_COLUMNS, *carry]
        )
        unsplit_results = tile_results.select(*question_columns, inline("results"))
        if not get_materialized_size(split_grid).rows:
            return unsplit_results
        return unsplit_results.unionByName(
            self._merged(checked, chunks, split_grid, carry, keep)
        )

    def serve(self, questions: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Validate questions and add their ``nearest`` rows as ``results``, empty if rejected.

        Results from a single tile are assembled in that tile's task to avoid shuffling their text.
        """
        chunks = self._chunks_near(questions)
        checked = self._check(questions, chunks)
        unsplit_grid, split_grid = _plan_tile_grids(checked, chunks)
        unsplit_results = self._nearest(
            checked, chunks, unsplit_grid, checked.columns, [*_RESULT_COLUMNS, *carry]
        )
        remaining = checked.filter("status != 'ok'")
        if get_materialized_size(split_grid).rows:
            pending = lookup_join(
                checked.filter("status = 'ok'"), split_grid, "game_slug", "left_semi"
            )
            nearest = self._merged(checked, chunks, split_grid, carry)
            sorted_results = sort_array(collect_list(struct(nearest.columns[1:])))
            split_results = nearest.groupBy("question_id").agg(
                sorted_results.alias("results")
            )
            remaining = remaining.unionByName(pending).join(
                split_results, "question_id", "left"
            )
        combined = unsplit_results.unionByName(remaining, allowMissingColumns=True)
        return combined.withColumn("results", coalesce("results", array()))

    def _check(self, questions: DataFrame, chunks: DataFrame) -> DataFrame:
        return materialize(
            check_questions(questions, compute_rulebook_sizes(self._registry, chunks))
        )

    def _nearest(
        self,
        checked: DataFrame,
        chunks: DataFrame,
        grid: DataFrame,
        keep: Sequence[str],
        fields: Sequence[str],
    ) -> DataFrame:
        """Return ``keep`` and the top-k chunks' ``fields`` as ``results`` per question and tile."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table, offsets in rebatch_by_group(batches, _TILE):
                yield from list_results(
                    table, search_tiles(table, offsets), keep, fields
                )

        tiles = self._tiles(checked.filter("status = 'ok'"), chunks, grid, keep, fields)
        full_schema = StructType([*tiles.schema, *StructType.fromDDL(SCORE_FIELDS)])
        schema, result_type = (
            StructType([full_schema[name] for name in names])
            for names in (keep, fields)
        )
        return tiles.mapInArrow(
            search_partition, schema.add("results", ArrayType(result_type))
        )

    def _merged(
        self,
        checked: DataFrame,
        chunks: DataFrame,
        grid: DataFrame,
        carry: Sequence[str],
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Merge per-tile top-k results. Most rows are dropped, so wide columns are joined last."""
        fields = [*_CHUNK_COLUMNS, "similarity", "rounded"]
        tile_results = self._nearest(checked, chunks, grid, _QUESTION_COLUMNS, fields)
        scored = tile_results.select(*_QUESTION_COLUMNS, inline("results"))
        order = [desc("rounded"), "page", "chunk_index"]
        ranked = (
            top_per_group(scored, ["question_id"], order, CHUNKS_RANGE[1])
            .filter("rank <= top_k_chunks")
            .select("question_id", *_RESULT_COLUMNS)
        )
        if keep:
            grid_questions = lookup_join(
                checked, grid, "game_slug", "left_semi", columns=()
            )
            ranked = grid_questions.select("question_id", *keep).join(
                ranked, "question_id"
            )
        if not carry:
            return ranked
        ranked = materialize(ranked)
        grid_chunks = lookup_join(chunks, grid, "game_slug", "left_semi", columns=())
        top_chunks = lookup_join(
            grid_chunks, ranked.select("chunk_id").distinct(), "chunk_id", "left_semi"
        )
        return lookup_join(ranked, top_chunks, "chunk_id", columns=carry).select(
            *ranked.columns, *carry
        )

    def _tiles(
        self,
        questions: DataFrame,
        chunks: DataFrame,
        grid: DataFrame,
        keep: Sequence[str],
        fields: Sequence[str],
    ) -> DataFrame:
        """Partition and sort chunks and questions into tiles, each a bounded matrix product.

        Most slugs fit in one tile. To avoid skew, a slug with many questions or chunks is split
        into blocks, and each (question block, chunk block) pair becomes a separate tile.
        """
        grid_questions, grid_chunks = (
            lookup_join(df, grid, "game_slug") for df in (questions, chunks)
        )
        question_columns = dict.fromkeys([*_QUESTION_COLUMNS, *_SHARED_COLUMNS, *keep])
        selected_columns = {*_CHUNK_COLUMNS, *_SHARED_COLUMNS, "cell", *fields}
        chunk_columns = [name for name in chunks.columns if name in selected_columns]
        question_rows = grid_questions.withColumn(
            "embedding", self._encoder.embed("question")
        ).select(*question_columns, *_assign_tiles("question", "question_id", "chunk"))
        chunk_rows = grid_chunks.select(
            *chunk_columns, *_assign_tiles("chunk", "chunk_id", "question")
        )
        tiles = repartition_by_key_hash(
            question_rows.unionByName(chunk_rows, allowMissingColumns=True), *_TILE
        )
        chunks_first = asc_nulls_last("page"), "chunk_index", "question_id"
        return tiles.sortWithinPartitions(*_TILE, *chunks_first)


def _plan_tile_grids(
    checked: DataFrame, chunks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unsplit and split (game_slug, question_blocks, chunk_blocks) grids for queried slugs.

    For an unsplit slug, one tile scores a question against all chunks, so no merge is needed.
    A slug is split if it has multiple chunk blocks, or a null or duplicate question or chunk key.
    """
    duplicate_ids = (
        checked.groupBy("question_id").agg(count("*").alias("uses")).filter("uses > 1")
    )
    questions = lookup_join(
        checked.filter("status = 'ok'"), duplicate_ids, "question_id", "left"
    )
    question_stats = questions.groupBy("game_slug").agg(
        _blocks(questions).alias("question_blocks"),
        bool_and(isnotnull("question_id") & isnull("uses")).alias("unique_questions"),
    )
    candidate_chunks = lookup_join(
        chunks.select("game_slug", "page", "chunk_index"), question_stats, "game_slug"
    )
    slug_stats = candidate_chunks.groupBy(question_stats.columns).agg(
        _blocks(chunks).alias("chunk_blocks"),
        (count_distinct("page", "chunk_index") == count("*")).alias("unique_chunks"),
    )
    grid = materialize(slug_stats)
    is_unsplit = expr("chunk_blocks = 1 AND unique_questions AND unique_chunks")
    columns = "game_slug", "question_blocks", "chunk_blocks"
    return tuple(
        materialize(grid.filter(predicate).select(*columns))
        for predicate in (is_unsplit, ~is_unsplit)
    )


def _blocks(df: DataFrame) -> Column:
    """Return an aggregate expression for a slug's number of question or chunk blocks."""
    return ceil(count("*") / (2 * math.isqrt(rows_per_task(df.sparkSession))))


def _assign_tiles(side: str, key: str, other_side: str) -> list[Column]:
    """Hash each row to one block of ``side`` and replicate it to every block of ``other_side``."""
    return [
        hash_block_id(col(f"{side}_blocks"), key).alias(f"{side}_block"),
        explode_block_ids(col(f"{other_side}_blocks")).alias(f"{other_side}_block"),
    ]
