"""Exact top-k search by inner product, with columnar branch-and-bound.

Queries and candidates are partitioned into blocks, and each pair of blocks is searched within one
task. Candidates are stored in vertical layout, one row per dimension, and scores are accumulated a
few dimensions at a time. The remaining dimensions contribute at most the product of the two
vectors' residual norms, so pairs that cannot reach a query's k-th score are pruned early. Based on
de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (SIGMOD 2002).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, forall, isnotnull

from meeplemill.functions.batches import flatten_lists
from meeplemill.llm.corpus import deduplicate_by_id
from meeplemill.operators.joins import hash_block_id, explode_block_ids
from meeplemill.operators.top_k import top_per_group
from meeplemill.session import task_count

_DIMENSIONS_PER_STEP = 8
_PAIRS_PER_BATCH = 1 << 20
# Below this fraction of unpruned pairs, scoring them individually is cheaper than a dense matmul.
_LISTED_SHARE = 0.04
# Relative slack on the bounds, so floating-point error cannot prune a valid pair.
_TOLERANCE = 1e-9
_MIN_CANDIDATES_PER_TASK = 8192
_LONG = np.iinfo(np.int64)
_TILE_KEYS = ["query_block", "candidate_block"]


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_rows: int = 65_536,
) -> DataFrame:
    """Return each query's top k candidates: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id, and a query with fewer than k candidates gets them all. Rows with a null id,
    vector or component are dropped, and duplicate ids keep the smallest vector. Shorter vectors
    are zero-padded. Scores are clamped to the signed 64-bit range.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    query_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_candidates = candidates.count()
    tasks = task_count(candidates.sparkSession)
    min_blocks = min(
        math.ceil(tasks / query_blocks), num_candidates // _MIN_CANDIDATES_PER_TASK
    )
    candidate_blocks = max(1, math.ceil(num_candidates / block_rows), min_blocks)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, skip_own_id)

    query_side = queries.withColumn(
        "query_block", hash_block_id(query_blocks, "vec_id")
    )
    candidate_side = candidates.withColumn(
        "candidate_block", hash_block_id(candidate_blocks, "vec_id")
    )
    query_side, candidate_side = (
        df.withColumn(other_key, explode_block_ids(blocks))
        .repartition(tasks, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        for df, other_key, blocks in (
            (query_side, "candidate_block", candidate_blocks),
            (candidate_side, "query_block", query_blocks),
        )
    )
    tile_results = query_side.cogroup(candidate_side).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_per_group(tile_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


class VerticalVectors:
    """Vectors stored one row per dimension, grouped into steps, with residual norms per step."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T, np.float64)
        self.steps = self.columns.reshape(-1, _DIMENSIONS_PER_STEP, len(vectors))
        squared_norms = np.einsum("sdv,sdv->sv", self.steps, self.steps)
        suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        self.lengths = suffix_norms[0]
        self.remaining = np.vstack([suffix_norms[1:], np.zeros(len(vectors))])


def find_candidate_pairs(
    queries: VerticalVectors, candidates: VerticalVectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores for pairs that may be in the top k."""
    slack = _TOLERANCE * queries.lengths * candidates.lengths.max()
    lower_bounds = np.full(len(slack), -np.inf)
    scores = np.zeros((len(slack), len(candidates.lengths)))
    for step, (query_dims, candidate_dims) in enumerate(
        zip(queries.steps, candidates.steps)
    ):
        scores += query_dims.T @ candidate_dims
        lower_bounds = np.maximum(
            lower_bounds, _kth_score_lower_bound(queries, candidates, scores, k) - slack
        )
        upper_bounds = np.outer(queries.remaining[step], candidates.remaining[step])
        upper_bounds += scores
        is_active = upper_bounds >= lower_bounds[:, None]
        if np.count_nonzero(is_active) < _LISTED_SHARE * is_active.size:
            break

    rows, columns = np.nonzero(is_active)
    scores = scores[rows, columns]
    for i in range(step + 1, len(queries.steps)):
        query_dims = queries.steps[i][:, rows]
        candidate_dims = candidates.steps[i][:, columns]
        scores += np.einsum("dp,dp->p", query_dims, candidate_dims)
        residual_bounds = queries.remaining[i, rows] * candidates.remaining[i, columns]
        is_active = scores + residual_bounds >= lower_bounds[rows]
        rows = rows[is_active]
        columns = columns[is_active]
        scores = scores[is_active]
    return rows, columns, scores


def _kth_score_lower_bound(
    queries: VerticalVectors,
    candidates: VerticalVectors,
    partial_scores: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a lower bound on each query's k-th highest score.

    Candidates are split into a few buckets, and the best partial match in each is scored in full.
    """
    num_candidates = partial_scores.shape[1]
    if num_candidates < k:
        return np.full(len(partial_scores), -np.inf)
    buckets = min(8 * k, num_candidates)
    width = num_candidates // buckets
    by_bucket = partial_scores[:, : buckets * width].reshape(
        len(partial_scores), buckets, width
    )
    best_indices = by_bucket.argmax(axis=2) + np.arange(buckets) * width
    full_scores = np.einsum(
        "dq,dqs->qs", queries.columns, candidates.columns[:, best_indices]
    )
    return np.partition(full_scores, -k, axis=1)[:, -k]


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return deduplicate_by_id(
        typed.filter(forall("vector", isnotnull)), "vec_id", col("vector")
    )


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_table) and len(candidate_table):
        candidate_table = candidate_table.sort_by("vec_id")
        queries, candidates = _aligned_matrices(
            query_table["vector"], candidate_table["vector"]
        )
        search_k = k + skip_own_id
        indices = _first_duplicate_indices(candidates, search_k)
        candidates = candidates[indices]
        candidate_ids = np.asarray(candidate_table["vec_id"])[indices]
        vertical = VerticalVectors(candidates)
        query_ids = np.asarray(query_table["vec_id"])
        batch_size = max(
            1, _PAIRS_PER_BATCH // max(len(candidates), 8 * search_k * queries.shape[1])
        )
        for start in range(0, len(queries), batch_size):
            batch = VerticalVectors(queries[start : start + batch_size])
            rows, columns, scores = find_candidate_pairs(batch, vertical, search_k)
            rows += start
            if batch.lengths.max() * vertical.lengths.max() >= 2**52:
                scores = _exact_inner_products(queries[rows], candidates[columns])
            pairs = np.array(
                [query_ids[rows], candidate_ids[columns], scores.astype(np.int64)]
            )
            if skip_own_id:
                pairs = pairs[:, pairs[0] != pairs[1]]
            pairs = pairs[:, np.lexsort((pairs[1], ~pairs[2], pairs[0]))]
            results.append(pairs[:, _positions_in_runs(pairs[0]) < k])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _aligned_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build matrices zero-padded to whole steps, with the highest-magnitude dimensions first."""
    flattened = [flatten_lists(column) for column in columns]
    max_dims = max(1, *(sizes.max() for sizes, _ in flattened))
    width = math.ceil(max_dims / _DIMENSIONS_PER_STEP) * _DIMENSIONS_PER_STEP
    matrices = [np.zeros((len(sizes), width), np.int64) for sizes, _ in flattened]
    for matrix, (sizes, values) in zip(matrices, flattened):
        matrix[np.arange(width) < sizes[:, None]] = values
    dim_weights = math.prod(
        np.square(matrix, dtype=np.float64).sum(axis=0) for matrix in matrices
    )
    return [matrix[:, np.argsort(-dim_weights)] for matrix in matrices]


def _first_duplicate_indices(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each distinct vector.

    Later duplicates have the same score and always lose the tie-break.
    """
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    return np.sort(order[_positions_in_runs(row_bytes[order]) < max_copies])


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products too large to be exact in a double, clamped to int64."""
    return (
        (left.astype(object) * right.astype(object))
        .sum(axis=1)
        .clip(_LONG.min, _LONG.max)
    )
