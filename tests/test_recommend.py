import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meeplemill.functions.batches import to_vectors, normalize_rows
from meeplemill.functions.scoring import CellBlock, GameBlock, best_games
from meeplemill.functions.selection import contenders, select_top_k
from meeplemill.operators.recommend import CONTENT_ONLY
from meeplemill.plans import content, serving
from meeplemill.plans.inputs import load_saved_factors
from tests import brute_force
from tests.brute_force import run_reference_sql
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def catalog(awkward_dir):
    return brute_force.Catalog(awkward_dir)


@pytest.fixture(scope="module")
def requests(awkward_dir):
    return [
        row
        for row in run_reference_sql("checked_requests", awkward_dir)
        if not row["errors"]
    ]


@pytest.fixture(scope="module")
def factors(spark, awkward_dir):
    return dict(load_saved_factors(spark, awkward_dir).collect())


@pytest.mark.parametrize("size", [0, 3, 256, 5000])
@pytest.mark.parametrize("count", [1, 50, 300])
def test_top_k_selection_breaks_ties_and_ignores_noise(size, count):
    rng = np.random.default_rng(size)
    scores = rng.integers(-20, 20, size) / 1e6 + rng.uniform(-4e-7, 4e-7, size)
    row_indices, col_indices = contenders(scores[None], top_k := np.array([count]))
    selected, _ = select_top_k(row_indices, col_indices, scores[col_indices], top_k)
    assert col_indices[selected].tolist() == brute_force.best(
        dict(enumerate(scores)), count
    )


def test_popularity_scaling_handles_extreme_averages():
    games = pa.table(
        {"game_id": [1, 2, 3, 4], "bayes_average": [1e308, -1e308, 2, None]}
    )
    queries = pa.record_batch({"key": [1], "top_k": [9], "excluded": [[7]]})
    ranked = best_games(
        GameBlock(games), queries, "key", [{"popularity": 1.0}]
    ).to_pydict()
    assert (ranked["game_id"], ranked["popularity"]) == ([1, 3, 2, 4], [1, 0.5, 0, 0])


def test_cell_search_on_large_vocabulary_has_high_recall_and_is_batch_independent():
    rng = np.random.default_rng(0)
    vectors = np.zeros((4000, 2000))
    for vector in vectors:
        vector[
            [*(rng.integers(100) * 20 + rng.integers(20, size=6)), rng.integers(2000)]
        ] = 1
    games = pa.table(
        {"game_id": np.arange(4000), "vector": to_vectors(normalize_rows(vectors))}
    )
    keys = np.arange(300)
    queries = pa.record_batch(
        {
            "key": keys,
            "top_k": keys % 10 + 1,
            "excluded": keys[:, None].tolist(),
            "profile": to_vectors(vectors[keys]),
        }
    )
    cell_block = CellBlock(games)
    exact_results, approx_results, single_query_results = (
        best_games(block, batch, "key", [CONTENT_ONLY]).to_pandas()
        for block, batch in (
            (GameBlock(games), queries),
            (cell_block, queries),
            (cell_block, queries[9:10]),
        )
    )
    assert (approx_results.key == exact_results.key).all()
    assert (
        approx_results.score
        >= exact_results.groupby("key").score.transform("min") - 1e-6
    ).mean() >= 0.9
    assert (
        single_query_results.game_id.tolist()
        == approx_results.game_id[approx_results.key == 9].tolist()
    )


def test_approximate_content_ranking_has_high_recall_and_exact_scores(
    spark, sample_dir
):
    columns = "request_id", "game_id", "content_score"
    exact_results = collect_sorted_rows(
        serving.content_rank(spark, sample_dir), *columns
    )
    approx_results = collect_sorted_rows(
        serving.content_rank_approx(spark, sample_dir), *columns
    )
    exact_scores = {
        (request_id, game_id): score for request_id, game_id, score in exact_results
    }
    cutoff_scores = {
        request_id: score
        for request_id, _, score in sorted(exact_results, key=lambda row: -row[2])
    }

    assert Counter(row[0] for row in set(approx_results)) == Counter(
        row[0] for row in exact_results
    )
    for request_id, game_id, score in approx_results:
        if (request_id, game_id) in exact_scores:
            assert score == pytest.approx(exact_scores[request_id, game_id])
        else:
            assert score <= cutoff_scores[request_id] + 1e-6
    assert (
        np.mean(
            [
                score >= cutoff_scores[request_id] - 1e-6
                for request_id, _, score in approx_results
            ]
        )
        >= 0.95
    )
