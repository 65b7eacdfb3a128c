"""Test that shuffle size and memory usage stay bounded as ratings grow. All ratings are synthetic."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from meeplemill.functions import als_steps, least_squares, scoring
from meeplemill.functions.batches import to_lists
from meeplemill.functions.vectors import VECTOR_TYPE
from meeplemill.operators import features
from meeplemill.operators.als import AlsSettings, AlsTrainer
from meeplemill.operators.ranking import GameRanker
from meeplemill.operators.ratings import with_strength
from meeplemill.session import SHUFFLE_CLEANUP, ROWS_PER_TASK, wide_rows_per_task
from tests import brute_force
from tests.support import create_df, physical_plan, collect_sorted_rows

SMALL_SETTINGS = AlsSettings(factors=4, iterations=2)


def make_ratings(session, num_ratings):
    """Generate ten ratings per user over a catalog of 37 games."""
    return session.range(0, num_ratings, 1, 4).selectExpr(
        "string(id DIV 10) AS username",
        "id * 7 % 37 AS game_id",
        "double(id % 9 + 2) AS rating",
        "(id % 9 + 2) / 10 AS implicit_strength",
    )


def user_block(block_id, factors, users, share=0.5):
    """Build a packed block in which each user rates roughly the fraction `share` of the games."""
    rng = np.random.default_rng(block_id)
    user_ids, game_ids = np.nonzero(rng.random((users, len(factors))) < share)
    ratings = {"user_block": 0 * user_ids + block_id, "username": user_ids.astype(str)}
    ratings |= {"game_id": game_ids, "implicit_strength": rng.random(len(game_ids))}
    block = als_steps.pack_ratings(pa.table(ratings))
    rated_game_ids = np.asarray(block["game_id"])
    block = block.append_column("factor", to_lists(factors[rated_game_ids]))
    return block.append_column("game_block", pa.array(0 * rated_game_ids))


def generate_block_messages(factors, blocks, users):
    for block_id in range(blocks):
        block = user_block(block_id, factors, users)
        yield als_steps.solve_users(
            block, factors.T @ factors, 0.1, np.float64, receivers=1
        )


def make_task_message(users, dtype=np.float32, games=400, share=0.5):
    """Merge two blocks of `users` users each into one task's message for a single game block."""
    factors = np.random.default_rng(12).normal(size=(games, 50))
    blocks = (user_block(block_id, factors, users, share) for block_id in range(2))
    solved_blocks = (
        als_steps.SolvedBlock(block, factors.T @ factors, 0.1, dtype, 1)
        for block in blocks
    )
    (message,) = als_steps.merge_blocks(
        solved_blocks, 50, dtype, senders=2, most_equations=10**6
    )
    return message


def assert_trimming_reduces_size_and_preserves_fit(message, column):
    trimmed = als_steps.trimmed(message, 50, np.float32, 0.1, senders=1)
    trimmed_payload, full_payload = (
        als_steps.compress_messages(msg, np.float32)[column]
        for msg in (trimmed, message)
    )
    assert trimmed_payload.nbytes < 0.75 * full_payload.nbytes
    actual, expected = (
        als_steps.solve_games(msg, 50, np.float32, 0.1, np.float64).to_pylist()[0]
        for msg in (trimmed, message)
    )
    assert actual["loss"] == pytest.approx(expected["loss"], rel=1e-8)
    for actual_game, expected_game in zip(
        actual["games"], expected["games"], strict=True
    ):
        error = np.linalg.norm(
            np.subtract(actual_game["factor"], expected_game["factor"])
        )
        assert error <= 2 * np.finfo(np.float32).eps * np.linalg.norm(
            expected_game["factor"]
        )


def measure_peak_bytes(action):
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_task_message_is_bounded_by_one_triangular_matrix_per_game():
    num_games = 20
    layout = {"width": 64, "dtype": np.float64}
    factors = np.random.default_rng(0).normal(size=(num_games, 64))
    block_messages = list(generate_block_messages(factors, blocks=12, users=20))

    (merged,) = als_steps.merge_blocks(
        block_messages, senders=12, most_equations=10_000, **layout
    )

    assert merged.nbytes < 8 * (num_games * (65 * 66 // 2 + 10) + 64 * 64)
    actual, expected = (
        als_steps.solve_games(
            messages, ridge=0.1, factor_type=np.float64, **layout
        ).to_pylist()[0]
        for messages in (merged, pa.concat_tables(block_messages))
    )
    np.testing.assert_allclose(actual["loss"], expected["loss"], rtol=1e-12)
    for actual_game, expected_game in zip(
        actual["games"], expected["games"], strict=True
    ):
        np.testing.assert_allclose(
            actual_game["factor"], expected_game["factor"], atol=1e-12
        )


def test_als_iteration_cleans_up_shuffle_files(spark):
    iterations = AlsTrainer(make_ratings(spark, 500)).iterate(SMALL_SETTINGS)
    next(iterations)
    files_before = list_shuffle_files(spark)
    next(iterations)
    assert list_shuffle_files(spark) <= files_before
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


@pytest.mark.parametrize("decay", [0, 1])
def test_pruning_low_norm_factors_matches_exhaustive_ranking(decay, monkeypatch):
    rng = np.random.default_rng(5)
    num_games = 6_000
    num_users = 400
    game_factors = (
        rng.normal(size=(num_games, 8))
        / (1 + rng.permutation(num_games)[:, None]) ** decay
    )
    game_factors[1::50] = game_factors[::50]
    # Near-zero and all-zero user factors make most scores tie after rounding.
    user_factors = rng.normal(size=(num_users, 8)) * rng.choice(
        [1, 1, 1e-5, 1e-7, 0], (num_users, 1)
    )
    ranked_games = np.argsort(-user_factors @ game_factors.T, kind="stable")
    excluded = [
        game_ids[:count]
        for game_ids, count in zip(ranked_games, rng.choice([0, 3, 60], num_users))
    ]
    excluded[0] = ranked_games[0, :-4]
    queries = {
        "user": np.arange(num_users),
        "taste": to_lists(user_factors),
        "excluded": excluded,
    }
    queries = pa.record_batch(queries | {"top_k": rng.choice([1, 10], num_users)})
    games = pa.table(
        {"game_id": np.arange(num_games), "factor": to_lists(game_factors)}
    )
    score_counts = []
    original_contenders = scoring.contenders

    def spy_on_contenders(scores, counts):
        score_counts.append(scores.size)
        return original_contenders(scores, counts)

    def get_rankings(block):
        rankings = scoring.best_games(block, queries, "user", [{"raw_score": 1.0}])
        return rankings.sort_by([("user", "ascending"), ("rank", "ascending")])

    expected = get_rankings(scoring.GameBlock(games))
    monkeypatch.setattr(scoring, "contenders", spy_on_contenders)
    actual = get_rankings(scoring.FactorBlock(games))

    exact_columns = ["user", "rank", "game_id", "rounded_score"]
    assert actual.select(exact_columns).equals(expected.select(exact_columns))
    np.testing.assert_allclose(actual["score"], expected["score"], atol=1e-12)
    assert not decay or sum(score_counts) < num_games * num_users / 5


def test_solve_users_does_not_materialize_a_factor_per_rating():
    factors = np.random.default_rng(6).normal(size=(60, 50))
    block = user_block(0, factors, users=2_000)
    gram = factors.T @ factors
    peak_bytes = measure_peak_bytes(
        lambda: als_steps.solve_users(block, gram, 0.1, np.float64, receivers=1)
    )
    assert peak_bytes < 2_000 * 30 * 50 * 8 / 2


def test_block_size_stays_bounded_as_ratings_grow(spark):
    blocks_df = AlsTrainer(make_ratings(spark, 1_200_000))._blocks
    sizes_df = (
        blocks_df.selectExpr("user_block", "size(users) AS ratings")
        .groupBy("user_block")
        .sum()
    )
    rating_counts = [
        count for (count,) in collect_sorted_rows(sizes_df, "sum(ratings)")
    ]
    assert sum(rating_counts) == 1_200_000
    assert max(rating_counts) <= wide_rows_per_task(spark) == 250_000


def test_merge_blocks_memory_is_bounded_by_per_game_sums():
    num_games = 300
    factors = np.random.default_rng(7).normal(size=(300, 50))
    block_messages = list(generate_block_messages(factors, blocks=24, users=8))
    merged = als_steps.merge_blocks(
        block_messages, 50, np.float64, senders=24, most_equations=40_000
    )
    assert measure_peak_bytes(lambda: list(merged)) < 5 * num_games * (51 * 52 // 2) * 8


def test_als_task_count_does_not_grow_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "200")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    trainer = AlsTrainer(make_ratings(session, 2_400))
    assert (trainer._user_blocks, trainer._tasks) == (
        12,
        spark.sparkContext.defaultParallelism,
    )


def test_sums_solve_matches_brute_force_for_negative_tiny_and_zero_strengths():
    rng = np.random.default_rng(8)
    fixed_factors = rng.normal(size=(40, 5))
    ids = np.array([30, 10, 20])
    strengths = rng.choice([-0.3, 0, 1e-14, 0.7], (3, 40))
    strengths[2] = -abs(strengths[2])
    sums = least_squares.Sums(5, np.float64)

    for indices in np.split(np.arange(40), [30, 31]):
        equations = least_squares.equations(
            np.tile(fixed_factors[indices], (3, 1)), strengths[:, indices].ravel()
        )
        remaining, sizes = sums.absorb(
            ids, equations, np.full(3, len(indices)), admit=True
        )
        assert len(remaining) == sizes.sum() == 0
    solved_factors, _ = sums.solve(
        0.1 * (strengths > 0).sum(axis=1), fixed_factors.T @ fixed_factors
    )

    assert sums.ids.tolist() == ids.tolist()
    np.testing.assert_allclose(
        solved_factors, brute_force.solve_factors(strengths, fixed_factors), atol=1e-12
    )


def test_merging_partial_sums_preserves_size_and_loss():
    factors = np.random.default_rng(9).normal(size=(30, 6))
    layout = (6, np.float64)
    block_messages = list(generate_block_messages(factors, blocks=9, users=20))
    task_messages = [
        next(als_steps.merge_blocks(group, *layout, senders=9, most_equations=10_000))
        for group in (block_messages[:4], block_messages[4:8], block_messages[8:])
    ]

    merged = als_steps.merge_equations(
        pa.concat_tables(task_messages), *layout, senders=1
    )

    assert (
        len(merged["equations"][0].as_py() + merged["sums"][0].as_py()) == 30 * 28 * 8
    )
    actual, expected = (
        als_steps.solve_games(messages, *layout, 0.1, np.float64)["loss"][0].as_py()
        for messages in (merged, pa.concat_tables(block_messages))
    )
    assert actual == pytest.approx(expected, rel=1e-12)


def test_mean_profile_partition_count_scales_with_likes(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "100")
    vectors = [
        (game_id, {"positions": [0, game_id + 1], "weights": [0.5, 1.0]})
        for game_id in range(37)
    ]
    games_df = create_df(session, f"game_id bigint, vector {VECTOR_TYPE}", vectors)
    likes_df = make_ratings(session, 1_000).select("username", "game_id")

    profiles_df = features.build_mean_profiles(likes_df, games_df, "username")

    assert profiles_df.rdd.getNumPartitions() == 10
    assert (
        collect_sorted_rows(profiles_df, "profile.weights")
        == [([0.5, *[0.1] * 10],)] * 100
    )


def test_top_tags_are_selected_per_profile_without_window_or_shuffle(spark):
    tags = [("mechanic", tag, position) for position, tag in enumerate("abcd")]
    vocabulary_df = create_df(
        spark, "family string, tag string, vector_position int", tags
    )
    rows = [
        (
            "ann",
            {"positions": [0, 1, 2, 3, 4], "weights": [0.1, 0.3, 0.3000001, 0.4, 0.9]},
        ),
        ("bo", {"positions": [2, 5], "weights": [0.2, 0.7]}),
        ("cy", {"positions": [4], "weights": [1.0]}),
    ]
    profiles_df = create_df(spark, f"username string, profile {VECTOR_TYPE}", rows)

    top_tags_df = features.get_top_tags(
        profiles_df, features.FeatureSpace(vocabulary_df, {}), "username", 2
    )

    expected = [("ann", 1, "d", 0.4), ("ann", 2, "b", 0.3), ("bo", 1, "c", 0.2)]
    assert (
        collect_sorted_rows(top_tags_df, "username", "rank", "tag", "weight")
        == expected
    )
    assert "Window" not in physical_plan(
        top_tags_df
    ) and "hashpartitioning" not in physical_plan(top_tags_df)


def test_solved_block_builds_equations_lazily_per_game_block():
    factors = np.random.default_rng(10).normal(size=(1_000, 50))
    block = user_block(0, factors, users=100).drop_columns("game_block")
    block = block.append_column(
        "game_block", pa.array(np.asarray(block["game_id"]) % 20)
    )
    payload_sizes = []

    def record_payload_sizes():
        solved_block = als_steps.SolvedBlock(
            block, factors.T @ factors, 0.1, np.float64, receivers=20
        )
        payload_sizes.extend(
            solved_block.slice(i, 1)["equations"][0].as_buffer().size for i in range(20)
        )

    peak_bytes = measure_peak_bytes(record_payload_sizes)

    assert sum(payload_sizes) == sum(map(len, block["users"])) * 51 * 8
    assert peak_bytes < sum(payload_sizes) / 3


def test_ranker_splits_large_query_batches(spark):
    class BatchLimitedGameBlock(scoring.GameBlock):
        def shortlists(self, queries, blends):
            if len(queries) > 1_024:
                raise MemoryError(f"{len(queries)} callers at once")
            return super().shortlists(queries, blends)

    games_df = spark.range(3).selectExpr("id AS game_id", "array(double(id)) AS factor")
    queries_df = spark.range(0, 2_500, 1, 1).selectExpr(
        "id AS user", "1 AS top_k", "array(id % 3) AS excluded", "array(1D) AS taste"
    )

    ranker = GameRanker(games_df, BatchLimitedGameBlock)
    rankings_df = ranker.rank(queries_df, "user", {"raw_score": 1.0}, is_spread=True)

    expected = [(user, 1 if user % 3 == 2 else 2) for user in range(2_500)]
    assert collect_sorted_rows(rankings_df, "user", "game_id") == expected


def test_user_factors_are_not_fully_materialized_in_float64():
    user_ids = np.arange(30_000)
    factors = np.random.default_rng(11).normal(size=(60, 50))
    ratings = {
        "user_block": 0 * user_ids,
        "username": user_ids.astype(str),
        "game_id": user_ids % 60,
    }
    block = als_steps.pack_ratings(
        pa.table(ratings | {"implicit_strength": 0 * user_ids + 0.8})
    )
    block, gram, results = (
        block.append_column("factor", to_lists(factors)),
        factors.T @ factors,
        [],
    )

    peak_bytes = measure_peak_bytes(
        lambda: results.append(als_steps.user_factors(block, gram, 0.1, np.float64))
    )

    assert peak_bytes < len(user_ids) * 50 * 8
    expected = brute_force.solve_factors(0.8 * np.eye(1, 60), factors)[0]
    np.testing.assert_allclose(results[0]["taste"][0].as_py(), expected, rtol=1e-6)


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize("users", [8, 26, 60])
def test_shuffle_messages_are_compressed_losslessly(users, dtype):
    message = make_task_message(users, dtype, games=100)
    compressed = als_steps.compress_messages(message, dtype)
    assert compressed.nbytes < 0.95 * message.nbytes
    assert als_steps.decompress_messages(compressed, dtype).equals(message)


def test_trimming_sums_reduces_size_and_preserves_fit():
    assert_trimming_reduces_size_and_preserves_fit(make_task_message(users=60), "sums")


def test_trimming_equations_reduces_size_and_preserves_fit():
    assert_trimming_reduces_size_and_preserves_fit(
        make_task_message(users=400, share=0.02), "equations"
    )


@pytest.mark.parametrize("floor", [0.0, 10.0])
def test_quantization_handles_empty_systems_and_zero_targets_or_factors(floor):
    rng = np.random.default_rng(13)
    sizes = np.array([0, 1, 3, 3, 4, 0])
    factors = rng.normal(size=(11, 5)).astype(np.float32)
    factors[4:7] = 0
    strengths = np.array([0.7, 0, -0.3, 0, 0.5, 0.5, 0.9, 0, 0.2, -0.4, 1.1])
    equations = least_squares.equations(factors, strengths)

    quantized = least_squares.quantize_equations(
        equations, sizes, np.full(len(sizes), floor)
    )

    for actual, expected in zip(
        *(np.split(matrix, np.cumsum(sizes)) for matrix in (quantized, equations))
    ):
        np.testing.assert_allclose(
            actual.T @ actual, expected.T @ expected, rtol=1e-6, atol=2e-6
        )
