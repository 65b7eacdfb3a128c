from copy import deepcopy
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS

from meeplemill.functions import als_steps, least_squares
from meeplemill.functions.batches import flatten_lists, to_lists
from meeplemill.operators import als
from meeplemill.operators.als import AlsSettings, AlsTrainer, GameFactors, fold_in
from meeplemill.plans import training
from meeplemill.plans.inputs import load_saved_factors
from meeplemill.session import ROWS_PER_TASK
from meeplemill.sources.exports import read_export
from tests import brute_force
from tests.support import create_df, collect_sorted_rows

SMALL_SETTINGS = AlsSettings(factors=4, iterations=3)


@pytest.fixture(scope="module")
def split(awkward_dir):
    return brute_force.Split(awkward_dir)


def make_train_df(session, split):
    rows = [
        (user, game, rating / 10)
        for user in split.users
        for game, rating in split.train[user].items()
    ]
    return create_df(
        session, "username string, game_id bigint, implicit_strength double", rows
    )


def test_solver_matches_normal_equations_across_problem_sizes():
    rng = np.random.default_rng(0)
    fixed_factors = rng.normal(size=(60, 5))
    sizes = np.array([1, 1, 2, 5, 6, 13, 60])
    strengths = np.zeros((len(sizes), 60))
    for row, size in enumerate(sizes):
        strengths[row, :size] = rng.choice([-0.3, 0.2, 1.1], size)
    strengths[0, 0] = -0.5
    problem_indices, rated_indices = np.nonzero(strengths)

    rows = least_squares.equations(
        fixed_factors[rated_indices], strengths[problem_indices, rated_indices]
    )
    compressed_rows, compressed_sizes = least_squares.compress(rows, sizes)
    ridge = 0.1 * (strengths > 0).sum(axis=1)
    solutions, _ = least_squares.solve(
        compressed_rows, compressed_sizes, ridge, fixed_factors.T @ fixed_factors
    )

    assert compressed_sizes.tolist() == [1, 1, 2, 5, 6, 6, 6]
    np.testing.assert_allclose(
        solutions, brute_force.solve_factors(strengths, fixed_factors), atol=1e-12
    )


def test_fold_in_matches_mllib_user_factors(spark):
    rng = np.random.default_rng(1)
    rows = [
        (user, int(game), float(rng.choice([0, 0.3, 0.9])))
        for user in range(30)
        for game in rng.choice(20, 6, replace=False)
    ]
    ratings_df = create_df(
        spark, "user int, game_id int, implicit_strength double", rows
    )
    model = ALS(
        rank=3,
        maxIter=2,
        regParam=0.1,
        implicitPrefs=True,
        numUserBlocks=1,
        numItemBlocks=1,
        itemCol="game_id",
        ratingCol="implicit_strength",
    ).fit(ratings_df)

    game_factors = GameFactors.of(model.itemFactors.toDF("game_id", "factor"), 3)
    user_factors = dict(fold_in(ratings_df, game_factors, "user", 0.1).collect())

    for user, factor in model.userFactors.collect():
        assert user_factors[user] == pytest.approx(factor, abs=1e-5)


def test_fold_in_returns_one_row_per_user_after_aqe_replans_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ratings_df = session.range(0, 40_000, 1, 4).selectExpr(
        "id % 50 AS user", "id DIV 50 AS game_id", "1D AS implicit_strength"
    )
    filtered_df = ratings_df.join(
        session.range(40).selectExpr("id + 1 AS user"), "user", "left_semi"
    )
    game_factors = GameFactors.of(
        session.range(800).selectExpr("id AS game_id", "array(1F) AS factor"), 1
    )
    assert collect_sorted_rows(
        fold_in(filtered_df, game_factors, "user", 0.1), "user"
    ) == list(zip(range(1, 41)))


def test_warm_start_matches_dense_als(spark, awkward_dir, split, tmp_path):
    saved_factors = dict(load_saved_factors(spark, awkward_dir).collect())
    initial_factors = np.array(
        [saved_factors.get(game, [0] * 64) for game in split.games], float
    )

    loss_curve = training.als_warm_start(spark, awkward_dir, str(tmp_path)).collect()

    assert not saved_factors.keys() & {200, 201, 202, 203, 204, 999}
    assert [row.iteration for row in loss_curve] == list(range(1, 11))
    assert [row.loss for row in loss_curve] == pytest.approx(
        list(split.losses(initial_factors, 10)), rel=1e-6
    )
    assert read_export(spark, str(tmp_path), "item_factors").count() == len(split.games)


def test_salted_joins_and_merged_equations_match_reference_losses(
    cramped, split, monkeypatch
):
    monkeypatch.setattr(als, "FAN_IN", 2)
    initial_factors = (
        np.random.default_rng(2).normal(size=(len(split.games), 4)).astype(np.float32)
    )
    factors_df = create_df(
        cramped,
        "game_id bigint, factor array<float>",
        zip(split.games, initial_factors),
    )

    iterations = AlsTrainer(make_train_df(cramped, split)).iterate(
        SMALL_SETTINGS, factors_df
    )

    expected = list(split.losses(initial_factors.astype(float), 3))
    assert [iteration.loss for iteration in iterations] == pytest.approx(
        expected, rel=1e-6
    )


def test_map_side_merge_reduces_equation_count_without_changing_game_factors():
    rng = np.random.default_rng(4)
    factors = rng.normal(size=(30, 4))
    layout = {"width": 4, "dtype": np.float64}

    def build_messages(block_id):
        users, games = np.nonzero(rng.random((20, 30)) < 0.2)
        ratings = {"user_block": 0 * users + block_id, "username": users.astype(str)}
        ratings |= {"game_id": games, "implicit_strength": rng.random(len(games))}
        block = als_steps.pack_ratings(pa.table(ratings))
        game_ids = np.asarray(block["game_id"])
        block = block.append_column("factor", to_lists(factors[game_ids]))
        # Leave the third game block empty.
        block = block.append_column("game_block", pa.array(game_ids % 2))
        return als_steps.solve_users(
            block, factors.T @ factors, 0.1, np.float64, receivers=3
        )

    def compute_factors_and_loss(messages):
        game_blocks = (
            pa.concat_tables(table.slice(block_id, 1) for table in messages)
            for block_id in range(3)
        )
        options = layout | {"ridge": 0.1, "factor_type": np.float64}
        solutions = pa.concat_tables(
            als_steps.solve_games(block, **options) for block in game_blocks
        )
        game_factors = (
            game["factor"] for games in solutions["games"].to_pylist() for game in games
        )
        return np.concatenate([*game_factors, solutions["loss"]])

    def count_equations(messages):
        return [flatten_lists(table["sizes"])[1].sum() for table in messages]

    unmerged = [build_messages(block_id) for block_id in range(16)]
    merged, partially_merged = (
        list(
            als_steps.merge_blocks(
                unmerged, senders=16, most_equations=max_equations, **layout
            )
        )
        for max_equations in (300, 150)
    )

    assert len(merged) == 1 and 1 < len(partially_merged) < 16
    assert 6 * sum(count_equations(merged)) < sum(count_equations(unmerged))
    for messages in (merged, partially_merged):
        np.testing.assert_allclose(
            compute_factors_and_loss(messages),
            compute_factors_and_loss(unmerged),
            atol=1e-9,
        )


def test_multiple_blocks_per_task_fit_same_model(spark, split):
    multi_block_session = spark.newSession()
    multi_block_session.conf.set(
        ROWS_PER_TASK, str(sum(map(len, split.train.values())) // 12)
    )
    multi_block_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    settings = replace(SMALL_SETTINGS, iterations=2)

    baseline, merged = (
        AlsTrainer(make_train_df(session, split)).fit(settings)
        for session in (spark, multi_block_session)
    )

    for factor_dfs in (
        (baseline.users, merged.users),
        (baseline.games.table, merged.games.table),
    ):
        (expected_ids, expected), (actual_ids, actual) = (
            zip(*sorted(df.collect())) for df in factor_dfs
        )
        assert actual_ids == expected_ids
        np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_training_returns_one_finite_factor_per_user_and_game(
    spark, awkward_dir, split
):
    rows = training.als_train(spark, awkward_dir).collect()
    factors = {(row.kind, row.entity): row.factor for row in rows}
    user_factors = np.array([factors["user", user] for user in split.users])
    game_factors = np.array([factors["game", str(game)] for game in split.games])
    loss_curve = training.als_loss_curve(spark, awkward_dir).collect()
    losses = [row.loss for row in loss_curve]

    assert len(rows) == len(user_factors) + len(game_factors)
    assert user_factors.shape[1] == game_factors.shape[1] == 50
    assert losses == sorted(losses, reverse=True)
    assert losses[-1] == pytest.approx(split.loss(user_factors, game_factors), rel=1e-5)
    assert loss_curve[0].zero_loss == pytest.approx(
        split.loss(0 * user_factors, 0 * game_factors)
    )
    assert losses[-1] < 0.85 * loss_curve[0].zero_loss


def test_interrupted_fit_resumes_from_last_checkpoint(spark, split, tmp_path):
    ratings_df = make_train_df(spark, split)
    checkpoint_dir = str(tmp_path)
    expected_losses = [
        iteration.loss for iteration in AlsTrainer(ratings_df).iterate(SMALL_SETTINGS)
    ]

    training.fit_with_checkpoints(
        ratings_df, checkpoint_dir, replace(SMALL_SETTINGS, iterations=2)
    )
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")
    }
    resumed_losses = training.fit_with_checkpoints(
        ratings_df, checkpoint_dir, SMALL_SETTINGS
    )

    assert resumed_losses == pytest.approx(expected_losses, rel=1e-7)
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in checkpoint_mtimes.items()
    )
    filtered_df = ratings_df.filter("game_id > 1")
    single_iteration = replace(SMALL_SETTINGS, iterations=1)
    assert (
        training.fit_with_checkpoints(filtered_df, checkpoint_dir, single_iteration)
        != resumed_losses[:1]
    )


def test_confidence_is_preserved_for_very_large_and_small_strengths(spark, split):
    extreme_split = deepcopy(split)
    initial_factors = np.random.default_rng(3).normal(size=(len(split.games), 4))
    for row, column, strength in (
        (0, 0, 1e7),
        (0, 1, -1e7),
        (1, 0, -1e7),
        (2, 1, 1e-14),
    ):
        extreme_split.strengths[row, column] = strength
        extreme_split.train[extreme_split.users[row]][extreme_split.games[column]] = (
            10 * strength
        )
    initial_factors = initial_factors.astype(np.float32)
    factors_df = create_df(
        spark,
        "game_id bigint, factor array<float>",
        zip(extreme_split.games, initial_factors),
    )

    losses = [
        iteration.loss
        for iteration in AlsTrainer(make_train_df(spark, extreme_split)).iterate(
            SMALL_SETTINGS, factors_df
        )
    ]

    assert losses == pytest.approx(
        list(extreme_split.losses(initial_factors.astype(float), 3)), rel=1e-5
    )


def test_conflicting_ratings_contribute_full_strength_to_loss(spark):
    rows = [("ann", 1, 1e7), ("ann", 2, -1e7), ("bo", 1, -1e7), ("bo", 2, 1e7)]
    ratings_df = create_df(
        spark, "username string, game_id bigint, implicit_strength double", rows
    )
    (iteration,) = AlsTrainer(ratings_df).iterate(AlsSettings(factors=1, iterations=1))
    assert iteration.loss == pytest.approx(1e7, rel=1e-4)


def test_factors_remain_finite_with_extreme_outliers(spark, split):
    ratings_df = make_train_df(spark, split)
    outliers_df = spark.createDataFrame(
        [("loud", 1, 1e299), ("loud", 2, -1e19), ("faint", 1, 1e-300)]
    )
    model = AlsTrainer(ratings_df.union(outliers_df)).fit(SMALL_SETTINGS)
    for factors_df in (model.users, model.games.table):
        assert np.isfinite([factor for _, factor in factors_df.collect()]).all()


def test_empty_ratings_produce_no_factors_and_zero_loss(spark, split):
    trainer = AlsTrainer(make_train_df(spark, split).limit(0))
    assert [iteration.loss for iteration in trainer.iterate(SMALL_SETTINGS)] == [
        0,
        0,
        0,
    ]
    assert trainer.fit(replace(SMALL_SETTINGS, iterations=1)).users.count() == 0


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        AlsSettings(regularization=0)
