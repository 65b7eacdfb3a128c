import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meeplemill.operators import profiling, statistics
from meeplemill.plans import cleaning_steps, exploration, preparation
from meeplemill.plans.inputs import load_game_ids, load_reviews
from meeplemill.plans.statements import load_statement
from meeplemill.sources.exports import read_export
from tests.awkward_tables import TABLES
from tests.brute_force import run_reference_sql
from tests.support import (
    approx_rows,
    assert_matches_sql,
    create_df,
    physical_plan,
    collect_sorted_rows,
)


def assert_quartiles(values, estimates, tolerance):
    values = sorted(values)
    max_rank_error = tolerance * len(values) + 1
    for quantile, estimate in zip((0.25, 0.5, 0.75), estimates, strict=True):
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == estimate
        ]
        assert any(
            abs(rank - quantile * len(values)) <= max_rank_error for rank in ranks
        )


def test_numeric_summary_matches_numpy(spark, awkward_dir):
    games = run_reference_sql("games_features", awkward_dir)
    for row in exploration.numeric_summary(spark, awkward_dir).collect():
        values = [
            game[row.column_name] for game in games if game[row.column_name] is not None
        ]
        expected = (
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            min(values),
            max(values),
        )
        assert (*row[1:5], row.max_value) == pytest.approx(expected)
        assert_quartiles(values, (row.p25, row.p50, row.p75), 0.001)


def test_summary_handles_single_value_and_all_null_columns(spark):
    summary_df = profiling.summarize(
        create_df(spark, "one int, none int", [(4, None)]), ["one", "none"]
    )
    assert collect_sorted_rows(summary_df) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 4, None, 4, 4, 4, 4, 4),
    ]


def test_quartiles_are_within_tolerance_for_skewed_group_sizes(spark):
    rng = np.random.default_rng(0)
    ratings_by_game = {
        size: rng.uniform(1, 10, size).tolist() for size in (1, 2, 3, 5, 60_000)
    }
    rows = [
        (game_id, rating)
        for game_id, values in ratings_by_game.items()
        for rating in values
    ]
    ratings_df = create_df(spark, "game_id bigint, rating double", rows).repartition(7)
    for game_id, count, *estimates in statistics.compute_game_quartiles(
        ratings_df
    ).collect():
        assert count == len(ratings_by_game[game_id])
        assert_quartiles(ratings_by_game[game_id], estimates, 0.01)


def test_quartiles_are_computed_for_each_rated_game(spark, awkward_dir):
    ratings = run_reference_sql("clean_ratings", awkward_dir)
    rows = exploration.game_rating_quartiles_approx(spark, awkward_dir).collect()
    assert {row.game_id: row.ratings for row in rows} == Counter(
        r["game_id"] for r in ratings
    )
    for game_id, _, *estimates in rows:
        assert_quartiles(
            [r["rating"] for r in ratings if r["game_id"] == game_id], estimates, 0.01
        )


def test_sampled_rating_histogram_matches_numpy(spark, sample_dir):
    sampled_ids = {
        row.review_id for row in exploration.sample_reviews(spark, sample_dir).collect()
    }
    rating_by_id = {
        row["review_id"]: row["rating"]
        for row in run_reference_sql("typed_reviews", sample_dir)
    }
    values = [
        rating_by_id[review_id]
        for review_id in sampled_ids
        if rating_by_id[review_id] is not None
    ]
    histogram = collect_sorted_rows(
        exploration.sampled_rating_histogram(spark, sample_dir)
    )
    counts, edges = np.histogram(values, 20)
    assert histogram == approx_rows(zip(range(20), edges, edges[1:], counts))


def test_histogram_uses_unit_range_for_constant_column(spark):
    constant_df = create_df(spark, "x int", [(3,), (3,), (None,)])
    histogram_df = profiling.equal_width_histogram(constant_df, "x", 2)
    assert collect_sorted_rows(histogram_df) == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]


def test_approx_distinct_counts_are_accurate_and_ignore_order_and_duplicates(
    spark, sample_dir
):
    exact_counts = {
        row["scope"]: row for row in run_reference_sql("matrix_sparsity", sample_dir)
    }
    estimates_df = exploration.matrix_sparsity_approx(spark, sample_dir)
    for row in estimates_df.collect():
        assert row.reviews == exact_counts[row.scope]["reviews"]
        assert row.users == pytest.approx(exact_counts[row.scope]["users"], rel=0.02)
        assert row.games == pytest.approx(exact_counts[row.scope]["games"], rel=0.02)

    reviews_df = load_reviews(spark, sample_dir)
    duplicated_df = reviews_df.union(reviews_df).repartition(5)
    recomputed_df = statistics.estimate_matrix_size(
        duplicated_df, load_game_ids(spark, sample_dir)
    )
    columns = "scope", "users", "games"
    assert collect_sorted_rows(recomputed_df, *columns) == collect_sorted_rows(
        estimates_df, *columns
    )


def test_approx_distinct_counts_are_zero_for_empty_input(spark, empty_dir):
    estimates_df = exploration.matrix_sparsity_approx(spark, empty_dir)
    assert collect_sorted_rows(estimates_df) == [
        ("all", 0, 0, 0, None),
        ("catalog", 0, 0, 0, None),
    ]


def test_sampling_is_deterministic_and_draws_duplicates_independently(
    spark, awkward_dir
):
    sample = collect_sorted_rows(exploration.sample_reviews(spark, awkward_dir, 0.25))
    source_counts = Counter(review[0] for review in TABLES["reviews_raw"])
    sample_counts = Counter(review[0] for review in sample)
    ((hot_key, hot_key_count),) = source_counts.most_common(1)

    assert sample == collect_sorted_rows(
        exploration.sample_reviews(spark, awkward_dir, 0.25)
    )
    assert sample_counts <= source_counts
    for size, population in (
        (len(sample), source_counts.total()),
        (sample_counts[hot_key], hot_key_count),
    ):
        assert abs(size - population / 4) <= 5 * (population / 4) ** 0.5


def test_table_profile_lists_all_columns_with_row_counts(spark, awkward_dir):
    profile_df = exploration.table_profile(spark, awkward_dir)
    sizes_df = profile_df.groupBy("table_name", "row_count").agg(F.max("position"))
    assert collect_sorted_rows(sizes_df) == [
        ("games_features", len(run_reference_sql("games_features", awkward_dir)), 17),
        ("games_raw", len(TABLES["games_raw"]), 18),
        ("ratings_implicit", len(run_reference_sql("clean_ratings", awkward_dir)), 4),
        ("reviews_raw", len(TABLES["reviews_raw"]), 6),
    ]
    assert ("mechanics", 13, "array<string>") in collect_sorted_rows(
        profile_df.drop("table_name", "row_count")
    )


def test_exported_ratings_replace_usernames_with_ids(spark, awkward_dir, tmp_path):
    ratings_df = preparation.ratings_implicit(spark, awkward_dir, str(tmp_path))
    exported_df = read_export(spark, str(tmp_path), "ratings_implicit")
    assert_matches_sql(
        ratings_df.drop("user_id"), load_statement("clean_ratings"), awkward_dir
    )
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        ratings_df.drop("username")
    )
    assert collect_sorted_rows(
        preparation.exported_ratings(spark, awkward_dir)
    ) == collect_sorted_rows(exported_df)

    id_name_pairs = collect_sorted_rows(cleaning_steps.hash_user_id(spark, awkward_dir))
    usernames = {review[1] for review in TABLES["reviews_raw"]} - {None, ""}
    assert sorted(dict(id_name_pairs).values()) == sorted(usernames)
    assert set(collect_sorted_rows(ratings_df, "user_id", "username")) <= set(
        id_name_pairs
    )

    preview = collect_sorted_rows(preparation.preview_rows(spark, awkward_dir))
    assert [json.loads(row)["game_id"] for _, _, row in preview[:5]] == [-1, 1, 1, 2, 2]
    assert [
        tuple(json.loads(row).values()) for _, _, row in preview[5:]
    ] == collect_sorted_rows(exported_df)[:5]


def test_cleaning_ratings_prunes_columns_and_shuffles_once(spark, awkward_dir):
    plan = physical_plan(preparation.binary_strength(spark, awkward_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min_by" in plan
    assert "comment" not in plan
