"""Tests for validating and previewing exported tables. All games and ratings are synthetic."""

import json
import logging

import pytest

from meeplemill.plans import preparation
from meeplemill.sources.exports import write_export
from tests.support import create_df, collect_sorted_rows

GAMES_SCHEMA = "game_id bigint, name string, min_players int, max_players int, bayes_average double"
RATINGS_SCHEMA = "user_id bigint, game_id bigint"

EDGE_CASE_RATINGS = {
    "none": [],
    "fewer than five": [(2, 1), (1, 2)],
    "one game": [(user, 1) for user in range(9)],
    "one user": [(1, game) for game in range(50)],
    "repeated": [(game - 20, game) for game in range(50)] * 2,
    "nulls": [(None, 7), (-1, None), *((game, game) for game in range(50))],
}


def check(ratings_df, output_dir, caplog):
    """Export and validate the ratings. Return the observed metrics and the logged preview rows."""
    spark = ratings_df.sparkSession
    write_export(
        create_df(spark, GAMES_SCHEMA, [(1, "Mill", 1, 4, 7.0)]),
        output_dir,
        preparation.GAMES_TABLE,
    )
    write_export(ratings_df, output_dir, preparation.RATINGS_TABLE)
    with caplog.at_level(logging.INFO, preparation.log.name):
        metrics = dict(
            collect_sorted_rows(
                preparation.check_exports(spark, output_dir), "check_name", "observed"
            )
        )
    log_args = [
        record.args for record in caplog.records if record.name == preparation.log.name
    ]
    preview_rows = [
        json.loads(row) for table, row in log_args if table == preparation.RATINGS_TABLE
    ]
    return metrics, [(row.get("user_id"), row.get("game_id")) for row in preview_rows]


def rows_scanned(rows):
    """Execute a filtered DataFrame and return the number of rows read by its Parquet scan."""
    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_ratings_preview_avoids_second_full_scan(spark, tmp_path, caplog, monkeypatch):
    num_rows = 1_000_000
    captured_dfs = []
    original_first_rows = preparation._first_rows
    ratings_df = spark.range(num_rows).selectExpr(
        "xxhash64(id) AS user_id", "id % 37 AS game_id"
    )

    def first_rows_spy(games_df, ratings_df):
        captured_dfs.append(ratings_df)
        return original_first_rows(games_df, ratings_df)

    monkeypatch.setattr(preparation, "_first_rows", first_rows_spy)
    metrics, preview_rows = check(ratings_df, str(tmp_path), caplog)

    assert (metrics["ratings"], metrics["rated_games"]) == (num_rows, 37)
    assert preview_rows == collect_sorted_rows(ratings_df.orderBy("user_id").limit(5))
    assert 0 < sum(map(rows_scanned, captured_dfs)) < num_rows / 2


@pytest.mark.parametrize("rows", EDGE_CASE_RATINGS.values(), ids=EDGE_CASE_RATINGS)
def test_edge_case_ratings_are_counted_and_previewed_in_order(
    spark, rows, tmp_path, caplog
):
    ratings_df = create_df(spark, RATINGS_SCHEMA, rows)
    metrics, preview_rows = check(ratings_df, str(tmp_path), caplog)

    assert metrics["ratings"] == len(rows)
    assert metrics["rated_games"] == len({game for _, game in rows} - {None})
    assert preview_rows == list(
        map(tuple, ratings_df.orderBy(ratings_df.columns).take(5))
    )
