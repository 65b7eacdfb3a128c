"""End-to-end tests that chain the CLI commands as a user would run them."""

import json

import pytest

from meeplemill.cli import main
from meeplemill.plans.statements import load_statement
from meeplemill.sources.exports import read_export
from meeplemill.sources.tables import SCHEMAS
from tests.awkward_tables import TABLES, make_rulebook
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    write_csv,
)


def run(command, *flags, **kwargs):
    options = [f"--{name.replace('_', '-')}={value}" for name, value in kwargs.items()]
    return main([command, *flags, *options])


@pytest.fixture
def raw_dir(tmp_path):
    for table_name, filename in (
        ("games_raw", "games.csv"),
        ("reviews_raw", "reviews.csv"),
    ):
        table = create_arrow_table(SCHEMAS[table_name], TABLES[table_name])
        write_csv(
            tmp_path / filename, table.column_names, map(dict.values, table.to_pylist())
        )
    return tmp_path


def test_failed_validation_keeps_tables_but_does_not_publish_lookup(
    spark, raw_dir, awkward_dir
):
    clean_dir = raw_dir / "clean"
    assert run("preprocess", raw_dir=raw_dir, output_dir=clean_dir) == 1
    games_df = read_export(spark, str(clean_dir), "games_features")
    assert_matches_sql(games_df, load_statement("games_features"), awkward_dir)
    assert not (lookup_path := clean_dir / "game_lookup.json").exists()

    lookup_path.write_text('{"1": "From an earlier run"}')
    assert run("preprocess", raw_dir=raw_dir, output_dir=clean_dir) == 1
    assert json.loads(lookup_path.read_text()) == {}


def test_csv_to_recommendations_end_to_end(spark, raw_dir):
    clean_dir, model_dir, output_dir = (
        raw_dir / name for name in ("clean", "model", "answers")
    )
    requests = [
        {"liked_game_ids": [1, 2, 3, 4, 5]},
        {"liked_game_ids": [1]},
        {"liked_game_ids": [999999999]},
        {"liked_game_ids": [1], "players": "two"},
    ]
    lines = (
        json.dumps({"request_id": request_id} | fields)
        for request_id, fields in enumerate(requests)
    )
    requests_path = raw_dir / "requests.jsonl"
    requests_path.write_text("\n".join(lines))

    assert (
        run(
            "preprocess",
            raw_dir=raw_dir,
            output_dir=clean_dir,
            min_games=9,
            min_rated_games=9,
        )
        == 0
    )
    train_options = {"factors": 4, "iterations": 2, "strength": "binary"}
    assert run("train", clean_dir=clean_dir, model_dir=model_dir, **train_options) == 0
    assert (
        run(
            "recommend",
            requests=requests_path,
            model_dir=model_dir,
            output_dir=output_dir,
        )
        == 1
    )
    assert run("promote", model_dir=model_dir, version=1) == 0
    assert run("rollback", model_dir=model_dir) == 1
    assert (
        run(
            "recommend",
            requests=requests_path,
            model_dir=model_dir,
            output_dir=output_dir,
        )
        == 0
    )

    recommendations_df = read_export(spark, str(output_dir), "recommendations")
    counts_df = recommendations_df.groupBy("request_id", "cold_start").count()
    rejected_df = read_export(spark, str(output_dir), "rejected_requests")
    assert (clean_dir / "game_lookup.json").exists()
    assert collect_sorted_rows(counts_df) == [(0, False, 10), (1, True, 10)]
    assert collect_sorted_rows(rejected_df, "request_id", "invalid_game_ids") == [
        (2, [999999999]),
        (3, []),
    ]

    (raw_dir / "ann.json").write_text('{"liked_game_ids": [1, 999999999]}')
    assert (
        run("profiles", profile_dir=raw_dir, model_dir=model_dir, output_dir=output_dir)
        == 0
    )
    assert read_export(spark, str(output_dir), "profile_recommendations").count() == 10
    profile_files_df = read_export(spark, str(output_dir), "profile_files").drop(
        "list_id"
    )
    assert collect_sorted_rows(profile_files_df) == [("ann.json", [999999999])]


def test_rulebook_question_answering_end_to_end(spark, tmp_path, caplog):
    rulebook_dir = tmp_path / "rulebooks"
    rulebook_dir.mkdir()
    # The rulebook and question are synthetic.
    (rulebook_dir / "mill.pdf").write_bytes(
        make_rulebook("Scoring comes last.", "Setup: deal five cards.")
    )
    (rulebook_dir / "registry.json").write_text('[{"slug": "mill"}]')
    question = {
        "question_id": 1,
        "game_slug": "mill",
        "question": "Setup?",
        "top_k_chunks": 1,
    }
    (tmp_path / "asked.jsonl").write_text(json.dumps(question))
    index_options = {
        "registry": rulebook_dir / "registry.json",
        "index_dir": tmp_path / "index",
    }

    for flags, num_updated in (([], 1), ([], 0), (["--full"], 1)):
        caplog.clear()
        assert run("index", *flags, rulebook_dir=rulebook_dir, **index_options) == 0
        assert f"{num_updated} files updated" in caplog.text
    assert (
        run(
            "ask",
            questions=tmp_path / "asked.jsonl",
            output_dir=tmp_path,
            **index_options,
        )
        == 0
    )

    rule = "Setup: deal five cards."
    expected = 1, "mill", "ok", f"{rule} (page 2)", True, [2], [(2, "mill:2:0", rule)]
    assert collect_sorted_rows(read_export(spark, str(tmp_path), "answers")) == [
        expected
    ]


def test_streaming_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        run("run", "stream_review_counts", data_dir="data")
    assert "needs --output-dir" in capsys.readouterr().err


def test_table_jobs_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert run("jobs") == 0
    assert "preview_rows" in capsys.readouterr().out
    assert run("run", "preview_rows", data_dir=awkward_dir, output_dir=tmp_path) == 0
    previews_df = read_export(spark, str(tmp_path / "results"), "preview_rows")
    counts_df = previews_df.groupBy("table_name").count()
    assert collect_sorted_rows(counts_df) == [
        ("games_features", 5),
        ("ratings_implicit", 5),
    ]
