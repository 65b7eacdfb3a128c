import csv
import hashlib
import json
import os
import random

import pytest

from meeplemill.operators.liked_lists import parse_liked_lists
from meeplemill.operators.registry import resolve_registry
from meeplemill.plans import preparation, rulebooks
from meeplemill.sources.csv_files import read_reviews_csv
from meeplemill.sources.exports import read_export, write_export
from meeplemill.sources.json_files import read_liked_list_files, read_registry_json
from tests.support import collect_sorted_rows, write_csv


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    return session


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_review_fields(
    small_splits, tmp_path, quoting, line_end
):
    # Generate random fields from characters that break naive CSV parsers.
    rng = random.Random(0)
    fragments = [
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "a",
        "007",
        "null",
        "🎲",
    ]
    rows = [
        (
            review_id,
            *("".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(5)),
        )
        for review_id in range(2000)
    ]
    rows.append((2000, "longer than a split\n\n" * 400, "7", "", "1", ""))
    header = ["review_id", "username", "rating", "comment", "id", "name"]
    csv_dir = tmp_path / "reviews"
    csv_dir.mkdir()
    for filename, file_rows in (
        ("a.csv", rows[:3]),
        ("b.csv", rows[3:6]),
        ("c.csv", rows[6:]),
    ):
        write_csv(csv_dir / filename, header, file_rows, line_end, quoting=quoting)

    reviews = preparation.convert_reviews(small_splits, str(csv_dir), str(tmp_path))

    assert collect_sorted_rows(reviews) == [
        (row[0], *(row[i] or None for i in (1, 2, 4))) for row in rows
    ]


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    rows = [("0", "12", "ann", "7"), ("1", "13", "bo", "8")]
    write_csv(path, ["", "ID", "user", "rating"], rows, lineterminator="\r\n")
    reviews = read_reviews_csv(spark, str(path))
    assert [row[1:] for row in collect_sorted_rows(reviews)] == [
        ("ann", "7", "12"),
        ("bo", "8", "13"),
    ]
    assert len(set(collect_sorted_rows(reviews, "review_id"))) == 2


def test_review_ids_follow_file_and_row_order_regardless_of_partitioning(
    spark, small_splits, tmp_path
):
    rows = [("two\nlines", str(i), "1") for i in range(1000)]
    for filename, file_rows in (
        ("a +1%.csv", rows[:2]),
        ("b.csv", rows[2:900]),
        ("c.csv", rows[900:]),
    ):
        write_csv(tmp_path / filename, ["user", "rating", "ID"], file_rows)
    default_rows, small_split_rows = (
        collect_sorted_rows(read_reviews_csv(session, str(tmp_path)))
        for session in (spark, small_splits)
    )
    assert (
        default_rows == small_split_rows and [row[1:] for row in default_rows] == rows
    )


def test_rows_with_unescaped_quotes_or_missing_fields_are_not_dropped(spark, tmp_path):
    # Intentionally malformed CSV.
    (tmp_path / "reviews.csv").write_text(
        'user,rating,ID,comment\nann,7,1,a 5" tile\nbo,8,2\n'
    )
    reviews = read_reviews_csv(spark, str(tmp_path))
    assert collect_sorted_rows(reviews) == [(1, "ann", "7", "1"), (2, "bo", "8", "2")]


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["user", "rating", "ID"], [("ann", "7", "1")])
    write_csv(tmp_path / "b.csv", ["user", "ID", "rating"], [("bo", "1", "7")])
    with pytest.raises(Exception, match="header"):
        read_reviews_csv(spark, str(tmp_path)).collect()


def test_missing_column_error_includes_column_name(spark, tmp_path):
    write_csv(tmp_path / "reviews.csv", ["user", "ID"], [("ann", "1")])
    with pytest.raises(ValueError, match="lacks the columns rating"):
        read_reviews_csv(spark, str(tmp_path))


def test_empty_export_overwrites_existing_rows(spark, tmp_path):
    assert write_export(spark.range(5), str(tmp_path), "numbers") == 5
    assert write_export(spark.range(5).filter("id < 0"), str(tmp_path), "numbers") == 0
    stored = read_export(spark, str(tmp_path), "numbers")
    assert (stored.columns, stored.count()) == (["id"], 0)


def test_game_lookup_writes_unescaped_json_object_in_rank_order(
    spark, awkward_dir, tmp_path
):
    entries = collect_sorted_rows(
        preparation.game_lookup(spark, awkward_dir, str(tmp_path))
    )
    text = (tmp_path / "game_lookup.json").read_text(encoding="utf-8")
    assert list(json.loads(text).items()) == [
        (str(game_id), name) for _, game_id, name in entries
    ]
    assert "🎲" in text


def test_registry_json_does_not_require_entry_numbers(spark, tmp_path):
    entries = [
        {"slug": "mill", "filename": "old.pdf"},
        {"slug": "mill", "catalog_id": 7},
        {},
    ]
    (tmp_path / "registry.json").write_text(json.dumps(entries, indent=2))
    registry = read_registry_json(spark, str(tmp_path), id_key="catalog_id")
    assert collect_sorted_rows(resolve_registry(registry)) == [
        ("mill", "mill.pdf", None, 7)
    ]


def test_read_fails_on_malformed_registry(spark, tmp_path):
    # Intentionally truncated JSON.
    (tmp_path / "registry.json").write_text('[{"slug": "mill"}, {"slu')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_registry_json(spark, str(tmp_path)).collect()


def test_liked_lists_are_read_one_per_file(spark, tmp_path):
    (tmp_path / "ann.json").write_text(
        '{"username": "ann",\n "liked_game_ids": [3, 1]}'
    )
    # Intentionally invalid UTF-8.
    (tmp_path / "_bo.json").write_bytes(b'{"liked_game_ids": [1], "username": "\xff"}')
    (tmp_path / "12.json").touch()
    liked_lists = parse_liked_lists(read_liked_list_files(spark, str(tmp_path)))
    malformed = "malformed", None, None
    assert collect_sorted_rows(liked_lists.drop("list_id")) == [
        malformed,
        malformed,
        ("ok", "ann", [3, 1]),
    ]
    assert (12, *malformed) in collect_sorted_rows(liked_lists)


def test_directory_fingerprints_use_same_format_as_table_input(spark, tmp_path):
    contents = {
        "Café 100% + more.gz": b"\xff\x00",
        "_intro.pdf": b"x",
        "void + 5%.pdf": b"",
    }
    for filename, content in contents.items():
        (tmp_path / filename).write_bytes(content)
        os.utime(tmp_path / filename, (0, 1_772_964_000.25))

    fingerprints = collect_sorted_rows(
        rulebooks.file_fingerprints(spark, "", rulebook_dir=str(tmp_path))
    )

    assert fingerprints == [
        (filename, 1_772_964_000.25, hashlib.sha256(content).hexdigest())
        for filename, content in contents.items()
    ]
