"""Check jobs against hand-computed results to catch errors shared by a job and its reference SQL.

All test data is synthetic.
"""

import hashlib
from datetime import timedelta

import pytest

from meeplemill.plans import content, preparation, rulebooks, serving, training
from tests.awkward_tables import START
from tests.support import approx_rows, append_input_file, collect_sorted_rows


def game(game_id, players, minutes, weight, mechanics, **extra_fields):
    return {
        "row_no": game_id,
        "id": str(game_id),
        "name": f"Game {game_id}",
        "minplayers": players[0],
        "maxplayers": players[1],
        "playingtime": minutes,
        "averageweight": weight,
        "boardgamemechanic": mechanics,
        **extra_fields,
    }


TABLES = {
    "games_raw": [
        game(1, ("2", "4"), "90", "1e308", "['Dice', 'Dice', 'b']", bayesaverage="6"),
        game(
            2,
            ("1", "2"),
            "30",
            "-1e308",
            "['Cooperative Game', 'Dice']",
            bayesaverage="6",
        ),
        game(
            3,
            ("2", "2"),
            "91",
            "2",
            "['B']",
            boardgamecategory="['Dice']",
            yearpublished="1900",
        ),
        game(4, ("3", "20"), None, "3", None, yearpublished="2026"),
        game(5, ("2", "2"), "10", "1", "['Old']", yearpublished="1899"),
        game(6, ("2", "2"), "10", "1", "['New']", yearpublished="2027"),
        {"row_no": 7, "id": "7", "name": " ", "yearpublished": "0"},
        {"row_no": 8, "id": "x"},
    ],
    "reviews_raw": [
        (review_id, user, rating, None, game_id, None)
        for review_id, (user, game_id, rating) in enumerate(
            [
                ("ann", "1", "NaN"),
                ("ann", "1", "8"),
                ("ann", "1.9", "2"),
                ("ann", "5", "7"),
                ("", "x", "7"),
                ("bo", "x", "x"),
                *((user, "2", "11") for user in "abcdefgh"),
            ]
        )
    ],
    "recommend_requests": [
        (1, START, [2, 2, 4], None, None, None, None),
        (2, START, [1] * 50, 20, 600, "competitive", 50),
        (3, START, [1], 1, 15, "cooperative", 1),
        (4, START, [1] * 51, 21, 601, "Any", 51),
        (5, START, [], 0, 14, "", 0),
        (6, START, [1, 5], None, None, None, None),
        (7, START, [5, None], None, None, None, None),
        (8, START, [2], 2, 91, "competitive", None),
    ],
    "rulebook_registry": [
        (1, "same", "unused.pdf", None, 1),
        (2, "same", None, None, 5),
        (3, "edited", "", None, 1),
        (4, "Gone", "gone.pdf", None, None),
        (5, "new one", "new.pdf", None, 2),
        (6, "", None),
    ],
    "rulebook_files": [
        ("same.pdf", START, b"Dice, DICE dice-cup"),
        ("edited.pdf", START, b"?!"),
        ("gone.pdf", START, b""),
        ("unused.pdf", START, b"x"),
    ],
    "rulebook_changes": [
        (9, "same.pdf", START, b"undone"),
        (1, "same.pdf", START + timedelta(1), b"Dice, DICE dice-cup"),
        (2, "edited.pdf", START, None),
        (3, "edited.pdf", START, b"later"),
        (4, "gone.pdf", START - timedelta(9), None),
        (5, "new.pdf", START, b"new"),
    ],
}


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("worked"))
    for name, table in TABLES.items():
        append_input_file(input_dir, name, table)
    return lambda job, *columns: collect_sorted_rows(job(spark, input_dir), *columns)


def md5_to_int(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def test_request_bounds_are_inclusive_and_errors_are_ordered(rows):
    all_fields = ["liked_game_ids", "players", "max_duration_minutes", "mode", "top_k"]
    assert rows(serving.validate_requests) == [
        (1, 2, 90, "any", 10, [], True),
        (2, 20, 600, "competitive", 50, [], True),
        (3, 1, 15, "cooperative", 1, [], True),
        (4, 21, 601, "Any", 51, all_fields, False),
        (5, 0, 14, "", 0, all_fields, False),
        (6, 2, 90, "any", 10, ["unknown_games"], False),
        (7, 2, 90, "any", 10, ["liked_game_ids"], False),
        (8, 2, 91, "competitive", 10, [], True),
    ]


def test_candidate_filters_apply_cumulatively(rows):
    expected = [(1, 3, 2, 2, 1), (2, 1, 0, 0, 0), (3, 1, 0, 0, 0), (8, 3, 3, 2, 2)]
    assert rows(serving.session_candidates) == expected


def test_scaling_handles_extreme_values_nulls_and_constant_columns(rows):
    expected = [(1, 1, 60 / 61, 0.5), (2, 0, 0, 0.5), (3, 0.5, 1, 0), (4, 0.5, 0, 0)]
    assert rows(content.scale_numerics) == approx_rows(expected)


def test_tags_are_ordered_by_game_count_then_code_point(rows):
    assert rows(content.tag_vocabulary) == [
        ("category", "Dice", 1, 0),
        ("mechanic", "B", 1, 1),
        ("mechanic", "Cooperative Game", 1, 2),
        ("mechanic", "Dice", 2, 0),
        ("mechanic", "b", 1, 3),
    ]


def test_holdout_split_assigns_ratings_by_hash(rows):
    ratings = sorted([("ann", 1, 8), *((user, 2, 11) for user in "abcdefgh")])
    splits = [
        "train" if md5_to_int(f"42:{user}:{game_id}") % 5 else "test"
        for user, game_id, _ in ratings
    ]
    assert rows(training.holdout_split) == [
        (*row, split) for row, split in zip(ratings, splits)
    ]
    assert set(splits) == {"train", "test"}


def test_embedding_counts_terms_ignoring_case_and_punctuation(rows):
    term_counts = {"dice": 3, "cup": 1}
    expected = [
        ("same:1:0", md5_to_int(term) % 384, n / 10**0.5)
        for term, n in term_counts.items()
    ]
    assert rows(rulebooks.embed_chunks) == approx_rows(expected)


def test_latest_change_determines_file_status(rows):
    assert rows(rulebooks.manifest_diff, "filename", "status") == [
        ("edited.pdf", "changed"),
        ("gone.pdf", "removed"),
        ("new.pdf", "new"),
        ("same.pdf", "unchanged"),
    ]


def test_registry_audit_uses_last_entry_per_slug(rows):
    assert rows(rulebooks.registry_audit) == [
        ("bad_slug", "Gone"),
        ("bad_slug", "new one"),
        ("missing_file", "new one"),
        ("no_slug", "6"),
        ("repeated_slug", "same"),
        ("unknown_game", "same"),
        ("unregistered_file", "unused.pdf"),
    ]


def test_cleaning_audit_assigns_first_matching_outcome_per_row(rows):
    game_counts = {"bad_id": 1, "bad_year": 2, "kept": 4, "no_name": 1}
    review_counts = dict.fromkeys(
        ("bad_id", "bad_rating", "duplicate", "no_user", "unknown_game"), 1
    )
    assert rows(preparation.cleaning_audit) == sorted(
        [
            *(("games_raw", *outcome) for outcome in game_counts.items()),
            *(
                ("reviews_raw", *outcome)
                for outcome in (review_counts | {"kept": 9}).items()
            ),
        ]
    )
