"""Small input tables covering edge cases, ties and hot keys.

All names, reviews, questions and corrupt files are synthetic test data.
"""

import random
from datetime import datetime, timedelta

# Timestamps from this start span a daylight saving transition in the test session's time zone.
START = datetime(2026, 3, 7, 20, 30)
BIG_ID = 5_000_000_001
GAME_IDS = [*range(1, 301), BIG_ID]

MECHANICS = [
    "Cooperative Game",
    "cooperative game",
    "Dice",
    "Draft",
    "Bidding",
    "Tiles",
    "Räuber",
]
CATEGORIES = ["Dice", "Farming", "Space", "Trains", "Deck, Bag"]
TITLE_WORDS = [
    "Ox",
    "Mill",
    "Mills",
    "Ember",
    "Ämber",
    "風の谷",
    "100%",
    "a_b",
    "🎲",
    "(Duel)",
]
RULE_WORDS = (
    "deal five cards each player moves pawn scores points Größe phase ends tile".split()
)

EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "inf",
    "2,5",
    " 3 ",
    "\t4",
    "02",
    "4.9",
    "-1",
    "+2",
    "1e1",
    "9" * 20,
]
EDGE_CASE_LISTS = [
    None,
    "",
    "[]",
    "[ ]",
    " ['Dice'] ",
    "plain",
    "['Dice', 'Dice',]",
    "['Cut off",
    "[",
    "]",
    """["King's Road", 'Acme, Inc.']""",
    r"['a\b']",
    "['tab\there']",
    "['', 'Dice']",
    "[['Dice']]",
]


def _games(rng):
    def make_game(game_id, **overrides):
        row = {
            "id": str(game_id),
            "name": " ".join(rng.choices(TITLE_WORDS, k=rng.randint(1, 3))),
            "description": rng.choice(
                [None, "  ", 'Two lines,\nwith "quotes" and a backslash\\']
            ),
            "yearpublished": str(rng.choice([1900, 1999, 2026])),
            "minplayers": str(rng.randint(0, 3)),
            "maxplayers": str(rng.choice([2, 4, 6, 11, 12, 99])),
            "playingtime": str(rng.choice([0, 15, 45, 90, 91, 600, 601])),
            "minplaytime": rng.choice([None, "0", "10"]),
            "maxplaytime": rng.choice([None, "120"]),
            "averageweight": str(rng.choice([1, 2.5, 4.75])),
            "average": str(rng.randint(40, 90) / 10),
            "bayesaverage": rng.choice([None, "5.5", "6.25", "7.125", "8e0"]),
            "usersrated": str(rng.randint(0, 9)),
            "boardgamemechanic": str(rng.sample(MECHANICS, rng.randint(0, 3))),
            "boardgamecategory": str(rng.sample(CATEGORIES, rng.randint(0, 2))),
            "boardgamedesigner": rng.choice(EDGE_CASE_LISTS),
            "boardgamepublisher": rng.choice(EDGE_CASE_LISTS),
        }
        return row | overrides

    numeric_columns = [
        "yearpublished",
        "minplayers",
        "maxplayers",
        "playingtime",
        "usersrated",
    ]
    rows = [make_game(game_id) for game_id in GAME_IDS]
    for game_id, text in enumerate(EDGE_CASE_NUMBERS * 2, start=400):
        rows.append(make_game(game_id, **{rng.choice(numeric_columns): text}))
    rows += [
        make_game(450 + i, bayesaverage=text)
        for i, text in enumerate(["NaN", "1e999", ".5e1"])
    ]
    rows += [
        make_game(500 + i, boardgamemechanic=text)
        for i, text in enumerate(EDGE_CASE_LISTS)
    ]
    rows += [make_game(0, id=text) for text in EDGE_CASE_NUMBERS]
    rows += [make_game(600, name=name) for name in (None, "", "   ", " \tPadded ")]
    rows += [make_game(601, yearpublished=year) for year in ("0", "1899", "2027")]
    rows += [
        make_game(1, name='Second "edition" \\ Ä', bayesaverage="9"),
        {"id": "700", "name": "Bare"},
    ]
    return [{"row_no": row_no} | row for row_no, row in enumerate(rows)]


def _make_reviews(rng):
    rows = []
    for user in range(70):
        candidate_ids = GAME_IDS[user % 3 * 12 :][:12] + [rng.choice(GAME_IDS)]
        for game_id in rng.sample(candidate_ids, rng.choice([2, 3, 4, 9, 12])):
            rows.append(
                (f"user{user}", str(rng.choice([0, 3, 7, 8.5, 10, 11])), str(game_id))
            )
    rows += [(f"fan{i}", str(rng.randint(5, 10)), "1") for i in range(300)]
    rows += [
        (name, "8", "2") for name in (None, "", " ", "NA", "null", "User1", "user1 ")
    ]
    rows += [(f"odd{i}", text, "3") for i, text in enumerate(EDGE_CASE_NUMBERS[:-1])]
    rows += [
        ("wanderer", "9", text)
        for text in [*EDGE_CASE_NUMBERS, "601", "999", "700", str(BIG_ID)]
    ]
    rows += [(user, "1", game_id) for user, _, game_id in rows[:40]]
    rng.shuffle(rows)
    comments = [None, "", 'So "good", really\r\nsecond line\\', "🎲"]
    reviews = [
        (review_id, user, rating, rng.choice(comments), game_id, None)
        for review_id, (user, rating, game_id) in enumerate(rows)
    ]
    return _shuffle_with_duplicates(reviews, rng)


def _make_requests(rng):
    rows = [
        (
            rng.choices(GAME_IDS[:40], k=rng.choice([1, 2, 3, 6, 50])),
            rng.choice([None, 1, 2, 5, 12, 20]),
            rng.choice([None, 15, 90, 600]),
            rng.choice([None, "any", "cooperative", "competitive"]),
            rng.choice([None, 1, 50]),
        )
        for _ in range(40)
    ]
    edge_case_likes = [None, [], [1] * 51, [1, None], [999, 601, 999, 1]]
    edge_case_likes += [[700], [2, 2, 2], [700] * 3, [BIG_ID]]
    rows += [(likes, None, None, None, None) for likes in edge_case_likes]
    rows += [([999], 0, 14, "Any", 0), ([1], 21, 601, "any ", 51)]
    return _shuffle_with_duplicates(_add_ids_and_timestamps(rows), rng)


def _make_liked_lists():
    bodies = [
        '{"username": "ann", "liked_game_ids": [1, 2, 2, 999]}',
        '{\n "username": " b\\u00e9 ",\n "liked_game_ids": [700], "more": {"a": [1]}\n}\n',
        f'{{"liked_game_ids": {GAME_IDS[:80]}}}',
        '{"username": 7, "liked_game_ids": []}',
        '{"username": null, "liked_game_ids": [999]}',
        '{"username": "cut", "liked_game_ids": [1, 2',
        '{"liked_game_ids": [1, null]}',
        '{"liked_game_ids": [1, "2"]}',
        '{"liked_game_ids": [1.5]}',
        '{"liked_game_ids": [[1]]}',
        '{"liked_game_ids": [9223372036854775808]}',
        '{"liked_game_ids": 1}',
        '{"liked_game_ids": [1]} trailing',
        '{"liked_game_ids": [1]}]',
        '{"liked_game_ids": [1]}, {"liked_game_ids": [2]}',
        '[{"liked_game_ids": [1]}]',
        "{'liked_game_ids': [1]}",
        '{"Liked_Game_Ids": [1]}',
        '{"username": "none"}',
        "null",
        "",
    ]
    return list(enumerate(bodies))


def _make_searches(rng):
    queries = [
        None,
        "",
        "  ",
        "o",
        "OX",
        " mill ",
        "mil",
        "mills mil",
        "ember ox",
        "amber",
        "ÄMBER",
    ]
    queries += [
        "%",
        "_",
        "(",
        "\\",
        ".",
        "風",
        "🎲 🎲",
        "ox  ox",
        "embermill",
        "Milsl",
        "x" * 300,
    ]
    return _shuffle_with_duplicates(
        _add_ids_and_timestamps([(query,) for query in queries + ["mill"] * 150]), rng
    )


def _factors(rng):
    def make_embedding():
        return [rng.gauss(0, 0.12) for _ in range(64)]

    rows = [(game_id, make_embedding()) for game_id in [*range(3, 120), 999, BIG_ID]]
    invalid_embeddings = [
        None,
        make_embedding()[1:],
        [None, *make_embedding()[1:]],
        [float("nan")] * 64,
        [float("inf")] * 64,
    ]
    return rows + list(enumerate(invalid_embeddings, start=200))


def page(word_count, seed=0):
    """Generate page text with ``word_count`` random words."""
    return " ".join(random.Random(seed).choices(RULE_WORDS, k=word_count))


def make_rulebook(*pages):
    return "\f".join(pages).encode()


def _make_files():
    contents = {
        "edges.pdf": make_rulebook(
            *(page(word_count, word_count) for word_count in (0, 1, 500, 501, 950, 951))
        ),
        "long.pdf": make_rulebook(*(page(12, seed % 60) for seed in range(90))),
        "Spaced Ünï.pdf": make_rulebook(
            "a b　c\r\nd\te", "  \n", "?! …", "{braces} 100%s \\1"
        ),
        "shared.pdf": make_rulebook(
            "Deal five cards to each player. The game ends at dusk."
        ),
        "copy.pdf": make_rulebook(
            "Deal five cards to each player. The game ends at dusk."
        ),
        "doomed.pdf": make_rulebook(page(30)),
        "rewritten.pdf": make_rulebook(page(20)),
        "unregistered.pdf": make_rulebook(page(5)),
        "empty.pdf": b"",
        "damaged.pdf": b"deal \xff\xfe cards",
    }
    dst_gap_timestamp = START + timedelta(hours=6, microseconds=5)
    return [(filename, dst_gap_timestamp, data) for filename, data in contents.items()]


def _registry():
    rows = [
        (slug, None, "Bare", 700)
        for slug in ("edges", "long", "copy", "doomed", "rewritten")
    ]
    rows += [
        (slug, "", " ox ", None) for slug in ("empty", "damaged", "arriving", "absent")
    ]
    rows += [
        ("twice", "unregistered.pdf", None, 1),
        ("twice", "shared.pdf", "BARE", 999),
    ]
    rows += [
        ("Shared Too", "shared.pdf", "Mill", 2),
        ("no break:1", "Spaced Ünï.pdf", "", BIG_ID),
    ]
    rows += [(None, "edges.pdf", None, None), ("", None, None, 999)]
    return [(entry_no, *row) for entry_no, row in enumerate(rows)]


def _make_registry_versions():
    """Build versions that drop and add slugs and set filenames, then revert, then drop all."""
    original = [row[1:] for row in _registry()]
    edits = {
        "added": "long.pdf",
        "copy": "shared.pdf",
        "edges": "edges.pdf",
        "twice": "no.pdf",
    }
    updated = [
        *original[2:],
        *((slug, filename, None, None) for slug, filename in edits.items()),
    ]
    versions = {2: updated, 5: original, 6: original[-1:]}
    rows = [(version, *row) for version, entries in versions.items() for row in entries]
    return [(entry_no, *row) for entry_no, row in enumerate(rows)]


def _make_changes(rng):
    history = [
        ("edges.pdf", 1, make_rulebook(page(3), page(1, 1), page(600, 7))),
        ("arriving.pdf", 1, make_rulebook(page(9))),
        ("doomed.pdf", 5, None),
        ("doomed.pdf", 4, make_rulebook("stale write")),
        ("rewritten.pdf", 1, make_rulebook("an edit")),
        ("rewritten.pdf", 2, make_rulebook(page(20))),
        ("shared.pdf", 3, None),
        ("shared.pdf", 3, make_rulebook("same time, later number")),
        ("Spaced Ünï.pdf", 1, b"\xc3"),
        ("damaged.pdf", -900, make_rulebook("mended long ago")),
        ("absent.pdf", 1, None),
        ("unregistered.pdf", 1, make_rulebook("ignored")),
    ]
    rows = [
        (change_id, filename, START + timedelta(days=day_offset), content)
        for change_id, (filename, day_offset, content) in enumerate(history)
    ]
    return _shuffle_with_duplicates(rows, rng)


def _make_questions(rng):
    rows = [
        ("long", page(3, seed % 50) + "?", rng.choice([None, 1, 8]))
        for seed in range(220)
    ]
    slugs = [
        None,
        "",
        "LONG",
        "edges",
        "twice",
        "Shared Too",
        "no break:1",
        "empty",
        "absent",
    ]
    texts = [
        None,
        "ab",
        "🎲🎲",
        "🎲🎲🎲",
        "x" * 500,
        "x" * 501,
        "DEAL {cards} 100%s \\1?",
    ]
    rows += [(slug, text, None) for slug in slugs for text in texts]
    rows += [("edges", "Who deals?", top_k) for top_k in (0, 8, 9)]
    return _shuffle_with_duplicates(_add_ids_and_timestamps(rows), rng)


def _add_ids_and_timestamps(rows):
    return [
        (BIG_ID + i, START + timedelta(hours=i), *row) for i, row in enumerate(rows)
    ]


def _shuffle_with_duplicates(rows, rng):
    """Return the rows shuffled, duplicating every fifth and repeating the first as a hot key."""
    rows_with_duplicates = rows + rows[::5] + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


TABLES = {
    "games_raw": _games(random.Random(1)),
    "game_tags": [
        (game_id, kind, tags)
        for game_id in ("1", " 2.5", "999", "x", None)
        for kind in ("mechanic", "category", "Mechanic", None)
        for tags in (
            None,
            "",
            " Dice | |Cooperative Game|Dice|",
            "Ärger|King's, Road\t",
        )
    ],
    "reviews_raw": _make_reviews(random.Random(2)),
    "recommend_requests": _make_requests(random.Random(3)),
    "liked_lists": _make_liked_lists(),
    "name_searches": _make_searches(random.Random(4)),
    "embeddings": _factors(random.Random(5)),
    "rulebook_registry": _registry(),
    "registry_versions": _make_registry_versions(),
    "rulebook_files": _make_files(),
    "rulebook_changes": _make_changes(random.Random(6)),
    "rule_questions": _make_questions(random.Random(7)),
}
