import random

import pytest

from meeplemill.operators.search import search_titles_by_substring, search_titles_fuzzy
from tests.support import create_df, collect_sorted_rows


def random_texts(seed, count):
    """Generate short strings from a small alphabet to produce every kind of near match."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abAÄ🎲 ", k=rng.randint(0, 9))) for _ in range(count)]


NAMES = {
    game_id: name.strip()
    for game_id, name in enumerate(random_texts(1, 400))
    if name.strip()
}
TEXTS = dict(enumerate([*random_texts(2, 150), None, "%", "a" * 200]))


def edit_distance(query, title):
    row = list(range(len(title) + 1))
    for query_char in query:
        prev_row, row = row, [row[0] + 1]
        for i, title_char in enumerate(title):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (query_char != title_char),
                )
            )
    return row[-1]


def tables(session):
    searches = create_df(session, "search_id bigint, q string", 2 * list(TEXTS.items()))
    return searches, create_df(session, "game_id bigint, name string", NAMES.items())


def asked():
    normalized = {
        search_id: (query or "").strip().lower() for search_id, query in TEXTS.items()
    }
    return [(search_id, query) for search_id, query in normalized.items() if query]


def test_substring_search_matches_brute_force(spark):
    expected = []
    for search_id, query in asked():
        matches = [
            (len(name), game_id, name)
            for game_id, name in NAMES.items()
            if query in name.lower()
        ]
        matches.sort()
        expected += [
            (search_id, rank, *match[1:])
            for rank, match in enumerate(matches[:10], start=1)
        ]
    assert collect_sorted_rows(search_titles_by_substring(*tables(spark))) == expected


@pytest.mark.parametrize(("max_edits", "limit"), [(2, 10), (2, 1000), (1, 1000)])
def test_fuzzy_search_matches_brute_force(session, max_edits, limit):
    expected = []
    for search_id, query in asked():
        candidates = [
            (edit_distance(query, name.lower()), game_id, name)
            for game_id, name in NAMES.items()
        ]
        expected += [
            (search_id, rank, game_id, name, distance)
            for rank, (distance, game_id, name) in enumerate(
                sorted(candidates)[:limit], start=1
            )
            if distance <= max_edits
        ]
    assert (
        collect_sorted_rows(search_titles_fuzzy(*tables(session), max_edits, limit))
        == expected
    )
