import pytest

from meeplemill.functions.lists import split_list, split_quoted_list
from meeplemill.functions.numbers import parse_double, parse_integer
from meeplemill.operators.catalog import CatalogRules, clean_games
from meeplemill.operators.ratings import clean_ratings
from tests.support import create_df, create_input_df, collect_sorted_rows


def parse_texts(session, texts, *expressions):
    df = create_df(session, "text string", zip(texts))
    return {row[0]: row[1:] for row in df.select("text", *expressions).collect()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_independent_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {
        "7": (7, 7.0),
        " \t-02.9\n": (-2, -2.9),
        "+3.": (3, 3.0),
        ".5": (None, 0.5),
        "1e1": (None, 10.0),
        "2147483648": (None, 2147483648.0),
    }
    invalid_inputs = [
        None,
        "",
        "NaN",
        "inf",
        "1e999",
        "2,5",
        "8+",
        "1d",
        "0x10",
        "٣",
        "1\x00",
        "1 2",
    ]
    expected |= dict.fromkeys(invalid_inputs, (None, None))
    assert (
        parse_texts(session, expected, parse_integer("text"), parse_double("text"))
        == expected
    )


def test_plain_and_quote_aware_list_parsing(spark):
    long_list = [f"entry {i}" for i in range(5000)]
    expected = {
        None: ([], []),
        " [] ": ([], []),
        "[ ]": ([" "], []),
        "plain": (["plain"], ["plain"]),
        "['Acme, Inc.']": (["Acme", "Inc."], ["Acme, Inc."]),
        """["King's Road"]""": (['"Kings Road"'], ["King's Road"]),
        "['A', 'A',]": (["A", "A", ""], ["A", "A", ""]),
        str(long_list): (long_list, long_list),
    }
    assert (
        parse_texts(spark, expected, split_list("text"), split_quoted_list("text"))
        == expected
    )


def test_cleaning_rules_are_configurable(spark):
    row = {
        "row_no": 1,
        "id": "1",
        "name": " Go ",
        "yearpublished": "-2200",
        "maxplayers": "99",
    }
    raw_df = create_input_df(
        spark, "games_raw", [row | {"boardgamepublisher": "['Acme, Inc.']"}]
    )
    lenient_df = clean_games(
        raw_df, CatalogRules((-3000, 2030), players=(2, 50), quoted_lists=True)
    )
    cleaned_rows = collect_sorted_rows(
        lenient_df, "name", "min_players", "max_players", "publishers"
    )
    assert clean_games(raw_df).count() == 0
    assert cleaned_rows == [("Go", 2, 50, ["Acme, Inc."])]


def test_deduplication_keeps_earliest_valid_review_per_user_and_game(spark):
    reviews = [
        (5, "ann", "8", "1"),
        (4, "ann", "6", " 1.7"),
        (3, "ann", "N/A", "1"),
        (6, "ann", "5", "2"),
        (7, "Ann", "11", "1"),
        (8, "cy", "9", "3"),
        (9, None, "5", "1"),
    ]
    raw_df = create_df(
        spark, "review_id bigint, username string, rating string, id string", reviews
    )
    ratings_df = clean_ratings(
        raw_df, create_df(spark, "game_id bigint", [(1,), (1,), (2,)])
    )

    expected = [("Ann", 1, 11, 1.1), ("ann", 1, 6, 0.6), ("ann", 2, 5, 0.5)]
    assert collect_sorted_rows(ratings_df.drop("user_id")) == expected
    capitalized_id, lowercase_id, repeated_id = (
        user_id for _, user_id in collect_sorted_rows(ratings_df, "username", "user_id")
    )
    assert capitalized_id != lowercase_id == repeated_id
