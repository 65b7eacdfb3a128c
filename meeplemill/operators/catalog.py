"""Clean the raw game catalog and rank its games."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    max_by,
    trim,
    when,
)

from meeplemill.functions.lists import split_list, split_quoted_list
from meeplemill.functions.numbers import clamp, parse_double, parse_integer
from meeplemill.operators.top_k import first_per_group, top_rows

COOPERATIVE_MECHANIC = "Cooperative Game"
LOOKUP_SIZE = 5_000

FEATURE_COLUMNS = (
    "game_id",
    "name",
    "min_players",
    "max_players",
    "playing_time",
    "min_play_time",
    "max_play_time",
    "avg_weight",
    "avg_rating",
    "bayes_average",
    "num_ratings",
    "year_published",
    "mechanics",
    "categories",
    "is_cooperative",
    "designers",
    "publishers",
)
SERVING_COLUMNS = (
    "game_id",
    "name",
    "min_players",
    "max_players",
    "playing_time",
    "is_cooperative",
    "bayes_average",
)

# Maps each typed column to its source column in the export and its parser.
_EXPORT_COLUMNS = {
    "game_id": ("id", lambda column: parse_integer(column, "bigint")),
    "name": ("name", trim),
    "min_players": ("minplayers", parse_integer),
    "max_players": ("maxplayers", parse_integer),
    "playing_time": ("playingtime", parse_integer),
    "min_play_time": ("minplaytime", parse_integer),
    "max_play_time": ("maxplaytime", parse_integer),
    "avg_weight": ("averageweight", parse_double),
    "avg_rating": ("average", parse_double),
    "bayes_average": ("bayesaverage", parse_double),
    "num_ratings": ("usersrated", parse_integer),
    "year_published": ("yearpublished", parse_integer),
    "mechanics": ("boardgamemechanic", split_list),
    "categories": ("boardgamecategory", split_list),
    "designers": ("boardgamedesigner", split_list),
    "publishers": ("boardgamepublisher", split_list),
}


@dataclass(frozen=True)
class CatalogRules:
    """Cleaning rules. Bounds are inclusive and independent of the run date, for reproducibility.

    With ``quoted_lists``, a list entry such as 'Acme, Inc.' is not split at the comma.
    """

    years: tuple[int, int] = (1900, 2026)
    players: tuple[int, int] = (1, 20)
    quoted_lists: bool = False


DEFAULT_RULES = CatalogRules()


def parse_column(name: str, rules: CatalogRules = DEFAULT_RULES) -> Column:
    """Parse one typed column from the raw catalog, without repairing its values."""
    source_column, parser = _EXPORT_COLUMNS[name]
    return (
        split_quoted_list(source_column)
        if rules.quoted_lists and parser is split_list
        else parser(source_column)
    )


def parse_games(games_raw: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Parse every raw row into the typed schema; unparseable values become null."""
    return games_raw.select(
        "row_no", *(parse_column(name, rules).alias(name) for name in _EXPORT_COLUMNS)
    )


def game_outcome(rules: CatalogRules = DEFAULT_RULES) -> Column:
    """Return the first rejection reason for a raw catalog row, or 'kept' if it is valid."""
    return (
        when(parse_column("game_id").isNull(), "bad_id")
        .when(coalesce(parse_column("name"), lit("")) == "", "no_name")
        .when(~parse_column("year_published").between(*rules.years), "bad_year")
        .otherwise("kept")
    )


def repair_games(games: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Clamp the player counts of typed rows, fill their play times and flag cooperative games."""
    player_counts = {
        name: clamp(col(name), *rules.players)
        for name in ("min_players", "max_players")
    }
    play_times = {
        name: coalesce(name, "playing_time")
        for name in ("min_play_time", "max_play_time")
    }
    return games.withColumns(
        {**player_counts, **play_times, "is_cooperative": is_cooperative()}
    )


def clean_games(games_raw: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Return valid rows with ``FEATURE_COLUMNS`` and a ``row_no`` tiebreaker. Ids may repeat."""
    valid_games = games_raw.filter(game_outcome(rules) == "kept")
    return repair_games(parse_games(valid_games, rules), rules).select(
        *FEATURE_COLUMNS, "row_no"
    )


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Build the serving catalog by keeping the first clean row per ``game_id`` in export order."""
    return first_per_group(games, ["game_id"], ["row_no"]).drop("row_no")


def is_cooperative() -> Column:
    """Whether a row's mechanics mark it as a cooperative game."""
    return array_contains("mechanics", COOPERATIVE_MECHANIC)


def supports_player_count(player_count: Column | int) -> Column:
    """Return whether ``player_count`` is within the game's player range."""
    return lit(player_count).between(col("min_players"), col("max_players"))


def rank_games(
    games: DataFrame, metric: str = "bayes_average", limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` clean rows by ``metric``, nulls last, with their ``rank``."""
    return top_rows(games, [desc_nulls_last(metric), "game_id", "row_no"], limit)


def build_lookup_entries(games: DataFrame, limit: int = LOOKUP_SIZE) -> DataFrame:
    """Return (position, game_id, name) for the top-rated games.

    As with JSON object keys, a duplicate id keeps its first position and the last name seen.
    """
    entries = (
        rank_games(games, limit=limit)
        .groupBy("game_id")
        .agg(F.min("rank").alias("first_rank"), max_by("name", "rank").alias("name"))
    )
    ranked = top_rows(entries, ["first_rank"], limit)
    return ranked.select(col("rank").alias("position"), "game_id", "name")
