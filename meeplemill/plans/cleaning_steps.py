"""Jobs that apply each cleaning rule in isolation to the full raw table.

Use these to debug why a row was changed or dropped. They retain the record number and, when a rule
modifies a value, show both the original and the cleaned value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meeplemill.operators import catalog, ratings
from meeplemill.plans.inputs import load_game_ids, load_reviews
from meeplemill.sources.tables import read_table


def cast_and_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalog's numeric columns; unparseable values become null."""
    games = catalog.parse_games(read_table(spark, data_dir, "games_raw"))
    return games.drop("mechanics", "categories", "designers", "publishers")


def parse_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw catalog's four list columns into arrays using the simple list parser."""
    games = catalog.parse_games(read_table(spark, data_dir, "games_raw"))
    return games.select("row_no", "mechanics", "categories", "designers", "publishers")


def filter_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw catalog rows with a parseable id and a name, regardless of year."""
    return _filter_by_outcome(spark, data_dir, "bad_year", "kept")


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw catalog rows with an id, a name and a year that is in range or unknown."""
    return _filter_by_outcome(spark, data_dir, "kept")


def clamp_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's player counts before and after clamping to 1..20."""
    return _compare_repaired_columns(spark, data_dir, "min_players", "max_players")


def fill_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min and max play times before and after imputation from the typical playing time."""
    return _compare_repaired_columns(spark, data_dir, "min_play_time", "max_play_time")


def flag_cooperative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's mechanics and the cooperative flag derived from them."""
    games = catalog.parse_games(read_table(spark, data_dir, "games_raw"))
    return catalog.repair_games(games).select("row_no", "mechanics", "is_cooperative")


def filter_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a user, a parseable game id and a parseable rating."""
    return ratings.parse_valid_reviews(load_reviews(spark, data_dir))


def ratings_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reviews of games in the cleaned catalog, including duplicates."""
    return ratings.filter_to_catalog(
        filter_valid_ratings(spark, data_dir), load_game_ids(spark, data_dir)
    )


def dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid rating per user and game, including games not in the catalog."""
    return ratings.deduplicate_ratings(filter_valid_ratings(spark, data_dir))


def implicit_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid review with the implicit feedback strength derived from its rating."""
    return ratings.with_strength(filter_valid_ratings(spark, data_dir))


def hash_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each username in the reviews to its hashed numeric id."""
    return ratings.build_user_lookup(load_reviews(spark, data_dir))


def _filter_by_outcome(spark: SparkSession, data_dir: str, *outcomes: str) -> DataFrame:
    filtered = read_table(spark, data_dir, "games_raw").filter(
        catalog.game_outcome().isin(*outcomes)
    )
    return catalog.parse_games(filtered).select(
        "row_no", "game_id", "name", "year_published"
    )


def _compare_repaired_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    original_cols = {f"stated_{name}": col(name) for name in columns}
    games = catalog.parse_games(read_table(spark, data_dir, "games_raw")).withColumns(
        original_cols
    )
    return catalog.repair_games(games).select("row_no", *original_cols, *columns)
