"""Loaders for the cleaned input tables shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from meeplemill.operators import fingerprints
from meeplemill.operators.als import AlsSettings, filter_valid_factors
from meeplemill.operators.catalog import (
    SERVING_COLUMNS,
    clean_games,
    game_outcome,
    deduplicate_games,
    parse_column,
)
from meeplemill.operators.features import FeatureSpace, with_vectors
from meeplemill.operators.ratings import clean_ratings
from meeplemill.operators.registry import resolve_registry
from meeplemill.sources.tables import read_table
from meeplemill.workspace import materialize

# Settings of the previously trained model that produced the ``embeddings`` table.
SAVED_SETTINGS = AlsSettings(factors=64, precision="double")


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned catalog rows, which may contain duplicate game ids."""
    return clean_games(read_table(spark, data_dir, "games_raw"))


def load_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the ``game_id`` of each cleaned catalog row."""
    valid_games = read_table(spark, data_dir, "games_raw").filter(
        game_outcome() == "kept"
    )
    return valid_games.select(parse_column("game_id").alias("game_id"))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned catalog, deduplicated to one row per game."""
    return deduplicate_games(load_games(spark, data_dir))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reviews without their free-text columns."""
    return read_table(spark, data_dir, "reviews_raw").drop("comment", "name")


def load_ratings(
    spark: SparkSession, data_dir: str, *, binary: bool = False
) -> DataFrame:
    """Load the cleaned ratings, with one row per user and catalog game."""
    reviews = load_reviews(spark, data_dir)
    games = load_game_ids(spark, data_dir)
    return clean_ratings(reviews, games, binary=binary)


def encode_catalog(catalog: DataFrame) -> tuple[DataFrame, FeatureSpace]:
    """Return the catalog's scoring columns with content vectors, and the fitted feature space."""
    extra_cols = "max_play_time", "avg_weight", "mechanics", "categories"
    games = materialize(catalog.select(*SERVING_COLUMNS, *extra_cols))
    feature_space = FeatureSpace.fit(games)
    return (
        materialize(
            with_vectors(games, feature_space).drop("avg_weight", "categories")
        ),
        feature_space,
    )


def load_encoded_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned catalog with content vectors."""
    return encode_catalog(load_catalog(spark, data_dir))[0]


def load_saved_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid (game_id, factor) rows from the ``embeddings`` table."""
    factors = read_table(spark, data_dir, "embeddings").toDF("game_id", "factor")
    return filter_valid_factors(
        factors, load_game_ids(spark, data_dir), SAVED_SETTINGS.factors
    )


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the (slug, filename) of each registered rulebook."""
    registry = resolve_registry(read_table(spark, data_dir, "rulebook_registry"))
    return materialize(registry.select("slug", "filename"))


def load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rulebook files with fingerprints, before applying the change log."""
    return fingerprints.with_fingerprints(read_table(spark, data_dir, "rulebook_files"))


def load_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rulebook files with fingerprints, after applying the full change log."""
    changes = read_table(spark, data_dir, "rulebook_changes")
    return fingerprints.apply_changes(
        read_table(spark, data_dir, "rulebook_files"), changes
    )
