"""Content-based jobs: vocabularies, feature vectors, user profiles, similarity and title search."""

from pyspark.sql import DataFrame, SparkSession

from meeplemill.functions.vectors import entries
from meeplemill.operators import features, search
from meeplemill.operators.features import NUMERIC_FEATURES
from meeplemill.operators.ratings import is_like
from meeplemill.operators.recommend import find_nearest_games
from meeplemill.plans.inputs import (
    encode_catalog,
    load_catalog,
    load_encoded_games,
    load_ratings,
)
from meeplemill.session import run_concurrently
from meeplemill.sources import artifacts
from meeplemill.sources.exports import export
from meeplemill.sources.tables import read_table
from meeplemill.workspace import materialize, resolve_output_folder


def tag_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the indexed mechanic and category vocabularies and save them as JSON."""
    vocabulary = materialize(features.build_vocabulary(load_catalog(spark, data_dir)))
    artifacts.save_vocabulary(vocabulary, resolve_output_folder(spark, output_dir))
    return vocabulary.drop("vector_position")


def multi_hot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each game's mechanics and categories as active indices and vector sizes."""
    catalog = materialize(
        load_catalog(spark, data_dir)["game_id", "mechanics", "categories"]
    )
    vocabulary = materialize(features.build_vocabulary(catalog))
    return features.multi_hot_encode(catalog, vocabulary).drop(
        "mechanics", "categories"
    )


def scale_numerics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale weight, playing time and Bayes average to 0..1 and save the bounds as JSON."""
    catalog = materialize(
        load_catalog(spark, data_dir).select("game_id", *NUMERIC_FEATURES)
    )
    bounds = features.compute_numeric_bounds(catalog)
    artifacts.save_bounds(spark, bounds, resolve_output_folder(spark, output_dir))
    return catalog.withColumns(features.scale_numeric_features(bounds)).drop(
        *NUMERIC_FEATURES
    )


def content_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each game's unit-length content vector and return the non-zero entries."""
    vectors = load_encoded_games(spark, data_dir).select("game_id", "vector")
    exported = export(
        vectors, resolve_output_folder(spark, output_dir), artifacts.CONTENT_VECTORS
    )
    return exported.select("game_id", entries("vector"))


def user_taste_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a content profile for each user with at least one like and return its top tags."""
    (games, feature_space), likes = run_concurrently(
        spark,
        lambda: encode_catalog(load_catalog(spark, data_dir)),
        lambda: materialize(
            load_ratings(spark, data_dir).filter(is_like())["username", "game_id"]
        ),
    )
    profiles = features.build_mean_profiles(likes, games, "username")
    exported = export(
        profiles, resolve_output_folder(spark, output_dir), "user_profiles"
    )
    return features.get_top_tags(exported, feature_space, "username")


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar games for each game in the catalog."""
    return find_nearest_games(load_encoded_games(spark, data_dir))


def search_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten shortest titles that contain each search query as a substring."""
    queries = read_table(spark, data_dir, "name_searches")
    return search.search_titles_by_substring(queries, load_catalog(spark, data_dir))


def search_names_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten titles within an edit distance of two for each search query."""
    queries = read_table(spark, data_dir, "name_searches")
    return search.search_titles_fuzzy(queries, load_catalog(spark, data_dir))
