"""Build content vectors for games and preference profiles from liked games."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from meeplemill.functions.numbers import min_max_scale
from meeplemill.functions.selection import SCORE_DECIMALS
from meeplemill.functions.vectors import entries, sparse_dot, sparse_vector
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.tags import TAG_FAMILIES, explode_catalog_tags
from meeplemill.session import run_concurrently, task_count, wide_rows_per_task
from meeplemill.workspace import materialize, get_materialized_size

# The numeric features in vector order, mapped to their scaled column names.
NUMERIC_FEATURES = {
    "avg_weight": "weight_scaled",
    "playing_time": "time_scaled",
    "bayes_average": "bayes_scaled",
}

Bounds = dict[str, dict[str, float | None]]


@dataclass(frozen=True)
class FeatureSpace:
    """The layout of content vectors: mechanics, then categories, then the numeric features."""

    vocabulary: DataFrame
    bounds: Bounds

    @classmethod
    def fit(cls, catalog: DataFrame) -> "FeatureSpace":
        """Learn the vocabularies and the scaling bounds from a catalog with one row per game."""
        vocabulary, bounds = run_concurrently(
            catalog.sparkSession,
            lambda: materialize(build_vocabulary(catalog)),
            lambda: compute_numeric_bounds(catalog),
        )
        return cls(vocabulary, bounds)

    @property
    def tag_count(self) -> int:
        """The number of tag dimensions, which is also the offset of the numeric features."""
        return get_materialized_size(materialize(self.vocabulary)).rows

    @property
    def length(self) -> int:
        """The total number of dimensions in a content vector."""
        return self.tag_count + len(NUMERIC_FEATURES)


def build_vocabulary(catalog: DataFrame) -> DataFrame:
    """Return (family, tag, games, position, vector_position) per tag, indexed most frequent first.

    ``position`` is the 0-based index in the family, and ``vector_position`` in a content vector.
    The windows run only over the distinct tags, after their games have been counted in parallel.
    """
    counts = (
        explode_catalog_tags(catalog)
        .groupBy("family", "tag")
        .agg(count("*").alias("games"))
    )
    sort_order = desc("games"), "tag"
    vector_window = Window.orderBy(col("family") != "mechanic", *sort_order)
    family_window = Window.partitionBy("family").orderBy(*sort_order)
    return (
        counts.withColumn("vector_position", row_number().over(vector_window) - 1)
        .withColumn("position", row_number().over(family_window) - 1)
        .select(*counts.columns, "position", "vector_position")
    )


def compute_numeric_bounds(catalog: DataFrame) -> Bounds:
    """Compute the ``min`` and ``max`` of each numeric feature."""
    ranges = (
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in NUMERIC_FEATURES
    )
    numeric_df = catalog.select([col(name).cast("double") for name in NUMERIC_FEATURES])
    return numeric_df.agg(*ranges).first().asDict(recursive=True)


def scale_numeric_features(bounds: Bounds) -> dict[str, Column]:
    """Return a column for each numeric feature, min-max scaled to [0, 1]."""
    return {
        scaled_name: min_max_scale(col(name), bounds[name]["min"], bounds[name]["max"])
        for name, scaled_name in NUMERIC_FEATURES.items()
    }


def multi_hot_encode(catalog: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a sparse multi-hot vector per family, as ``<family>_positions`` and ``<family>_size``."""
    family_sizes = dict(vocabulary.groupBy("family").count().collect())

    def collect_positions(family: str) -> Column:
        family_position = when(col("family") == family, col("position"))
        return sort_array(collect_list(family_position)).alias(f"{family}_positions")

    encoded = _with_tag_aggregates(
        catalog, vocabulary, *map(collect_positions, TAG_FAMILIES)
    )
    return encoded.withColumns(
        {f"{name}_size": lit(family_sizes.get(name, 0)) for name in TAG_FAMILIES}
    )


def with_vectors(catalog: DataFrame, feature_space: FeatureSpace) -> DataFrame:
    """Add each game's content ``vector``, L2-normalized unless it is all zeros."""
    scaled_features = scale_numeric_features(feature_space.bounds)
    numeric_columns = [col(name) for name in scaled_features]
    tag_count = size("tags")
    squared_norm = sum((value * value for value in numeric_columns), tag_count)
    inverse_norm = col("unit")
    numeric_positions = array(
        [
            when(value != 0, position).otherwise(-1)
            for position, value in enumerate(numeric_columns, feature_space.tag_count)
        ]
    )
    numeric_weights = array([value * inverse_norm for value in numeric_columns])
    vector = sparse_vector(
        concat("tags", array_remove(numeric_positions, -1)),
        concat(
            array_repeat(inverse_norm, tag_count), array_remove(numeric_weights, 0.0)
        ),
    )
    tag_positions = sort_array(collect_list("vector_position")).alias("tags")
    return (
        _with_tag_aggregates(catalog, feature_space.vocabulary, tag_positions)
        .withColumns(scaled_features)
        .withColumn("unit", when(squared_norm > 0, squared_norm**-0.5).otherwise(0.0))
        .select(*catalog.columns, vector.alias("vector"))
    )


def compute_profile_entries(likes: DataFrame, games: DataFrame, key: str) -> DataFrame:
    """Return (key, position, value), the mean ``vector`` over distinct (key, game_id) likes.

    Likes are shuffled once, while they still have two columns; the exploded entries are summed
    within each partition, using enough tasks to bound the number of likes per task. Likes of
    unknown games are ignored, so the likes per key are bounded by the catalog size.
    """
    spark = likes.sparkSession
    likes = materialize(likes)
    num_tasks = max(
        task_count(spark),
        math.ceil(get_materialized_size(likes).rows / wide_rows_per_task(spark)),
    )
    partitioned = likes.repartition(num_tasks, key)
    return (
        lookup_join(partitioned, games, "game_id", columns=["vector"])
        .withColumn("likes", count("*").over(Window.partitionBy(key)))
        .select(key, "likes", entries("vector"))
        .groupBy(key, "position")
        .agg((F.sum("value") / F.max("likes")).alias("value"))
    )


def build_mean_profiles(likes: DataFrame, games: DataFrame, key: str) -> DataFrame:
    """Return (key, profile), packing ``compute_profile_entries`` into one sparse vector per key."""
    sorted_entries = sort_array(collect_list(struct("position", "value")))
    grouped = (
        compute_profile_entries(likes, games, key)
        .groupBy(key)
        .agg(sorted_entries.alias("entries"))
    )
    profile = sparse_vector(col("entries.position"), col("entries.value"))
    return grouped.select(key, profile.alias("profile"))


def get_top_tags(
    profiles: DataFrame, feature_space: FeatureSpace, key: str, limit: int = 5
) -> DataFrame:
    """Return (key, rank, family, tag, weight) for each sparse profile's highest-weighted tags."""

    def to_sortable_entry(position: Column, weight: Column) -> Column:
        sort_key = -floor(weight * 10**SCORE_DECIMALS + 0.5)
        return struct(
            sort_key.alias("order"), position.alias("position"), weight.alias("weight")
        )

    weighted_entries = zip_with(
        "profile.positions", "profile.weights", to_sortable_entry
    )
    sorted_tags = sort_array(
        F.filter(
            weighted_entries, lambda entry: entry["position"] < feature_space.tag_count
        )
    )
    exploded = profiles.select(
        key, posexplode(F.slice(sorted_tags, 1, limit)).alias("place", "entry")
    )
    top_tags = exploded.selectExpr(
        key, "place + 1 AS rank", "entry.position AS vector_position", "entry.weight"
    )
    joined = lookup_join(
        top_tags, feature_space.vocabulary, "vector_position", columns=["family", "tag"]
    )
    return joined.select(key, "rank", "family", "tag", "weight")


def count_co_liked_pairs(requests: DataFrame) -> DataFrame:
    """Return (game_a, game_b, requests) for games liked in the same valid request, lower id first.

    Pairs are generated within each request row, which validation limits to 50 likes.
    """
    likes = requests.select(sort_array(array_distinct("liked_game_ids")).alias("ids"))
    later_ids = F.slice("ids", col("place") + 2, size("ids"))
    return (
        likes.select("ids", posexplode("ids").alias("place", "game_a"))
        .select("game_a", explode(later_ids).alias("game_b"))
        .groupBy("game_a", "game_b")
        .agg(count("*").alias("requests"))
    )


def with_similarity(pairs: DataFrame, games: DataFrame) -> DataFrame:
    """Add the cosine ``similarity`` of the vectors of ``game_a`` and ``game_b``."""
    games = materialize(games)
    joined = pairs
    for side in ("game_a", "game_b"):
        keyed = joined.withColumn("game_id", col(side))
        with_vector = lookup_join(keyed, games, "game_id", columns=["vector"])
        joined = with_vector.withColumnRenamed("vector", f"{side}_vector")
    cosine = least(sparse_dot("game_a_vector", "game_b_vector"), lit(1.0))
    return joined.select(*pairs.columns, cosine.alias("similarity"))


def _with_tag_aggregates(
    catalog: DataFrame, vocabulary: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add aggregates over each game's vocabulary rows. Out-of-vocabulary tags are ignored."""
    matched_tags = lookup_join(
        explode_catalog_tags(catalog), vocabulary, ["family", "tag"]
    )
    game_structs = catalog.select("game_id", struct(catalog.columns).alias("game"))
    return (
        game_structs.unionByName(matched_tags, allowMissingColumns=True)
        .repartition(task_count(catalog.sparkSession), "game_id")
        .groupBy("game_id")
        .agg(first("game", ignorenulls=True).alias("game"), *aggregates)
        .drop("game_id")
        .select("game.*", "*")
        .drop("game")
    )
