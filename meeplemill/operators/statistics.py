"""Catalog and rating statistics: player counts, matrix sparsity, games, users and tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from meeplemill.operators.catalog import (
    DEFAULT_RULES,
    CatalogRules,
    supports_player_count,
)
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.profiling import quartiles
from meeplemill.operators.ratings import is_like, review_game_id
from meeplemill.operators.requests import COLD_START_LIKES
from meeplemill.operators.tags import explode_catalog_tags
from meeplemill.session import run_concurrently, task_count
from meeplemill.workspace import materialize


def compute_catalog_stats(games: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the cleaned catalog."""
    two_player_games = count_if(supports_player_count(2))
    return games.agg(
        count("*").alias("clean_games"),
        count_distinct("game_id").alias("distinct_games"),
        count_if("is_cooperative").alias("cooperative_games"),
        two_player_games.alias("two_player_games"),
        try_divide(two_player_games, count("*")).alias("two_player_share"),
        avg(when(supports_player_count(2), col("playing_time"))).alias(
            "two_player_minutes"
        ),
    )


def compute_player_count_stats(
    games: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return game and cooperative counts, catalog share and mean playing time per player count."""
    min_players, max_players = rules.players
    range_stats = games.groupBy("min_players", "max_players").agg(
        count("*").alias("games"),
        count_if("is_cooperative").alias("cooperative"),
        count("playing_time").alias("timed"),
        F.sum("playing_time").alias("minutes"),
    )

    def sum_if_supported(column: str) -> Column:
        return coalesce(
            F.sum(when(supports_player_count(col("players")), col(column))), lit(0)
        )

    player_counts = games.sparkSession.range(
        min_players, max_players + 1, 1, 1
    ).selectExpr("int(id) AS players")
    return (
        range_stats.withColumn(
            "players", explode(sequence(lit(min_players), lit(max_players)))
        )
        .unionByName(player_counts, allowMissingColumns=True)
        .groupBy("players")
        .agg(
            sum_if_supported("games").alias("games"),
            sum_if_supported("cooperative").alias("cooperative_games"),
            try_divide(sum_if_supported("games"), F.sum("games")).alias("share"),
            try_divide(sum_if_supported("minutes"), sum_if_supported("timed")).alias(
                "mean_playing_time"
            ),
        )
    )


def compute_matrix_size(reviews_raw: DataFrame, games: DataFrame) -> DataFrame:
    """Return (scope, reviews, users, games, sparsity, share) for the raw user-by-game matrix.

    Scope 'all' covers every review, and 'catalog' the reviews joined to catalog rows. Users and
    games are distinct counts of the raw strings, including null. One scan computes both scopes.
    """
    value_counts = (
        with_catalog_row_count(reviews_raw, games)
        .groupingSets([["username"], ["id"]], "username", "id")
        .agg(
            (grouping("id") == 1).alias("is_user"),
            count("*").alias("all"),
            F.sum("catalog_rows").alias("catalog"),
        )
    )
    is_user = col("is_user")
    scopes = [
        struct(
            coalesce(F.sum(when(is_user, col(scope))), lit(0)).alias("reviews"),
            count_if(is_user & (col(scope) > 0)).alias("users"),
            count_if(~is_user & (col(scope) > 0)).alias("games"),
        ).alias(scope)
        for scope in ("all", "catalog")
    ]
    return _sparsity_by_scope(value_counts.agg(*scopes))


def estimate_matrix_size(
    reviews_raw: DataFrame, games: DataFrame, lg_config_k: int = 16
) -> DataFrame:
    """Approximate ``compute_matrix_size`` with HyperLogLog sketches.

    The shuffle size per partition is fixed. The default sketch has a standard error of 0.4%.
    """

    def estimate_distinct(column: str, weight: Column) -> Column:
        sketch = hll_sketch_agg(when(weight > 0, xxhash64(column)), lg_config_k)
        # The self-union forces a register-only estimate, which does not depend on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    scopes = [
        struct(
            coalesce(F.sum(weight), lit(0)).alias("reviews"),
            estimate_distinct("username", weight).alias("users"),
            estimate_distinct("id", weight).alias("games"),
        ).alias(scope)
        for scope, weight in {"all": lit(1), "catalog": col("catalog_rows")}.items()
    ]
    return _sparsity_by_scope(with_catalog_row_count(reviews_raw, games).agg(*scopes))


def with_catalog_row_count(reviews_raw: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``catalog_rows``, the number of cleaned catalog rows matching each review (0 if none)."""
    rows_per_id = games.groupBy("game_id").agg(count("*").alias("catalog_rows"))
    keyed = reviews_raw.withColumn("game_id", review_game_id())
    return lookup_join(keyed, rows_per_id, "game_id", "left").fillna(
        0, ["catalog_rows"]
    )


def rating_aggregates(count_name: str = "ratings") -> list[Column]:
    """Return aggregate expressions for the rating count, ``likes`` and ``mean_rating``."""
    return [
        count("*").alias(count_name),
        count_if(is_like()).alias("likes"),
        avg("rating").alias("mean_rating"),
    ]


def rating_count_distribution(ratings: DataFrame) -> DataFrame:
    """Return a (rating_count, games) histogram of the number of ratings per game."""
    per_game = ratings.groupBy("game_id").agg(count("*").alias("rating_count"))
    return per_game.groupBy("rating_count").agg(count("*").alias("games"))


def compute_game_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each game's observed ratings with the count and average reported in the catalog."""
    observed = ratings.groupBy("game_id").agg(*rating_aggregates())
    reported_count = col("num_ratings")
    return (
        catalog.join(observed, "game_id", "left")
        .select(
            "game_id", "ratings", "likes", "mean_rating", "num_ratings", "avg_rating"
        )
        .fillna(0, ["ratings", "likes"])
        .withColumn(
            "coverage", when(reported_count > 0, col("ratings") / reported_count)
        )
    )


def compute_game_quartiles(ratings: DataFrame, accuracy: int = 500) -> DataFrame:
    """Compute approximate rating quartiles per rated game, using sketches merged map-side."""
    return ratings.groupBy("game_id").agg(
        count("*").alias("ratings"), *quartiles("rating", accuracy)
    )


def compute_user_stats(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per user and flag those with too few likes for collaborative filtering."""
    stats = ratings.groupBy("username").agg(*rating_aggregates())
    return stats.withColumn("cold_start", col("likes") < COLD_START_LIKES)


def compute_tag_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (family, tag, ratings, raters, mean_rating) for every mechanic and category.

    Counts and sums are pre-aggregated per game to avoid fanning out each rating to its tags. For
    exact rater counts, each user's tags are deduplicated as integer ids before being exploded.
    """
    spark = ratings.sparkSession
    tags, ratings = run_concurrently(
        spark,
        lambda: materialize(explode_catalog_tags(catalog)),
        lambda: materialize(ratings.select("username", "game_id", "rating")),
    )
    distinct_tags = tags.select("family", "tag").distinct()
    vocabulary = materialize(
        distinct_tags.withColumn("tag_id", monotonically_increasing_id())
    )
    tag_lists = materialize(
        lookup_join(tags, vocabulary, ["family", "tag"])
        .groupBy("game_id")
        .agg(collect_list("tag_id").alias("tag_ids"))
    )

    per_game = ratings.groupBy("game_id").agg(
        count("*").alias("n"), F.sum("rating").alias("sum")
    )
    rating_stats = (
        lookup_join(per_game, tag_lists, "game_id")
        .withColumn("tag_id", explode("tag_ids"))
        .groupBy("tag_id")
        .agg(
            F.sum("n").alias("ratings"),
            (F.sum("sum") / F.sum("n")).alias("mean_rating"),
        )
    )
    rater_counts = (
        lookup_join(
            ratings.repartition(task_count(spark), "username"), tag_lists, "game_id"
        )
        .groupBy("username")
        .agg(array_distinct(flatten(collect_list("tag_ids"))).alias("tag_ids"))
        .select(explode("tag_ids").alias("tag_id"))
        .groupBy("tag_id")
        .agg(count("*").alias("raters"))
    )
    return (
        vocabulary.join(rating_stats.join(rater_counts, "tag_id"), "tag_id", "left")
        .fillna(0, ["ratings", "raters"])
        .select("family", "tag", "ratings", "raters", "mean_rating")
    )


def _sparsity_by_scope(scopes: DataFrame) -> DataFrame:
    cell_count = col("users").cast("double") * col("games")
    return (
        scopes.withColumn("total", col("all.reviews"))
        .unpivot("total", ["all", "catalog"], "scope", "size")
        .select("scope", "size.*", "total")
        .withColumn("sparsity", 1 - try_divide("reviews", cell_count))
        .withColumn("share", try_divide("reviews", "total"))
        .drop("total")
    )
