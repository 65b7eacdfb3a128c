"""Hybrid recommender that blends content similarity with ALS or popularity scores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    format_string,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from meeplemill.functions.scoring import BlendWeights, GameBlock
from meeplemill.operators.als import DEFAULT_SETTINGS, GameFactors, fold_in
from meeplemill.operators.features import build_mean_profiles
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.ranking import GameRanker
from meeplemill.operators.requests import is_cold_start, explode_liked_games
from meeplemill.workspace import materialize

CONTENT_ONLY = {"content_score": 1.0}
# Catalog columns that the duration filter can use; the first is the default.
DURATIONS = ("playing_time", "max_play_time")
SHARED_MECHANICS_REASON = "Similar mechanics to liked games"

COLD_START_COLUMNS = (
    "request_id",
    "rank",
    "game_id",
    "name",
    "score",
    "content_score",
    "popularity",
)
ANSWER_COLUMNS = (
    "request_id",
    "rank",
    "game_id",
    "name",
    "score",
    "als_score",
    "content_score",
    "playing_time",
    "bayes_average",
    "cold_start",
    "reason",
)


@dataclass(frozen=True)
class HybridWeights:
    """Score component weights for warm-start and cold-start requests."""

    als: float = 0.6
    content: float = 0.4
    cold_content: float = 0.7
    cold_popularity: float = 0.3

    @property
    def warm(self) -> BlendWeights:
        """Blend weights for requests with enough likes for collaborative filtering."""
        return {"als_score": self.als, "content_score": self.content}

    @property
    def cold(self) -> BlendWeights:
        """Blend weights for cold-start requests."""
        return {"content_score": self.cold_content, "popularity": self.cold_popularity}


DEFAULT_WEIGHTS = HybridWeights()


class Recommender:
    """Batch recommender that prepares its scoring data once and reuses it across calls.

    ``games`` is the serving catalog with ``mechanics`` and content vectors. Without ``factors``,
    only blends of content and popularity are available.
    """

    def __init__(
        self,
        games: DataFrame,
        factors: GameFactors | None = None,
        *,
        weights: HybridWeights = DEFAULT_WEIGHTS,
        regularization: float = DEFAULT_SETTINGS.regularization,
        duration: str = DURATIONS[0],
        block_type: type[GameBlock] = GameBlock,
    ):
        self.games = materialize(games)
        self.weights = weights
        self._factors = factors
        self._regularization = regularization
        game_features = (
            self.games if factors is None else factors.join_to(self.games, "left")
        )
        if duration != DURATIONS[0]:
            game_features = game_features.withColumn(DURATIONS[0], col(duration))
        self._ranker = GameRanker(game_features, block_type)

    def rank(
        self, queries: DataFrame, likes: DataFrame, key: str, *blends: BlendWeights
    ) -> DataFrame:
        """Profile each query from its distinct (key, game_id) likes and run ``GameRanker.rank``."""
        likes = materialize(likes)
        queries = queries.join(build_mean_profiles(likes, self.games, key), key, "left")
        if "als_score" in blends[0]:
            user_factors = fold_in_likes(
                likes, self._factors, key, self._regularization
            )
            queries = queries.join(user_factors, key, "left")
        return self._ranker.rank(queries, key, *blends)

    def rank_requests(self, requests: DataFrame, blend: BlendWeights) -> DataFrame:
        """Return the top games that pass each valid request's filters, excluding liked games."""
        return self.rank(
            to_callers(requests), explode_liked_games(requests), "request_id", blend
        )

    def answer_cold_starts(self, requests: DataFrame) -> DataFrame:
        """Return recommendations (``COLD_START_COLUMNS``) for valid cold-start requests only."""
        ranked = self.rank_requests(requests.filter(is_cold_start()), self.weights.cold)
        return self.with_details(ranked, "name").select(*COLD_START_COLUMNS)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return ``ANSWER_COLUMNS`` for all valid requests, choosing the blend by like count."""
        cold = self.rank_requests(requests.filter(is_cold_start()), self.weights.cold)
        warm = self.rank_requests(requests.filter(~is_cold_start()), self.weights.warm)
        ranked = cold.unionByName(warm, allowMissingColumns=True)
        explained = self.with_reasons(ranked, requests)
        return explained.withColumn("cold_start", isnull("als_score")).select(
            *ANSWER_COLUMNS
        )

    def with_details(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given catalog columns by joining on ``game_id``."""
        return lookup_join(df, self.games, "game_id", columns=columns)

    def with_reasons(self, ranked: DataFrame, requests: DataFrame) -> DataFrame:
        """Add each ranked game's details, its ``shared_mechanics`` and a readable ``reason``."""
        likes = requests.withColumn("game_id", explode("liked_game_ids"))
        liked_mechanics = (
            self.with_details(likes, "mechanics")
            .groupBy("request_id", "players")
            .agg(
                array_distinct(flatten(collect_list("mechanics"))).alias(
                    "liked_mechanics"
                )
            )
        )
        detail_columns = "name", "playing_time", "bayes_average", "mechanics"
        shared_mechanics = sort_array(array_intersect("mechanics", "liked_mechanics"))
        plural_suffix = when(col("players") == 1, "").otherwise("s")
        reason = concat_ws(
            "; ",
            when(size("shared_mechanics") > 0, SHARED_MECHANICS_REASON),
            format_string("fits %d player%s", "players", plural_suffix),
            when(
                col("playing_time") > 0,
                format_string("takes %d minutes", "playing_time"),
            ),
        )
        return (
            self.with_details(
                ranked.join(liked_mechanics, "request_id"), *detail_columns
            )
            .withColumn("shared_mechanics", shared_mechanics)
            .withColumn("reason", reason)
        )


def to_callers(requests: DataFrame) -> DataFrame:
    """Convert valid requests to ``GameRanker`` input, marking liked games as excluded."""
    return requests.withColumnRenamed("liked_game_ids", "excluded")


def fold_in_likes(
    likes: DataFrame,
    factors: GameFactors,
    key: str,
    regularization: float = DEFAULT_SETTINGS.regularization,
) -> DataFrame:
    """Compute ALS factors (key, taste) for unseen users, treating each like as a top rating."""
    return fold_in(
        likes.withColumn("implicit_strength", lit(1.0)), factors, key, regularization
    )


def find_nearest_games(games: DataFrame, limit: int = 10) -> DataFrame:
    """Return (game_id, rank, similar_game_id, similarity) for each game's nearest other games."""
    vectors = materialize(games.select("game_id", "vector"))
    queries = vectors.select(
        col("game_id").alias("seed_id"),
        col("vector").alias("profile"),
        array("game_id").alias("excluded"),
        lit(limit).alias("top_k"),
    )
    return (
        GameRanker(vectors)
        .rank(queries, "seed_id", CONTENT_ONLY)
        .selectExpr(
            "seed_id AS game_id",
            "rank",
            "game_id AS similar_game_id",
            "score AS similarity",
        )
    )
