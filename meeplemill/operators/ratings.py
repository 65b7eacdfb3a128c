"""Clean and deduplicate raw reviews into one rating per user and game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, min_by, when, xxhash64

from meeplemill.functions.hashing import DEFAULT_SEED, portable_hash
from meeplemill.functions.numbers import evaluate_once, parse_double, parse_integer
from meeplemill.operators.joins import lookup_join

RATING_SCALE = 10.0
LIKE_THRESHOLD = 7.0

STORED_RATING_COLUMNS = ("user_id", "game_id", "rating", "implicit_strength")


def review_game_id() -> Column:
    """Parse a raw review's game id, returning null if it is missing or invalid."""
    return parse_integer("id", "bigint")


def user_id() -> Column:
    """Hash the exact username to a stable 64-bit id."""
    return xxhash64("username")


def is_like(threshold: float = LIKE_THRESHOLD) -> Column:
    """Check whether a cleaned rating meets the threshold for a like."""
    return col("rating") >= threshold


def parse_valid_reviews(reviews_raw: DataFrame) -> DataFrame:
    """Parse reviews into (review_id, username, game_id, rating), dropping incomplete rows."""
    numeric_columns = review_game_id().alias("game_id"), parse_double("rating").alias(
        "rating"
    )
    return (
        reviews_raw.filter(col("username") != "")
        .select("review_id", "username", evaluate_once(*numeric_columns))
        .filter("game_id IS NOT NULL AND rating IS NOT NULL")
    )


def filter_to_catalog(df: DataFrame, games: DataFrame) -> DataFrame:
    """Keep rows whose ``game_id`` is in ``games``. Duplicate catalog ids do not cause fan-out."""
    return lookup_join(df, games, "game_id", "left_semi", columns=()).select(df.columns)


def deduplicate_ratings(reviews: DataFrame) -> DataFrame:
    """Return the earliest rating for each user and game, by ``review_id``.

    The shuffle uses the composite key with map-side aggregation, so popular games, active users
    and duplicate deliveries do not cause partition skew.
    """
    return reviews.groupBy("username", "game_id").agg(
        min_by("rating", "review_id").alias("rating")
    )


def with_strength(ratings: DataFrame, *, binary: bool = False) -> DataFrame:
    """Add ``implicit_strength``: ``rating / RATING_SCALE``, or a 1/0 like flag if ``binary``."""
    strength = is_like().cast("double") if binary else col("rating") / RATING_SCALE
    return ratings.withColumn("implicit_strength", strength)


def clean_ratings(
    reviews_raw: DataFrame, games: DataFrame, *, binary: bool = False
) -> DataFrame:
    """Return ``username`` and ``STORED_RATING_COLUMNS`` for each user and rated catalog game.

    ``reviews_raw`` may be a streaming DataFrame, in which case the query runs in update mode.
    """
    ratings = deduplicate_ratings(
        filter_to_catalog(parse_valid_reviews(reviews_raw), games)
    )
    enriched = with_strength(ratings, binary=binary).withColumn("user_id", user_id())
    return enriched.select("username", *STORED_RATING_COLUMNS)


def build_user_lookup(df: DataFrame) -> DataFrame:
    """Build a (user_id, username) lookup that maps stored ratings back to non-empty usernames."""
    usernames = df.filter(col("username") != "").select("username").distinct()
    return usernames.select(user_id().alias("user_id"), "username")


def join_with_catalog(reviews_raw: DataFrame, games: DataFrame) -> DataFrame:
    """Inner join raw reviews to the catalog on the parsed ``game_id``, with one row per match."""
    reviews = reviews_raw.withColumn("game_id", review_game_id())
    return lookup_join(reviews, games, "game_id", columns=())


def with_holdout_split(
    ratings: DataFrame, seed: int = DEFAULT_SEED, num_folds: int = 5
) -> DataFrame:
    """Add ``side``: 'test' for about ``1 / num_folds`` of the ratings, and 'train' for the rest.

    The split hashes the seed, username and game id, so it is independent of row order,
    partitioning and newly added ratings.
    """
    split_key = concat_ws(
        ":", lit(str(seed)), "username", col("game_id").cast("string")
    )
    is_test = portable_hash(split_key) % num_folds == 0
    return ratings.withColumn("side", when(is_test, "test").otherwise("train"))
