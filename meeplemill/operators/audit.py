"""Audit the rows dropped during cleaning and check that enough data remains for training."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    isnotnull,
    isnull,
    lit,
    when,
)

from meeplemill.functions.numbers import parse_double
from meeplemill.operators.catalog import (
    DEFAULT_RULES,
    CatalogRules,
    game_outcome,
    supports_player_count,
)
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.ratings import review_game_id


class ExportTooSmallError(RuntimeError):
    """Raised when the exported tables fail at least one size check."""


@dataclass(frozen=True)
class ExportMinimums:
    """Minimum counts required to pass the size checks."""

    games: int = 20_000
    two_player_games: int = 1
    ratings: int = 1
    rated_games: int = 1_001


DEFAULT_MINIMUMS = ExportMinimums()


def find_dropped_games(
    games_raw: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw catalog rows dropped by cleaning, with their ``outcome`` and ``copies``."""
    labelled = games_raw.withColumns({"outcome": game_outcome(rules), "copies": lit(1)})
    return labelled.filter(col("outcome") != "kept")


def find_dropped_reviews(reviews_raw: DataFrame, games: DataFrame) -> DataFrame:
    """Return the raw reviews dropped by cleaning, with their ``outcome``.

    Identical rows appear once, with the number dropped in ``copies``. Duplicates are found by
    aggregating and joining back, because a window would send all rows of a skewed key to one task.
    """
    known_games = games.select("game_id", lit(True).alias("known")).distinct()
    keyed = reviews_raw.withColumn("game_id", review_game_id())
    labelled = lookup_join(keyed, known_games, "game_id", "left").withColumn(
        "fault",
        when(coalesce("username", lit("")) == "", "no_user")
        .when(isnull("game_id"), "bad_id")
        .when(parse_double("rating").isNull(), "bad_rating")
        .when(isnull("known"), "unknown_game"),
    )
    duplicate_keys = (
        labelled.filter(isnull("fault"))
        .groupBy("username", "game_id")
        .agg(F.min("review_id").alias("survivor"), count("*").alias("reviews"))
        .filter(col("reviews") > 1)
    )
    is_retained = col("review_id").eqNullSafe(col("survivor")).cast("int")
    return (
        lookup_join(labelled, duplicate_keys, ["username", "game_id"], "left")
        .filter(isnotnull("fault") | isnotnull("survivor"))
        .groupBy(
            *reviews_raw.columns, coalesce("fault", lit("duplicate")).alias("outcome")
        )
        .agg((count("*") - F.max(is_retained)).alias("copies"))
        .filter(col("copies") > 0)
    )


def count_outcomes(raw_df: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Return (outcome, row_count) for one table, counting rows that were not dropped as 'kept'."""
    signed_counts = (
        dropped_df.select("outcome", "copies")
        .union(dropped_df.select(lit("kept"), -col("copies")))
        .union(raw_df.select(lit("kept"), count("*")))
    )
    return (
        signed_counts.groupBy("outcome")
        .agg(F.sum("copies").alias("row_count"))
        .filter("row_count > 0")
    )


def check_export_sizes(
    games: DataFrame, ratings: DataFrame, minimums: ExportMinimums = DEFAULT_MINIMUMS
) -> DataFrame:
    """Return (check_name, observed, minimum, passed) per size check, scanning each table once."""
    metrics = [
        games.agg(
            count("*").alias("games"),
            count_if(supports_player_count(2)).alias("two_player_games"),
        ),
        ratings.agg(
            count("*").alias("ratings"), count_distinct("game_id").alias("rated_games")
        ),
    ]
    game_metrics, rating_metrics = (
        df.unpivot([], None, "check_name", "observed") for df in metrics
    )
    minimum_by_check = create_map(
        *(lit(part) for item in asdict(minimums).items() for part in item)
    )
    minimum = minimum_by_check[col("check_name")].cast("bigint")
    return game_metrics.union(rating_metrics).withColumns(
        {"minimum": minimum, "passed": col("observed") >= minimum}
    )


def missed_checks(checks: DataFrame) -> list[str]:
    """Return a message for each failed check in the output of ``check_export_sizes``."""
    return [
        f"{check.check_name}: found {check.observed}, need {check.minimum}"
        for check in checks.collect()
        if not check.passed
    ]
