"""Defaults, validation and candidate filtering for recommendation requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from meeplemill.operators.catalog import supports_player_count
from meeplemill.operators.joins import lookup_join

# Defaults for missing request fields, and the allowed values. Ranges are inclusive.
REQUEST_DEFAULTS = {
    "players": 2,
    "max_duration_minutes": 90,
    "mode": "any",
    "top_k": 10,
}
LIKES_RANGE = (1, 50)
PLAYERS_RANGE = (1, 20)
DURATION_RANGE = (15, 600)
MODES = ("cooperative", "competitive", "any")
TOP_K_RANGE = (1, 50)

# Minimum number of likes required for collaborative filtering.
COLD_START_LIKES = 3

UNKNOWN_GAMES = "unknown_games"
FILTER_COLUMNS = ("min_players", "max_players", "playing_time", "is_cooperative")


def check_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply defaults and validate requests, adding ``errors``, ``valid`` and ``invalid_game_ids``.

    ``errors`` lists the invalid fields. Liked games are looked up in the catalog only if all
    fields are valid. A single aggregation collects the unknown ids and deduplicates requests.
    """
    fields = ["request_id", "requested_at", "liked_game_ids", *REQUEST_DEFAULTS]
    checked = (
        requests.select(fields)
        .fillna(REQUEST_DEFAULTS)
        .withColumn("errors", _field_errors())
    )
    lookup_ids = when(size("errors") == 0, col("liked_game_ids"))
    likes = checked.withColumn("game_id", explode_outer(lookup_ids))
    unknown_ids = collect_set(when(isnull("name"), col("game_id")))
    unknown_games_error = when(size("invalid_game_ids") > 0, lit([UNKNOWN_GAMES]))
    return (
        lookup_join(likes, catalog, "game_id", "left", columns=["name"])
        .groupBy(*fields, "errors")
        .agg(sort_array(unknown_ids).alias("invalid_game_ids"))
        .withColumn("errors", unknown_games_error.otherwise(col("errors")))
        .withColumn("valid", size("errors") == 0)
    )


def filter_valid_requests(checked: DataFrame) -> DataFrame:
    """Return the valid requests from the output of ``check_requests``."""
    return checked.filter("valid").select(
        "request_id", "liked_game_ids", *REQUEST_DEFAULTS
    )


def filter_invalid_requests(checked: DataFrame) -> DataFrame:
    """Return the requests rejected by ``check_requests``, with their errors and unknown ids."""
    return checked.filter("NOT valid").drop("valid")


def is_cold_start() -> Column:
    """Check if a request has too few likes, including duplicates, for collaborative filtering."""
    return size("liked_game_ids") < COLD_START_LIKES


def count_daily_outcomes(checked: DataFrame) -> DataFrame:
    """Count checked requests per UTC day, in total and by outcome."""
    is_valid = col("valid")
    has_unknown_games = array_contains("errors", UNKNOWN_GAMES)
    return checked.groupBy(col("requested_at").cast("date").alias("request_day")).agg(
        count("*").alias("requests"),
        count_if(~is_valid & ~has_unknown_games).alias("bad_fields"),
        count_if(has_unknown_games).alias("unknown_games"),
        count_if(is_valid & is_cold_start()).alias("cold_start"),
        count_if(is_valid & ~is_cold_start()).alias("hybrid"),
    )


def explode_liked_games(requests: DataFrame) -> DataFrame:
    """Return one (request_id, game_id) row per distinct liked game in each request."""
    return requests.select(
        "request_id", explode(array_distinct("liked_game_ids")).alias("game_id")
    )


def session_predicates() -> dict[str, Column]:
    """Return filter predicates for joined request-game rows; each includes the previous one."""
    fit_players = supports_player_count(col("players"))
    fit_duration = fit_players & (col("playing_time") <= col("max_duration_minutes"))
    mode = col("mode")
    matches_mode = (mode == "any") | (col("is_cooperative") == (mode == "cooperative"))
    return {
        "fit_players": fit_players,
        "fit_duration": fit_duration,
        "fit_mode": fit_duration & matches_mode,
    }


def count_session_games(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the number of games left after each successive filter: players, duration and mode.

    To avoid joining sessions to individual games, the catalog is pre-aggregated into a lookup
    table keyed by player count and duration in minutes, with at most 20 x 586 rows.
    """
    with_counts = lookup_join(
        sessions,
        _compute_cumulative_counts(catalog),
        ["players", "max_duration_minutes"],
        "left",
    ).fillna(0, ["fit_players", "fit_duration", "cooperative"])
    fit_mode = (
        when(col("mode") == "cooperative", col("cooperative"))
        .when(col("mode") == "competitive", col("fit_duration") - col("cooperative"))
        .otherwise(col("fit_duration"))
    )
    return with_counts.withColumn("fit_mode", fit_mode).drop("cooperative")


def find_liked_in_session(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (request_id, game_id) for the liked games that pass each request's filters."""
    likes = requests.withColumn("game_id", explode(array_distinct("liked_game_ids")))
    with_games = lookup_join(likes, catalog, "game_id", columns=FILTER_COLUMNS)
    return with_games.filter(session_predicates()["fit_mode"]).select(
        "request_id", "game_id"
    )


def count_candidates(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run ``count_session_games`` and add a ``candidates`` count that excludes liked games."""
    liked_counts = (
        find_liked_in_session(requests, catalog).groupBy("request_id").count()
    )
    candidates = col("fit_mode") - coalesce("count", lit(0))
    return (
        count_session_games(requests, catalog)
        .join(liked_counts, "request_id", "left")
        .select(
            "request_id",
            "fit_players",
            "fit_duration",
            "fit_mode",
            candidates.alias("candidates"),
        )
    )


def _field_errors() -> Column:
    like_count = array_size("liked_game_ids")
    checks = {
        "liked_game_ids": like_count.between(*LIKES_RANGE)
        & (array_size(array_compact("liked_game_ids")) == like_count),
        "players": col("players").between(*PLAYERS_RANGE),
        "max_duration_minutes": col("max_duration_minutes").between(*DURATION_RANGE),
        "mode": col("mode").isin(*MODES),
        "top_k": col("top_k").between(*TOP_K_RANGE),
    }
    errors = [
        when(~is_valid.eqNullSafe(True), field) for field, is_valid in checks.items()
    ]
    return array_compact(array(errors))


def _compute_cumulative_counts(catalog: DataFrame) -> DataFrame:
    """Count games per player count and maximum duration, using running sums over playing time."""
    min_duration, max_duration = DURATION_RANGE
    time = col("playing_time")
    # Games over the maximum duration go in an overflow bucket, counted only in fit_players.
    minute = when(time <= max_duration, greatest(time, lit(min_duration))).otherwise(
        max_duration + 1
    )
    bucket_counts = (
        catalog.filter("min_players <= max_players")
        .withColumn("players", explode(sequence("min_players", "max_players")))
        .groupBy("players", minute.alias("minute"))
        .agg(count("*").alias("games"), count_if("is_cooperative").alias("cooperative"))
    )
    grid = catalog.sparkSession.range(min_duration, max_duration + 1, 1, 1).select(
        explode(sequence(*map(lit, PLAYERS_RANGE))).alias("players"),
        col("id").cast("int").alias("minute"),
    )
    players_window = Window.partitionBy("players")
    cumulative_window = players_window.orderBy("minute")
    return (
        bucket_counts.unionByName(grid, allowMissingColumns=True)
        .select(
            "players",
            when(isnull("games"), col("minute")).alias("max_duration_minutes"),
            F.sum("games").over(players_window).alias("fit_players"),
            F.sum("games").over(cumulative_window).alias("fit_duration"),
            F.sum("cooperative").over(cumulative_window).alias("cooperative"),
        )
        .filter(isnotnull("max_duration_minutes"))
    )
