"""Popularity-only ranking, with candidates computed once per combination of filters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    nth_value,
    row_number,
    sequence,
    try_divide,
    when,
)

from meeplemill.functions.scoring import SESSION_COLUMNS
from meeplemill.functions.selection import SCORE_DECIMALS
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.requests import LIKES_RANGE, TOP_K_RANGE, session_predicates
from meeplemill.operators.top_k import top_per_group


def rank_by_popularity(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (request_id, rank, game_id, popularity) for each valid request's top candidates.

    Popularity is the Bayes average min-max scaled over the request's candidates, or 0 if null.
    """
    shortlists = _build_shortlists(
        requests.select(*SESSION_COLUMNS).distinct(), catalog
    )
    candidates = lookup_join(requests, shortlists, SESSION_COLUMNS)
    request_window = Window.partitionBy("request_id")
    half_avg = col("half")
    low = F.min(half_avg).over(request_window)
    high = F.max(half_avg).over(request_window)
    scaled = try_divide(half_avg - low, high - low)
    popularity = when(half_avg.isNull(), 0.0).otherwise(coalesce(scaled, lit(0.5)))
    scored = candidates.filter("NOT array_contains(liked_game_ids, game_id)").select(
        "request_id", "top_k", "game_id", popularity.alias("popularity")
    )
    order_by = [F.round("popularity", SCORE_DECIMALS).desc(), "game_id"]
    ranked = top_per_group(scored, ["request_id"], order_by, TOP_K_RANGE[1]).filter(
        "rank <= top_k"
    )
    return ranked.select("request_id", "rank", "game_id", "popularity")


def _build_shortlists(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Select each session's games that could rank in the top k or last after any exclusions.

    ``half`` is the Bayes average divided by 2, so subtracting extreme values cannot overflow.
    """
    games_by_player_count = catalog.filter("min_players <= max_players").withColumns(
        {
            "players": explode(sequence("min_players", "max_players")),
            "half": col("bayes_average") / 2,
            "is_unrated": isnull("bayes_average"),
        }
    )
    rank_cutoff = LIKES_RANGE[1] + TOP_K_RANGE[1]
    half_avg = col("half")
    window = Window.partitionBy(*SESSION_COLUMNS, "is_unrated").orderBy(
        half_avg.desc(), "game_id"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A game just below the cutoff can round to the same score and win the tie-break on game id.
    score_range = F.max(half_avg).over(full_window) - F.min(half_avg).over(full_window)
    tolerance = 2 * 10.0**-SCORE_DECIMALS * score_range
    row_num = row_number().over(window)
    is_needed = (
        (row_num <= rank_cutoff)
        | (half_avg >= nth_value(half_avg, rank_cutoff).over(full_window) - tolerance)
        | (row_num >= count("*").over(full_window) - LIKES_RANGE[1])
    )
    return (
        lookup_join(games_by_player_count, sessions, "players")
        .filter(session_predicates()["fit_mode"])
        .select(*SESSION_COLUMNS, "game_id", "half", is_needed.alias("is_needed"))
        .filter("is_needed")
    )
