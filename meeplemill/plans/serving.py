"""Jobs that validate and serve logged recommendation requests."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, size

from meeplemill.functions.scoring import CellBlock
from meeplemill.operators import features, liked_lists
from meeplemill.operators.als import AlsSettings, GameFactors
from meeplemill.operators.catalog import SERVING_COLUMNS
from meeplemill.operators.liked_lists import to_requests, parse_liked_lists
from meeplemill.operators.popularity import rank_by_popularity
from meeplemill.operators.ranking import GameRanker
from meeplemill.operators.recommend import (
    CONTENT_ONLY,
    Recommender,
    to_callers,
    fold_in_likes,
)
from meeplemill.operators.requests import (
    filter_valid_requests,
    count_candidates,
    check_requests,
    is_cold_start,
    explode_liked_games,
    find_liked_in_session,
    filter_invalid_requests,
    count_session_games,
)
from meeplemill.plans.inputs import (
    SAVED_SETTINGS,
    encode_catalog,
    load_catalog,
    load_encoded_games,
    load_saved_factors,
)
from meeplemill.session import run_concurrently
from meeplemill.sources import artifacts
from meeplemill.sources.exports import export, read_export, write_export
from meeplemill.sources.json_files import read_liked_list_files
from meeplemill.sources.model_store import ModelStore
from meeplemill.sources.tables import read_table, create_report_table
from meeplemill.workspace import materialize, resolve_output_folder


def store_version(
    model_dir: str,
    games: DataFrame,
    space: features.FeatureSpace,
    factors: DataFrame,
    settings: AlsSettings,
) -> str:
    """Save an unevaluated model to the model store and return the new version's folder."""
    store = ModelStore(games.sparkSession, model_dir)
    run_id, folder = store.begin_run()
    artifacts.save_recommender(folder, games, space, factors, settings)
    store.finish_run(run_id, "export", asdict(settings), {})
    return folder


def export_saved_model(spark: SparkSession, data_dir: str, model_dir: str) -> str:
    """Call ``store_version`` with the catalog and saved factors from ``data_dir``."""
    games, space = encode_catalog(load_catalog(spark, data_dir))
    factors = load_saved_factors(spark, data_dir)
    return store_version(model_dir, games, space, factors, SAVED_SETTINGS)


def recommend(
    recommender: Recommender, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Serve a batch of requests, writing the recommendations and the rejected requests.

    Invalid requests are quarantined with their validation errors and never fail the batch.
    """
    spark = requests.sparkSession
    checked = materialize(check_requests(requests, recommender.games))
    recommendations, _ = run_concurrently(
        spark,
        lambda: export(
            recommender.answer(filter_valid_requests(checked)),
            output_dir,
            "recommendations",
        ),
        lambda: write_export(
            filter_invalid_requests(checked), output_dir, "rejected_requests"
        ),
    )
    return recommendations


def recommend_profiles(
    recommender: Recommender, profile_dir: str, output_dir: str
) -> DataFrame:
    """Write ten recommendations per liked-list file in a folder, or the reason there are none.

    Each file is processed independently with the default filters. Ids missing from the catalog are
    ignored and reported in the ``profile_files`` table. A malformed file never fails the batch.
    """
    spark = recommender.games.sparkSession
    files = materialize(read_liked_list_files(spark, profile_dir))
    lists = materialize(parse_liked_lists(files))
    requests = materialize(to_requests(lists, recommender.games))
    outcomes = liked_lists.with_outcomes(lists, requests, recommender.answer(requests))
    unknown_likes = liked_lists.find_unknown_likes(lists, recommender.games)
    report = files.drop("body").join(unknown_likes, "list_id", "left")
    recommendations, _ = run_concurrently(
        spark,
        lambda: export(outcomes, output_dir, "profile_recommendations"),
        lambda: write_export(report, output_dir, "profile_files"),
    )
    return recommendations


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied, a validity flag and any validation errors."""
    return _load_checked_requests(spark, data_dir).drop(
        "requested_at", "liked_game_ids", "invalid_game_ids"
    )


def invalid_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the liked game ids missing from the catalog, for each request they invalidate."""
    rejected = _load_checked_requests(spark, data_dir).filter(
        size("invalid_game_ids") > 0
    )
    return rejected.select("request_id", "invalid_game_ids")


def session_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games remaining after each filter and the final candidates, per valid request."""
    return count_candidates(*_load_requests_and_catalog(spark, data_dir))


def session_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid requests and matching games for each filter combination in use."""
    requests, catalog = _load_requests_and_catalog(spark, data_dir)
    sessions = requests.groupBy("players", "max_duration_minutes", "mode")
    return count_session_games(sessions.agg(count("*").alias("requests")), catalog)


def exclude_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that pass a valid request's filters but are excluded as already liked."""
    return find_liked_in_session(*_load_requests_and_catalog(spark, data_dir))


def request_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the mean content vector of each valid request's likes."""
    requests, games = _load_requests_and_games(spark, data_dir)
    return features.compute_profile_entries(
        explode_liked_games(requests), games, "request_id"
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content similarity of each pair of games liked in the same valid request."""
    requests, games = _load_requests_and_games(spark, data_dir)
    return features.with_similarity(features.count_co_liked_pairs(requests), games)


def content_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's top candidates by content similarity to its liked games."""
    requests, games = _load_requests_and_games(spark, data_dir)
    recommender = Recommender(games)
    ranked = recommender.with_details(
        recommender.rank_requests(requests, CONTENT_ONLY), "name"
    )
    return ranked.select("request_id", "rank", "game_id", "name", "content_score")


def content_rank_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``content_rank`` by searching only each request's nearest cells.

    Scores are exact, but a few top candidates may be missed.
    """
    requests, games = _load_requests_and_games(spark, data_dir)
    ranked = Recommender(games, block_type=CellBlock).rank_requests(
        requests, CONTENT_ONLY
    )
    return ranked.select("request_id", "rank", "game_id", "content_score")


def popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's top candidates by Bayesian average, normalized per request."""
    return rank_by_popularity(*_load_requests_and_catalog(spark, data_dir))


def cold_start_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend games by content and popularity for requests with fewer than three likes."""
    requests, games = _load_requests_and_games(spark, data_dir)
    return Recommender(games).answer_cold_starts(requests)


def recommend_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each content recommendation with a reason and the mechanics shared with the likes."""
    requests, games = _load_requests_and_games(spark, data_dir)
    recommender = Recommender(games)
    ranked = recommender.rank_requests(requests, CONTENT_ONLY)
    explained = recommender.with_reasons(ranked, requests)
    return explained.select(
        "request_id", "rank", "game_id", "shared_mechanics", "reason"
    )


def stored_list_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten content recommendations per stored liked-game list, using the default filters."""
    recommender = Recommender(load_encoded_games(spark, data_dir))
    lists = parse_liked_lists(read_table(spark, data_dir, "liked_lists"))
    requests = materialize(to_requests(lists, recommender.games))
    ranked = recommender.rank_requests(requests, CONTENT_ONLY)
    return ranked.selectExpr(
        "request_id AS list_id", "rank", "game_id", "content_score"
    )


def als_score_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ALS scores for unseen users by fold-in, using only the saved game factors."""
    (requests, catalog), factors = run_concurrently(
        spark,
        lambda: _load_requests_and_catalog(spark, data_dir),
        lambda: GameFactors.of(
            load_saved_factors(spark, data_dir), SAVED_SETTINGS.factors
        ),
    )
    warm_requests = requests.filter(~is_cold_start())
    user_factors = fold_in_likes(
        explode_liked_games(warm_requests), factors, "request_id"
    )
    callers = to_callers(warm_requests).join(user_factors, "request_id", "left")
    ranked = GameRanker(factors.join_to(catalog)).rank(
        callers, "request_id", {"raw_score": 1.0}
    )
    return ranked.select("request_id", "rank", "game_id", "raw_score")


def model_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a model from the saved factors, then read back each artifact and count its rows."""
    folder = export_saved_model(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    tables = (
        artifacts.ITEM_FACTORS,
        artifacts.CONTENT_VECTORS,
        artifacts.SERVING_CATALOG,
    )
    counts = {name: read_export(spark, folder, name).count() for name in tables}
    counts["vocabulary"] = artifacts.load_feature_space(spark, folder).tag_count
    return create_report_table(
        spark, counts.items(), "artifact string, row_count bigint"
    )


def hybrid_recommend_saved_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a model from the saved factors and serve all requests using only its artifacts."""
    folder = resolve_output_folder(spark, output_dir)
    recommender = artifacts.load_recommender(
        spark, export_saved_model(spark, data_dir, folder)
    )
    return recommend(
        recommender, read_table(spark, data_dir, "recommend_requests"), folder
    )


def _load_checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "recommend_requests")
    return check_requests(requests, load_catalog(spark, data_dir))


def _load_requests_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalog = materialize(load_catalog(spark, data_dir).select(*SERVING_COLUMNS))
    checked = check_requests(read_table(spark, data_dir, "recommend_requests"), catalog)
    return materialize(filter_valid_requests(checked)), catalog


def _load_requests_and_games(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: materialize(
            filter_valid_requests(_load_checked_requests(spark, data_dir))
        ),
        lambda: load_encoded_games(spark, data_dir),
    )
