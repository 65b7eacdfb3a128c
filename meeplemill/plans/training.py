"""Jobs that train the collaborative filtering model and evaluate and tune recommenders."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc_nulls_last, xxhash64

from meeplemill.operators import evaluation
from meeplemill.operators.als import DEFAULT_SETTINGS, AlsModel, AlsSettings, AlsTrainer
from meeplemill.operators.evaluation import Holdout, precision_by, precision_figures
from meeplemill.operators.profiling import union_with_label
from meeplemill.operators.ratings import with_holdout_split, with_strength
from meeplemill.operators.recommend import DEFAULT_WEIGHTS, HybridWeights, Recommender
from meeplemill.operators.requests import COLD_START_LIKES
from meeplemill.plans import preparation, serving
from meeplemill.plans.inputs import (
    SAVED_SETTINGS,
    encode_catalog,
    load_catalog,
    load_encoded_games,
    load_ratings,
    load_saved_factors,
)
from meeplemill.session import run_concurrently
from meeplemill.sources import artifacts, files
from meeplemill.sources.artifacts import Run
from meeplemill.sources.exports import read_export, write_export
from meeplemill.sources.model_store import ModelStore
from meeplemill.sources.tables import read_table, create_report_table
from meeplemill.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

STRENGTHS = ("scaled", "binary")
ALS_WEIGHTS = tuple(
    Decimal(weight) for weight in ("0.0", "0.2", "0.4", "0.6", "0.8", "1.0")
)

# Ordered for tie-breaking: prefer fewer factors, then stronger regularization.
SEARCH_GRID = tuple(
    AlsSettings(factors=factors, regularization=regularization)
    for factors in (10, 50)
    for regularization in (0.1, 0.01)
)

_TRAINING_REPORT_SCHEMA = """
    train_rows bigint, test_rows bigint, users bigint, games bigint, scored_rows bigint,
    item_factor_rows bigint, content_vector_rows bigint, feature_count int, rmse double,
    precision_at_10 double"""
_PROMOTION_REPORT_SCHEMA = """
    step int, versions int, production_version int, strength string, positive_ratings bigint,
    item_factor_rows bigint, rmse double, logged_rmse double, precision_at_10 double"""
_SEARCH_REPORT_SCHEMA = """
    factors int, regularization decimal(3,2), scored_rows bigint, users bigint, rmse double,
    precision_at_10 double, best boolean"""
_TUNING_REPORT_SCHEMA = """
    als_weight decimal(2,1), users bigint, hits bigint, precision_at_10 double, best boolean"""


def train(
    spark: SparkSession,
    clean_dir: str,
    model_dir: str,
    settings: AlsSettings = DEFAULT_SETTINGS,
    weights: HybridWeights = DEFAULT_WEIGHTS,
    *,
    strength: str = STRENGTHS[0],
    promote: bool = False,
) -> DataFrame:
    """Train a model on the ``preprocess`` output tables, evaluate it and save it as a new version.

    The production version changes only if ``promote`` is set. Returns one row with the dataset
    sizes, saved artifact sizes and holdout metrics.
    """
    ratings, users, catalog = (
        read_export(spark, clean_dir, name)
        for name in (
            preparation.RATINGS_TABLE,
            preparation.USERS_TABLE,
            preparation.CATALOG_TABLE,
        )
    )
    holdout = Holdout(
        with_strength(ratings.join(users, "user_id"), binary=strength == "binary")
    )
    store = ModelStore(spark, model_dir)
    version, report = _train_version(
        store, holdout, catalog, settings, weights, strength
    )
    if promote:
        store.promote(version)
    return report


def fit_with_checkpoints(
    ratings: DataFrame, folder: str, settings: AlsSettings
) -> list[float]:
    """Fit a model, checkpointing the game factors after every iteration, and return the losses.

    Only the game factors need saving, since each iteration derives the user factors from them.
    A run with the same ratings and settings resumes from the latest checkpoint in ``folder``.
    """
    spark = ratings.sparkSession
    checksum = bit_xor(xxhash64("username", "game_id", "implicit_strength"))
    run_key = asdict(settings) | {
        "iterations": None,
        "ratings": ratings.agg(checksum).first()[0],
    }
    run_dir = f"{folder}/run-{files.digest(run_key)}"

    losses = []
    while files.exists(
        spark, progress_path := f"{run_dir}/iteration_{len(losses) + 1}.json"
    ):
        losses.append(files.read_json(spark, progress_path)["loss"])
    if len(losses) >= settings.iterations:
        return losses[: settings.iterations]

    initial_factors = (
        read_export(spark, run_dir, f"iteration_{len(losses)}") if losses else None
    )
    for iteration in AlsTrainer(ratings).iterate(
        settings, initial_factors, first=len(losses) + 1
    ):
        name = f"iteration_{iteration.number}"
        write_export(iteration.after.table, run_dir, name)
        files.publish_json(spark, f"{run_dir}/{name}.json", {"loss": iteration.loss})
        log.info("Iteration %d ended with loss %.6g", iteration.number, iteration.loss)
        losses.append(iteration.loss)
    return losses


def train_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean the raw tables, then train, evaluate and save the recommender as a new version."""
    store = ModelStore(spark, resolve_output_folder(spark, output_dir))
    holdout = Holdout(load_ratings(spark, data_dir))
    catalog = load_catalog(spark, data_dir)
    return _train_version(
        store, holdout, catalog, settings, DEFAULT_WEIGHTS, STRENGTHS[0]
    )[1]


def promote_model_versions(
    spark: SparkSession, data_dir: str, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate a release in a new model store, reporting production metrics after each step.

    The four steps are: train and promote a model on scaled strengths, train one on binary
    strengths, promote it, and roll back. The production model is reloaded and evaluated each time.
    """
    store = ModelStore(spark, resolve_output_folder(spark))
    catalog = load_catalog(spark, data_dir)
    holdout = Holdout(load_ratings(spark, data_dir))

    def train_with_strength(strength: str) -> int:
        reweighted = holdout.with_strength(binary=strength == "binary")
        return _train_version(
            store, reweighted, catalog, settings, DEFAULT_WEIGHTS, strength
        )[0]

    steps = (
        lambda: store.promote(train_with_strength("scaled")),
        lambda: train_with_strength("binary"),
        lambda: store.promote(store.versions()[-1]),
        store.roll_back,
    )
    rows = []
    for step_number, step in enumerate(steps, start=1):
        step()
        rows.append((step_number, *_get_production_metrics(spark, store, holdout)))
    return create_report_table(spark, rows, _PROMOTION_REPORT_SCHEMA)


def hybrid_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model, then serve all recommendation requests from the saved artifacts."""
    folder = resolve_output_folder(spark, output_dir)
    (_, model), (games, space) = run_concurrently(
        spark,
        lambda: _fit_on_train_split(spark, data_dir, settings),
        lambda: encode_catalog(load_catalog(spark, data_dir)),
    )
    version_dir = serving.store_version(
        folder, games, space, model.games.table, model.settings
    )
    requests = read_table(spark, data_dir, "recommend_requests")
    return serving.recommend(
        artifacts.load_recommender(spark, version_dir), requests, folder
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned rating to train or test using a deterministic 80/20 split."""
    return with_holdout_split(
        load_ratings(spark, data_dir).select("username", "game_id", "rating")
    )


def als_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit ALS on the training split, save the game factors and return the user and game factors."""
    _, model = _fit_on_train_split(spark, data_dir, settings)
    write_export(
        model.games.table,
        resolve_output_folder(spark, output_dir),
        artifacts.ITEM_FACTORS,
    )
    factors = {
        "user": model.users.selectExpr("username AS entity", "taste AS factor"),
        "game": model.games.table.selectExpr("string(game_id) AS entity", "factor"),
    }
    return union_with_label("kind", factors)


def als_loss_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the loss per iteration and the baseline loss for all-zero factors.

    An interrupted run resumes from its latest checkpoint.
    """
    ratings = _load_train_split(spark, data_dir)
    strength = col("implicit_strength")
    zero_loss = ratings.filter(strength > 0).agg(F.sum(1 + strength)).first()[0] or 0.0
    losses = fit_with_checkpoints(
        ratings, resolve_output_folder(spark, output_dir), settings
    )
    rows = [
        (iteration, loss, zero_loss) for iteration, loss in enumerate(losses, start=1)
    ]
    return create_report_table(
        spark, rows, "iteration int, loss double, zero_loss double"
    )


def als_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain from the saved game factors, write the new ones separately and return the losses."""
    trainer = AlsTrainer(_load_train_split(spark, data_dir))
    saved_factors = load_saved_factors(spark, data_dir)
    iterations = list(trainer.iterate(SAVED_SETTINGS, saved_factors))
    final_factors = iterations[-1].after.table
    write_export(
        final_factors, resolve_output_folder(spark, output_dir), artifacts.ITEM_FACTORS
    )
    rows = [(iteration.number, iteration.loss) for iteration in iterations]
    return create_report_table(spark, rows, "iteration int, loss double")


def als_predict(
    spark: SparkSession, data_dir: str, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict a preference for each held-out rating whose user and game were seen in training."""
    holdout, model = _fit_on_train_split(spark, data_dir, settings)
    return model.predict(holdout.test.select("username", "game_id", "rating"))


def als_recommend_users(
    spark: SparkSession, data_dir: str, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten ALS recommendations for each user in the training split."""
    holdout, model = _fit_on_train_split(spark, data_dir, settings)
    recommendations = evaluation.model_lists(model, holdout.users())
    return recommendations.select("username", "rank", "game_id", "score")


def eval_rmse(
    spark: SparkSession, data_dir: str, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute holdout RMSE on the rating scale for the model and a zero-prediction baseline."""
    holdout, model = _fit_on_train_split(spark, data_dir, settings)
    return holdout.rating_error(model)


def eval_precision_at_10(
    spark: SparkSession, data_dir: str, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the model's precision@10 against users' liked games in the holdout set."""
    holdout, model = _fit_on_train_split(spark, data_dir, settings)
    return holdout.model_precision(model, holdout.evaluated_users())


def eval_popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision of recommending the top-rated or most-rated games to every user."""
    holdout = Holdout(load_ratings(spark, data_dir))
    counts = holdout.train.groupBy("game_id").count()
    catalog = load_catalog(spark, data_dir).select("game_id", "bayes_average")
    users, games = run_concurrently(
        spark,
        holdout.evaluated_users,
        lambda: materialize(catalog.join(counts, "game_id", "left")),
    )

    def evaluate(sort_col: str) -> DataFrame:
        hits = evaluation.fixed_list_hits(
            users, games, [desc_nulls_last(sort_col), "game_id"]
        )
        return hits.agg(*precision_figures())

    baselines = {
        "bayes_average": evaluate("bayes_average"),
        "most_rated": evaluate("count"),
    }
    return union_with_label("ranker", baselines)


def eval_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cold-start blend's precision separately for users with one and two likes."""
    holdout, recommender = run_concurrently(
        spark,
        lambda: Holdout(load_ratings(spark, data_dir)),
        lambda: Recommender(load_encoded_games(spark, data_dir)),
    )
    like_counts = range(1, COLD_START_LIKES)
    users = holdout.evaluated_users(col("train_likes").isin(*like_counts))
    hits = holdout.blend_hits(recommender, users, recommender.weights.cold)
    metrics = precision_by(hits, "train_likes", like_counts)
    return metrics.withColumnRenamed("train_likes", "like_count")


def weight_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate hybrid blend weights on the holdout set, logging each combination as a run.

    Component scores are computed once per user and reused across all weight combinations.
    """
    (holdout, model), games = run_concurrently(
        spark,
        lambda: _fit_on_train_split(spark, data_dir, settings),
        lambda: load_encoded_games(spark, data_dir),
    )
    users = holdout.evaluated_users(col("train_likes") >= COLD_START_LIKES)
    blends = [
        HybridWeights(float(weight), float(1 - weight)).warm for weight in ALS_WEIGHTS
    ]
    hits = holdout.blend_hits(Recommender(games, model.games), users, *blends)
    metrics = precision_by(hits, "blend", range(len(blends))).toArrow()
    results = metrics.sort_by("blend").drop_columns("blend").to_pylist()

    runs = [
        Run(asdict(model.settings) | blend, result)
        for blend, result in zip(blends, results)
    ]
    artifacts.log_runs(
        spark, resolve_output_folder(spark, output_dir), "weight_tuning", runs
    )
    best = max(results, key=lambda result: result["hits"])
    rows = [
        (w, *result.values(), result is best) for w, result in zip(ALS_WEIGHTS, results)
    ]
    return create_report_table(spark, rows, _TUNING_REPORT_SCHEMA)


def als_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[AlsSettings] = SEARCH_GRID,
) -> DataFrame:
    """Grid search ALS rank and regularization, log each run and save the top model by precision."""
    folder = resolve_output_folder(spark, output_dir)
    holdout = Holdout(load_ratings(spark, data_dir))
    trainer, users = run_concurrently(
        spark, lambda: AlsTrainer(holdout.train), holdout.evaluated_users
    )

    def run_trial(settings: AlsSettings) -> tuple[AlsModel, dict]:
        model = trainer.fit(settings).materialized()
        return model, holdout.model_metrics(model, users)

    trials = run_concurrently(
        spark, *(partial(run_trial, settings) for settings in grid)
    )
    runs = [Run(asdict(model.settings), metrics) for model, metrics in trials]
    (best_model, _), best_run = max(
        zip(trials, runs), key=lambda pair: pair[1].metrics["hits"]
    )
    artifacts.save_model(
        best_model, ModelStore(spark, folder).folder_of_run(best_run.run_id)
    )
    artifacts.log_runs(spark, folder, "als_parameter_search", runs)
    rows = [
        (
            model.settings.factors,
            Decimal(str(model.settings.regularization)),
            *(
                metrics[name]
                for name in ("scored_rows", "users", "rmse", "precision_at_10")
            ),
            model is best_model,
        )
        for model, metrics in trials
    ]
    return create_report_table(spark, rows, _SEARCH_REPORT_SCHEMA)


def _train_version(
    store: ModelStore,
    holdout: Holdout,
    catalog: DataFrame,
    settings: AlsSettings,
    weights: HybridWeights,
    strength: str,
) -> tuple[int, DataFrame]:
    """Fit, evaluate and save a model, returning its version and the training report."""
    spark, (run_id, folder) = catalog.sparkSession, store.begin_run()
    model, (games, space), users, train_sizes = run_concurrently(
        spark,
        lambda: AlsTrainer(holdout.train).fit(settings).materialized(),
        lambda: encode_catalog(catalog),
        holdout.evaluated_users,
        holdout.train_sizes,
    )

    def save_and_read_back() -> tuple[int, int, int]:
        artifacts.save_recommender(
            folder, games, space, model.games.table, settings, weights
        )
        return (
            read_export(spark, folder, artifacts.ITEM_FACTORS).count(),
            read_export(spark, folder, artifacts.CONTENT_VECTORS).count(),
            artifacts.load_feature_space(spark, folder).length,
        )

    metrics, artifact_sizes, _ = run_concurrently(
        spark,
        lambda: holdout.model_metrics(model, users) | train_sizes,
        save_and_read_back,
        lambda: write_export(model.users, folder, artifacts.USER_FACTORS),
    )
    parameters = asdict(settings) | {
        f"{name}_weight": w for name, w in asdict(weights).items()
    }
    version = store.finish_run(
        run_id, "train", parameters | {"strength": strength}, metrics
    )
    log.info("Stored run %s as version %d", run_id, version)
    count_keys = "train_rows", "test_rows", "train_users", "train_games", "scored_rows"
    row = (
        *map(metrics.get, count_keys),
        *artifact_sizes,
        metrics["rmse"],
        metrics["precision_at_10"],
    )
    return version, create_report_table(spark, [row], _TRAINING_REPORT_SCHEMA)


def _get_production_metrics(
    spark: SparkSession, store: ModelStore, holdout: Holdout
) -> tuple:
    version = store.production_version()
    run = store.logged_run(version)
    model = artifacts.load_model(spark, store.folder_of(version))
    return (
        len(store.versions()),
        version,
        run.parameters["strength"],
        int(run.metrics["positive_ratings"]),
        model.games.table.count(),
        holdout.rating_error(model).first().rmse,
        run.metrics["rmse"],
        run.metrics["precision_at_10"],
    )


def _load_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return Holdout(load_ratings(spark, data_dir)).train


def _fit_on_train_split(
    spark: SparkSession, data_dir: str, settings: AlsSettings
) -> tuple[Holdout, AlsModel]:
    holdout = Holdout(load_ratings(spark, data_dir))
    return holdout, AlsTrainer(holdout.train).fit(settings)
