"""Command-line interface, run as ``python -m meeplemill COMMAND`` or via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meeplemill.functions.encoders import HASHED_TERMS, sentence_encoder
from meeplemill.operators.als import DEFAULT_SETTINGS, AlsSettings
from meeplemill.operators.audit import (
    DEFAULT_MINIMUMS,
    ExportMinimums,
    ExportTooSmallError,
)
from meeplemill.operators.fingerprints import with_fingerprints
from meeplemill.operators.indexing import RulebookIndex
from meeplemill.operators.pages import read_with_pypdf
from meeplemill.operators.recommend import (
    DEFAULT_WEIGHTS,
    DURATIONS,
    HybridWeights,
    Recommender,
)
from meeplemill.operators.registry import resolve_registry
from meeplemill.plans import (
    cleaning_steps,
    content,
    exploration,
    preparation,
    questions,
    rulebooks,
    serving,
    training,
)
from meeplemill.session import build_session
from meeplemill.sources.artifacts import MissingArtifactError, load_recommender
from meeplemill.sources.exports import export
from meeplemill.sources.folders import read_folder
from meeplemill.sources.json_files import read_log_json, read_registry_json
from meeplemill.sources.model_store import ModelStore
from meeplemill.sources.tables import SCHEMAS
from meeplemill.streaming import requests as request_streams
from meeplemill.streaming import reviews as review_streams
from meeplemill.streaming import rulebooks as rulebook_streams
from meeplemill.streaming.runner import Pace
from meeplemill.workspace import materialize

log = logging.getLogger(__name__)

_JOB_MODULES = (
    preparation,
    cleaning_steps,
    exploration,
    content,
    serving,
    training,
    rulebooks,
    questions,
    review_streams,
    request_streams,
    rulebook_streams,
)


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public jobs that require only ``spark`` and ``data_dir``, keyed by name."""

    def is_job(name: str, function: Callable, module_name: str) -> bool:
        parameters = inspect.signature(function).parameters.values()
        required_params = [
            param.name for param in parameters if param.default is param.empty
        ]
        is_public = function.__module__ == module_name and not name.startswith("_")
        return is_public and required_params == ["spark", "data_dir"]

    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and is_job(name, function, module.__name__)
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "run"
        and options.job.startswith("stream_")
        and not options.output_dir
    ):
        parser.error("a stream needs --output-dir, where it keeps its progress")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in get_table_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (ExportTooSmallError, MissingArtifactError) as error:
        log.error("%s failed: %s", options.command, error)
        return 1
    return 0


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the catalog and review CSV exports into validated Parquet tables and a name lookup."""
    report = preparation.preprocess(
        spark,
        options.raw_dir,
        options.output_dir,
        games_file=options.games_file,
        reviews_file=options.reviews_file,
        minimums=ExportMinimums(
            games=options.min_games, rated_games=options.min_rated_games
        ),
    )
    report.as_table(spark).show()


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and evaluate the recommender on preprocessed tables, and store it as a new version."""
    settings = AlsSettings(options.factors, options.iterations, options.regularization)
    weights = HybridWeights(options.als_weight, 1 - options.als_weight)
    kwargs = {"strength": options.strength, "promote": options.promote}
    training.train(
        spark, options.clean_dir, options.model_dir, settings, weights, **kwargs
    ).show()


def _promote(spark: SparkSession, options: argparse.Namespace) -> None:
    """Promote a stored model version to production."""
    ModelStore(spark, options.model_dir).promote(options.version)


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back to the version that was in production before the latest promotion."""
    log.info(
        "Version %d is in production", ModelStore(spark, options.model_dir).roll_back()
    )


def _recommend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Generate recommendations for a table of requests using the production model."""
    requests_df = _read_log(spark, options.requests, "recommend_requests")
    serving.recommend(
        _load_production_recommender(spark, options), requests_df, options.output_dir
    ).show(truncate=60)


def _profiles(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recommend games for each liked-games file in a directory using the production model."""
    recommender = _load_production_recommender(spark, options)
    serving.recommend_profiles(
        recommender, options.profile_dir, options.output_dir
    ).show()


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the search index from a directory of rulebooks."""
    index, registry_df = _load_index_and_registry(spark, options)
    files_df = with_fingerprints(read_folder(spark, options.rulebook_dir))
    index.update(registry_df, files_df, full=options.full)


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a table of rules questions using the search index, citing sources."""
    index, registry_df = _load_index_and_registry(spark, options)
    questions_df = _read_log(spark, options.questions, "rule_questions")
    answers_df = questions.ask(
        questions_df, index.retriever(registry_df), options.output_dir
    )
    export(answers_df, options.output_dir, "answers").show(truncate=60)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a table job and show its result, also saving it if an output directory is given."""
    job = get_table_jobs()[options.job]
    optional_kwargs = {"output_dir": options.output_dir, "pace": Pace(options.interval)}
    job_kwargs = {
        name: optional_kwargs[name]
        for name in optional_kwargs.keys() & inspect.signature(job).parameters
    }
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.output_dir:
        result_df = export(result_df, f"{options.output_dir}/results", options.job)
    result_df.show(truncate=60)


def _load_production_recommender(
    spark: SparkSession, options: argparse.Namespace
) -> Recommender:
    store = ModelStore(spark, options.model_dir)
    version = store.production_version() if options.version is None else options.version
    return load_recommender(spark, store.folder_of(version), options.duration)


def _load_index_and_registry(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[RulebookIndex, DataFrame]:
    encoder = (
        sentence_encoder(options.sentence_model)
        if options.sentence_model
        else HASHED_TERMS
    )
    entries_df = read_registry_json(spark, options.registry, id_key=options.id_key)
    index = RulebookIndex(spark, options.index_dir, encoder, read_with_pypdf)
    return index, materialize(resolve_registry(entries_df))


def _read_log(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    if path.endswith((".json", ".jsonl")):
        return read_log_json(spark, path, table_name)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meeplemill")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the table jobs that 'run' accepts.")

    def add_command(handler: Callable, *path_flags: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in path_flags:
            subparser.add_argument(flag, required=True)
        return subparser

    preprocess = add_command(_preprocess, "--raw-dir", "--output-dir")
    preprocess.add_argument("--games-file", default=preparation.GAMES_CSV)
    preprocess.add_argument("--reviews-file", default=preparation.REVIEWS_CSV)
    preprocess.add_argument("--min-games", type=int, default=DEFAULT_MINIMUMS.games)
    preprocess.add_argument(
        "--min-rated-games", type=int, default=DEFAULT_MINIMUMS.rated_games
    )

    train = add_command(_train, "--clean-dir", "--model-dir")
    train.add_argument("--factors", type=int, default=DEFAULT_SETTINGS.factors)
    train.add_argument("--iterations", type=int, default=DEFAULT_SETTINGS.iterations)
    train.add_argument(
        "--regularization", type=float, default=DEFAULT_SETTINGS.regularization
    )
    train.add_argument("--als-weight", type=float, default=DEFAULT_WEIGHTS.als)
    train.add_argument(
        "--strength", choices=training.STRENGTHS, default=training.STRENGTHS[0]
    )
    train.add_argument(
        "--promote", action="store_true", help="put the new version into production"
    )
    add_command(_promote, "--model-dir").add_argument(
        "--version", type=int, required=True
    )
    add_command(_rollback, "--model-dir")

    recommend = add_command(_recommend, "--requests", "--model-dir", "--output-dir")
    profiles = add_command(_profiles, "--profile-dir", "--model-dir", "--output-dir")
    for command in (recommend, profiles):
        command.add_argument(
            "--version", type=int, help="a version to use instead of production"
        )
        command.add_argument("--duration", choices=DURATIONS, default=DURATIONS[0])

    index = add_command(_index, "--registry", "--rulebook-dir", "--index-dir")
    index.add_argument(
        "--full", action="store_true", help="embed every file, changed or not"
    )
    ask = add_command(_ask, "--questions", "--registry", "--index-dir", "--output-dir")
    for index_command in (index, ask):
        index_command.add_argument(
            "--id-key", default="game_id", help="the registry's key for game ids"
        )
        index_command.add_argument(
            "--sentence-model", help="folder of an ONNX sentence model"
        )

    run = add_command(_run, "--data-dir")
    run.add_argument("job", choices=get_table_jobs(), metavar="JOB")
    run.add_argument("--output-dir")
    run.add_argument(
        "--interval", help="keep a stream running, with a batch every '1 minute', say"
    )
    return parser
