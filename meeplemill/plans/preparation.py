"""Jobs that preprocess the raw exports into the base tables used by downstream jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json, when

from meeplemill.operators import audit, tags
from meeplemill.operators.audit import (
    DEFAULT_MINIMUMS,
    ExportMinimums,
    ExportTooSmallError,
)
from meeplemill.operators.catalog import (
    FEATURE_COLUMNS,
    SERVING_COLUMNS,
    clean_games,
    build_lookup_entries,
    deduplicate_games,
)
from meeplemill.operators.joins import hash_block_id
from meeplemill.operators.liked_lists import parse_liked_lists
from meeplemill.operators.profiling import union_with_label
from meeplemill.operators.ratings import (
    STORED_RATING_COLUMNS,
    clean_ratings,
    build_user_lookup,
)
from meeplemill.operators.top_k import top_rows
from meeplemill.plans.inputs import (
    load_catalog,
    load_game_ids,
    load_games,
    load_ratings,
)
from meeplemill.session import run_concurrently
from meeplemill.sources.csv_files import read_games_csv, read_reviews_csv
from meeplemill.sources.exports import export, read_export, write_export
from meeplemill.sources.json_files import (
    clear_existing_lookup,
    read_lookup,
    write_lookup,
)
from meeplemill.sources.tables import read_table, create_report_table
from meeplemill.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

GAMES_CSV = "games.csv"
REVIEWS_CSV = "reviews.csv"

GAMES_TABLE = "games_features"
RATINGS_TABLE = "ratings_implicit"
CATALOG_TABLE = "catalog"
USERS_TABLE = "users"

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class PreprocessReport:
    """Row counts read back from each output, and any failed size checks."""

    row_counts: dict[str, int]
    missed_checks: list[str]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one (output_name, row_count, validated) row per output."""
        rows = [
            (name, count, not self.missed_checks)
            for name, count in self.row_counts.items()
        ]
        return create_report_table(
            spark, rows, "output_name string, row_count bigint, validated boolean"
        )


def preprocess(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    *,
    games_file: str = GAMES_CSV,
    reviews_file: str = REVIEWS_CSV,
    minimums: ExportMinimums = DEFAULT_MINIMUMS,
    strict: bool = True,
) -> PreprocessReport:
    """Convert the catalog and review CSV exports into validated Parquet tables and a name lookup.

    Each export may be a single file or a folder of files, and is parsed once. The lookup is written
    only if the tables pass their size checks. Otherwise, the tables are retained for inspection and
    ``ExportTooSmallError`` is raised if ``strict`` is set. Reruns overwrite the outputs, and a
    failed rerun leaves any existing lookup empty.
    """
    games = materialize(clean_games(read_games_csv(spark, f"{raw_dir}/{games_file}")))
    reviews = read_reviews_csv(spark, f"{raw_dir}/{reviews_file}")
    ratings = materialize(clean_ratings(reviews, games))
    clear_existing_lookup(spark, output_dir)
    write_clean_tables(games, ratings, output_dir)

    checks = check_exports(spark, output_dir, minimums, strict=strict)
    observed = {check.check_name: check.observed for check in checks.collect()}
    failed_checks = audit.missed_checks(checks)
    lookup_size = 0
    if not failed_checks:
        write_lookup(build_lookup_entries(games), output_dir)
        lookup_size = read_lookup(spark, output_dir).count()
    row_counts = {GAMES_TABLE: observed["games"], RATINGS_TABLE: observed["ratings"]}
    return PreprocessReport({**row_counts, "game_lookup": lookup_size}, failed_checks)


def write_clean_tables(games: DataFrame, ratings: DataFrame, folder: str) -> None:
    """Write the game and rating tables, plus the catalog and user tables needed for training."""
    run_concurrently(
        games.sparkSession,
        lambda: write_export(games.select(*FEATURE_COLUMNS), folder, GAMES_TABLE),
        lambda: write_export(deduplicate_games(games), folder, CATALOG_TABLE),
        lambda: write_export(
            ratings.select(*STORED_RATING_COLUMNS), folder, RATINGS_TABLE
        ),
        lambda: write_export(build_user_lookup(ratings), folder, USERS_TABLE),
    )


def check_exports(
    spark: SparkSession,
    folder: str,
    minimums: ExportMinimums = DEFAULT_MINIMUMS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read back both exported tables, run the four size checks and log a preview of each table.

    Only the checks scan all ratings. That scan also records an upper bound on the preview's user
    ids, so predicate pushdown lets the preview query skip Parquet pages with only higher ids.
    """
    games, ratings = (
        read_export(spark, folder, name) for name in (GAMES_TABLE, RATINGS_TABLE)
    )
    observation = Observation()
    results = audit.check_export_sizes(
        games, ratings.observe(observation, *_lowest_user_ids()), minimums
    )
    checks = create_report_table(spark, results.collect(), results.schema.toDDL())
    min_user_ids = [
        user_id for user_id in observation.get.values() if user_id is not None
    ]
    if len(min_user_ids) == PREVIEW_ROWS:
        ratings = ratings.filter(
            isnull("user_id") | (col("user_id") <= max(min_user_ids))
        )
    for preview in _first_rows(games, ratings).collect():
        log.info("%s: %s", preview.table_name, preview.row)
    if strict and (failed_checks := audit.missed_checks(checks)):
        raise ExportTooSmallError("; ".join(failed_checks))
    return checks


def convert_reviews(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Parse the review CSV once and write its rating columns as splittable Parquet."""
    return export(read_reviews_csv(spark, csv_path), output_dir, "reviews")


def games_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw catalog and export it as the typed game table."""
    games = load_games(spark, data_dir).select(*FEATURE_COLUMNS)
    return export(games, resolve_output_folder(spark, output_dir), GAMES_TABLE)


def serving_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row per game with its name and filter columns, for id validation and search."""
    catalog = load_catalog(spark, data_dir).select(*SERVING_COLUMNS)
    return export(catalog, resolve_output_folder(spark, output_dir), "serving_catalog")


def ratings_implicit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the reviews into one rating per user and game, and export them without usernames."""
    ratings = materialize(load_ratings(spark, data_dir))
    output_df = ratings.select(*STORED_RATING_COLUMNS)
    write_export(output_df, resolve_output_folder(spark, output_dir), RATINGS_TABLE)
    return ratings


def binary_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ratings with a strength of 1 for a like and 0 otherwise."""
    return load_ratings(spark, data_dir, binary=True).drop("user_id")


def validate_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Export the game and rating tables and check that they are large enough to train on."""
    folder = resolve_output_folder(spark, output_dir)
    _export_games_and_ratings(spark, data_dir, folder)
    return check_exports(spark, folder, strict=strict)


def export_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the game and rating tables and report the row counts recorded during each write."""
    row_counts = _export_games_and_ratings(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return create_report_table(
        spark, row_counts.items(), "table_name string, rows_written bigint"
    )


def exported_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the rating table and read it back, with user ids in place of usernames."""
    folder = resolve_output_folder(spark, output_dir)
    ratings = load_ratings(spark, data_dir).select(*STORED_RATING_COLUMNS)
    write_export(ratings, folder, RATINGS_TABLE)
    return read_export(spark, folder, RATINGS_TABLE)


def preview_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the game and rating tables and return the first five rows of each as JSON."""
    folder = resolve_output_folder(spark, output_dir)
    row_counts = _export_games_and_ratings(spark, data_dir, folder)
    return _first_rows(*(read_export(spark, folder, name) for name in row_counts))


def game_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the id-to-name JSON lookup for the 5,000 top-rated games and read it back."""
    folder = resolve_output_folder(spark, output_dir)
    write_lookup(build_lookup_entries(load_games(spark, data_dir)), folder)
    return read_lookup(spark, folder)


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning and count each table's rows by outcome."""
    folder = resolve_output_folder(spark, output_dir)
    games, reviews = (
        read_table(spark, data_dir, name) for name in ("games_raw", "reviews_raw")
    )
    game_ids = load_game_ids(spark, data_dir)
    quarantined_games, quarantined_reviews = run_concurrently(
        spark,
        lambda: export(audit.find_dropped_games(games), folder, "quarantined_games"),
        lambda: export(
            audit.find_dropped_reviews(reviews, game_ids), folder, "quarantined_reviews"
        ),
    )
    outcome_counts = {
        "games_raw": audit.count_outcomes(games, quarantined_games),
        "reviews_raw": audit.count_outcomes(reviews, quarantined_reviews),
    }
    return union_with_label("table_name", outcome_counts)


def parse_quoted_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog's four list columns, preserving commas and apostrophes within names."""
    return tags.explode_quoted_lists(read_table(spark, data_dir, "games_raw"))


def explode_delimited_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the pipe-delimited tags in ``game_tags`` into one row per game, kind and tag."""
    return tags.parse_delimited_tags(read_table(spark, data_dir, "game_tags"))


def attach_tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog game to its mechanics and categories from ``game_tags``."""
    game_names = load_catalog(spark, data_dir).select("game_id", "name")
    return tags.attach_tags(game_names, explode_delimited_tags(spark, data_dir))


def scan_liked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored liked-game lists, flagging malformed lists instead of failing."""
    return parse_liked_lists(read_table(spark, data_dir, "liked_lists"))


def _export_games_and_ratings(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, int]:
    games = load_games(spark, data_dir).select(*FEATURE_COLUMNS)
    ratings = load_ratings(spark, data_dir).select(*STORED_RATING_COLUMNS)
    game_count, rating_count = run_concurrently(
        spark,
        lambda: write_export(games, folder, GAMES_TABLE),
        lambda: write_export(ratings, folder, RATINGS_TABLE),
    )
    return {GAMES_TABLE: game_count, RATINGS_TABLE: rating_count}


def _lowest_user_ids() -> list[Column]:
    """Build a minimum ``user_id`` aggregate for each of ``PREVIEW_ROWS`` game id hash buckets.

    Each minimum comes from a different rating, so the largest is an upper bound on the user ids
    in the preview.
    """
    bucket_col = hash_block_id(PREVIEW_ROWS, "game_id")
    return [
        F.min(when(bucket_col == bucket_id, col("user_id"))).alias(f"block_{bucket_id}")
        for bucket_id in range(PREVIEW_ROWS)
    ]


def _first_rows(games: DataFrame, ratings: DataFrame) -> DataFrame:
    tables = {
        GAMES_TABLE: games.select(
            "game_id", "name", "min_players", "max_players", "bayes_average"
        ),
        RATINGS_TABLE: ratings,
    }
    previews = {
        name: top_rows(df, df.columns, PREVIEW_ROWS).select(
            "rank", to_json(struct(df.columns)).alias("row")
        )
        for name, df in tables.items()
    }
    return union_with_label("table_name", previews)
