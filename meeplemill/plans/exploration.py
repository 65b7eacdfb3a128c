"""Reports that profile the catalog and the reviews."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    try_divide,
    when,
)

from meeplemill.functions.numbers import parse_double
from meeplemill.operators import profiling, statistics
from meeplemill.operators.catalog import (
    FEATURE_COLUMNS,
    SERVING_COLUMNS,
    rank_games,
    supports_player_count,
)
from meeplemill.operators.profiling import union_with_label
from meeplemill.operators.ratings import STORED_RATING_COLUMNS, join_with_catalog
from meeplemill.operators.tags import get_most_frequent_entries
from meeplemill.plans.inputs import (
    load_catalog,
    load_game_ids,
    load_games,
    load_ratings,
    load_reviews,
)
from meeplemill.session import run_concurrently
from meeplemill.sources.exports import export, read_export
from meeplemill.sources.tables import read_table
from meeplemill.workspace import materialize, resolve_output_folder

TOP_GAMES, TOP_MECHANICS = 20, 30
LONGEST_BINNED_MINUTES = 180
TIME_BINS = 30
RATING_BINS = 20
RAW_TABLES = ("games_raw", "reviews_raw")
SUMMARY_COLUMNS = (
    "min_players",
    "max_players",
    "playing_time",
    "bayes_average",
    "avg_weight",
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and row count of the two raw and two cleaned tables."""
    tables = {
        **{name: read_export(spark, data_dir, name) for name in RAW_TABLES},
        "games_features": load_games(spark, data_dir).select(*FEATURE_COLUMNS),
        "ratings_implicit": load_ratings(spark, data_dir).select(
            *STORED_RATING_COLUMNS
        ),
    }
    profiles = {name: profiling.profile_schema(df) for name, df in tables.items()}
    return union_with_label("table_name", profiles)


def null_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and missing values in each string column of the raw catalog and reviews."""
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    profiles = {
        name: profiling.profile_missing_values(df) for name, df in tables.items()
    }
    return union_with_label("table_name", profiles)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and quartiles for the catalog's main numeric columns."""
    return profiling.summarize(load_games(spark, data_dir), SUMMARY_COLUMNS)


def top_games(spark: SparkSession, data_dir: str, limit: int = TOP_GAMES) -> DataFrame:
    """Return the top games, ranked separately by Bayes average and by average rating."""
    return _top_games(load_games(spark, data_dir), limit)


def filter_player_count(
    spark: SparkSession, data_dir: str, players: int = 2
) -> DataFrame:
    """Return cleaned catalog rows that support the given player count."""
    return (
        load_games(spark, data_dir)
        .filter(supports_player_count(players))
        .select(*SERVING_COLUMNS)
    )


def top_two_player_games(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top-rated games that support two players."""
    ranked = rank_games(
        load_games(spark, data_dir).filter(supports_player_count(2)), limit=limit
    )
    return ranked.select("rank", "game_id", "name", "bayes_average", "playing_time")


def top_mechanics(
    spark: SparkSession, data_dir: str, limit: int = TOP_MECHANICS
) -> DataFrame:
    """Return the most frequent mechanics in the catalog."""
    return _top_mechanics(load_games(spark, data_dir), limit)


def tag_frequency(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Return the most frequent mechanics, categories, designers and publishers."""
    games = load_games(spark, data_dir)
    columns = ("mechanics", "categories", "designers", "publishers")
    return union_with_label(
        "column_name",
        {name: get_most_frequent_entries(games, name, limit) for name in columns},
    )


def cooperative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the clean catalog rows are cooperative games."""
    stats = statistics.compute_catalog_stats(load_games(spark, data_dir))
    return stats.select("clean_games", "cooperative_games")


def player_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of minimum and maximum player counts, with bin edges 1..11."""
    return _player_count_histogram(load_games(spark, data_dir))


def playing_time_histogram(
    spark: SparkSession,
    data_dir: str,
    longest: int = LONGEST_BINNED_MINUTES,
    bins: int = TIME_BINS,
) -> DataFrame:
    """Return a histogram of playing time, with values capped at ``longest`` minutes."""
    return _playing_time_histogram(load_games(spark, data_dir), longest, bins)


def player_slice_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog coverage and playing time statistics for each player count."""
    return statistics.compute_player_count_stats(load_games(spark, data_dir))


def reviews_join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw reviews to the cleaned catalog rows, before any other review cleaning."""
    reviews = load_reviews(spark, data_dir)
    joined = join_with_catalog(reviews, load_game_ids(spark, data_dir))
    return joined.select(*reviews.columns, "game_id")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of raw reviews that match a catalog game, counting each once."""
    reviews = load_reviews(spark, data_dir)
    games = load_game_ids(spark, data_dir)
    covered_count = count_if(col("catalog_rows") > 0)
    return statistics.with_catalog_row_count(reviews, games).agg(
        count("*").alias("reviews"),
        covered_count.alias("covered_reviews"),
        try_divide(covered_count, count("*")).alias("share"),
    )


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user-game matrix's exact size and sparsity, overall and within the catalog."""
    return statistics.compute_matrix_size(
        load_reviews(spark, data_dir), load_game_ids(spark, data_dir)
    )


def matrix_sparsity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the matrix size and sparsity from sketches, without shuffling review rows."""
    reviews = load_reviews(spark, data_dir)
    games = load_game_ids(spark, data_dir)
    return statistics.estimate_matrix_size(reviews, games).drop("share")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, distinct users and distinct games after cleaning."""
    return load_ratings(spark, data_dir).agg(
        count("*").alias("ratings"),
        count_distinct("username").alias("users"),
        count_distinct("game_id").alias("games"),
    )


def sample_reviews(
    spark: SparkSession, data_dir: str, fraction: float = 0.001
) -> DataFrame:
    """Return a deterministic sample of the raw reviews for inspection."""
    reviews = load_reviews(spark, data_dir)
    # Include the file row index so that duplicates of a review are sampled independently.
    return profiling.sample_rows(
        reviews, ["review_id", "_metadata.row_index"], fraction
    )


def rating_histogram(
    spark: SparkSession, data_dir: str, bins: int = RATING_BINS
) -> DataFrame:
    """Return a histogram of all parseable raw ratings."""
    return _rating_histogram(
        load_reviews(spark, data_dir).groupBy("rating").count(), bins
    )


def sampled_rating_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Return a histogram of the ratings in the review sample."""
    return _rating_histogram(
        sample_reviews(spark, data_dir).groupBy("rating").count(), bins
    )


def ratings_per_game_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by number of ratings to show the long-tail distribution."""
    return statistics.rating_count_distribution(load_ratings(spark, data_dir))


def game_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's observed rating statistics alongside those reported in the catalog."""
    return statistics.compute_game_stats(
        load_ratings(spark, data_dir), load_catalog(spark, data_dir)
    )


def game_rating_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rating quartiles per game; scales to games with many ratings."""
    return statistics.compute_game_quartiles(load_ratings(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings and likes per user, flagging users with too few likes for the model."""
    return statistics.compute_user_stats(load_ratings(spark, data_dir))


def tag_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience size and mean rating for each mechanic and category."""
    return statistics.compute_tag_stats(
        load_ratings(spark, data_dir), load_catalog(spark, data_dir)
    )


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each section of the EDA report as a table and return the summary metrics.

    The catalog is cleaned once. The reviews are scanned twice: once for user and game counts, and
    once for the row count, missing values and rating distribution.
    """
    folder = resolve_output_folder(spark, output_dir)
    games_raw, reviews = (read_table(spark, data_dir, name) for name in RAW_TABLES)
    agg_exprs = count("*").alias("count"), profiling.missing_counts(reviews)
    games, rating_counts = run_concurrently(
        spark,
        lambda: materialize(load_games(spark, data_dir)),
        lambda: materialize(reviews.groupBy("rating").agg(*agg_exprs)),
    )
    schema_profiles = {
        "games_raw": profiling.profile_schema(games_raw),
        "reviews_raw": profiling.profile_schema(reviews, rating_counts),
        "games_features": profiling.profile_schema(games.select(*FEATURE_COLUMNS)),
    }
    missing_counts = rating_counts.select(inline("columns"))
    missing_value_profiles = {
        "games_raw": profiling.profile_missing_values(games_raw),
        "reviews_raw": missing_counts.groupBy("column_name")
        .sum()
        .toDF(*missing_counts.columns),
    }
    sections = {
        "matrix_sparsity": lambda: statistics.compute_matrix_size(reviews, games),
        "table_profile": lambda: union_with_label("table_name", schema_profiles),
        "null_blank_profile": lambda: union_with_label(
            "table_name", missing_value_profiles
        ),
        "numeric_summary": lambda: profiling.summarize(games, SUMMARY_COLUMNS),
        "top_games": lambda: _top_games(games, TOP_GAMES),
        "top_mechanics": lambda: _top_mechanics(games, TOP_MECHANICS),
        "player_count_histogram": lambda: _player_count_histogram(games),
        "playing_time_histogram": lambda: _playing_time_histogram(
            games, LONGEST_BINNED_MINUTES, TIME_BINS
        ),
        "rating_histogram": lambda: _rating_histogram(rating_counts, RATING_BINS),
    }

    def export_section(name: str, build_section: Callable[[], DataFrame]) -> DataFrame:
        return export(build_section(), folder, name)

    sparsity, *_ = run_concurrently(
        spark, *(partial(export_section, *section) for section in sections.items())
    )
    summaries = [
        games_raw.agg(count("*").alias("games_rows")),
        statistics.compute_catalog_stats(games),
        sparsity.filter("scope = 'all'").selectExpr(
            "reviews AS review_rows",
            "users AS review_users",
            "games AS review_games",
            "sparsity AS sparsity_all",
        ),
        sparsity.filter("scope = 'catalog'").selectExpr(
            "reviews AS catalog_reviews",
            "share AS catalog_share",
            "sparsity AS sparsity_catalog",
        ),
    ]
    metrics = (summary.unpivot([], None, "metric", "value") for summary in summaries)
    return reduce(DataFrame.union, metrics).withColumn(
        "value", col("value").cast("double")
    )


def _top_games(games: DataFrame, limit: int) -> DataFrame:
    rankings = {
        measure: rank_games(games, measure, limit).select(
            "rank", "game_id", "name", col(measure).alias("score"), "num_ratings"
        )
        for measure in ("bayes_average", "avg_rating")
    }
    return union_with_label("measure", rankings)


def _top_mechanics(games: DataFrame, limit: int) -> DataFrame:
    return get_most_frequent_entries(games, "mechanics", limit).withColumnRenamed(
        "entry", "mechanic"
    )


def _player_count_histogram(games: DataFrame) -> DataFrame:
    columns = ("min_players", "max_players")
    histograms = {
        name: profiling.unit_histogram(games, name, 1, 11) for name in columns
    }
    return union_with_label("column_name", histograms).withColumnRenamed(
        "count", "games"
    )


def _playing_time_histogram(games: DataFrame, longest: int, bins: int) -> DataFrame:
    def cap_playing_time(column: str) -> Column:
        return when(col(column) > longest, longest).otherwise(col(column))

    histogram = profiling.equal_width_histogram(
        games, "playing_time", bins, cap_playing_time
    )
    return histogram.withColumnRenamed("count", "games")


def _rating_histogram(rating_counts: DataFrame, bins: int) -> DataFrame:
    histogram = profiling.histogram_from_counts(
        rating_counts, "rating", bins, parse_double
    )
    return histogram.withColumnRenamed("count", "ratings")
