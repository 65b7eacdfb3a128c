"""Streaming jobs for review files."""

from pyspark.sql import DataFrame, SparkSession

from meeplemill.operators.ratings import (
    clean_ratings,
    filter_to_catalog,
    parse_valid_reviews,
)
from meeplemill.operators.statistics import rating_aggregates
from meeplemill.plans.inputs import load_game_ids
from meeplemill.sources.table_store import Change, Table, TableStore
from meeplemill.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    read_table_stream,
    run_stream,
)
from meeplemill.workspace import resolve_output_folder


def stream_ratings_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert cleaned ratings. A late review with a lower id replaces the stored rating."""
    reviews_df = read_table_stream(spark, data_dir, "reviews_raw", pace)
    ratings_df = clean_ratings(reviews_df, load_game_ids(spark, data_dir)).drop(
        "user_id"
    )
    return _upsert_streaming_aggregate(
        ratings_df, "ratings", ["username", "game_id"], output_dir, pace
    )


def stream_review_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each catalog game's review count, likes and mean rating over distinct reviews."""
    reviews_df = parse_valid_reviews(
        read_table_stream(spark, data_dir, "reviews_raw", pace)
    ).drop("username")
    deduplicated_df = deduplicate_stream(
        filter_to_catalog(reviews_df, load_game_ids(spark, data_dir)), "review_id"
    )
    stats_df = deduplicated_df.groupBy("game_id").agg(*rating_aggregates("reviews"))
    return _upsert_streaming_aggregate(
        stats_df, "review_counts", ["game_id"], output_dir, pace
    )


def _upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    name: str,
    key: list[str],
    output_dir: str | None,
    pace: Pace,
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into a stored table, and return that table."""
    spark = aggregate_df.sparkSession
    folder = f"{resolve_output_folder(spark, output_dir)}/{name}"
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in aggregate_df.dtypes
    )
    store = TableStore(spark, folder, {name: Table(schema, key)})

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Upsert replayed batches too: Spark saves a batch's state only when its rows are consumed.
        store.commit({name: Change(updates_df)})
        store.expire()

    run_stream(aggregate_df, folder, pace, process_batch)
    return store.read(name)
