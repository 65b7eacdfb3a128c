"""Streaming jobs for recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplemill.operators.recommend import Recommender
from meeplemill.operators.requests import (
    filter_valid_requests,
    check_requests,
    count_daily_outcomes,
    filter_invalid_requests,
)
from meeplemill.plans.inputs import load_catalog, load_encoded_games
from meeplemill.session import run_concurrently
from meeplemill.sources.table_store import Change, Table, TableStore
from meeplemill.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_batch,
    deduplicate_stream,
    read_table_stream,
    read_batches,
    run_stream,
)
from meeplemill.workspace import materialize, resolve_output_folder

_RECOMMENDATIONS_SCHEMA = """
    request_id bigint, rank int, game_id bigint, name string, score double, content_score double,
    popularity double"""
_OUTCOMES_TABLE = Table(
    """request_day date, requests bigint, bad_fields bigint, unknown_games bigint,
    cold_start bigint, hybrid bigint""",
    ("request_day",),
)


def stream_cold_start_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Recommend games once per incoming cold-start request; store rejected requests separately."""
    folder = f"{resolve_output_folder(spark, output_dir)}/cold_starts"
    recommender = Recommender(load_encoded_games(spark, data_dir))

    def process_batch(requests_df: DataFrame, batch_id: int) -> None:
        checked_df = materialize(
            check_requests(materialize(requests_df), recommender.games)
        )
        recommendations_df = recommender.answer_cold_starts(
            filter_valid_requests(checked_df)
        )
        run_concurrently(
            spark,
            lambda: append_batch(
                recommendations_df, folder, "recommendations", batch_id
            ),
            lambda: append_batch(
                filter_invalid_requests(checked_df),
                folder,
                "rejected_requests",
                batch_id,
            ),
        )

    run_stream(
        _read_deduplicated_requests(spark, data_dir, pace), folder, pace, process_batch
    )
    return read_batches(spark, folder, "recommendations", _RECOMMENDATIONS_SCHEMA)


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count rejected, cold-start and hybrid requests by event date, including late arrivals."""
    folder = f"{resolve_output_folder(spark, output_dir)}/request_outcomes"
    store = TableStore(spark, folder, {"days": _OUTCOMES_TABLE})
    catalog_df = materialize(load_catalog(spark, data_dir).select("game_id", "name"))

    def process_batch(requests_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = count_daily_outcomes(
            check_requests(materialize(requests_df), catalog_df)
        )
        sum_exprs = (
            F.sum(column).alias(column) for column in batch_counts_df.columns[1:]
        )
        totals_df = (
            batch_counts_df.unionByName(store.read("days"))
            .groupBy("request_day")
            .agg(*sum_exprs)
        )
        store.commit({"days": Change(totals_df, replace=True)}, batch_id)
        store.expire()

    run_stream(
        _read_deduplicated_requests(spark, data_dir, pace), folder, pace, process_batch
    )
    return store.read("days")


def _read_deduplicated_requests(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    stream_df = read_table_stream(spark, data_dir, "recommend_requests", pace)
    return deduplicate_stream(stream_df, "request_id")
