"""Streaming jobs for rulebook changes and rules questions."""

from pyspark.sql import DataFrame, SparkSession

from meeplemill.operators.answers import citations
from meeplemill.plans.inputs import load_registry
from meeplemill.plans.questions import load_retriever
from meeplemill.plans.rulebooks import open_index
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

_CITATIONS_SCHEMA = (
    "question_id bigint, status string, chunk_ids array<string>, pages array<int>"
)


def stream_rulebook_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply incoming file writes and deletes to the rulebook index and return its chunk listing."""
    folder = resolve_output_folder(spark, output_dir)
    registry = load_registry(spark, data_dir)
    index = open_index(spark, data_dir, folder, registry)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        index.apply_changes(registry, changes_df)
        index.expire()

    stream_df = read_table_stream(spark, data_dir, "rulebook_changes", pace)
    run_stream(stream_df, f"{folder}/index", pace, process_batch)
    return index.listing()


def stream_ask_rulebooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming rules questions and store the status and page citations for each."""
    output_root = resolve_output_folder(spark, output_dir)
    folder = f"{output_root}/questions"
    retriever = load_retriever(spark, data_dir, output_root)

    def process_batch(questions_df: DataFrame, batch_id: int) -> None:
        results_df = retriever.serve(materialize(questions_df))
        citations_df = results_df.select("question_id", "status", *citations())
        append_batch(citations_df, folder, "citations", batch_id)

    stream_df = read_table_stream(spark, data_dir, "rule_questions", pace)
    run_stream(
        deduplicate_stream(stream_df, "question_id"), folder, pace, process_batch
    )
    return read_batches(spark, folder, "citations", _CITATIONS_SCHEMA)
