"""Jobs that answer logged rules questions using the rulebook index."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from meeplemill.functions.encoders import sentence_encoder
from meeplemill.operators import answers
from meeplemill.operators.answers import LanguageModel
from meeplemill.operators.indexing import build_embedded_chunks
from meeplemill.operators.joins import lookup_join, repartition_by_key_hash
from meeplemill.operators.pages import split_registered_pages
from meeplemill.operators.profiling import union_with_label
from meeplemill.operators.retrieval import (
    Retriever,
    check_questions,
    compute_rulebook_sizes,
    with_cells,
)
from meeplemill.operators.retrieval_quality import (
    compute_hit_rates,
    build_synthetic_questions,
)
from meeplemill.plans.inputs import load_files, load_registry
from meeplemill.plans.rulebooks import load_chunks, open_index
from meeplemill.session import run_concurrently
from meeplemill.sources.exports import write_export
from meeplemill.sources.tables import read_table
from meeplemill.workspace import materialize, resolve_output_folder


def ask(
    questions: DataFrame,
    retriever: Retriever,
    output_dir: str,
    load_model: Callable[[], LanguageModel] | None = None,
) -> DataFrame:
    """Return each question's status and, if accepted, its answer and sources.

    Prompts and rejected questions are written to ``output_dir``. An invalid question never fails
    the batch. See ``generate_answers`` for how answers are produced.
    """
    results = _serve_and_record(questions, retriever, output_dir)
    statuses = results.select("question_id", "game_slug", "status")
    return statuses.join(_answer_questions(results, load_model), "question_id", "left")


def load_retriever(spark: SparkSession, data_dir: str, folder: str) -> Retriever:
    """Return a retriever for the index under ``folder``, building the index first if needed."""
    registry = load_registry(spark, data_dir)
    return open_index(spark, data_dir, folder, registry).retriever(registry)


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's chunk count and status. Requires pages, but not embeddings."""
    registry = load_registry(spark, data_dir)
    pages = split_registered_pages(load_files(spark, data_dir), registry)
    pages_per_file = pages.groupBy("filename").agg(count("*").alias("pages"))
    pages_per_slug = lookup_join(registry, pages_per_file, "filename", "left")
    sizes = pages_per_slug.selectExpr(
        "slug AS game_slug", "coalesce(pages, 0) AS pages"
    )
    validated = check_questions(_load_questions(spark, data_dir), sizes)
    return validated.select("question_id", "top_k_chunks", "status")


def retrieve_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the nearest chunks for each accepted question from its game's rulebook."""
    retriever = _build_retriever(spark, data_dir)
    return retriever.nearest(retriever.check(_load_questions(spark, data_dir)))


def retrieve_chunks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``retrieve_chunks`` by probing only the index cells nearest to each question."""
    retriever = _build_retriever(spark, data_dir, in_cells=True)
    return retriever.nearest(retriever.check(_load_questions(spark, data_dir))).drop(
        "page"
    )


def eval_retrieval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the stored index's hit rate by rulebook size, querying with a sentence per page."""
    registry = load_registry(spark, data_dir)
    index = open_index(
        spark, data_dir, resolve_output_folder(spark, output_dir), registry
    )
    sizes = compute_rulebook_sizes(registry, index.chunks())
    return compute_hit_rates(
        build_synthetic_questions(index.chunks()), index.retriever(registry), sizes
    )


def embed_chunks_semantic(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Return (kind, id, embedding) per chunk and question, using a pretrained sentence encoder."""
    chunks = load_chunks(spark, data_dir, load_registry(spark, data_dir))
    questions = _load_questions(spark, data_dir).selectExpr(
        "string(question_id) AS id", "question AS text"
    )
    texts = {
        "chunk": chunks.selectExpr("chunk_id AS id", "text"),
        "question": repartition_by_key_hash(questions.dropna().distinct(), "id"),
    }
    embedding = sentence_encoder(model_dir).embed("text").alias("embedding")
    return union_with_label("kind", texts).select("kind", "id", embedding)


def assemble_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a grounded prompt for each accepted question from its retrieved context."""
    results = _build_retriever(spark, data_dir).serve(
        _load_questions(spark, data_dir), carry=["text"]
    )
    return answers.prompts(results)


def ask_rulebooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each question's status and page citations; export prompts and rejected questions."""
    folder = resolve_output_folder(spark, output_dir)
    retriever = load_retriever(spark, data_dir, folder)
    results = _serve_and_record(_load_questions(spark, data_dir), retriever, folder)
    return results.select("question_id", "game_slug", "status", answers.sources())


def generate_answers(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], LanguageModel] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a cited answer or a not-found message, with sources, for each accepted question.

    Context is retrieved from the stored index. Answers are generated by the language model if one
    is provided; otherwise, they are quoted from the retrieved text.
    """
    retriever = load_retriever(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return _answer_questions(
        retriever.serve(_load_questions(spark, data_dir), carry=["text"]), load_model
    )


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_questions")


def _build_retriever(
    spark: SparkSession, data_dir: str, *, in_cells: bool = False
) -> Retriever:
    registry = load_registry(spark, data_dir)
    chunks = materialize(build_embedded_chunks(load_files(spark, data_dir), registry))
    if in_cells:
        chunks = materialize(with_cells(chunks.drop("text")))
    return Retriever(registry, lambda _: chunks)


def _serve_and_record(
    questions: DataFrame, retriever: Retriever, output_dir: str
) -> DataFrame:
    results = materialize(retriever.serve(questions, carry=["text"]))
    rejected_questions = results.filter("status != 'ok'").drop("results")
    run_concurrently(
        questions.sparkSession,
        lambda: write_export(answers.prompts(results), output_dir, "prompts"),
        lambda: write_export(rejected_questions, output_dir, "rejected_questions"),
    )
    return results


def _answer_questions(
    results: DataFrame, load_model: Callable[[], LanguageModel] | None
) -> DataFrame:
    if load_model is None:
        return answers.extract_quoted_answers(results)
    return answers.generate_model_answers(results, load_model)
