"""Build citations, prompts and answers from each question's retrieved chunks.

Every function here expects questions with a ``results`` column (see ``Retriever.serve``).
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    arrow_udf,
    col,
    concat_ws,
    flatten,
    format_string,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from meeplemill.functions.text import split_sentences, terms, words
from meeplemill.operators.joins import repartition_by_key_hash

EXCERPT_LENGTH = 200
NOT_FOUND = "I could not find that in the rulebook."

SYSTEM_PROMPT = (
    "Your task is to settle questions about the rules of a board game. "
    "Answer only from the rulebook excerpts that come with the question, keep it short, "
    "and cite the page number of each excerpt that you use. "
    f"When the excerpts do not hold the answer, say '{NOT_FOUND}'"
)
# User prompt template, formatted with the excerpts and the question.
USER_PROMPT_FORMAT = "Context from rulebook:\n%s\n\nQuestion: %s\n\nAnswer:"

# Common question words that carry no information about the topic.
QUESTION_STOP_WORDS = """
    a about after an and any are at be before by can could cover covers did do does during for from
    get happen happens has have how i if in is it many may me much must my of on or our rule rules
    s should that the there this to was we what when where which who why will with work works
    would you
"""

_PAGE_CITATION_PATTERN = r"(?i)\b(?:pages?|pp?\.) ?\d+(?:(?:, |,? and )\d+)*+"

# Takes a batch of system prompts and user prompts, and returns an answer for each.
LanguageModel = Callable[[Sequence[str], Sequence[str]], Sequence[str]]


def sources() -> Column:
    """Return the page, chunk id and excerpt of each result. Results must include ``text``."""
    return transform(
        "results",
        lambda result: struct(
            result.page.alias("page"),
            result.chunk_id.alias("chunk_id"),
            substring(result.text, 1, EXCERPT_LENGTH).alias("excerpt"),
        ),
    ).alias("sources")


def citations() -> list[Column]:
    """Return the ``chunk_ids`` and ``pages`` columns for the retrieved results."""
    return [
        col("results.chunk_id").alias("chunk_ids"),
        col("results.page").alias("pages"),
    ]


def prompts(questions: DataFrame) -> DataFrame:
    """Return (question_id, chunk_ids, pages, system_prompt, user_prompt) for accepted questions."""
    return questions.filter("status = 'ok'").select(
        "question_id",
        *citations(),
        lit(SYSTEM_PROMPT).alias("system_prompt"),
        _build_user_prompt().alias("user_prompt"),
    )


def generate_model_answers(
    questions: DataFrame, load_model: Callable[[], LanguageModel]
) -> DataFrame:
    """Generate (question_id, answer, found, pages, sources) with a model loaded once per task.

    ``pages`` are the retrieved pages that the answer cites.
    """

    @arrow_udf("string")
    def generate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for user_prompts in batches:
            yield pa.array(
                model([SYSTEM_PROMPT] * len(user_prompts), user_prompts.to_pylist()),
                pa.string(),
            )

    found = ~col("answer").contains(NOT_FOUND)
    citation_text = concat_ws(
        " ", regexp_extract_all("answer", lit(_PAGE_CITATION_PATTERN), 0)
    )
    page_numbers = regexp_extract_all(citation_text, lit(r"\d+"), 0)
    cited_pages = F.filter(
        "results.page", lambda page: array_contains(page_numbers, page.cast("string"))
    )
    pages = when(found, sort_array(array_distinct(cited_pages))).otherwise(array())
    return (
        repartition_by_key_hash(questions.filter("status = 'ok'"), "question_id")
        .withColumn("answer", generate.asNondeterministic()(_build_user_prompt()))
        .select(
            "question_id",
            "answer",
            found.alias("found"),
            pages.alias("pages"),
            sources(),
        )
    )


def extract_quoted_answers(
    questions: DataFrame, min_coverage: float = 0.6
) -> DataFrame:
    """Return (question_id, answer, found, pages, sources) by quoting the rulebook, without a model.

    The answer is the retrieved sentence that matches the most question keywords, with its page. If
    no sentence matches at least a ``min_coverage`` fraction of them, the answer is ``NOT_FOUND``.
    """

    def score_sentences(result: Column) -> Column:
        def build_candidate(sentence: Column) -> Column:
            missing_count = size(array_except("subject", terms(sentence))).alias(
                "lacking"
            )
            return struct(
                missing_count,
                result.rank,
                sentence.alias("text"),
                result.page.alias("page"),
            )

        return transform(split_sentences(result.text), build_candidate)

    keywords = array_except(terms("question"), words(lit(QUESTION_STOP_WORDS))).alias(
        "subject"
    )
    best_match = col("best")
    keyword_count = size("subject")
    found = (keyword_count > 0) & (
        try_divide(keyword_count - best_match.lacking, keyword_count) >= min_coverage
    )
    quote = format_string("%s (page %d)", best_match.text, best_match.page)
    return (
        repartition_by_key_hash(questions.filter("status = 'ok'"), "question_id")
        .select("question_id", "results", keywords)
        .withColumn("best", array_min(flatten(transform("results", score_sentences))))
        .select(
            "question_id",
            when(found, quote).otherwise(NOT_FOUND).alias("answer"),
            found.alias("found"),
            when(found, array(best_match.page)).otherwise(array()).alias("pages"),
            sources(),
        )
    )


def _build_user_prompt() -> Column:
    passages = transform(
        "results",
        lambda result: format_string("[Page %d]\n%s", result.page, result.text),
    )
    return format_string(USER_PROMPT_FORMAT, concat_ws("\n\n", passages), "question")
