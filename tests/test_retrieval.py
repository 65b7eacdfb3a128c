"""Tests for retrieval shuffles and edge cases. All rulebooks and questions are synthetic."""

import re

import numpy as np
import pyarrow as pa

from meeplemill.functions.encoders import HASHED_TERMS
from meeplemill.functions.neighbours import list_results
from meeplemill.operators.retrieval import Retriever
from meeplemill.operators.retrieval_quality import compute_hit_rates
from meeplemill.workspace import materialize
from tests.awkward_tables import START
from tests.support import create_df, create_input_df, collect_sorted_rows

# The last two pages of each book tie on similarity for both questions, so one ranks second.
SHORT_BOOK = [("mill", 1, "deal cards"), ("mill", 2, "cards deal")]
LONG_BOOK = [
    *(("tome", page, "score points") for page in range(1, 101)),
    *(("tome", 100 + page, text) for _, page, text in SHORT_BOOK),
]
MANY_QUESTIONS = [
    (slug, text) for slug in ("mill", "tome") for _, _, text in SHORT_BOOK
] * 25

EDGE_CASE_PAGES = [
    *((slug, 1, "deal cards") for slug in ("mill", "barn", "pond", "twice", "twice")),
    *((slug, 2, "score many points") for slug in ("mill", "barn", "pond")),
    ("mill", 3, "..."),
]
EDGE_CASE_QUESTIONS = [
    (1, START, "mill", "score points", 8),
    (1, START, "mill", "score points", 8),
    (2, START, "mill", "???", 1),
    (3, START, "mill", None, None),
    (4, START, None, "deal cards", None),
    (5, START, "barn", "deal cards", 1),
    (5, START, "barn", "score points", 2),
    (5, START, "barn", "", 2),
    (None, START, "pond", "deal cards", 1),
    (6, START, "twice", "deal cards", 1),
]


def make_retriever(spark, pages):
    """Build a retriever with one chunk per (slug, page, text) tuple."""
    rows = [(f"{slug}:{page}:0", slug, page, 0, text, 1) for slug, page, text in pages]
    schema = """
        chunk_id string, game_slug string, page int, chunk_index int, text string,
        token_count int"""
    embedded = create_df(spark, schema, rows).withColumn(
        "embedding", HASHED_TERMS.embed("text")
    )
    chunks = materialize(embedded)
    slugs = create_df(spark, "slug string", {page[:1] for page in pages})
    return Retriever(slugs, lambda _: chunks)


def get_shuffled_columns(df):
    """Return the input column names of each shuffle exchange in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_hit_rates_do_not_shuffle_text_per_result(session):
    rows = [(str(i), slug, text) for i, (slug, text) in enumerate(MANY_QUESTIONS)]
    questions = create_df(
        session, "question_id string, game_slug string, question string", rows
    )
    sizes = create_df(
        session, "game_slug string, pages bigint", [("mill", 2), ("tome", 102)]
    )

    rates = compute_hit_rates(
        questions, make_retriever(session, SHORT_BOOK + LONG_BOOK), sizes
    )

    text_shuffles = [
        columns for columns in get_shuffled_columns(rates) if "text" in columns
    ]
    assert text_shuffles and not any("rank" in columns for columns in text_shuffles)
    assert collect_sorted_rows(rates) == [
        (book_size, k, 50, *((25, 0.5, 0.5) if k == 1 else (50, 1.0, 0.75)))
        for book_size in ("large", "small")
        for k in range(1, 9)
    ]


def test_nearest_ranks_edge_cases_per_question_id(session):
    retriever = make_retriever(session, EDGE_CASE_PAGES)
    validated = retriever.check(
        create_input_df(session, "rule_questions", EDGE_CASE_QUESTIONS)
    )
    assert collect_sorted_rows(
        retriever.nearest(validated, carry=["text"]).drop("similarity")
    ) == [
        (1, 1, "mill:2:0", 2, "score many points"),
        (1, 2, "mill:1:0", 1, "deal cards"),
        (1, 3, "mill:3:0", 3, "..."),
        (2, 1, "mill:1:0", 1, "deal cards"),
        (5, 1, "barn:1:0", 1, "deal cards"),
        (5, 2, "barn:2:0", 2, "score many points"),
        (6, 1, "twice:1:0", 1, "deal cards"),
        (6, 1, "twice:1:0", 1, "deal cards"),
        (None, 1, "pond:1:0", 1, "deal cards"),
    ]


def test_serve_shuffles_text_only_for_tile_partitioning(spark):
    questions = [
        (i, START, slug, text, 2) for i, (slug, text) in enumerate(MANY_QUESTIONS)
    ]
    retriever = make_retriever(spark, SHORT_BOOK + LONG_BOOK)

    responses = retriever.serve(
        create_input_df(spark, "rule_questions", questions), carry=["text"]
    )

    (shuffled_columns,) = get_shuffled_columns(responses)
    assert {"text", "embedding"} <= shuffled_columns


def test_serve_handles_short_and_long_rulebooks_together(session):
    questions = [
        (i, START, slug, text, 2) for i, (slug, text) in enumerate(MANY_QUESTIONS)
    ]
    retriever = make_retriever(session, SHORT_BOOK + LONG_BOOK)

    responses = retriever.serve(
        create_input_df(session, "rule_questions", questions), carry=["text"]
    )

    pages = {"mill": [1, 2], "tome": [101, 102]}
    assert collect_sorted_rows(
        responses, "question_id", "results.rank", "results.page", "results.text"
    ) == [
        (i, [1, 2], pages[slug], ["deal cards", "cards deal"])
        for i, _, slug, _, _ in questions
    ]


def test_serve_returns_every_distinct_edge_case_question(session):
    questions = create_input_df(session, "rule_questions", EDGE_CASE_QUESTIONS)
    responses = make_retriever(session, EDGE_CASE_PAGES).serve(
        questions, carry=["text"]
    )
    assert collect_sorted_rows(
        responses, "question_id", "question", "status", "results.page"
    ) == [
        (1, "score points", "ok", [2, 1, 3]),
        (2, "???", "ok", [1]),
        (3, None, "invalid", []),
        (4, "deal cards", "invalid", []),
        (5, "", "invalid", [1, 2]),
        (5, "deal cards", "ok", [1, 2]),
        (5, "score points", "ok", [1, 2]),
        (6, "deal cards", "ok", [1, 1]),
        (None, "deal cards", "ok", []),
    ]


def test_list_results_copies_repeated_text_in_small_batches():
    num_questions, text = 2000, "rule " * 200
    table = pa.table(
        {
            "top_k_chunks": [None] + [1] * num_questions,
            "text": [text] + [None] * num_questions,
        }
    )
    indices_except_last = np.arange(1, num_questions)
    results = indices_except_last, 0 * indices_except_last, np.ones(num_questions - 1)

    batches = list(list_results(table, results, ["top_k_chunks"], ["rank", "text"]))

    result_lists = pa.Table.from_batches(batches)["results"].to_pylist()
    assert result_lists == [[{"rank": 1, "text": text}]] * (num_questions - 1) + [[]]
    assert max(batch.nbytes for batch in batches) < num_questions * len(text) / 10
