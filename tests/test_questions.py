import random

import numpy as np
import pyarrow as pa
import pytest

from meeplemill.functions.batches import normalize_rows
from meeplemill.functions.encoders import count_hashed_terms
from meeplemill.functions.neighbours import cell_search, chunk_cells, exact_search
from meeplemill.operators.answers import NOT_FOUND
from meeplemill.plans import questions
from meeplemill.sources.exports import read_export
from tests.awkward_tables import START, make_rulebook
from tests.brute_force import run_reference_sql
from tests.support import append_input_file, collect_sorted_rows

# Synthetic rulebook and questions for these tests.
PAGES = [
    "Shuffle the deck. Deal five cards to each player.",
    "Mills score {two} points, or 100%s in\\winter. Ties go to the youngest.",
]
QUESTION_TEXTS = [
    "How many cards do we deal?",
    "What do mills {score} %s?",
    "Is it raining in Oslo?",
    "ab",
]


@pytest.fixture(scope="module")
def mill_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("mill"))
    append_input_file(data_dir, "rulebook_registry", [{"entry_no": 1, "slug": "mill"}])
    append_input_file(
        data_dir, "rulebook_files", [("mill.pdf", START, make_rulebook(*PAGES))]
    )
    question_rows = [
        (question_id, START, "mill", text, 2)
        for question_id, text in enumerate(QUESTION_TEXTS)
    ]
    append_input_file(data_dir, "rule_questions", question_rows)
    return data_dir


def test_prompts_and_rejected_questions_are_exported(spark, mill_dir, tmp_path):
    questions.ask_rulebooks(spark, mill_dir, str(tmp_path))
    prompts = collect_sorted_rows(read_export(spark, str(tmp_path), "prompts"))

    _, chunk_ids, pages, system_prompt, user_prompt = prompts[1]
    assert (len(prompts), chunk_ids, pages) == (3, ["mill:2:0", "mill:1:0"], [2, 1])
    assert NOT_FOUND in system_prompt
    assert user_prompt == (
        f"Context from rulebook:\n[Page 2]\n{PAGES[1]}\n\n[Page 1]\n{PAGES[0]}"
        f"\n\nQuestion: {QUESTION_TEXTS[1]}\n\nAnswer:"
    )
    assert prompts == collect_sorted_rows(questions.assemble_prompts(spark, mill_dir))
    rejected_df = read_export(spark, str(tmp_path), "rejected_questions")
    assert collect_sorted_rows(rejected_df, "question_id", "status") == [(3, "invalid")]


def test_answers_quote_rulebook_or_return_not_found(spark, mill_dir):
    answers = collect_sorted_rows(questions.generate_answers(spark, mill_dir))
    assert answers[1][-1] == [(2, "mill:2:0", PAGES[1]), (1, "mill:1:0", PAGES[0])]
    assert [answer[:-1] for answer in answers] == [
        (0, "Deal five cards to each player. (page 1)", True, [1]),
        (1, "Mills score {two} points, or 100%s in\\winter. (page 2)", True, [2]),
        (2, NOT_FOUND, False, []),
    ]


def test_language_model_generates_answers_from_prompts(spark, mill_dir):
    def stub_model(system_prompts, user_prompts):
        return [
            NOT_FOUND if "Oslo" in prompt else prompt.split("\n")[1]
            for prompt in user_prompts
        ]

    assert collect_sorted_rows(
        questions.generate_answers(spark, mill_dir, lambda: stub_model).drop("sources")
    ) == [
        (0, "[Page 1]", True, [1]),
        (1, "[Page 2]", True, [2]),
        (2, NOT_FOUND, False, []),
    ]


def test_clustered_search_has_high_recall_and_exact_cosine_scores(sample_dir):
    texts = sorted(
        chunk["text"] for chunk in run_reference_sql("chunk_pages", sample_dir)
    )
    rng = random.Random(0)
    queries = [" ".join(rng.choices(text.split(), k=8)) for text in texts]
    chunk_vectors, query_vectors = (
        normalize_rows(count_hashed_terms(pa.array(batch)))
        for batch in (texts, queries)
    )

    search_args = query_vectors, chunk_vectors, np.full(len(query_vectors), 8)
    exact_cosines = exact_search(*search_args)[2].reshape(-1, 8)
    _, neighbours, cosines = (
        array.reshape(-1, 8)
        for array in cell_search(*search_args, chunk_cells(chunk_vectors))
    )
    _, single_query_neighbours, _ = cell_search(
        query_vectors[7:8], chunk_vectors, np.array([8]), chunk_cells(chunk_vectors)
    )

    np.testing.assert_allclose(
        cosines,
        np.einsum("qd,qkd->qk", query_vectors, chunk_vectors[neighbours]),
        atol=1e-12,
    )
    assert (
        all(len(set(row)) == 8 for row in neighbours)
        and (single_query_neighbours == neighbours[7]).all()
    )
    assert 0.9 <= np.mean(cosines >= exact_cosines[:, -1:] - 1e-6) < 1


def test_approximate_retrieval_preserves_row_count_with_high_recall(spark, awkward_dir):
    exact_scores = {
        (row["question_id"], row["rank"]): row["similarity"]
        for row in run_reference_sql("retrieve_chunks", awkward_dir)
    }
    cutoff_scores = {
        question_id: similarity
        for (question_id, _), similarity in sorted(exact_scores.items())
    }
    approx_results = questions.retrieve_chunks_approx(spark, awkward_dir).collect()

    assert sorted(row[:2] for row in approx_results) == sorted(exact_scores)
    assert (
        np.mean(
            [
                row.similarity >= cutoff_scores[row.question_id] - 1e-6
                for row in approx_results
            ]
        )
        >= 0.9
    )
