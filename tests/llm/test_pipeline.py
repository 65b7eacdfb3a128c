"""All documents, insults and addresses in these tests are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meeplemill.sources.exports import read_export
from tests.llm.support import generate_text
from tests.llm.test_packing import TOKENIZER_FILE
from tests.support import create_arrow_table, append_input_file, collect_sorted_rows

# The last three column names collide with columns that the stages use internally.
SCHEMA = """
    doc_id bigint, text string, lang string, source string, n_chars bigint, spans string,
    kept string, toxicity string"""


def write_corpus(data_dir, rows, labels):
    append_input_file(data_dir, "documents", create_arrow_table(SCHEMA, rows))
    append_input_file(
        data_dir, "labels", create_arrow_table("doc_id bigint, toxic int", labels)
    )


@pytest.fixture(scope="module")
def stage(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    long_text = generate_text(1, 50_000)
    texts = {
        1: f"{generate_text(2, 100)} you stupid idiot",
        2: generate_text(2, 100),
        3: long_text,
        4: long_text.replace(" ", "\n"),
        5: f"{long_text} and a little more",
        6: "Write to jo@example.org.",
        7: None,
        8: "",
    }
    rows = [
        (doc_id, text, None, "web", len(text or ""), "a", None, "c")
        for doc_id, text in texts.items()
    ]
    write_corpus(
        data_dir, [*rows, rows[1], (None, "no id")], [(1, 1), (2, 0), (3, None)]
    )
    packed_df = corpus_pipeline.run(spark, data_dir, data_dir)
    return lambda name: (
        packed_df if name == "packing" else read_export(spark, data_dir, name)
    )


def test_each_stage_consumes_previous_stage_output(stage):
    expected_ids = {
        "toxicity": [2, 2, 3, 4, 5, 6, 7, 8, None],
        "exact_dedup": [2, 3, 5, 6, 7],
        "near_dedup": [2, 3, 6, 7],
        "pii": [2, 3, 6, 7],
    }
    for name, ids in expected_ids.items():
        assert collect_sorted_rows(stage(name), "doc_id") == list(zip(ids))
        assert stage(name).dtypes == stage("documents").dtypes


def test_only_pii_redaction_modifies_rows(stage):
    changed_df = stage("pii").subtract(stage("documents"))
    assert collect_sorted_rows(changed_df) == [
        (6, "Write to <EMAIL>.", None, "web", 17, "a", None, "c")
    ]


def test_redacted_documents_are_packed_without_truncation(stage):
    token_counts = collect_sorted_rows(
        stage("packing").groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_counts
    )
    assert [row[0] for row in token_counts] == [2, 3, 6, 7]
    redacted_ids = Tokenizer.from_file(TOKENIZER_FILE).encode("Write to <EMAIL>.").ids
    packed_rows = collect_sorted_rows(
        stage("packing").filter("doc_id >= 6"), "doc_id", "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in packed_rows] == [
        [*redacted_ids, 2],
        [2],
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
