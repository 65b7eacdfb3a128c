"""Check corpus queries on the sample tables against SQL, plain Python or held-out labels."""

import hashlib
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meeplemill.llm import queries, statements
from meeplemill.sources.tables import table_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_by_doc_id,
    split_words,
)
from tests.llm.test_byte_bpe import make_tiktoken_encoder
from tests.llm.test_packing import TOKENIZER_FILE
from tests.llm.test_pii import STRICT_RULES, find_strict_spans
from tests.support import (
    create_arrow_table,
    append_input_file,
    physical_plan,
    collect_sorted_rows,
)

REFERENCE_SQL = {
    queries.nearest_embeddings: statements.HIGHEST_INNER_PRODUCTS_SQL,
    queries.near_duplicate_components: statements.SHINGLE_COMPONENTS_SQL,
    queries.exact_duplicate_groups: statements.EXACT_DEDUP_SQL,
    queries.deduplicated_lines: statements.LINE_DEDUP_SQL,
}


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(table_path(data_dir, table_name), columns=["doc_id", column])
    return dict(zip(*table.to_pydict().values()))


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_exact_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_corpus_sql(
        query(spark, sample_dir), REFERENCE_SQL[query], sample_dir
    )


def test_embeddings_are_floor_quantized_and_invalid_vectors_are_excluded(
    spark, tmp_path
):
    invalid_vectors = [None, [None], [float("nan")], [float("-inf")]]
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [0.999]),
        *zip((50, 100, 150, 3), invalid_vectors),
    ]
    append_input_file(tmp_path, "embeddings", rows)
    expected = [(0, 1, 2, 256 * 255), (0, 2, 1, -256)]
    assert (
        collect_sorted_rows(queries.nearest_embeddings(spark, str(tmp_path)))
        == expected
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    tokens = {doc_id: [*split_words(text), None] for doc_id, text in texts.items()}
    train_counts = Counter(
        token for doc_id in texts if fold(doc_id, 7) != 2 for token in tokens[doc_id]
    )
    total = train_counts.total()
    for row in rows:
        counts = np.array([train_counts[token] for token in tokens.pop(row.doc_id)])
        base_score = pytest.approx(
            np.log10((counts + 1) / (total + len(train_counts) + 1)).sum()
        )
        assert row[1:6] == (
            fold(row.doc_id, 7) == 2,
            len(counts),
            sum(counts > 0),
            total,
            base_score,
        )
    assert not tokens
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


def test_byte_bpe_matches_tiktoken_and_round_trips(spark, sample_dir, texts):
    encoded = dict(zip(texts, map(make_tiktoken_encoder(), texts.values())))
    assert collect_sorted_rows(
        queries.byte_bpe_round_trip(spark, sample_dir)
    ) == sorted(
        (doc_id, len(ids), sha256(ids_to_bytes(ids)), sha256(texts[doc_id].encode()))
        for doc_id, ids in encoded.items()
    )


@pytest.mark.parametrize("given", [EDGE_CASE_TEXTS, []], ids=["odd", "none"])
def test_round_trip_encodes_each_text_once(spark, tmp_path, given):
    append_input_file(
        tmp_path,
        "documents",
        create_arrow_table(DOCUMENTS_SCHEMA, list(enumerate(given))),
    )
    result_df = queries.byte_bpe_round_trip(spark, str(tmp_path))
    encode = make_tiktoken_encoder()
    assert physical_plan(result_df).count("over_slices(") == 1
    assert collect_sorted_rows(result_df) == [
        (
            doc_id,
            len(encode(text)),
            sha256(ids_to_bytes(encode(text))),
            sha256(text.encode()),
        )
        for doc_id, text in enumerate(text or "" for text in given)
    ]


def test_detects_toxicity_in_held_out_documents(spark, larger_dir):
    labels = read_column_by_id(larger_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    assert all(
        row[1::2] == (fold(row.doc_id, 5) == 0, row.score >= 0.5) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 99 * confusion[0, 1]
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    languages = read_column_by_id(sample_dir, "documents", "lang")
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_packing_preserves_tokens_and_pads_at_most_one_sequence(
    spark, sample_dir, texts
):
    encodings = Tokenizer.from_file(TOKENIZER_FILE).encode_batch(
        list(texts.values()), False, False
    )
    ids = {doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encodings)}
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        expected_ids = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(ids_to_bytes(expected_ids))
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, ids.values()))
    assert (
        sum(
            length not in (512, 1024, 2048, 4096)
            for length in sequence_lengths.values()
        )
        <= 1
    )


def test_pii_spans_are_counted_and_listed(spark, sample_dir, texts):
    result_df = queries.personal_data_spans(spark, sample_dir)
    rows = collect_by_doc_id(result_df, *result_df.columns[1:])
    extra_span_counts = Counter()
    for doc_id, text in texts.items():
        strict_spans = [":".join(map(str, span)) for span in find_strict_spans(text)]
        counts = (
            sum(span.startswith(pii_type) for span in strict_spans)
            for pii_type in STRICT_RULES
        )
        assert rows[doc_id][:-1] == (*counts, sha256(",".join(strict_spans).encode()))
        actual_spans = rows[doc_id][-1].split(",")
        assert [span for span in actual_spans if span in strict_spans] == strict_spans
        extra_span_counts.update(
            span.partition(":")[0] for span in set(actual_spans) - {"", *strict_spans}
        )
    assert set(extra_span_counts) == {"secret"}
