"""Tests for the sentence encoder, using a stub model with one-hot token embeddings."""

import numpy as np
import pytest

from meeplemill.plans.questions import embed_chunks_semantic
from tests.awkward_tables import START, make_rulebook
from tests.support import append_input_file

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

TOKEN_IDS = {"[CLS]": 0, "[UNK]": 1, "deal": 2, "cards": 3}
FLOAT, INT64 = 1, 7


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as a protobuf message. Varints must be below 16,384."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128, number // 128])
        )

    return b"".join(
        (
            encode_varint(field * 8) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field * 8 + 2) + encode_varint(len(value)) + value
        )
        for field, value in fields
    )


def one_hot_model():
    """Build an ONNX model with one Gather node that looks up token IDs in an identity matrix."""

    def encode_value_info(name, element_type):
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    identity = np.eye(4, dtype=np.float32).tobytes()
    graph = encode_protobuf_message(
        (
            1,
            encode_protobuf_message(
                (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
            ),
        ),
        (2, b"one-hot"),
        (
            5,
            encode_protobuf_message(
                (1, 4), (1, 4), (2, FLOAT), (8, b"table"), (9, identity)
            ),
        ),
        (11, encode_value_info(b"input_ids", INT64)),
        (12, encode_value_info(b"states", FLOAT)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def test_long_text_is_pooled_across_all_token_windows(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(TOKEN_IDS, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 0)]
    )
    tokenizer.enable_truncation(128)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(one_hot_model())
    append_input_file(tmp_path, "rulebook_registry", [{"entry_no": 1, "slug": "mill"}])
    append_input_file(
        tmp_path,
        "rulebook_files",
        [("mill.pdf", START, make_rulebook("deal " * 400 + "cards"))],
    )
    append_input_file(
        tmp_path, "rule_questions", [(7, START, "mill", "cards ?", None)] * 2
    )

    rows = sorted(embed_chunks_semantic(spark, str(tmp_path), str(tmp_path)).collect())

    assert [row[:2] for row in rows] == [("chunk", "mill:1:0"), ("question", "7")]
    for row, token_counts in zip(rows, ({0: 2, 2: 400, 3: 1}, {0: 1, 1: 1, 3: 1})):
        totals = np.array(list(token_counts.values()))
        assert row.embedding.positions == list(token_counts)
        assert row.embedding.weights == pytest.approx(totals / np.linalg.norm(totals))
