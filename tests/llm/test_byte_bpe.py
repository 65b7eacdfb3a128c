import base64
import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meeplemill.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from meeplemill.llm.queries import BYTE_VOCABULARY
from meeplemill.llm.splitting import SPLIT_PATTERN
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)


def make_tiktoken_encoder(ranks=None):
    lines = map(bytes.split, Path(RANK_FILE).read_bytes().splitlines())
    ranks = ranks or {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_rank_file(RANK_FILE)


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoder()


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, expected):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids", "decoded"
    )
    result_df = decode_documents(encode_documents(docs_df, vocabulary), vocabulary)
    assert collect_by_doc_id(result_df, "ids", "decoded") == {
        doc_id: (expected(text or ""), (text or "").encode())
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" 'ste\n")), min_size=1
    )
)
def test_arbitrary_text_encoding_matches_tiktoken(vocabulary, expected, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_recent_unicode_letter_splitting_matches_tiktoken(vocabulary, expected):
    texts = [
        f"a{chr(code_point)}'s"
        for code_point in (0x088F, 0x1C89, 0x10940, 0x11DE0, 0x323B0)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_very_long_pretokens_match_tiktoken(vocabulary, expected):
    letters = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    texts = [
        "a" * 30_001,
        " " * 20_000 + "x",
        "ab" * 9_000,
        "語" * 4_000,
        letters,
        letters[:3_000],
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(3))
def test_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"ab", repeat=size)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(tokens, 20)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=size)) for size in (*range(1, 40), 8_200)]
    actual = ByteBpe(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_tiktoken_encoder(ranks), texts))


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64], [64, None], [-1], [10**6]]
    encoded_df = create_df(
        spark, "doc_id bigint, ids array<int>", list(enumerate(token_id_lists))
    )
    decoded = collect_by_doc_id(decode_documents(encoded_df, vocabulary), "decoded")
    assert decoded == {0: None, 1: b"", 2: b"a", 3: None, 4: None, 5: None}


def test_handles_duplicate_rows_null_doc_ids_and_empty_input(spark, vocabulary):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, "")])
    actual = collect_sorted_rows(encode_documents(docs_df, vocabulary), "doc_id", "ids")
    assert actual == [(1, [64]), (1, [64]), (None, [])]
    assert (
        collect_sorted_rows(encode_documents(documents(spark, []), vocabulary), "ids")
        == []
    )


def test_invalid_utf8_round_trips(spark, vocabulary):
    # Synthetic byte strings that are deliberately invalid UTF-8.
    invalid_utf8 = [
        b"caf\xc3",
        b"\xa9 x",
        b"\xff\xfe ok",
        b"\xc2",
        b"\xa0a",
        b"\xed\xa0\x80's",
    ]
    raw_df = create_df(
        spark, "doc_id bigint, raw binary", list(enumerate(invalid_utf8))
    ).coalesce(1)
    docs_df = raw_df.selectExpr("doc_id", "string(raw) AS text")
    result_df = decode_documents(encode_documents(docs_df, vocabulary), vocabulary)
    assert collect_by_doc_id(result_df, "decoded") == dict(enumerate(invalid_utf8))
