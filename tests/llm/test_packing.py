import os
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meeplemill.llm.packing import assemble_sequences, pack_documents
from meeplemill.llm.queries import WORD_VOCABULARY
from meeplemill.llm.tiers import balanced_steps, pack_windows
from meeplemill.llm.word_encoding import word_encoder
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 20_000),
    *(generate_text(seed, seed % 40) for seed in range(150)),
]
TEXTS += ["Word. word, WORD?! Été. it's. a.b ... <|ENDOFTEXT|> x<|endoftext|>."]


def run_packing(docs_df):
    return pack_documents(
        docs_df, word_encoder(TOKENIZER_FILE), 2, (32, 64, 128), pool_bytes=50_000
    )


def test_segments_cover_every_token_once_and_sequences_have_no_gaps(session):
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (4, "~ a later text"), (None, "no id")]
    docs_df = with_conflicting_columns(
        create_df(session, DOCUMENTS_SCHEMA, rows), "pool", "ids", "start"
    )
    segments = run_packing(docs_df).collect()
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (
            segment.start == len(tokens_by_doc[segment.doc_id])
            and len(segment.ids) == 4 * segment.length
        )
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    encodings = Tokenizer.from_file(TOKENIZER_FILE).encode_batch(
        [text or "" for text in TEXTS], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encodings)
    }
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id, segment.context]
        assert segment.doc_tokens == len(tokens_by_doc[segment.doc_id])
        sequence_lengths[segment.sequence_id, segment.context] += segment.length
    pad_lengths = [
        context - length
        for (_, context), length in sequence_lengths.items()
        if length != context
    ]
    assert len(pad_lengths) <= 3 and all(pad_length > 0 for pad_length in pad_lengths)


def test_result_is_independent_of_partitioning(spark, cramped):
    assert collect_sorted_rows(
        run_packing(documents(spark, TEXTS).coalesce(1))
    ) == collect_sorted_rows(run_packing(documents(cramped, TEXTS)))


def test_assemble_sequences_concatenates_segments_in_order(spark):
    (sequence,) = assemble_sequences(
        run_packing(documents(spark, [None, "a b", "a"]))
    ).collect()
    assert (sequence.context, sequence.lengths) == (32, [3, 2, 1])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [320, 321, 2, 320, 2, 2]


def test_empty_input_returns_no_segments(spark):
    assert run_packing(documents(spark, [])).collect() == []


def test_long_windows_are_filled_from_shorter_tiers():
    windows = pack_windows([11, 5, 6, 2, 3, 1], (4, 8, 16))
    layouts = [
        (context, [segment.length for segment in segments])
        for context, segments in windows
    ]
    assert layouts == [(16, [11, 5]), (8, [6, 2]), (4, [3, 1])]


@given(st.lists(st.integers(1, 50)))
def test_windows_cover_all_tokens_and_all_but_last_are_full(lengths):
    windows = pack_windows(lengths, (4, 8, 16))
    token_positions = [
        (doc_index, start + offset)
        for window in windows
        for length, doc_index, start in window.pieces
        for offset in range(length)
    ]
    assert sorted(token_positions) == [
        (doc, i) for doc, size in enumerate(lengths) for i in range(size)
    ]
    pad_lengths = [
        context - sum(segment.length for segment in segments)
        for context, segments in windows
    ]
    assert not any(pad_lengths[:-1]) and all(
        pad_length >= 0 for pad_length in pad_lengths
    )


def test_steps_balance_attention_cost_across_devices():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(5_000)]
    windows = pack_windows(lengths, (512, 1024, 2048, 4096))
    steps = list(balanced_steps(windows, 8, 4096))
    assert sorted(window for step in steps for _, window in step) == sorted(windows)
    makespan = 0
    for step in steps:
        assert len({window.context for _, window in step}) == 1
        devices = [device for device, _ in step]
        assert (
            np.bincount(devices, [window.context for _, window in step]).max() <= 4096
        )
        makespan += np.bincount(
            devices, [window.attention_cost for _, window in step]
        ).max()
    assert sum(window.attention_cost for window in windows) / (8 * makespan) > 0.95
