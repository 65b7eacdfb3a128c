import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs

from meeplemill.llm import hash_arrays
from meeplemill.llm.arrays import hash_rows
from meeplemill.llm.hash_arrays import HashArrays
from meeplemill.llm.kneser_ney import (
    load_kneser_ney,
    modified_discounts,
    score_documents,
    train_kneser_ney,
)
from meeplemill.llm.texts import word_hashes
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows

START, END = "<start mark>", "<end mark>"


class ReferenceKneserNeyModel:
    """Dictionary-based implementation of the standard modified Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(
            token for text in texts for token in [*split_words(text), END]
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *modified_discounts([counts_of_counts[c] for c in range(1, 5)]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [*[START] * (self.order - 1), *split_words(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = self.followers[ngram[:-1]]
        if not successor_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = successor_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in successor_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(successor_counts.values())

    def figures(self, text):
        counts = [self.tokens[ngram[-1]] for ngram in self.ngrams(text)]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        ngram_counts = Counter(self.ngrams(text)).items()
        score = sum(
            frequency * math.log10(self.probability(ngram))
            for ngram, frequency in ngram_counts
        )
        return pytest.approx((len(counts), np.count_nonzero(counts), base_score, score))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order, tmp_path):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 70, 60, 40 * (seed % 9 + 1)) for seed in range(90)),
    ]
    texts = [
        *train_texts[:20],
        generate_text(500, 80),
        "never seen words",
        "w0 w1 " * 100_000,
    ]
    train_kneser_ney(documents(spark, train_texts), order, str(tmp_path))
    model = load_kneser_ney(spark, str(tmp_path))
    reference = ReferenceKneserNeyModel(train_texts, order)
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, texts), "score"), model
    )
    actual = collect_by_doc_id(scored_df, "n_tokens", "n_known", "base_score", "score")
    assert actual == {
        doc_id: reference.figures(text) for doc_id, text in enumerate(texts)
    }
    context = reference.ngrams(train_texts[-1])[5][:-1]
    total = sum(
        reference.probability((*context, word))
        for word in [*reference.tokens, "unknown"]
    )
    assert total == pytest.approx(1)


def test_discounts_match_hand_computed_values():
    assert modified_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        modified_discounts([5, 0, 1, 1])
        == modified_discounts([9, 1, 9, 1])
        == [0.5, 1, 1.5]
    )


def test_seen_word_order_lowers_perplexity_and_duplicate_rows_are_counted(spark):
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "a b c d"), (1, "a b c d"), (None, "b c d e")]
    )
    model = train_kneser_ney(docs_df)
    unseen_df = documents(spark, ["a b c d e", "e c a d b"])
    perplexities = collect_by_doc_id(score_documents(unseen_df, model), "perplexity")
    assert model.train_tokens == 15 and perplexities[0] < perplexities[1] / 3
    assert score_documents(docs_df, model).count() == 3


def test_empty_input_trains_model_with_empty_vocabulary(spark):
    model = train_kneser_ney(documents(spark, []))
    scored_df = score_documents(documents(spark, ["a b"]), model)
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0, 0)]
    assert score_documents(documents(spark, []), model).collect() == []


@given(
    st.lists(st.text("aAbé\0 \t\n\x0b\x1c") | st.text("a ", min_size=20), min_size=2)
)
def test_word_hashes_match_iff_words_are_equal(texts):
    word_counts, hashes = word_hashes(pa.array(texts)[1:])
    words = [word for text in texts[1:] for word in split_words(text)]
    assert word_counts.tolist() == [len(split_words(text)) for text in texts[1:]]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@pytest.mark.parametrize("check_bits", [32, 64])
def test_remote_shards_are_downloaded_and_memory_mapped(
    check_bits, tmp_path, monkeypatch
):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(hash_arrays, "arrow_file_system", lambda uri: (remote_fs, uri))
    monkeypatch.setattr(
        hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
    )
    values = np.arange(1, 20_000)
    hashes = hash_rows([values])
    table = HashArrays("remote", 2, 1, check_bits)
    for shard in range(2):
        shard_mask = (hashes % 2 == shard) & (values < 10_000)
        table.write(shard, hashes[shard_mask], [values[shard_mask]])
    assert (table.lookup(hashes)[0] == values * (values < 10_000)).all()
    assert len(list(tmp_path.glob("*.arrow"))) == 2


def test_lookup_deduplicates_and_sorts_hashes_per_shard(tmp_path, monkeypatch):
    values = np.arange(1, 600)
    hashes = hash_rows([values])
    table = HashArrays(tmp_path.as_uri(), 3, 2)
    counts = np.array([values, values % 4]) * (hashes % 3 < 2)
    for shard in range(3):
        shard_mask = (hashes % 3 == shard) & (counts[0] > 0)
        table.write(shard, hashes[shard_mask], list(counts[:, shard_mask]))
    find_calls, find = [], hash_arrays.Shard.find

    def find_spy(shard, query_hashes):
        find_calls.append(query_hashes.tolist())
        return find(shard, query_hashes)

    monkeypatch.setattr(hash_arrays.Shard, "find", find_spy)
    assert (table.lookup(np.tile(hashes, 50)) == np.tile(counts, 50)).all()
    assert find_calls == [
        sorted(hashes[hashes % 3 == shard].tolist()) for shard in range(3)
    ]
    assert (table.lookup(hashes[:9]) == counts[:, :9]).all()
    assert table.lookup(hashes[:0]).shape == (2, 0)
