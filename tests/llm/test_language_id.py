import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meeplemill.llm.ftrl import Ftrl, SparseRows, fit_temperature, log_softmax
from meeplemill.llm.language_id import (
    identify_languages,
    ngram_counts,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages with overlapping syllables.
SYLLABLES = {
    "aa": "ka mo ri te su na".split(),
    "bb": "ka mo sch ung ei ä".split(),
    "cc": "ri te eau oi è ka".split(),
}


def generate_language_text(language, seed, num_words=25):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 400 + ["bb"] * 60 + ["cc"] * 30
    rows = [
        (seed, generate_language_text(language, seed), language)
        for seed, language in enumerate(languages)
    ]
    rows += [rows[0]] * 200 + [
        (None, generate_language_text("bb", 0), None),
        (1, None, "zz"),
        (2, "", "zz"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, LABELLED_SCHEMA, rows), "class", "rank", "count"
    )
    return train_language_model(docs_df, texts_per_language=100, trainers=2)


def test_identifies_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 30
    texts = [
        generate_language_text(language, 1_000 + seed)
        for seed, language in enumerate(languages)
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "lang_score"
    )
    assert [predictions[doc_id][0] for doc_id in range(len(texts))] == languages
    assert np.mean([score for _, score in predictions.values()]) > 0.9
    assert model.languages == list(SYLLABLES)


def test_long_text_is_not_truncated(model):
    text = (
        generate_language_text("aa", 1, 3)
        + " "
        + generate_language_text("cc", 2, 100_000)
    )
    assert model.predict(pa.array([text]))[0]["language"].as_py() == "cc"


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "123 ?!", "😀"]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "lang_pred", "lang_score"
    )
    predictions = identify_languages(docs_df.union(docs_df), model).collect()
    assert len(predictions) == 2 * len(texts)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.33 <= row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "a", "aa")], ("aa", 1))]
)
def test_trains_with_zero_or_one_language(spark, rows, expected):
    model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, rows), epochs=1, trainers=2
    )
    result_df = identify_languages(documents(spark, ["text"]), model)
    assert collect_sorted_rows(result_df, "lang_pred", "lang_score") == [expected]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_ngrams_are_counted_within_each_text():
    texts = ["", "Abab ab", "é😀é"]
    counts = ngram_counts(pa.array(texts))
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        ngrams = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts.values[counts.rows == row]) == sorted(ngrams.values())


def test_ftrl_update_matches_hand_computed_weights():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 2, 3))
    example = SparseRows(1, np.array([0, 0]), np.array([0, 2]), np.array([1, 0.1]))
    optimizer.learn(state, example, np.array([0]))
    # A gradient of 0.5 gives weight (0.5 - 0.1) / (1 + 0.5 + 0.5); 0.05 is below the L1 threshold.
    assert optimizer.weights(state) == pytest.approx(
        np.array([[0.2, 0, 0], [-0.2, 0, 0]])
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(4_000, 3)) * 2
    labels = np.array([rng.choice(3, p=row) for row in np.exp(log_softmax(logits))])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
