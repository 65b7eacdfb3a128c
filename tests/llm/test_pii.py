"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from meeplemill.llm import boosting
from meeplemill.llm.pii import find_personal_data, redact_personal_data, train_pii_model
from meeplemill.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, collect_sorted_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def run_redaction(spark, model, texts):
    redacted = collect_by_doc_id(
        redact_personal_data(documents(spark, texts), model), "text"
    )
    return [redacted[doc_id] for doc_id in range(len(texts))]


def test_spans_flagged_certain_match_strict_rules(session, model):
    rng = random.Random(1)
    fragments = [
        *"@.-+ ()😀é_\n0",
        "a@b.c",
        "1.2",
        "255.",
        "256.",
        "007",
        "+1 ",
        "41",
        "1111 " * 3,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "1.1.1.1.2.2.2.2",
        "9" * 400 + ".1.1.1",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_500)
    ]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(session, texts), model), "spans"
    )
    certain_spans = {
        doc_id: sorted(span[:3] for span in spans if span.certain)
        for doc_id, spans in spans_by_doc.items()
    }
    assert certain_spans == {
        doc_id: sorted(find_strict_spans(text)) for doc_id, text in enumerate(texts)
    }
    assert {span[0] for spans in certain_spans.values() for span in spans} == set(
        STRICT_RULES
    )


def test_classifies_ambiguous_spans_by_context(spark, model):
    expected_redactions = {
        "Call 415-555-0132 today.": "Call <PHONE> today.",
        "write to jo [at] example [dot] org now": "write to <EMAIL> now",
        "Ash was born on 03/14/1985 in town": "Ash was born on <BIRTHDATE> in town",
        "set password=hunter2hunter2 and go": "set password=<SECRET> and go",
        "SSN 078-05-1120, IBAN DE89 3704 0044 0532 0130 00.": "SSN <SSN>, IBAN <IBAN>.",
        "paid by 4111 1111 1111 1111 05/27": "paid by <CARD> 05/27",
        "login from 2001:db8::8a2e:7334 failed": "login from <IP> failed",
    }
    non_pii_texts = [
        "Your order 415-555-0132 has shipped.",
        "The release 03/14/1985 sold 120 000 000 items at 10:30:15.",
        "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8, version 2.0.",
        "Note: everything from 1990-2005 is fine, and so is 4337166598464391.",
    ]
    assert run_redaction(spark, model, [*expected_redactions, *non_pii_texts]) == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_detects_pii_in_unseen_examples(spark, model):
    unseen_df = generate_synthetic_examples(spark, 340).subtract(
        generate_synthetic_examples(spark)
    )
    rows = find_personal_data(
        unseen_df.withColumnRenamed("spans", "truth"), model
    ).collect()
    predictions = [
        {span[:3] for span in row.spans if row.truth or not span.certain}
        for row in rows
    ]
    assert (
        np.mean(
            [
                predicted == set(map(tuple, row.truth))
                for predicted, row in zip(predictions, rows)
            ]
        )
        > 0.96
    )


def test_redaction_preserves_non_pii_text(spark, model):
    texts = ["😀 a@b.c﻿é 10.0.0.1", "+1 415 555 0132@b.c!", *EDGE_CASE_TEXTS]
    assert run_redaction(spark, model, texts) == [
        "😀 <EMAIL>﻿é <IP>",
        "<PHONE>!",
        *EDGE_CASE_TEXTS,
    ]


def test_handles_long_texts_and_repetitive_patterns(spark, model):
    repetitive_texts = [
        "1 " * 100_000,
        "a" * 500_000 + " @",
        "+1" + "(" * 100_000,
        "ab." * 100_000 + "@",
    ]
    result_df = find_personal_data(documents(spark, repetitive_texts), model)
    assert not any(
        span.certain
        for spans in collect_by_doc_id(result_df, "spans").values()
        for span in spans
    )
    texts = ["é a@b.c " * 10_000, "x@y" + ".z" * 100_000]
    assert run_redaction(spark, model, texts) == ["é <EMAIL> " * 10_000, "<EMAIL>"]


def test_redaction_preserves_rows_and_columns_without_shuffles_or_python_udfs(
    spark, model
):
    input_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "a@b.c"), (1, "a@b.c"), (None, None)]
    ).coalesce(1)
    docs_df = with_conflicting_columns(input_df, "spans", "span", "row")
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "text", "spans") == [
        *[("<EMAIL>", "extra")] * 2,
        (None, "extra"),
    ]
    assert not re.search("Exchange|Python|Arrow|Pandas", physical_plan(redacted_df))
    assert run_redaction(spark, model, []) == []


def test_untrained_model_redacts_only_strict_rule_matches(spark):
    untrained_model = train_pii_model(generate_synthetic_examples(spark, 0))
    assert run_redaction(spark, untrained_model, ["call 415-555-0132, a@b.c"]) == [
        "call 415-555-0132, <EMAIL>"
    ]


def test_boosted_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(1).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 1) != (features[:, 2] > 3)
    trees = boosting.fit_trees(features, labels, trees=8)
    log_odds = boosting.log_odds(trees, features)
    features_df = create_df(
        spark, "doc_id bigint, f array<int>", list(enumerate(features.tolist()))
    )
    scored_df = features_df.selectExpr(
        "doc_id", f"{boosting.log_odds_sql(trees, 'f')} AS odds"
    )
    assert ((log_odds > 0) == labels).all()
    assert collect_by_doc_id(scored_df, "odds") == pytest.approx(
        dict(enumerate(log_odds))
    )


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(2)
    log_odds = rng.normal(size=20_000) * 4
    labels = rng.random(len(log_odds)) < boosting.sigmoid(log_odds / 2 - 1)
    assert boosting.fit_calibration(log_odds, labels) == pytest.approx(
        (0.5, -1), abs=0.06
    )
