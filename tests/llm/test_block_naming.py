import hashlib
import random
import re

from meeplemill.llm import block_naming
from meeplemill.llm.block_naming import drop_exact_duplicates, exact_duplicates
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, collect_sorted_rows

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force_deduplicate(texts):
    normalized = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode() for text in texts
    ]
    return {
        doc_id: (
            keep_id,
            normalized.count(text),
            keep_id == doc_id,
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, (text, keep_id) in enumerate(
            zip(normalized, map(normalized.index, normalized))
        )
    }


def test_duplicate_groups_are_exact_despite_bucket_collisions(session, monkeypatch):
    monkeypatch.setattr(block_naming, "_BUCKET_BITS", 1)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "é", " \n"], k=rng.randrange(7))) for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS[:7], "a b", "a\t\r\nb", " a b", *["ababab ab"] * 450]
    result_df = exact_duplicates(documents(session, texts), block_bytes=4)
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force_deduplicate(texts)


def test_distinguishes_long_texts_by_last_character_or_length(spark):
    long_text = "x" * (3 << 20)
    texts = [
        long_text + "a",
        long_text + "b",
        long_text,
        long_text + "a",
        long_text + "x",
        *EDGE_CASE_TEXTS,
    ]
    result_df = exact_duplicates(documents(spark, texts), block_bytes=1 << 18)
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force_deduplicate(texts)


def test_removes_duplicates_and_preserves_columns(spark):
    rows = [
        (3, "a  b"),
        (3, "a  b"),
        (4, "a b"),
        (5, "z"),
        (5, "c"),
        (6, None),
        (7, ""),
    ]
    rows += [(None, "d")]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "kept", "name", "first", "count"
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (3, "a  b"),
        (5, "c"),
        (6, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_physical_plans_have_no_python_udfs(spark, monkeypatch):
    plans, materialize = [], block_naming.materialize

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(block_naming, "materialize", materialize_spy)
    plans.append(
        physical_plan(exact_duplicates(documents(spark, ["abc"]), block_bytes=2))
    )
    assert len(plans) == 4 and not re.search("Python|Arrow|Pandas", "".join(plans))
