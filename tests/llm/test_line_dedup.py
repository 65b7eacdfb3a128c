import random

import numpy as np

from meeplemill.llm.cuckoo import CuckooFilter
from meeplemill.llm.line_dedup import LineIndex, deduplicate_lines
from meeplemill.sources.table_store import TableStore
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    with_conflicting_columns,
)
from tests.support import create_df

COLUMNS = ("text", "n_lines", "n_dropped")


def brute_force_deduplicate_lines(texts_by_id):
    first_doc_ids, expected = {}, {}
    for doc_id, text in sorted(texts_by_id.items()):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(" \t\r\x0b\x0c")) for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        expected[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return expected


def table(session, texts_by_id):
    return create_df(session, DOCUMENTS_SCHEMA, list(texts_by_id.items()))


def test_edge_case_lines_and_rows_match_brute_force(spark):
    long_text = "long " * 200_000
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, long_text, long_text + "x"]
    texts += ["ten  chars\nnine char\nééééééééé\nten  chars\nÉcole du soir"]
    texts += [" TEN  CHARS\r\nnine char\nééééééééé\nécole du soir\nten  chars\n"]
    rows = [*enumerate(texts), (4, "one"), (4, "two"), (None, long_text)]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "key", "lost", "n_lines"
    )
    actual = collect_by_doc_id(deduplicate_lines(docs_df), *COLUMNS)
    assert actual == brute_force_deduplicate_lines(dict(enumerate(texts)))
    assert actual[len(texts) - 1] == ("nine char\nééééééééé\nécole du soir\n", 6, 2)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(table(spark, {})).collect() == []


def test_incremental_inserts_and_deletes_match_full_recompute(session, tmp_path):
    rng, corpus = random.Random(1), {}

    def generate_batch(doc_ids, line_cardinality):
        lines = (
            f"numbered line {rng.randrange(line_cardinality)}" for _ in range(10**6)
        )
        return {
            n: "\n".join(["a very common line", next(lines), next(lines)])
            for n in doc_ids
        }

    steps = [
        (generate_batch(range(100, 110), 10), []),
        (generate_batch([*range(50, 104), *range(200, 400)], 400), []),
        ({}, [*range(40, 102), 50, None, 300]),
    ]
    for upserts, deleted_ids in steps:
        index = LineIndex(session, str(tmp_path), shards=2 + len(corpus))
        if upserts:
            index.insert(table(session, upserts))
        else:
            index.delete(
                create_df(
                    session, "doc_id bigint", [(doc_id,) for doc_id in deleted_ids]
                )
            )
        corpus = {
            n: text for n, text in (corpus | upserts).items() if n not in deleted_ids
        }
        assert collect_by_doc_id(
            index.deduplicate(table(session, corpus)), *COLUMNS
        ) == brute_force_deduplicate_lines(corpus)

    index.delete(table(session, corpus))
    store = TableStore(session, str(tmp_path))
    assert store.read("counts").count() == 0
    assert not any(any(row.content) for row in store.read("filters").collect())


def test_cuckoo_filter_has_no_false_negatives_after_deletes():
    cuckoo_filter = CuckooFilter.holding(np.arange(30_000))
    assert cuckoo_filter.insert(np.arange(30_000, 58_000))
    cuckoo_filter.delete(np.arange(0, 58_000, 2))
    restored = CuckooFilter(cuckoo_filter.to_bytes())
    assert restored.contains(np.arange(1, 58_000, 2)).all()
    assert restored.contains(np.arange(0, 400_000, 2)).mean() < 1 / 8_000
    assert not restored.insert(np.arange(10**6, 10**6 + 40_000))
