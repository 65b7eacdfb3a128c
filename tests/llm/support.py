"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

import duckdb

from meeplemill.sources.tables import table_path
from tests.support import assert_same_table, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "  Leading and trailing  ",
    "it's  two   spaces\n\nand\r\nlines \n",
    "no break　wide\x1cseparator\x85next",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "é ́combining ﻿mark \x00nul",
    "漢字かな交じり文 😀👩‍👩‍👧 𝔘𝔫𝔦",
    "<|endoftext|> 12345 3.14 $%^&*",
    "abcdefgh abcdefghi abcdefghabcdefgh abcdefghabcdefghi",
]


def documents(spark, texts):
    """Create a three-partition DataFrame of the texts, with ``doc_id`` starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(3)


def with_conflicting_columns(docs_df, *names):
    """Add string columns with the given names, plus one whose name needs quoting."""
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def generate_text(seed, num_words, vocab_size=300):
    """Generate random words, with frequencies skewed toward lower-numbered words."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size * rng.random() ** 2)}" for _ in range(num_words))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def collect_by_doc_id(result_df, *columns):
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = result_df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_matches_corpus_sql(result_df, sql, data_dir):
    """Assert that the DataFrame matches the DuckDB query on the columns the query returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)
