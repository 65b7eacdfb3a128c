import sys
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from meeplemill.functions.encoders import HASHED_TERMS, Encoder
from meeplemill.operators import pages
from meeplemill.operators.fingerprints import with_fingerprints
from meeplemill.operators.indexing import RulebookIndex
from meeplemill.plans.rulebooks import extract_pdf_pages
from tests.awkward_tables import START, page, make_rulebook
from tests.support import (
    append_input_file,
    create_df,
    create_input_df,
    collect_sorted_rows,
)

FILES = {"a.pdf": make_rulebook(page(600), page(5)), "b.pdf": make_rulebook(page(7))}
REGISTRY = {"a": "a.pdf", "b": "b.pdf"}


def folder(spark, contents, days=0):
    rows = [
        (name, START + timedelta(days), content) for name, content in contents.items()
    ]
    return with_fingerprints(create_input_df(spark, "rulebook_files", rows))


def registry(spark, entries):
    return create_df(spark, "slug string, filename string", entries.items())


def get_run_counts(run):
    return run.files_updated, run.files_removed, run.chunks_embedded


@pytest.fixture
def index(spark, tmp_path):
    rulebook_index = RulebookIndex(spark, str(tmp_path))
    assert get_run_counts(
        rulebook_index.update(registry(spark, REGISTRY), folder(spark, FILES))
    ) == (2, 0, 4)
    return rulebook_index


def test_chunks_cover_each_page_with_expected_overlap(spark):
    chunk_sizes = {
        0: [],
        1: [1],
        500: [500],
        501: [500, 51],
        950: [500, 500],
        951: [500, 500, 51],
    }
    texts = [" ".join(map(str, range(word_count))) for word_count in chunk_sizes]
    chunks_df = pages.cut_chunks(
        pages.split_pages(folder(spark, {"a.pdf": make_rulebook(*texts)}))
    )
    assert collect_sorted_rows(
        chunks_df, "page", "chunk_index", "token_count", "text"
    ) == [
        (
            page_number,
            chunk_index,
            size,
            " ".join(map(str, range(450 * chunk_index, 450 * chunk_index + size))),
        )
        for page_number, expected_sizes in enumerate(chunk_sizes.values(), start=1)
        for chunk_index, size in enumerate(expected_sizes)
    ]


def test_mtime_only_change_updates_manifest_without_reembedding(spark, index):
    original_mtime = index.manifest().first().mtime
    assert get_run_counts(
        index.update(registry(spark, REGISTRY), folder(spark, FILES, days=1))
    ) == (0, 0, 0)
    assert set(collect_sorted_rows(index.manifest(), "mtime")) == {
        (original_mtime + 86_400,)
    }


def test_update_applies_registry_changes(spark, index):
    registry_df = registry(spark, {"a": "b.pdf", "c": "b.pdf"})
    files_df = folder(spark, FILES)
    assert get_run_counts(index.update(registry_df, files_df)) == (1, 1, 2)
    assert collect_sorted_rows(index.chunks()) == collect_sorted_rows(
        index.encode(files_df, registry_df)
    )
    assert collect_sorted_rows(index.manifest(), "slug", "filename") == [
        ("a", "b.pdf"),
        ("c", "b.pdf"),
    ]


def test_failed_update_leaves_index_intact_and_retry_succeeds(spark, index, tmp_path):
    def fail_to_load():
        raise OSError("executor lost")

    original_rows = collect_sorted_rows(index.listing())
    registry_df = registry(spark, REGISTRY)
    files_df = folder(spark, {"a.pdf": make_rulebook("shorter")})
    failing_index = RulebookIndex(
        spark, str(tmp_path), Encoder(HASHED_TERMS.name, fail_to_load)
    )
    with pytest.raises(Exception, match="executor lost"):
        failing_index.update(registry_df, files_df)

    reopened_index = RulebookIndex(spark, str(tmp_path))
    assert collect_sorted_rows(reopened_index.listing()) == original_rows
    assert get_run_counts(reopened_index.update(registry_df, files_df)) == (1, 1, 1)
    assert collect_sorted_rows(reopened_index.chunks(), "chunk_id", "text") == [
        ("a:1:0", "shorter")
    ]


def test_encoder_change_requires_full_reindex_before_search(spark, index, tmp_path):
    other_index = RulebookIndex(
        spark, str(tmp_path), Encoder("other", HASHED_TERMS.load)
    )
    registry_df = registry(spark, REGISTRY)
    with pytest.raises(ValueError, match="built with hashed-terms-384"):
        other_index.retriever(registry_df)
    assert get_run_counts(other_index.update(registry_df, folder(spark, FILES))) == (
        2,
        0,
        4,
    )


def test_upsert_and_purge_are_idempotent(spark, index):
    modified_df = folder(spark, {"b.pdf": make_rulebook("new", "more")})
    batch_df = index.encode(modified_df, registry(spark, REGISTRY))
    assert collect_sorted_rows(index.upsert(batch_df)) == [
        ("b:1:0", "updated"),
        ("b:2:0", "inserted"),
    ]
    assert collect_sorted_rows(index.upsert(batch_df)) == [
        ("b:1:0", "same"),
        ("b:2:0", "same"),
    ]
    for _ in range(2):
        index.purge(create_df(spark, "filename string", [("a.pdf",)]))
        assert collect_sorted_rows(index.chunks(), "chunk_id", "text") == [
            ("b:1:0", "new"),
            ("b:2:0", "more"),
        ]


def test_update_reverts_upserted_chunks(spark, index):
    original_rows = collect_sorted_rows(index.listing())
    modified_df = folder(spark, {"b.pdf": make_rulebook("new", "more")})
    index.upsert(
        index.encode(modified_df, registry(spark, {"b": "b.pdf", "c": "b.pdf"}))
    )
    assert get_run_counts(
        index.update(registry(spark, REGISTRY), folder(spark, FILES))
    ) == (1, 0, 1)
    assert collect_sorted_rows(index.listing()) == original_rows


def test_pdf_is_embedded_after_reader_is_configured(spark, tmp_path):
    # Not a valid PDF; the reader below is a stub.
    registry_df = registry(spark, REGISTRY)
    files_df = folder(spark, FILES | {"b.pdf": b"%PDF-\xff"})
    assert get_run_counts(
        RulebookIndex(spark, str(tmp_path)).update(registry_df, files_df)
    ) == (2, 0, 3)
    index_with_reader = RulebookIndex(
        spark, str(tmp_path), pdf_reader=lambda content: ["one page"]
    )
    assert get_run_counts(index_with_reader.update(registry_df, files_df)) == (1, 0, 1)


def test_retrieval_and_update_prune_unrelated_buckets(spark, tmp_path):
    index = RulebookIndex(spark, str(tmp_path), buckets=64)
    index.update(registry_df := registry(spark, REGISTRY), folder(spark, FILES))
    part_files = tmp_path.glob("chunks/*/bucket=*/*.parquet")
    (rulebook_a_part,) = [
        path for path in part_files if pq.read_metadata(path).num_rows == 3
    ]
    # Corrupt the part file so that any attempt to read it fails.
    rulebook_a_part.write_bytes(b"not Parquet")

    index = RulebookIndex(spark, str(tmp_path))
    assert get_run_counts(
        index.update(registry_df, folder(spark, FILES | {"b.pdf": b"new rule"}))
    ) == (1, 0, 1)
    questions_df = create_input_df(
        spark, "rule_questions", [(1, START, "b", "Which rule?", 4)]
    )
    results_df = index.retriever(registry_df).serve(questions_df, carry=["text"])
    assert collect_sorted_rows(results_df, "results.text") == [(["new rule"],)]


def test_reader_is_applied_only_to_pdf_content(spark, tmp_path):
    # Not a valid PDF: the stub reader below just splits the bytes after the file signature.
    files = [("a.pdf", START, b"%PDF-\xff|one| |three"), ("b.pdf", START, b"a|b")]
    append_input_file(tmp_path, "rulebook_files", files)
    pages_df = extract_pdf_pages(
        spark, str(tmp_path), lambda content: content[7:].decode().split("|")
    )
    expected = [
        ("a.pdf", 1, "one", 1),
        ("a.pdf", 3, "three", 1),
        ("b.pdf", 1, "a|b", 1),
    ]
    assert collect_sorted_rows(pages_df) == expected


def test_missing_pypdf_raises_descriptive_import_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "pypdf", None)
    with pytest.raises(ImportError, match="needs pypdf"):
        pages.read_with_pypdf(b"%PDF-1.7")
