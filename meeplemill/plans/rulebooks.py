"""Jobs that validate the rulebook registry and build and maintain the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meeplemill.functions.encoders import HASHED_TERMS
from meeplemill.functions.vectors import entries
from meeplemill.operators import fingerprints, pages
from meeplemill.operators.indexing import LISTING_COLUMNS, RulebookIndex
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.pages import PdfReader, read_with_pypdf
from meeplemill.operators.registry import (
    audit_registry,
    match_titles,
    diff_registries,
    resolve_registry,
)
from meeplemill.operators.retrieval import compute_rulebook_sizes
from meeplemill.plans.inputs import (
    load_catalog,
    load_changed_files,
    load_files,
    load_game_ids,
    load_registry,
)
from meeplemill.sources.folders import read_folder
from meeplemill.sources.tables import read_table, create_report_table
from meeplemill.workspace import materialize, resolve_output_folder

_RUN_REPORT_SCHEMA = """
    run int, files_updated bigint, files_removed bigint, chunks_embedded bigint,
    chunks_stored bigint"""
_VERSION_LISTING_SCHEMA = """
    version int, chunk_id string, game_slug string, source_file string, page int,
    content_hash string, file_sha256 string, nonzero_slots int, action string"""


def load_chunks(spark: SparkSession, data_dir: str, registry: DataFrame) -> DataFrame:
    """Return the chunks for every registered slug, without embeddings."""
    file_chunks = pages.cut_chunks(
        pages.split_registered_pages(load_files(spark, data_dir), registry)
    )
    return pages.assign_chunks_to_slugs(file_chunks, registry)


def open_index(
    spark: SparkSession, data_dir: str, folder: str, registry: DataFrame
) -> RulebookIndex:
    """Open the index in ``folder``, building it from the original files if it does not exist."""
    index = RulebookIndex(spark, f"{folder}/index")
    if not index.exists():
        index.update(registry, load_files(spark, data_dir), full=True)
    return index


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the registry, the rulebook folder and the catalog."""
    raw_registry = read_table(spark, data_dir, "rulebook_registry")
    return audit_registry(
        raw_registry, load_files(spark, data_dir), load_game_ids(spark, data_dir)
    )


def registry_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each rulebook's game id against its title and suggest corrections for mismatches."""
    registry = resolve_registry(read_table(spark, data_dir, "rulebook_registry"))
    return match_titles(registry, load_catalog(spark, data_dir))


def file_fingerprints(
    spark: SparkSession, data_dir: str, rulebook_dir: str | None = None
) -> DataFrame:
    """Return each rulebook file's mtime and hash, from ``rulebook_dir`` if set, else the table."""
    if rulebook_dir is None:
        files = load_files(spark, data_dir)
    else:
        files = fingerprints.with_fingerprints(read_folder(spark, rulebook_dir))
    return files.select("filename", "mtime", "sha256")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split text rulebooks into numbered pages with word counts, dropping blank pages."""
    return pages.with_token_count(pages.split_pages(load_files(spark, data_dir)))


def extract_pdf_pages(
    spark: SparkSession, data_dir: str, reader: PdfReader = read_with_pypdf
) -> DataFrame:
    """Extract pages from PDF and text rulebooks, detecting the format from the file content."""
    return pages.with_token_count(
        pages.split_pages(load_files(spark, data_dir), reader)
    )


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count, word count and maximum page length of each rulebook file with text."""
    return (
        extract_pages(spark, data_dir)
        .groupBy("filename")
        .agg(
            count("*").alias("pages"),
            F.sum("token_count").alias("tokens"),
            F.max("token_count").alias("longest_page"),
        )
    )


def chunk_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split registered rulebooks into 500-word chunks (50-word overlap) with ids and hashes."""
    return load_chunks(spark, data_dir, load_registry(spark, data_dir))


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each chunk's hashed-term embedding."""
    embedded = chunk_pages(spark, data_dir).withColumn(
        "embedding", HASHED_TERMS.embed("text")
    )
    return embedded.select("chunk_id", entries("embedding", "slot", "weight"))


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count, chunk count and mean chunk size of each registered rulebook."""
    registry = load_registry(spark, data_dir)
    return compute_rulebook_sizes(registry, load_chunks(spark, data_dir, registry))


def manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each registered file as new, changed, unchanged or removed using the change log."""
    registry = resolve_registry(read_table(spark, data_dir, "rulebook_registry"))
    old_files = load_files(spark, data_dir)
    new_files = load_changed_files(spark, data_dir)
    return fingerprints.compare_folders(old_files, new_files, registry)


def index_rulebooks_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the search index from all registered files and list the stored chunks."""
    index = RulebookIndex(spark, f"{resolve_output_folder(spark, output_dir)}/index")
    index.update(load_registry(spark, data_dir), load_files(spark, data_dir), full=True)
    return index.listing()


def index_rulebooks_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the index and list its chunks, flagging the newly embedded ones."""
    registry = load_registry(spark, data_dir)
    index = open_index(
        spark, data_dir, resolve_output_folder(spark, output_dir), registry
    )
    run = index.update(registry, load_changed_files(spark, data_dir))
    embedded_slugs = run.updated_slugs.selectExpr(
        "slug AS game_slug", "true AS embedded_now"
    )
    return (
        lookup_join(index.listing(), embedded_slugs, "game_slug", "left")
        .select(*LISTING_COLUMNS, "embedded_now")
        .fillna(False, ["embedded_now"])
    )


def reindex_after_registry_edit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each subsequent registry version to the index and list the chunks after each update.

    Only added or remapped slugs are embedded. The ``action`` column records the type of change.
    """
    folder = resolve_output_folder(spark, output_dir)
    registry = load_registry(spark, data_dir)
    registry_versions = read_table(spark, data_dir, "registry_versions")
    listings = create_report_table(spark, [], _VERSION_LISTING_SCHEMA)
    for (version,) in sorted(registry_versions.select("version").distinct().collect()):
        index = open_index(spark, data_dir, folder, registry)
        previous_registry = registry
        edited_registry = resolve_registry(
            registry_versions.filter(col("version") == version)
        )
        registry = materialize(edited_registry.select("slug", "filename"))
        index.update(registry, load_files(spark, data_dir))
        actions = diff_registries(previous_registry, registry).toDF(
            "game_slug", "action"
        )
        listing = lookup_join(index.listing(), actions, "game_slug")
        listings = listings.unionByName(listing.withColumn("version", lit(version)))
    return listings


def upsert_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the chunks of all modified files into the index and report the action per chunk id."""
    registry = load_registry(spark, data_dir)
    index = open_index(
        spark, data_dir, resolve_output_folder(spark, output_dir), registry
    )
    changes = fingerprints.get_latest_changes(
        read_table(spark, data_dir, "rulebook_changes")
    )
    actions = index.upsert(index.encode(changes, registry))
    stored_chunks = index.chunks().select("chunk_id", "source_file", "content_hash")
    return stored_chunks.join(actions, "chunk_id", "left").fillna(
        "untouched", ["action"]
    )


def delete_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the chunks of changed and removed files from the index and list the remaining ones."""
    registry = load_registry(spark, data_dir)
    index = open_index(
        spark, data_dir, resolve_output_folder(spark, output_dir), registry
    )
    index.purge(
        manifest_diff(spark, data_dir).filter(col("status").isin("changed", "removed"))
    )
    return index.chunks().select("chunk_id", "game_slug", "source_file", "content_hash")


def reindex_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for four runs on a new index: initial, no-op, incremental and full rebuild."""
    folder = resolve_output_folder(spark)
    registry = load_registry(spark, data_dir)
    original = load_files(spark, data_dir)
    changed = load_changed_files(spark, data_dir)
    rows = []
    for files, full in (
        (original, False),
        (original, False),
        (changed, False),
        (changed, True),
    ):
        index = RulebookIndex(spark, folder)
        run = index.update(registry, files, full=full)
        metrics = run.files_updated, run.files_removed, run.chunks_embedded
        rows.append((len(rows) + 1, *metrics, index.chunks().count()))
    return create_report_table(spark, rows, _RUN_REPORT_SCHEMA)
