"""The persisted rulebook index: chunks with their embeddings, and a manifest of source files."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, size, struct, when

from meeplemill.functions.encoders import HASHED_TERMS, Encoder
from meeplemill.functions.vectors import VECTOR_TYPE
from meeplemill.operators.fingerprints import (
    CHANGE_ORDER,
    change_status,
    get_latest_changes,
)
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.pages import (
    PdfReader,
    cut_chunks,
    is_pdf,
    split_registered_pages,
    assign_chunks_to_slugs,
)
from meeplemill.operators.retrieval import Retriever
from meeplemill.session import run_concurrently, task_count
from meeplemill.sources.table_store import Change, Table, TableStore
from meeplemill.workspace import materialize, get_materialized_size

log = logging.getLogger(__name__)

LISTING_COLUMNS = (
    "chunk_id",
    "game_slug",
    "source_file",
    "page",
    "content_hash",
    "file_sha256",
    "nonzero_slots",
)

_TABLES = {
    "chunks": Table(
        f"""chunk_id string, game_slug string, source_file string, page int, chunk_index int,
        text string, token_count int, content_hash string, embedding {VECTOR_TYPE}""",
        ("game_slug", "chunk_id"),
    ),
    # One row per slug, so registry changes are detected the same way as file changes.
    "manifest": Table(
        "slug string, filename string, mtime double, sha256 string, encoder string, reader string",
        ("slug",),
    ),
    # Per-file high-water mark: the latest applied change log entry, including deletes.
    "applied": Table(
        "filename string, modified_at timestamp_ntz, change_id bigint", ("filename",)
    ),
}


@dataclass(frozen=True)
class IndexRun:
    """Metrics for one index update. ``updated_slugs`` holds the slugs that were embedded."""

    files_updated: int
    files_removed: int
    chunks_embedded: int
    updated_slugs: DataFrame


def build_embedded_chunks(
    files: DataFrame,
    registry: DataFrame,
    encoder: Encoder = HASHED_TERMS,
    pdf_reader: PdfReader | None = None,
) -> DataFrame:
    """Return each registered slug's chunks with ``embedding``. Shared files are embedded once."""
    registry = materialize(registry)
    chunks = cut_chunks(split_registered_pages(files, registry, pdf_reader))
    return assign_chunks_to_slugs(
        chunks.withColumn("embedding", encoder.embed("text")), registry
    )


class RulebookIndex:
    """A rulebook index stored in a single folder.

    Each update writes its chunks and manifest, then publishes both in one atomic commit. An
    interrupted run leaves the index unchanged, and a rerun repeats the work. Chunks are bucketed by
    slug (``buckets`` defaults to the task count), so queries and updates scan only their buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoder: Encoder = HASHED_TERMS,
        pdf_reader: PdfReader | None = None,
        buckets: int | None = None,
    ):
        self.encoder = encoder
        self._pdf_reader = pdf_reader
        chunks_table = replace(_TABLES["chunks"], buckets=buckets or task_count(spark))
        self._store = TableStore(spark, folder, _TABLES | {"chunks": chunks_table})

    def exists(self) -> bool:
        """Return whether the index has at least one commit."""
        return self._store.commits > 0

    def chunks(self, bucket_keys: DataFrame | None = None) -> DataFrame:
        """Read the embedded chunks, optionally pruned to the slug buckets of ``bucket_keys``."""
        return self._store.read("chunks", bucket_keys)

    def expire(self) -> None:
        """Clean up superseded data written by this instance; see ``TableStore.expire``."""
        self._store.expire()

    def manifest(self) -> DataFrame:
        """Return (slug, filename, mtime, sha256, encoder, reader) per slug whose file was found."""
        return self._store.read("manifest")

    def listing(self) -> DataFrame:
        """Return each chunk's identifiers, file hash and number of nonzero embedding entries."""
        file_hashes = self.manifest().selectExpr(
            "slug AS game_slug", "sha256 AS file_sha256"
        )
        chunks = self.chunks().withColumn("nonzero_slots", size("embedding.positions"))
        return lookup_join(chunks, file_hashes, "game_slug").select(*LISTING_COLUMNS)

    def retriever(self, registry: DataFrame) -> Retriever:
        """Build a retriever. The encoder must match the index for vectors to be comparable."""
        if other := self.manifest().filter(col("encoder") != self.encoder.name).first():
            raise ValueError(
                f"The index was built with {other.encoder}, not {self.encoder.name}."
            )
        return Retriever(registry, self.chunks, self.encoder)

    def encode(self, files: DataFrame, registry: DataFrame) -> DataFrame:
        """Run ``build_embedded_chunks`` with this index's encoder and PDF reader."""
        return build_embedded_chunks(files, registry, self.encoder, self._pdf_reader)

    def update(
        self, registry: DataFrame, files: DataFrame, *, full: bool = False
    ) -> IndexRun:
        """Sync the index with a resolved registry and a full ``with_fingerprints`` folder snapshot.

        Unless ``full`` is set, only slugs whose filename, content, encoder or PDF reader differ
        from the manifest are embedded. Slugs whose registry entry or file was removed are purged.
        """
        return self._synchronize(
            self.manifest(), registry, files, full or not self.exists(), {}
        )

    def apply_changes(self, registry: DataFrame, changes: DataFrame) -> IndexRun:
        """Apply a change log batch, skipping entries at or below each file's high-water mark."""
        version = struct(*CHANGE_ORDER)
        applied = self._store.read("applied").select("filename", version.alias("seen"))
        latest = get_latest_changes(changes).join(applied, "filename", "left")
        pending = materialize(latest.filter(isnull("seen") | (version > col("seen"))))
        affected = self.manifest().join(
            pending.select("filename"), "filename", "left_semi"
        )
        upserts = pending.filter(isnotnull("sha256"))
        return self._synchronize(
            affected, registry, upserts, False, {"applied": Change(pending)}
        )

    def upsert(self, chunks: DataFrame) -> DataFrame:
        """Upsert chunks from ``encode`` by id and return each one's ``chunk_id`` and ``action``.

        Unchanged chunks are not written, so the operation is idempotent. A modified slug no longer
        matches any source file, so the next ``update`` re-embeds it.
        """
        chunks = materialize(chunks)
        fingerprint = struct("source_file", "content_hash")
        stored = self.chunks(chunks).select("chunk_id", fingerprint.alias("stored"))
        action = (
            when(isnull("stored"), "inserted")
            .when(fingerprint == col("stored"), "same")
            .otherwise("updated")
        )
        joined = chunks.join(stored, "chunk_id", "left")
        actions = materialize(joined.select("chunk_id", action.alias("action")))
        changed = lookup_join(
            chunks, actions.filter("action != 'same'"), "chunk_id", "left_semi"
        )
        manifest_rows = changed.groupBy(col("game_slug").alias("slug")).agg(
            F.max("source_file").alias("filename"),
            lit(self.encoder.name).alias("encoder"),
            *(lit(None).alias(col_name) for col_name in ("mtime", "sha256", "reader")),
        )
        self._store.commit(
            {"chunks": Change(changed), "manifest": Change(manifest_rows)}
        )
        log.info("Added %d chunks", actions.filter("action = 'inserted'").count())
        return actions

    def purge(self, files: DataFrame) -> None:
        """Delete the chunks and manifest rows of each given ``filename``, across all its slugs."""
        removed = materialize(
            lookup_join(self.manifest(), files, "filename", "left_semi", columns=())
        )
        stale = self._chunks_of(removed)
        self._store.commit(
            {"chunks": Change(deletes=stale), "manifest": Change(deletes=removed)}
        )

    def _synchronize(
        self,
        manifest: DataFrame,
        registry: DataFrame,
        files: DataFrame,
        full: bool,
        extra_changes: dict[str, Change],
    ) -> IndexRun:
        """Reconcile the part of the index covered by ``manifest`` with the registered ``files``."""
        reader = when(is_pdf(), lit(_get_reader_name(self._pdf_reader))).alias("reader")
        encoder = lit(self.encoder.name).alias("encoder")
        sources = files.select("filename", "mtime", "sha256", encoder, reader)
        registered_sources = lookup_join(registry, sources, "filename")
        plan = materialize(_diff_sources(manifest, registered_sources, full))
        updated = materialize(
            plan.filter("status IN ('new', 'changed')")["slug", "new.filename"]
        )
        chunks = (
            self.encode(files, updated) if get_materialized_size(updated).rows else None
        )
        manifest_rows = plan.filter("new IS NOT NULL AND differs").select(
            "slug", "mtime", "new.*"
        )

        def commit() -> dict[str, int]:
            stale = (
                None if full else self._chunks_of(plan.filter("status != 'unchanged'"))
            )
            removed = None if full else plan.filter("status = 'removed'")
            changes = {
                "chunks": Change(upserts=chunks, deletes=stale, replace=full),
                "manifest": Change(
                    upserts=manifest_rows, deletes=removed, replace=full
                ),
            }
            return self._store.commit(changes | extra_changes)

        upsert_counts, file_counts = run_concurrently(
            plan.sparkSession, commit, lambda: _count_files(plan)
        )
        metrics = *file_counts, upsert_counts["chunks"]
        log.info("%d files updated, %d removed, %d chunks embedded", *metrics)
        return IndexRun(*metrics, updated.select("slug"))

    def _chunks_of(self, slugs: DataFrame) -> DataFrame:
        game_slugs = slugs.selectExpr("slug AS game_slug")
        return lookup_join(
            self.chunks(game_slugs), game_slugs, "game_slug", "left_semi"
        )


def _get_reader_name(reader: PdfReader | None) -> str:
    return (
        getattr(reader, "__qualname__", type(reader).__qualname__) if reader else "none"
    )


def _diff_sources(manifest: DataFrame, sources: DataFrame, full: bool) -> DataFrame:
    """Return each slug's ``old`` and ``new`` source, change ``status`` and ``differs`` flag."""
    source = struct("filename", "sha256", "encoder", "reader")
    joined = manifest.select(
        "slug", source.alias("old"), col("mtime").alias("old_mtime")
    ).join(sources.select("slug", source.alias("new"), "mtime"), "slug", "full")
    status = change_status(col("old"), col("new"))
    if full:
        status = when(status == "unchanged", "changed").otherwise(status)
    differs = (col("status") != "unchanged") | ~col("mtime").eqNullSafe(
        col("old_mtime")
    )
    return joined.withColumn("status", status).withColumn("differs", differs)


def _count_files(plan: DataFrame) -> tuple[int, int]:
    """Count the files embedded for at least one slug, and the files no longer referenced by any."""
    file_refs = plan.selectExpr("new.filename", "true AS used", "status").union(
        plan.selectExpr("old.filename", "false", "status")
    )
    return (
        file_refs.filter(isnotnull("filename"))
        .groupBy("filename")
        .agg(
            expr("any(used AND status != 'unchanged') AS updated"),
            expr("any(used) AS used"),
        )
        .selectExpr("count_if(updated)", "count_if(NOT used)")
        .first()
    )
