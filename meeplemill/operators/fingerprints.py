"""Detect changed rulebook files by content hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, sha2, when

from meeplemill.operators.top_k import first_per_group

CHANGE_ORDER = ("modified_at", "change_id")


def with_fingerprints(files: DataFrame) -> DataFrame:
    """Add ``mtime``, in Unix epoch seconds, and the ``sha256`` of the content, if any."""
    epoch_seconds = expr(
        "CAST(modified_at - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(24, 6))"
    )
    with_mtime = files.withColumn("mtime", epoch_seconds.cast("double"))
    return with_mtime.withColumn("sha256", sha2("content", 256))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per file with its fingerprint; deletions have a null hash.

    Hashing happens first, so a query that needs only hashes does not shuffle file content.
    """
    sort_order = [desc(column) for column in CHANGE_ORDER]
    return first_per_group(with_fingerprints(changes), ["filename"], sort_order)


def apply_changes(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log's upserts and deletes, returning a folder snapshot with fingerprints."""
    snapshot = with_fingerprints(files)
    unchanged = snapshot.join(
        changes.select("filename").distinct(), "filename", "left_anti"
    )
    upserts = get_latest_changes(changes).filter(isnotnull("sha256"))
    return unchanged.unionByName(upserts.select(snapshot.columns))


def change_status(old_fingerprint: Column, new_fingerprint: Column) -> Column:
    """Return 'new', 'removed', 'unchanged' or 'changed'; a null fingerprint means absent."""
    return (
        when(old_fingerprint.isNull(), "new")
        .when(new_fingerprint.isNull(), "removed")
        .when(old_fingerprint == new_fingerprint, "unchanged")
        .otherwise("changed")
    )


def compare_folders(
    old_snapshot: DataFrame, new_snapshot: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return (filename, status, old_sha256, new_sha256) for registered files in either snapshot."""
    status = change_status(col("old_sha256"), col("new_sha256"))
    return (
        old_snapshot.selectExpr("filename", "sha256 AS old_sha256")
        .join(
            new_snapshot.selectExpr("filename", "sha256 AS new_sha256"),
            "filename",
            "full",
        )
        .join(registry.select("filename").distinct(), "filename", "left_semi")
        .select("filename", status.alias("status"), "old_sha256", "new_sha256")
    )
