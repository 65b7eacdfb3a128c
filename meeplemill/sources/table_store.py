"""Keyed Parquet tables with atomic, incremental updates.

Rewriting a whole table for every batch is expensive, and a failure mid-write corrupts it. Instead,
an update writes only its own rows as a new part, then publishes a numbered JSON commit file that
lists each table's parts. Parts are merged on read, with later parts overriding earlier ones by key.
Files are immutable, so readers never see an interrupted update. Supports one writer at a time.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from meeplemill.operators.joins import hash_block_id
from meeplemill.session import run_concurrently
from meeplemill.sources import files
from meeplemill.sources.tables import create_report_table, table_path

MOST_PARTS = 8

# A table's parts as (name, row count), ordered from oldest to newest.
Parts = list[tuple[str, int]]


@dataclass(frozen=True)
class Table:
    """A table's schema and key columns.

    With ``buckets``, each part is partitioned by a hash of the first key column and sorted by key.
    The bucket count is fixed by the store's first commit.
    """

    schema: str
    key: Sequence[str]
    buckets: int = 0


@dataclass(frozen=True)
class Change:
    """Keys to delete, followed by rows to upsert. ``replace`` discards all existing rows."""

    upserts: DataFrame | None = None
    deletes: DataFrame | None = None
    replace: bool = False


class TableStore:
    """The tables in one folder, as of its latest commit.

    A writer declares its ``tables``, which start out empty. A reader needs only the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, Table] | None = None,
    ):
        self._spark, self._folder = spark, folder
        self.commits = files.find_next_file_number(spark, f"{folder}/commits")
        manifest = (
            files.read_json(spark, self._commit_path(self.commits - 1))
            if self.commits
            else {}
        )
        committed_tables = {
            name: Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self._tables = committed_tables | {
            name: replace(table, buckets=committed_tables.get(name, table).buckets)
            for name, table in (tables or {}).items()
        }
        self._parts: dict[str, Parts] = manifest.get("parts", {})
        self._batch_id: int = manifest.get("batch_id", -1)
        # Maps each part written by this instance to the last commit that referenced it.
        self._own_parts: dict[str, int] = {}

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of a table. Later commits do not affect the returned DataFrame.

        If ``keys_df`` is given, only the buckets for its values of the first key column are read.
        """
        table, buckets = self._tables[name], None
        if table.buckets and keys_df is not None:
            buckets_df = keys_df.select(
                hash_block_id(table.buckets, table.key[0])
            ).distinct()
            buckets = [bucket for (bucket,) in buckets_df.collect()]
        merged_df = self._merged(name, self._parts.get(name, []), buckets)
        return merged_df.filter("NOT deleted").drop("deleted")

    def commit(
        self, changes: Mapping[str, Change], batch_id: int | None = None
    ) -> dict[str, int]:
        """Atomically apply changes to multiple tables and return each table's upserted row count.

        A micro-batch that has already been committed is skipped.
        """
        if batch_id is not None and batch_id <= self._batch_id:
            return dict.fromkeys(changes, 0)
        writes = (
            partial(self._apply, name, change) for name, change in changes.items()
        )
        new_parts, upsert_counts = zip(*run_concurrently(self._spark, *writes))
        parts = self._parts | dict(zip(changes, new_parts))
        manifest = {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "parts": parts,
            "batch_id": self._batch_id if batch_id is None else batch_id,
        }
        files.publish_json(self._spark, self._commit_path(self.commits), manifest)
        self.commits, self._parts, self._batch_id = (
            self.commits + 1,
            parts,
            manifest["batch_id"],
        )
        for path in self._own_parts.keys() & self.live_paths():
            self._own_parts[path] = self.commits
        return dict(zip(changes, upsert_counts))

    def live_paths(self) -> list[str]:
        """Return the part folders in use. Others may be deleted once no job is using the store."""
        parts = (part for parts in self._parts.values() for part, _ in parts)
        return [table_path(self._folder, part) for part in parts]

    def expire(self, grace: int = MOST_PARTS) -> None:
        """Delete parts written by this instance and last referenced over ``grace`` commits ago.

        Readers must finish within that many commits. Parts from other runs are never deleted.
        """
        for path, last_referenced in list(self._own_parts.items()):
            if self.commits - last_referenced > grace:
                files.remove_folder(self._spark, path)
                del self._own_parts[path]

    def _commit_path(self, version: int) -> str:
        return f"{self._folder}/commits/{version}.json"

    def _apply(self, name: str, change: Change) -> tuple[Parts, int]:
        changes_df = self._merged(name, [])
        if change.upserts is not None:
            upserts_df = change.upserts.withColumn("deleted", lit(False))
            changes_df = changes_df.union(upserts_df.select(changes_df.columns))
        if change.deletes is not None:
            tombstones_df = change.deletes.select(*self._tables[name].key).withColumn(
                "deleted", lit(True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        new_parts, upsert_count = self._write(name, changes_df)
        parts = new_parts if change.replace else self._parts.get(name, []) + new_parts
        return (
            self._compact(name, parts) if len(parts) > MOST_PARTS else parts
        ), upsert_count

    def _compact(self, name: str, parts: Parts) -> Parts:
        """Merge the newest parts, including an older one once later parts total as many rows."""
        row_counts = [count for _, count in parts]
        candidate_starts = (
            i for i, count in enumerate(row_counts) if count <= sum(row_counts[i + 1 :])
        )
        start = next(candidate_starts, len(parts) - 2)
        merged_df = self._merged(name, parts[start:])
        compacted_parts, _ = self._write(
            name, merged_df if start else merged_df.filter("NOT deleted")
        )
        return parts[:start] + compacted_parts

    def _write(self, name: str, df: DataFrame) -> tuple[Parts, int]:
        """Write a new part and return its entry (omitted if empty) and the upserted row count."""
        part = f"{name}/{self.commits}-{uuid.uuid4().hex}"
        observation = Observation()
        count_exprs = expr("count(*) AS rows"), expr("count_if(NOT deleted) AS upserts")
        table = self._tables[name]
        path = table_path(self._folder, part)
        if table.buckets:
            bucketed_df = df.withColumn(
                "bucket", hash_block_id(table.buckets, table.key[0])
            )
            rebalanced_df = bucketed_df.hint("rebalance", "bucket").observe(
                observation, *count_exprs
            )
            sorted_df = rebalanced_df.sortWithinPartitions("bucket", *table.key)
            sorted_df.write.parquet(path, partitionBy="bucket")
        else:
            df.observe(observation, *count_exprs).write.parquet(path)
        self._own_parts[path] = self.commits
        metrics = observation.get
        return [(part, metrics["rows"])] if metrics["rows"] else [], metrics["upserts"]

    def _merged(
        self, name: str, parts: Parts, buckets: list[int] | None = None
    ) -> DataFrame:
        """Return each key's rows from its latest part, without aggregating the base part."""
        table = self._tables[name]
        schema = f"{table.schema}, deleted boolean"
        reader = self._spark.read.schema(f"{schema}, bucket int")
        bucket_filter = lit(True) if buckets is None else col("bucket").isin(buckets)
        paths = (table_path(self._folder, part) for part, _ in parts)
        part_dfs = [
            reader.parquet(path).filter(bucket_filter).drop("bucket") for path in paths
        ]
        if len(part_dfs) < 2:
            return (
                part_dfs[0]
                if part_dfs
                else create_report_table(self._spark, [], schema)
            )
        indexed_dfs = [
            part_df.withColumn("layer", lit(i)) for i, part_df in enumerate(part_dfs)
        ]
        updates_df = reduce(DataFrame.union, indexed_dfs[1:])
        latest_layer_df = updates_df.groupBy(*table.key).agg(
            F.max("layer").alias("newest")
        )
        return (
            indexed_dfs[0]
            .union(updates_df)
            .join(latest_layer_df, list(table.key), "left")
            .filter("newest IS NULL OR newest = layer")
            .select(part_dfs[0].columns)
        )
