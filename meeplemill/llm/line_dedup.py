"""Incremental, reversible line deduplication across documents.

A ``LineIndex`` keeps an exact count of the documents containing each line, and records the smallest
document id as the line's owner. Sharded cuckoo filters track the lines with a count of two or more,
so other lines can skip the join with the counts. Documents can be inserted and deleted at any time.
The index never modifies a text, so deleting a line's owner restores the line in the next document
that contains it.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    xxhash64,
)

from meeplemill.llm.arrays import run_starts
from meeplemill.llm.corpus import document_texts
from meeplemill.llm.cuckoo import CuckooFilter
from meeplemill.llm.texts import make_text_udf
from meeplemill.operators.joins import (
    hash_block_id,
    explode_block_ids,
    find_hot_keys,
    lookup_join,
    with_salt_counts,
)
from meeplemill.session import broadcast_limit, rows_per_task, task_count
from meeplemill.sources.table_store import Change, Table, TableStore
from meeplemill.workspace import (
    materialize,
    resolve_output_folder,
    get_materialized_size,
)

MIN_KEY_LENGTH = 10

_TABLES = {
    "documents": Table("doc_id bigint, keys array<binary>", ["doc_id"]),
    "counts": Table("key binary, holders bigint, owner bigint", ["key"]),
    "filters": Table("shard int, content binary", ["shard"]),
    "layout": Table("shards int", ["shards"]),
}


class LineIndex:
    """A line index stored in one folder. Each change is one commit; the first fixes ``shards``.

    A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. Lines with keys under
    ``MIN_KEY_LENGTH`` code points are never removed, and long keys are not truncated. A null or
    empty text is one empty line. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, shards: int | None = None
    ):
        self._spark = spark
        self._store = TableStore(spark, resolve_output_folder(spark, folder), _TABLES)
        layout = self._store.read("layout").first()
        self._shards = layout.shards if layout else shards or task_count(spark)

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by id. This operation is idempotent."""
        added = materialize(_document_keys(document_texts(docs)))
        self._change(added, added.select("doc_id"))

    def delete(self, doc_ids: DataFrame) -> None:
        """Delete documents by ``doc_id``. Unknown and duplicate ids are ignored."""
        self._change(self._store.read("documents").limit(0), doc_ids.select("doc_id"))

    def shared_lines(self) -> DataFrame:
        """Return the ``key`` digest, ``holders`` and ``owner`` of lines in multiple documents."""
        return self._store.read("counts").filter("holders > 1")

    def deduplicate(self, docs: DataFrame, *, as_inserted: bool = False) -> DataFrame:
        """Return each ``doc_id`` and its ``text`` without shared lines owned by another document.

        ``n_lines`` is the original line count and ``n_dropped`` the number removed. An owner keeps
        every occurrence of its line. Pass ``as_inserted`` if every document is already indexed with
        exactly this text: the stored keys are then read instead of recomputed.
        """
        texts = document_texts(docs)
        doc_keys = (
            self._store.read("documents") if as_inserted else _document_keys(texts)
        )
        lines = doc_keys.select("doc_id", explode_outer("keys").alias("key"))
        drop_keys = (
            lookup_join(
                self._probably_shared(lines),
                self.shared_lines(),
                "key",
                columns=["owner"],
            )
            .filter("doc_id != owner")
            .groupBy("doc_id")
            .agg(collect_list("key").alias("lost"))
        )
        return lookup_join(texts, drop_keys, "doc_id", "left").mapInArrow(
            _drop_duplicate_lines,
            "doc_id bigint, text string, n_lines bigint, n_dropped bigint",
        )

    def _change(self, added: DataFrame, removed_ids: DataFrame) -> None:
        removed = materialize(
            lookup_join(
                self._store.read("documents"), removed_ids, "doc_id", "left_semi"
            )
        )
        counts = self._changed_counts(added, removed)
        layout = self._spark.range(1).select(lit(self._shards).alias("shards"))
        self._store.commit(
            {
                "documents": Change(added, removed),
                "counts": Change(
                    counts.filter("holders > 0"), counts.filter("holders = 0")
                ),
                "filters": Change(self._changed_filters(counts)),
                "layout": Change(layout, replace=True),
            }
        )

    def _changed_counts(self, added: DataFrame, removed: DataFrame) -> DataFrame:
        """Return each affected key's new ``holders`` and ``owner``, and old count (``before``)."""
        added_keys, removed_keys = (
            docs.select(
                "doc_id", explode("keys").alias("key"), lit(delta).alias("step")
            )
            for docs, delta in ((added, 1), (removed, -1))
        )
        deltas = (
            added_keys.union(removed_keys)
            .groupBy("key")
            .agg(
                F.sum("step").alias("step"),
                expr("min(doc_id) FILTER (WHERE step > 0) AS first_joining"),
                expr("min(doc_id) FILTER (WHERE step < 0) AS first_leaving"),
            )
        )
        counts = materialize(
            deltas.join(self._store.read("counts"), "key", "left").selectExpr(
                "key",
                "coalesce(holders, 0) AS before",
                "coalesce(holders, 0) + step AS holders",
                "least(first_joining, nullif(owner, first_leaving)) AS owner",
                "holders > 1 AND owner = first_leaving AS needs_heir",
            )
        )
        if not get_materialized_size(removed).rows:
            return counts
        documents = self._store.read("documents")
        remaining = lookup_join(
            documents, removed.select("doc_id"), "doc_id", "left_anti"
        )
        lines = remaining.select("doc_id", explode("keys").alias("key"))
        next_owners = (
            lookup_join(
                lines, counts.filter("needs_heir").select("key"), "key", "left_semi"
            )
            .groupBy("key")
            .agg(F.min("doc_id").alias("heir"))
        )
        with_next_owners = lookup_join(counts, next_owners, "key", "left")
        return with_next_owners.withColumn("owner", least("owner", "heir"))

    def _changed_filters(self, counts: DataFrame) -> DataFrame:
        """Insert newly shared keys, delete those no longer shared, and rebuild any full filter."""
        is_shared = col("holders") > 1
        changed_keys = counts.filter(is_shared != (col("before") > 1))
        updated = materialize(self._updated(self._store.read("filters"), changed_keys))
        full_shards = materialize(updated.filter("content IS NULL").select("shard"))
        if not get_materialized_size(full_shards).rows:
            return updated
        unchanged = self.shared_lines().join(counts, "key", "left_anti")
        shared = unchanged.union(counts.filter(is_shared).select(unchanged.columns))
        rebuild_keys = lookup_join(
            shared.withColumn("shard", self._shard()), full_shards, "shard", "left_semi"
        )
        return updated.dropna().union(self._updated(updated.limit(0), rebuild_keys))

    def _updated(self, filters: DataFrame, counts: DataFrame) -> DataFrame:
        changes = counts.select(self._shard(), xxhash64("key").alias("hash"), "holders")
        cogrouped = changes.groupBy("shard").cogroup(filters.groupBy("shard"))
        return cogrouped.applyInArrow(_update_filter, _TABLES["filters"].schema)

    def _probably_shared(self, lines: DataFrame) -> DataFrame:
        """Return the lines that match the cuckoo filters, which may include false positives.

        The filters are broadcast if they fit within the broadcast limit. Otherwise the lines are
        shuffled by shard, and a skewed shard (e.g. from a very common line) is salted across tasks.
        """
        filters = materialize(self._store.read("filters"))
        lines = lines.select(
            "doc_id", "key", self._shard(), xxhash64("key").alias("hash")
        )
        if get_materialized_size(filters).bytes <= broadcast_limit(self._spark):
            filters_bc = self._spark.sparkContext.broadcast(dict(filters.collect()))
            matches = lines.mapInArrow(
                lambda batches: _probe_all_shards(batches, filters_bc.value),
                lines.schema,
            )
            return materialize(matches.select("doc_id", "key"))
        lines = materialize(lines)
        num_tasks = col("count") / rows_per_task(self._spark)
        hot_keys = find_hot_keys(
            lines.groupBy("shard").count(), xxhash64("shard"), num_tasks
        )
        lines, filters = (
            with_salt_counts(side, ["shard"], hot_keys) for side in (lines, filters)
        )
        salted = lines.withColumn("salt", hash_block_id(col("_salts"), "doc_id"))
        replicated = filters.withColumn("salt", explode_block_ids(col("_salts")))
        cogrouped = salted.groupBy("shard", "salt").cogroup(
            replicated.groupBy("shard", "salt")
        )
        return materialize(
            cogrouped.applyInArrow(_probe_shard, "doc_id bigint, key binary")
        )

    def _shard(self) -> Column:
        return hash_block_id(self._shards, "key").alias("shard")


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Build a new index from ``docs`` and run ``LineIndex.deduplicate`` on them."""
    index = LineIndex(docs.sparkSession)
    index.insert(docs)
    return index.deduplicate(docs, as_inserted=True)


def _line_key(line: bytes) -> bytes | None:
    """Return the 128-bit digest of a line's key, or None if the key is too short."""
    key = line.strip().lower()
    if (
        len(key) < 4 * MIN_KEY_LENGTH
        and len(key.decode(errors="replace")) < MIN_KEY_LENGTH
    ):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _document_keys(texts: DataFrame) -> DataFrame:
    def extract_distinct_keys(chunk: pa.Array) -> pa.Array:
        lines_per_doc = (
            text.split(b"\n") for text in chunk.cast(pa.binary()).to_pylist()
        )
        keys = [sorted(set(map(_line_key, lines)) - {None}) for lines in lines_per_doc]
        return pa.array(keys, pa.list_(pa.binary()))

    keys = make_text_udf(extract_distinct_keys, "array<binary>")(col("text"))
    return texts.select("doc_id", keys.alias("keys"))


def _update_filter(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Return one shard's updated filter: null content on overflow, or no row if unchanged."""
    if not len(changes):
        return stored[:0]
    hashes = np.asarray(changes["hash"])
    is_shared = np.asarray(changes["holders"]) > 1
    if len(stored):
        cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
        cuckoo_filter.delete(hashes[~is_shared])
        content = (
            cuckoo_filter.to_bytes()
            if cuckoo_filter.insert(hashes[is_shared])
            else None
        )
    else:
        content = CuckooFilter.holding(hashes).to_bytes()
    return pa.table(
        {"shard": changes["shard"][:1], "content": pa.array([content], pa.binary())}
    )


def _probe_all_shards(
    batches: Iterator[pa.RecordBatch], serialized_filters: dict[int, bytes]
) -> Iterator[pa.RecordBatch]:
    filters = {
        shard: CuckooFilter(content) for shard, content in serialized_filters.items()
    }
    for batch in filter(len, batches):
        shards = np.asarray(batch["shard"])
        hashes = np.asarray(batch["hash"])
        order = np.argsort(shards)
        is_match = np.zeros(len(batch), bool)
        for rows in np.split(order, run_starts(shards[order])[1:]):
            if cuckoo_filter := filters.get(shards[rows[0]]):
                is_match[rows] = cuckoo_filter.contains(hashes[rows])
        yield batch.filter(is_match)


def _probe_shard(lines: pa.Table, stored: pa.Table) -> pa.Table:
    candidates = lines.select(["doc_id", "key"])
    if not len(stored) or not len(lines):
        return candidates[:0]
    cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
    return candidates.filter(cuckoo_filter.contains(np.asarray(lines["hash"])))


def _drop_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        texts, line_counts, dropped_counts = [], [], []
        for text, keys in zip(
            batch["text"].cast(pa.binary()), batch["lost"].to_pylist()
        ):
            lines, drop_keys = text.as_py().split(b"\n"), set(keys or ())
            retained = (
                [line for line in lines if _line_key(line) not in drop_keys]
                if keys
                else lines
            )
            texts.append(b"\n".join(retained))
            line_counts.append(len(lines))
            dropped_counts.append(len(lines) - len(retained))
        columns = [
            batch["doc_id"],
            pa.array(texts).view(pa.string()),
            line_counts,
            dropped_counts,
        ]
        yield pa.record_batch(columns, ["doc_id", "text", "n_lines", "n_dropped"])
