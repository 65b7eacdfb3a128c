"""Helpers for reading tables as file streams and processing their micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meeplemill.session import task_count
from meeplemill.sources import files
from meeplemill.sources.tables import SCHEMAS, create_report_table, table_path


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a file stream.

    Without an ``interval``, such as '1 minute', the stream processes all available data and stops.
    A batch holds up to ``files_per_batch`` files or, if that is unset, about ``bytes_per_batch``.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 << 30


AVAILABLE_NOW = Pace()

# Streaming state retains every id seen, so use RocksDB to keep it off the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, settings: Pace
) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    path = table_path(data_dir, table_name)
    if files.is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not a plain file name.
        path = table_path(data_dir, f"{{{table_name}}}")
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if settings.files_per_batch is None:
        return reader.option("maxBytesPerTrigger", settings.bytes_per_batch).parquet(
            path
        )
    return reader.option("maxFilesPerTrigger", settings.files_per_batch).parquet(path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by a numeric key, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side combine, so each Arrow batch is deduplicated before the
    shuffle. Otherwise, all duplicates of a hot key would be sent to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def run_stream(
    stream_df: DataFrame,
    folder: str,
    settings: Pace,
    on_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run a streaming query, passing each micro-batch's new and updated rows to ``on_batch``.

    After a failure, Spark replays the last batch with the same batch id, so ``on_batch`` must be
    idempotent.
    """
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _state_store_defaults(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    query.awaitTermination()


def append_batch(
    batch_df: DataFrame, folder: str, table_name: str, batch_id: int
) -> None:
    """Write a micro-batch to its own table partition, overwriting that partition on replay."""
    batch_df.write.parquet(
        f"{table_path(folder, table_name)}/batch_id={batch_id}", mode="overwrite"
    )


def read_batches(
    spark: SparkSession, folder: str, table_name: str, schema: str
) -> DataFrame:
    """Read all rows written by ``append_batch``. The result is empty before the first batch."""
    if not files.exists(spark, table_path(folder, table_name)):
        return create_report_table(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(table_path(folder, table_name))
        .drop("batch_id")
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(task_count(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
