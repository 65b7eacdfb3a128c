"""Read a folder into a DataFrame with one row per file."""

from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from meeplemill.operators.joins import repartition_by_key_hash
from meeplemill.sources.files import arrow_file_system, qualified
from meeplemill.workspace import materialize

_LISTING_SCHEMA = "filename string, modified_at timestamp_ntz"
_CHECKSUM_FILE_PATTERN = ".*.crc"
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 16


def read_folder(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return (filename, modified_at, content) for each file whose name matches the pattern.

    Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, making them
    appear deleted. Instead, one executor lists the folder and the reads are spread across tasks.
    """
    uri = qualified(spark, path)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = arrow_file_system(uri)
        mtimes = {
            entry.base_name: entry.mtime_ns // 1000
            for entry in file_system.get_file_info(fs.FileSelector(folder))
            if entry.is_file
            and fnmatchcase(entry.base_name, pattern)
            and not fnmatchcase(entry.base_name, _CHECKSUM_FILE_PATTERN)
        }
        columns = pa.array(list(mtimes), pa.string()), pa.array(
            mtimes.values(), pa.timestamp("us")
        )
        yield from pa.table(columns, ["filename", "modified_at"]).to_batches(
            _NAMES_PER_BATCH
        )

    def add_content_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, folder = arrow_file_system(uri)

        def read_file(filename: str) -> bytes:
            with file_system.open_input_file(f"{folder}/{filename}") as file:
                return file.read()

        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                sub_batch = batch.slice(offset, _FILES_PER_BATCH)
                contents = pa.array(
                    map(read_file, sub_batch["filename"].to_pylist()), pa.binary()
                )
                yield sub_batch.append_column("content", contents)

    listing_df = materialize(
        spark.range(1, numPartitions=1).mapInArrow(list_files, _LISTING_SCHEMA)
    )
    return repartition_by_key_hash(listing_df, "filename").mapInArrow(
        add_content_column, f"{_LISTING_SCHEMA}, content binary"
    )
