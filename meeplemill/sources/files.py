"""Helpers for small metadata files and folder listings, using Spark's Hadoop file system."""

import hashlib
import json
import uuid
from bisect import bisect_left
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def digest(value: Any) -> str:
    """Return a short hash of a JSON value, for use as a content-addressed folder name."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:16]


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small UTF-8 JSON file, overwriting any existing file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, ensure_ascii=False, indent=2).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a new JSON file by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, value)
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _locate(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer published {path} first.")


def find_next_file_number(spark: SparkSession, folder: str, start: int = 0) -> int:
    """Binary-search for a folder's next unused ``<number>.json``. Numbering must have no gaps."""

    def is_unused(number: int) -> bool:
        return not exists(spark, f"{folder}/{number}.json")

    end = start + 1
    while not is_unused(end):
        end *= 2
    return bisect_left(range(end), True, start, key=is_unused)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this job."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)


def arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``qualified`` URI to a PyArrow file system and path for use on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
