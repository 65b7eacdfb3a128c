"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from meeplemill.sources.files import qualified

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class CheckpointSize:
    """A checkpoint's row count and estimated uncompressed size in bytes."""

    rows: int
    bytes: int


_sizes: WeakKeyDictionary[DataFrame, CheckpointSize] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir and not (current_dir or "").startswith(
        f"{qualified(spark, configured_dir)}/"
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        context.setCheckpointDir(_get_local_temp_folder(context))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path inside the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a reliable checkpoint and record its size (see ``get_materialized_size``).

    A DataFrame already materialized by this function is returned unchanged.
    """
    if is_materialized(rows):
        return rows
    get_shared_folder(rows.sparkSession)
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    observation = Observation()
    materialized_df = rows.observe(
        observation,
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum({row_size_sql}), 0) AS bytes"),
    ).checkpoint()
    _sizes[materialized_df] = CheckpointSize(**observation.get)
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether this DataFrame instance was produced by ``materialize``."""
    return rows in _sizes


def get_materialized_size(materialized_df: DataFrame) -> CheckpointSize:
    """Return the recorded size of a DataFrame produced by ``materialize``."""
    return _sizes[materialized_df]


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size as 8 bytes plus any variable-length data."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if not isinstance(data_type, ArrayType):
        return "8L"
    fixed_size_sql = f"8L + 8L * coalesce(array_size({expr}), 0)"
    if isinstance(data_type.elementType, StringType):
        return f"{fixed_size_sql} + octet_length(concat_ws('', {expr}))"
    element_size_sql = _byte_size_sql("element", data_type.elementType)
    if element_size_sql == "8L":
        return fixed_size_sql
    return f"{fixed_size_sql} + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size_sql}), 0)"


def _get_local_temp_folder(context: SparkContext) -> str:
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="meeplemill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
