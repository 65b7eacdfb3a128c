"""Read and write output tables as Snappy-compressed Parquet at ``<folder>/<name>.parquet``."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from meeplemill.sources.tables import table_path

log = logging.getLogger(__name__)


def write_export(df: DataFrame, folder: str, name: str) -> int:
    """Write a table, overwriting any existing data, and return the number of rows written.

    Rows are counted during the write. An empty DataFrame is still written as an empty table.
    """
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(
        table_path(folder, name), mode="overwrite", compression="snappy"
    )
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, table_path(folder, name))
    return row_count


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(folder, name))


def export(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table and return a DataFrame that reads from the written files."""
    write_export(df, folder, name)
    return df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))
