"""Readers for the catalog and review exports, which are CSV files with a header row.

Fields may be multiline, so each file is read by one task. Split large exports into multiple files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from meeplemill.operators.joins import lookup_join
from meeplemill.sources.tables import SCHEMAS

# RFC 4180: a quote is escaped by doubling it, so backslash and NUL are ordinary characters.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Alternative column names used by some exports. Headers are lowercased before matching.
HEADER_ALIASES = {"user": "username"}

RATING_COLUMNS = ("review_id", "username", "rating", "id")
_RECORDS_PER_FILE = 1 << 40


def read_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog export as ``games_raw``, with text unchanged and empty fields as null."""
    return _read_by_header(spark, path, StructType.fromDDL(SCHEMAS["games_raw"]).names)


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the rating columns of the review export. Review comments are parsed but discarded."""
    return _read_by_header(spark, path, RATING_COLUMNS)


def _read_by_header(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read a record id and string columns by header name, ignoring column order and extra columns.

    If the id column is missing, records are numbered by file path and position within the file.
    A header mismatch between files fails the read instead of misaligning columns.
    """
    # Set the line separator explicitly; auto-detection would also rewrite it inside quoted fields.
    first_line = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "lineSep": line_sep,
        "enforceSchema": False,
    }
    inferred_columns = spark.read.options(**options).csv(path).columns
    headers = [
        "" if header == f"_c{i}" else header
        for i, header in enumerate(inferred_columns)
    ]
    by_name = {
        HEADER_ALIASES.get(header.lower(), header.lower()): header for header in headers
    }
    id_col, *text_cols = columns
    if missing := [name for name in text_cols if name not in by_name]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")

    schema = StructType([StructField(header, StringType()) for header in headers])
    df = spark.read.options(**options).schema(schema).csv(path)
    fields = [col(by_name[name]).alias(name) for name in text_cols]
    if id_col in by_name:
        return df.select(col(by_name[id_col]).try_cast("bigint").alias(id_col), *fields)
    return _with_record_numbers(df, fields, path).select(
        col("number").alias(id_col), *text_cols
    )


def _with_record_numbers(
    df: DataFrame, fields: Sequence[Column], path: str
) -> DataFrame:
    """Select ``fields`` and add a record ``number`` that is independent of input partitioning."""
    file_path = col("_metadata.file_path").alias("file")
    file_index = F.row_number().over(Window.orderBy("file")).cast("bigint") - 1
    files = df.sparkSession.read.load(path, "binaryFile").select(file_path)
    offsets = files.withColumn("first", file_index * _RECORDS_PER_FILE)
    indexed = df.select(
        file_path, monotonically_increasing_id().alias("place"), *fields
    )
    row_number = count("*").over(Window.partitionBy("file").orderBy("place"))
    return lookup_join(indexed, offsets, "file").withColumn(
        "number", col("first") + row_number
    )
