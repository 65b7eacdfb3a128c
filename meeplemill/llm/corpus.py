"""Shared conventions and helpers for operators on document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, min_by, struct, xxhash64

from meeplemill.operators.joins import lookup_join
from meeplemill.sources.exports import read_export
from meeplemill.workspace import materialize, get_materialized_size


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``. Repartition a single file across all cores, as it may be one row group."""
    documents = read_export(spark, data_dir, "documents")
    if len(documents.inputFiles()) == 1:
        return documents.repartition(
            spark.sparkContext.defaultParallelism, xxhash64("doc_id")
        )
    return documents


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_fold(num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: Column) -> DataFrame:
    """Keep the first row per ID according to ``order_by``, dropping rows with a null ID.

    Duplicates are detected from the ID column alone, so a table without any is not shuffled.
    """
    valid_rows = df.filter(col(id_column).isNotNull())
    counts = valid_rows.groupBy(col(id_column).alias("id")).count()
    duplicate_ids = materialize(counts.filter("count > 1").select("id"))
    if not get_materialized_size(duplicate_ids).rows:
        return valid_rows
    wrapped = valid_rows.select(
        col(id_column).alias("id"), order_by.alias("order"), _row_struct()
    )
    unique_rows = lookup_join(wrapped, duplicate_ids, "id", "left_anti")
    duplicate_rows = lookup_join(wrapped, duplicate_ids, "id", "left_semi")
    deduplicated = duplicate_rows.groupBy("id").agg(min_by("row", "order").alias("row"))
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each ``doc_id``, dropping rows with a null ID."""
    return deduplicate_by_id(docs, "doc_id", text_or_empty())


def document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, then apply ``deduplicate_by_doc_id``."""
    return deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_doc_id`` and drop the IDs in ``excluded``, preserving all columns."""
    wrapped = deduplicate_by_doc_id(docs).select("doc_id", _row_struct())
    return lookup_join(
        wrapped, excluded.select("doc_id"), "doc_id", "left_anti"
    ).select("row.*")


def _row_struct() -> Column:
    """Pack all input columns into a struct to avoid column name collisions in joins."""
    return struct("*").alias("row")
