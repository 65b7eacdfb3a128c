"""JSON inputs and outputs: the name lookup, the rulebook registry, logs and stored liked lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_substr,
    try_validate_utf8,
    when,
    xxhash64,
)

from meeplemill.sources import files
from meeplemill.sources.folders import read_folder
from meeplemill.sources.tables import SCHEMAS
from meeplemill.workspace import materialize

LOOKUP_FILE = "game_lookup.json"


def write_lookup(entries_df: DataFrame, folder: str) -> None:
    """Write the top-k entries from ``build_lookup_entries`` as a JSON object mapping id to name."""
    names_by_id = {
        str(entry.game_id): entry.name
        for entry in entries_df.orderBy("position").collect()
    }
    files.write_json(entries_df.sparkSession, f"{folder}/{LOOKUP_FILE}", names_by_id)


def clear_existing_lookup(spark: SparkSession, folder: str) -> None:
    """Clear a folder's lookup file, if present, before its source tables are overwritten."""
    if files.exists(spark, f"{folder}/{LOOKUP_FILE}"):
        files.write_json(spark, f"{folder}/{LOOKUP_FILE}", {})


def read_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored lookup as (position, game_id, name), with 1-based positions."""
    raw_df = spark.read.text(f"{folder}/{LOOKUP_FILE}", wholetext=True)
    entries_df = raw_df.select(posexplode(from_json("value", "map<string,string>")))
    return entries_df.select(
        (col("pos") + 1).alias("position"),
        col("key").cast("bigint").alias("game_id"),
        col("value").alias("name"),
    )


def read_registry_json(
    spark: SparkSession, path: str, *, id_key: str = "game_id"
) -> DataFrame:
    """Read JSON arrays of registry entries with the ``rulebook_registry`` schema.

    ``id_key`` is the JSON key that holds the catalog id. Entries without an ``entry_no`` are
    numbered in file order. A malformed file fails the read, because treating it as empty would
    make the indexer purge its rulebooks.
    """
    schema = SCHEMAS["rulebook_registry"].replace("game_id", f"`{id_key}`")
    entries_df = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    return entries_df.withColumnRenamed(id_key, "game_id").withColumn(
        "entry_no", coalesce("entry_no", monotonically_increasing_id())
    )


def read_log_json(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read JSON Lines with the schema of a log table, such as ``recommend_requests``.

    If a record has a type mismatch or no id, all fields except the id are set to null so that
    validation rejects it. A single null would be treated as an omitted field and given a default.
    """
    schema = f"{SCHEMAS[table_name]}, _corrupt_record string"
    raw_df = spark.read.json(path, schema, columnNameOfCorruptRecord="_corrupt_record")
    id_column, *fields, corrupt_column = raw_df.columns
    is_valid = isnull(corrupt_column) & isnotnull(id_column)
    records_df = raw_df.select(
        id_column, *(when(is_valid, col(field)).alias(field) for field in fields)
    )
    # Spark checks only the fields a query reads, so materialize to evaluate validity once.
    return materialize(records_df)


def read_liked_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder with one JSON file per list as ``liked_lists``, plus a ``filename`` column.

    ``list_id`` is parsed from numeric filenames (12 for ``12.json``) and is otherwise a hash of the
    filename. ``body`` is empty if the file is not valid UTF-8.
    """
    file_number = regexp_substr("filename", lit(r"\A(?:0|-?[1-9]\d*)(?=\.json\z)"))
    return read_folder(spark, path, "*.json").select(
        coalesce(file_number.try_cast("bigint"), xxhash64("filename")).alias("list_id"),
        coalesce(try_validate_utf8(col("content").cast("string")), lit("")).alias(
            "body"
        ),
        "filename",
    )
