"""The input tables, each stored as ``<name>.parquet`` in one data folder.

Timestamps are timezone-naive and represent UTC. In the logs, rows that share an id are duplicate
deliveries of the same record.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "games_raw": """
        row_no bigint, id string, name string, description string, yearpublished string,
        minplayers string, maxplayers string, playingtime string, minplaytime string,
        maxplaytime string, averageweight string, average string, bayesaverage string,
        usersrated string, boardgamemechanic string, boardgamecategory string,
        boardgamedesigner string, boardgamepublisher string""",
    "game_tags": "game_id string, kind string, tags string",
    "reviews_raw": """
        review_id bigint, username string, rating string, comment string, id string,
        name string""",
    "recommend_requests": """
        request_id bigint, requested_at timestamp_ntz, liked_game_ids array<bigint>,
        players int, max_duration_minutes int, mode string, top_k int""",
    "liked_lists": "list_id bigint, body string",
    "name_searches": "search_id bigint, searched_at timestamp_ntz, q string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "rulebook_registry": """
        entry_no bigint, slug string, filename string, display_name string, game_id bigint""",
    "registry_versions": """
        entry_no bigint, version int, slug string, filename string, display_name string,
        game_id bigint""",
    "rulebook_files": "filename string, modified_at timestamp_ntz, content binary",
    "rulebook_changes": """
        change_id bigint, filename string, modified_at timestamp_ntz, content binary""",
    "rule_questions": """
        question_id bigint, asked_at timestamp_ntz, game_slug string, question string,
        top_k_chunks int""",
}


def table_path(folder: str, table_name: str) -> str:
    """Return the Parquet path of a table within a folder."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def create_report_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without running a Spark task."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
