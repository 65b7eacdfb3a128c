"""Extract mechanics, categories and other tags from catalog list columns or a tag table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    posexplode,
    sort_array,
    when,
)

from meeplemill.functions.lists import split_delimited, split_quoted_list
from meeplemill.functions.numbers import parse_integer
from meeplemill.operators.catalog import is_cooperative
from meeplemill.operators.top_k import top_rows

# Maps each gameplay tag family to its column in the cleaned catalog.
TAG_FAMILIES = {"mechanic": "mechanics", "category": "categories"}
LIST_FAMILIES = ("mechanic", "category", "designer", "publisher")


def explode_quoted_lists(games_raw: DataFrame) -> DataFrame:
    """Explode the four raw lists to (row_no, family, position, entry), preserving quoted names."""
    list_cols = [col(f"boardgame{family}").alias(family) for family in LIST_FAMILIES]
    return (
        games_raw.unpivot("row_no", list_cols, "family", "text")
        .select(
            "row_no",
            "family",
            posexplode(split_quoted_list("text")).alias("index", "entry"),
        )
        .select("row_no", "family", (col("index") + 1).alias("position"), "entry")
    )


def parse_delimited_tags(game_tags: DataFrame, delimiter: str = "|") -> DataFrame:
    """Explode delimited tag strings into distinct (game_id, kind, tag) rows."""
    return (
        game_tags.filter(col("kind").isin(*TAG_FAMILIES))
        .withColumn("game_id", parse_integer("game_id", "bigint"))
        .filter(isnotnull("game_id"))
        .select(
            "game_id", "kind", explode(split_delimited("tags", delimiter)).alias("tag")
        )
        .distinct()
    )


def attach_tags(catalog: DataFrame, tags: DataFrame) -> DataFrame:
    """Overwrite mechanics, categories and the cooperative flag from ``parse_delimited_tags`` rows."""
    tags_by_game = tags.groupBy("game_id").agg(
        *(
            sort_array(collect_set(when(col("kind") == kind, col("tag")))).alias(column)
            for kind, column in TAG_FAMILIES.items()
        )
    )
    return (
        catalog.drop(*TAG_FAMILIES.values())
        .join(tags_by_game, "game_id", "left")
        .withColumns(
            {column: coalesce(column, array()) for column in TAG_FAMILIES.values()}
        )
        .withColumn("is_cooperative", is_cooperative())
    )


def explode_catalog_tags(catalog: DataFrame) -> DataFrame:
    """Explode tag arrays into (game_id, family, tag) rows, deduplicating within each array."""
    tag_cols = [col(column).alias(family) for family, column in TAG_FAMILIES.items()]
    return catalog.unpivot("game_id", tag_cols, "family", "tags").select(
        "game_id", "family", explode(array_distinct("tags")).alias("tag")
    )


def get_most_frequent_entries(
    games: DataFrame, column: str, limit: int = 30
) -> DataFrame:
    """Return (rank, entry, occurrences) for the most frequent entries in an array column."""
    entries = games.select(explode(column).alias("entry"))
    counts = entries.groupBy("entry").agg(count("*").alias("occurrences"))
    ranked = top_rows(counts, [desc("occurrences"), "entry"], limit)
    return ranked.select("rank", "entry", "occurrences")
