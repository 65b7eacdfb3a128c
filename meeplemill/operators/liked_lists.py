"""Stored liked-game lists: JSON objects with a ``username`` and ``liked_game_ids``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    forall,
    from_json,
    isnull,
    lit,
    schema_of_variant,
    sort_array,
    when,
)

from meeplemill.operators.joins import lookup_join
from meeplemill.operators.ratings import filter_to_catalog
from meeplemill.operators.requests import REQUEST_DEFAULTS

# The username is read as a variant because a string field would also accept numbers and objects.
_LIST_SCHEMA = "username variant, liked_game_ids array<bigint>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_liked_lists(liked_lists: DataFrame) -> DataFrame:
    """Parse into (list_id, status, username, liked_game_ids); 'malformed' lists get null fields."""
    document = when(
        _is_single_json_object("body"), from_json("body", _LIST_SCHEMA, _STRICT_JSON)
    )
    parsed = liked_lists.select("list_id", document.alias("doc"))
    game_ids = col("doc.liked_game_ids")
    username = col("doc.username")
    is_valid = forall(game_ids, lambda game_id: game_id.isNotNull())
    is_string = schema_of_variant(username) == "STRING"
    return parsed.select(
        "list_id",
        when(is_valid, "ok").otherwise("malformed").alias("status"),
        when(is_valid & is_string, username.cast("string")).alias("username"),
        when(is_valid, game_ids).alias("liked_game_ids"),
    )


def to_requests(parsed_lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert parsed lists to requests with default filters, using ``list_id`` as the request id.

    Ids missing from the catalog are dropped rather than rejected, as are lists with no known ids.
    """
    likes = parsed_lists.selectExpr(
        "list_id AS request_id", "explode(liked_game_ids) AS game_id"
    )
    return (
        filter_to_catalog(likes, catalog)
        .groupBy("request_id")
        .agg(sort_array(collect_set("game_id")).alias("liked_game_ids"))
        .withColumns({name: lit(value) for name, value in REQUEST_DEFAULTS.items()})
    )


def find_unknown_likes(parsed_lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (list_id, unknown_game_ids) for lists with game ids missing from the catalog."""
    likes = parsed_lists.selectExpr("list_id", "explode(liked_game_ids) AS game_id")
    unmatched = lookup_join(likes, catalog, "game_id", "left_anti", columns=()).groupBy(
        "list_id"
    )
    return unmatched.agg(sort_array(collect_set("game_id")).alias("unknown_game_ids"))


def with_outcomes(
    parsed_lists: DataFrame, requests: DataFrame, results: DataFrame
) -> DataFrame:
    """Join results for ``to_requests`` to their lists; lists with none get a rank 0 status row."""
    requested_lists = requests.selectExpr("request_id AS list_id", "true AS has_likes")
    status = (
        when(col("status") != "ok", col("status"))
        .when(isnull("has_likes"), "no_likes")
        .when(isnull("rank"), "no_candidates")
        .otherwise("ok")
    )
    return (
        parsed_lists.join(requested_lists, "list_id", "left")
        .join(results.withColumnRenamed("request_id", "list_id"), "list_id", "left")
        .withColumns({"status": status, "rank": coalesce("rank", lit(0))})
        .select("list_id", "rank", "status", "game_id", "name", "score", "cold_start")
    )


def _is_single_json_object(column: str) -> Column:
    """Check that the column contains exactly one JSON object with no trailing content.

    Spark's parser stops after the first value and ignores the rest. Wrapping the text in an array
    and appending a sentinel forces it to parse the whole text; the sentinel must be element two.
    """

    def count_elements(suffix: str) -> Column:
        wrapped = concat(lit("["), column, lit(suffix))
        return array_size(from_json(wrapped, "array<string>", _STRICT_JSON))

    return (
        col(column).rlike(r"\A\s*\{")
        & (count_elements("]") == 1)
        & (count_elements(",0]") == 2)
    )
