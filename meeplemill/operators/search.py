"""Substring and fuzzy title search. Both run as equi-joins on substrings, without approximation.

Queries are deduplicated, so each distinct text is searched only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    explode,
    least,
    length,
    levenshtein,
    lit,
    lower,
    position,
    sequence,
    struct,
    substring,
)

from meeplemill.functions.text import normalize_title
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.top_k import top_per_group
from meeplemill.session import run_concurrently, task_count
from meeplemill.workspace import materialize

NGRAM_LENGTH = 3


def search_titles_by_substring(
    searches: DataFrame, catalog: DataFrame, limit: int = 10
) -> DataFrame:
    """Return (search_id, rank, game_id, name) for the shortest titles that contain each query.

    A matching title contains every n-gram of the query, so only titles with the query's rarest
    n-gram are checked. A query shorter than ``NGRAM_LENGTH`` is treated as a single n-gram.
    """
    queries = _normalize_queries(searches)
    ngram_length = least(length("text"), lit(NGRAM_LENGTH))
    titles, query_ngrams = run_concurrently(
        searches.sparkSession,
        lambda: materialize(_normalize_titles(catalog)),
        lambda: materialize(
            _explode_ngrams(queries.select("text").distinct(), "text", ngram_length)
        ),
    )
    title_ngrams = _explode_ngrams(
        titles.withColumn("size", _explode_range(1, NGRAM_LENGTH)), "title", col("size")
    )
    shared_ngrams = lookup_join(
        title_ngrams, query_ngrams, "gram", "left_semi", columns=()
    )
    ngram_counts = lookup_join(
        query_ngrams, shared_ngrams.groupBy("gram").count(), "gram", "left"
    )
    rarest = ngram_counts.groupBy("text").agg(
        F.min(struct("count", "gram")).gram.alias("gram")
    )
    matches = lookup_join(title_ngrams, rarest, "gram").filter(
        contains("title", "text")
    )
    top_matches = top_per_group(matches, ["text"], [length("name"), "game_id"], limit)
    return _join_results_to_searches(queries, top_matches, "rank", "game_id", "name")


def search_titles_fuzzy(
    searches: DataFrame, catalog: DataFrame, max_edits: int = 2, limit: int = 10
) -> DataFrame:
    """Return (search_id, rank, game_id, name, distance) for titles within ``max_edits`` of a query.

    Titles are split into ``max_edits + 1`` segments. A query within that edit distance contains at
    least one segment unchanged, near its original offset. See Li, Deng, Wang and Feng, "Pass-Join:
    A Partition-based Method for Similarity Joins" (2011), which also bounds the shifts to try.
    """
    segment = col("segment")
    shift = col("shift")
    length_diff = col("extra")

    def extract_segment(column: str, offset: Column | int) -> Column:
        start, end = (
            (index * col("title_length") / (max_edits + 1)).cast("int")
            for index in (segment, segment + 1)
        )
        return substring(column, start + offset + 1, end - start)

    queries = _normalize_queries(searches)
    segments = (
        _normalize_titles(catalog)
        .withColumn("title_length", length("title"))
        .withColumn("segment", _explode_range(0, max_edits))
        .withColumn("piece", extract_segment("title", 0))
    )
    probes = (
        queries.select("text")
        .distinct()
        .withColumn("extra", _explode_range(-max_edits, max_edits))
        .withColumn("segment", _explode_range(0, max_edits))
        .withColumn("shift", _explode_range(-max_edits, max_edits))
        .filter(
            (F.abs(shift) <= segment)
            & (F.abs(length_diff - shift) <= max_edits - segment)
        )
        .withColumn("title_length", length("text") - length_diff)
        .withColumn("piece", extract_segment("text", shift))
    )
    matches = (
        lookup_join(probes, segments, ["title_length", "segment", "piece"])
        .withColumn("distance", levenshtein("text", "title", max_edits))
        .filter(col("distance") >= 0)
        .select("text", "game_id", "name", "distance")
        .distinct()
    )
    top_matches = top_per_group(matches, ["text"], ["distance", "game_id"], limit)
    return _join_results_to_searches(
        queries, top_matches, "rank", "game_id", "name", "distance"
    )


def _normalize_queries(searches: DataFrame) -> DataFrame:
    return searches.select("search_id", normalize_title("q").alias("text")).filter(
        col("text") != ""
    )


def _normalize_titles(catalog: DataFrame) -> DataFrame:
    repartitioned = catalog.repartition(task_count(catalog.sparkSession), "game_id")
    return repartitioned.select("game_id", "name", lower("name").alias("title"))


def _join_results_to_searches(
    queries: DataFrame, results: DataFrame, *columns: str
) -> DataFrame:
    joined = lookup_join(queries.distinct(), results, "text", columns=columns)
    return joined.select("search_id", *columns)


def _explode_range(low: int, high: int) -> Column:
    return explode(sequence(lit(low), lit(high)))


def _explode_ngrams(df: DataFrame, column: str, size: Column) -> DataFrame:
    """Explode a text column into one ``gram`` row per distinct n-gram of ``size`` characters."""
    return (
        df.filter(length(column) >= size)
        .withColumn("start", explode(sequence(lit(1), length(column) - size + 1)))
        .withColumn("gram", substring(column, col("start"), size))
        .filter(position("gram", column) == col("start"))
        .drop("start")
    )
