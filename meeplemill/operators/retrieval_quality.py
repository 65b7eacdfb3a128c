"""Evaluate retrieval without labelled data by using rulebook sentences as synthetic questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    contains,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    try_divide,
    when,
)

from meeplemill.functions.text import split_sentences, terms
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.retrieval import CHUNKS_RANGE, Retriever
from meeplemill.operators.top_k import first_per_group
from meeplemill.sources.tables import create_report_table
from meeplemill.workspace import materialize

LARGE_BOOK_PAGES = 100


def build_synthetic_questions(chunks: DataFrame) -> DataFrame:
    """Select the sentence with the most distinct terms as ``question`` for each page with terms."""
    exploded_sentences = posexplode(split_sentences("text")).alias("place", "question")
    distinct_terms = size(array_distinct(terms("question")))
    sentences = chunks.select("*", exploded_sentences).withColumn(
        "terms", distinct_terms
    )
    order = [desc("terms"), "chunk_index", "place"]
    top_sentences = first_per_group(sentences, ["game_slug", "page"], order).filter(
        "terms > 0"
    )
    question_id = concat_ws(":", "game_slug", "page").alias("question_id")
    return top_sentences.select(question_id, "game_slug", "question")


def compute_hit_rates(
    questions: DataFrame, retriever: Retriever, sizes: DataFrame
) -> DataFrame:
    """Return (book_size, k, questions, hits, hit_rate, mrr) for large and small books at every k.

    A question is a hit at k if a top-k chunk contains its text. ``sizes`` has page counts by slug.
    """
    min_k, max_k = CHUNKS_RANGE
    queries = materialize(
        questions.withColumns({"top_k_chunks": lit(max_k), "status": lit("ok")})
    )
    first_hits = (
        retriever.nearest(queries, carry=["text"], keep=["game_slug", "question"])
        .groupBy("question_id", "game_slug")
        .agg(F.min(when(contains("text", "question"), col("rank"))).alias("rank"))
    )
    book_size = when(col("pages") >= LARGE_BOOK_PAGES, "large").otherwise("small")
    with_pages = lookup_join(first_hits, sizes, "game_slug", columns=["pages"])
    rank_counts = with_pages.groupBy(book_size.alias("book_size"), "rank").count()
    placeholder_rows = [("large", None, 0), ("small", None, 0)]
    is_hit = col("rank") <= col("k")
    question_count = F.sum("count")
    hits = F.sum(when(is_hit, col("count")).otherwise(0))
    reciprocal_rank_sum = F.sum(when(is_hit, col("count") / col("rank")).otherwise(0))
    return (
        rank_counts.union(
            create_report_table(
                questions.sparkSession, placeholder_rows, rank_counts.schema.toDDL()
            )
        )
        .withColumn("k", explode(sequence(lit(min_k), lit(max_k))))
        .groupBy("book_size", "k")
        .agg(
            question_count.alias("questions"),
            hits.alias("hits"),
            try_divide(hits, question_count).alias("hit_rate"),
            try_divide(reciprocal_rank_sum, question_count).alias("mrr"),
        )
    )
