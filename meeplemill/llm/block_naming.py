"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer
ID ("name"). Adjacent pairs of names are then named the same way, level by level, until each
document has a single name (Karp, Miller and Rosenberg, 1972). Hashes only partition the work:
names come from comparing contents, so different texts never collide. The text is shuffled once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    greatest,
    length,
    lit,
    posexplode_outer,
    rank,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from meeplemill.llm.corpus import document_texts, exclude_documents
from meeplemill.llm.expressions import let
from meeplemill.operators.joins import (
    hash_block_id,
    get_hot_key_threshold,
    find_hot_keys,
    lookup_join,
    with_salt_counts,
)
from meeplemill.workspace import materialize, get_materialized_size

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"
_BUCKET_BITS = 22
_NO_PARTNER = -1


def exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are equal after collapsing ASCII whitespace runs to one space.

    Returns one row per document with ``doc_id``, ``keep_id`` (the group's minimum ID),
    ``group_size``, ``kept``, and ``text_sha256`` of the normalised text. Null and empty texts are
    equal, and texts are compared in full regardless of length. Rows with a null ID are dropped,
    duplicate IDs count once, other columns are ignored, and empty input returns no rows.
    """
    normalised = regexp_replace("text", _IRREGULAR_WHITESPACE, " ").cast("binary")
    texts = document_texts(docs).select("doc_id", normalised.alias("bytes"))
    blocks = _blocks(col("bytes"), block_bytes)
    doc_hashes = materialize(
        texts.select(
            "doc_id",
            sha2("bytes", 256).alias("text_sha256"),
            transform(blocks, lambda block: xxhash64(block)).alias("block_hashes"),
        )
    )
    content_names = _assign_content_names(
        texts.select("doc_id", blocks.alias("blocks")), doc_hashes
    )
    duplicate_groups = (
        content_names.groupBy("level", "name")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    duplicates = lookup_join(content_names, duplicate_groups, ["level", "name"])
    keep_id = coalesce("keep_id", "doc_id")
    return doc_hashes.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``exact_duplicates`` keeps, preserving all columns."""
    return exclude_documents(docs, exact_duplicates(docs).filter("NOT kept"))


def _blocks(content: Column, size: int) -> Column:
    """Split a binary column into consecutive blocks. Empty input yields one empty block."""

    def split_blocks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(size))
        return transform(starts, lambda start: substring(data, start, size))

    return let(content, split_blocks)


def _assign_content_names(blocks: DataFrame, doc_hashes: DataFrame) -> DataFrame:
    """Return each document's final ``name`` and the ``level`` at which it was assigned."""
    block_count = F.size("block_hashes")
    total_blocks, max_blocks = doc_hashes.agg(
        F.sum(block_count), F.max(block_count)
    ).first()
    hot_key_threshold = get_hot_key_threshold(blocks.sparkSession, total_blocks or 0)

    def find_hot_hashes(hashes: DataFrame) -> DataFrame:
        hash_counts = hashes.toDF("hash").groupBy("hash").count()
        return find_hot_keys(hash_counts, col("hash"), col("count") / hot_key_threshold)

    hot = find_hot_hashes(doc_hashes.select(explode("block_hashes")))
    # Use posexplode_outer so Spark does not recompute the blocks for an inferred size filter.
    values = blocks.withColumn("parts", F.size("blocks")).select(
        "doc_id", "parts", posexplode_outer("blocks").alias("place", "value")
    )
    levels = [_assign_value_names(values, hot)]
    for _ in range(((max_blocks or 1) - 1).bit_length()):
        values = _adjacent_pairs(levels[-1].filter("parts > 1"))
        # A pair is no more frequent than either half, so stop counting once no hot keys remain.
        if get_materialized_size(hot).rows:
            values = materialize(values)
            hot = find_hot_hashes(values.select(xxhash64("value")))
        levels.append(_assign_value_names(values, hot))
    final_names = (
        names.filter("parts = 1").select("doc_id", lit(level).alias("level"), "name")
        for level, names in enumerate(levels)
    )
    return reduce(DataFrame.union, final_names)


def _assign_value_names(values: DataFrame, hot: DataFrame) -> DataFrame:
    """Replace each ``value`` with a ``name`` built from its bucket and its dense rank within it.

    Hot values are salted across several buckets, so they initially get several names. One sample
    per name is compared again to map all occurrences of a value to its minimum name.
    """
    salt = hash_block_id(col("_salts"), "doc_id", "place")
    bucket = hash_block_id(1 << _BUCKET_BITS, "value", salt).cast("bigint")
    window = Window.partitionBy("bucket").orderBy("value")
    name = shiftleft("bucket", 63 - _BUCKET_BITS) + dense_rank().over(window)
    is_sample = (col("_salts") > 1) & (row_number().over(window) == rank().over(window))
    names = materialize(
        with_salt_counts(values, ["value"], hot)
        .withColumn("bucket", bucket)
        .withColumns({"name": name, "sample": when(is_sample, col("value"))})
        .select("doc_id", "parts", "place", "name", "sample")
    )
    if get_materialized_size(hot).rows:
        min_name = F.min("name").over(Window.partitionBy("sample")).alias("smallest")
        aliases = names.filter("sample IS NOT NULL").select("name", min_name)
        names = lookup_join(names, aliases, "name", "left")
        names = names.withColumn("name", coalesce("smallest", "name"))
    return names.select("doc_id", "parts", "place", "name")


def _adjacent_pairs(names: DataFrame) -> DataFrame:
    left, right = (
        F.max(when(col("place") % 2 == side, col("name")).otherwise(_NO_PARTNER))
        for side in (0, 1)
    )
    pair_keys = expr("(parts + 1) DIV 2 AS parts"), expr("place DIV 2 AS place")
    return names.groupBy("doc_id", *pair_keys).agg(struct(left, right).alias("value"))
