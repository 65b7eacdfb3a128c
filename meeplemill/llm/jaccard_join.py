"""Near-duplicate detection with an exact Jaccard self-join of shingle sets, using signature trees.

Spark first generates candidates, using filters that produce no false negatives:

1. Sets that share too few shingles with the rest of the corpus are pruned, and identical sets are
   linked to one representative.
2. Prefix filtering: with shingles sorted by frequency, two similar sets share one of their rarest
   (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each prefix
   shingle maps to the most central set containing it, which serves as the blocking key.

Tasks then join tiles of these blocks with ``signature_tree``, in two passes. The first compares a
set with only one tile of its primary block, which connects near-duplicate clusters at linear cost.
The second is exhaustive, but only processes the blocks and tiles that are not yet connected.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from meeplemill.functions.batches import (
    flatten_lists,
    sizes_to_offsets,
    rebatch_by_group,
)
from meeplemill.llm.components import connected_components, with_components
from meeplemill.llm.corpus import document_texts, exclude_documents
from meeplemill.llm.shingles import linkable_sets
from meeplemill.llm.signature_tree import SignatureJoin, meets_jaccard_threshold
from meeplemill.operators.joins import (
    hash_block_id,
    explode_block_ids,
    get_hot_key_threshold,
    find_hot_keys,
    lookup_join,
    salted_join,
    repartition_by_key_hash,
)
from meeplemill.workspace import materialize, get_materialized_size

# A tile's bitmap size is its set count times its shingle count, so both are capped.
_SETS_PER_TILE = 512


def near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    *,
    tile_shingles: int = 1 << 18
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``percent`` / 100. ``component_id`` is the smallest id in the connected component. Words are
    split on ASCII whitespace, with A-Z lowercased. A text under ``shingle_words`` words is one
    shingle; a null or wordless text has none and is never linked. Texts are not truncated. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    sets, duplicates, members = _blocked_sets(docs, percent, shingle_words)
    initial_links = _join_tiles(
        _assign_primary_tiles(members, tile_shingles), sets, percent
    )
    components = connected_components(initial_links)
    tasks = _candidate_tile_pairs(
        with_components(members, components), percent, tile_shingles
    )
    links = (
        _join_tiles(tasks, sets, percent)
        .drop("similarity")
        .union(components)
        .union(duplicates)
    )
    sizes = sets.select("doc_id", col("size").alias("n_shingles"))
    return with_components(sizes, connected_components(links))


def similar_pairs(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    *,
    tile_shingles: int = 1 << 18
) -> tuple[DataFrame, DataFrame]:
    """Return every link in the ``near_duplicates`` similarity graph, as two DataFrames.

    The first has ``left``, ``right`` and ``similarity`` for all linked pairs of distinct sets, with
    ``left < right`` and each set represented by its smallest id. It grows quadratically with
    cluster size. The second maps each remaining ``doc_id`` to its set's representative,
    ``first_id``.
    """
    sets, duplicates, members = _blocked_sets(docs, percent, shingle_words)
    singletons = members.withColumn("component_id", col("doc_id"))
    tasks = _candidate_tile_pairs(singletons, percent, tile_shingles)
    return _join_tiles(tasks, sets, percent, every_link=True).distinct(), duplicates


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest-id document of each ``near_duplicates`` component, with all its columns."""
    components = near_duplicates(docs, percent, shingle_words)
    return exclude_documents(docs, components.filter("component_id != doc_id"))


def _blocked_sets(
    docs: DataFrame, percent: int, shingle_words: int
) -> tuple[DataFrame, ...]:
    """Return all shingle sets, the exact duplicates, and the distinct sets' block memberships."""
    sets = materialize(linkable_sets(document_texts(docs), shingle_words, percent))
    linkable = sets.filter("digest IS NOT NULL")
    duplicates = _find_duplicate_sets(linkable)
    distinct_sets = lookup_join(linkable, duplicates, "doc_id", "left_anti")
    return sets, duplicates, materialize(_block_members(distinct_sets, percent))


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` to ``first_id``, the smallest id with an identical set."""
    groups = sets.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n")
    )
    duplicates = lookup_join(
        sets, groups.filter("n > 1"), "digest", columns=["first_id"]
    )
    return materialize(
        duplicates.filter("doc_id != first_id").select("doc_id", "first_id")
    )


def _block_members(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to the ``block`` of every prefix shingle, keyed by the block's central set.

    The smaller of two similar sets has their shared shingle in an even shorter prefix, which
    ``leads`` flags. Two sets only need comparing in a block if at least one has this flag there.
    """
    postings = sets.select(
        "doc_id", "size", "unshared", explode("shingles").alias("shingle")
    )
    counts = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    hot_key_threshold = get_hot_key_threshold(
        sets.sparkSession, get_materialized_size(counts).rows
    )
    hot_keys = find_hot_keys(
        counts, xxhash64("shingle"), col("count") / hot_key_threshold
    )

    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    size, overlap = col("size"), col("overlap")
    prefix_postings = materialize(
        salted_join(postings, counts, ["shingle"], hot=hot_keys)
        # Upper bound on the overlap of two sets whose rarest shared shingle is this one.
        .withColumn("overlap", row_number().over(frequency_window).cast("bigint"))
        .filter(meets_jaccard_threshold(percent, overlap, size, overlap))
        .withColumn("leads", meets_jaccard_threshold(percent, overlap, size, size))
        .drop("count", "overlap")
    )
    centre_order = struct(col("unshared") / size, "doc_id")
    centres = (
        prefix_postings.groupBy("shingle")
        .agg(
            F.min(when(col("leads"), centre_order)).alias("centre"),
            count("*").alias("n"),
        )
        .filter("centre IS NOT NULL AND n > 1")
    )
    return (
        salted_join(prefix_postings, centres, ["shingle"], hot=hot_keys)
        .groupBy("centre", "doc_id", "size", "unshared")
        .agg(F.max("leads").alias("leads"))
        .withColumn("block", col("centre.doc_id"))
    )


def _tile_count(tile_shingles: int) -> Column:
    """Return an aggregate for the fractional number of tiles that a group's sets need."""
    return (
        F.sum(greatest(col("size"), lit(tile_shingles // _SETS_PER_TILE)))
        / tile_shingles
    )


def _assign_primary_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each set to one tile of its most central block; replicate the centre to every tile."""
    primary_blocks = members.groupBy("doc_id", "size").agg(
        F.min("centre").doc_id.alias("block")
    )
    num_tiles = ceil(_tile_count(tile_shingles)).alias("tiles")
    blocks = materialize(primary_blocks.groupBy("block").agg(num_tiles))
    assignments = lookup_join(primary_blocks, blocks, "block").select(
        "block", "doc_id", hash_block_id(col("tiles"), "doc_id").alias("task")
    )
    centres = blocks.select("block", "block", explode_block_ids(col("tiles")))
    tasks = assignments.filter("doc_id != block").union(centres)
    return tasks.withColumns({"component_id": col("doc_id"), "side": lit(0)})


def _candidate_tile_pairs(
    members: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Assign each set to one task per tile in its blocks that could still yield a new link.

    This builds the top levels of the signature trees. Within a block, each large component is a
    node, and the remaining sets form two more nodes, split by ``leads``. Node pairs are pruned by
    their size ranges before being split into tile pairs.
    """
    tile_count = _tile_count(tile_shingles)
    shares = materialize(
        members.groupBy("block", "component_id").agg(tile_count.alias("share"))
    )
    multi_component_blocks = shares.groupBy("block").count().filter("count > 1")
    candidates = lookup_join(members, multi_component_blocks, "block", "left_semi")
    is_large = col("share") >= 0.25
    node = when(is_large, col("component_id").cast("string")).otherwise(
        when(col("leads"), "leading").otherwise("following")
    )
    node_members = materialize(
        lookup_join(candidates, shares, ["block", "component_id"]).withColumn(
            "node", node
        )
    )
    node_stats = struct(
        "node",
        ceil(tile_count).alias("tiles"),
        F.max(is_large).alias("is_connected"),
        F.max("leads").alias("leads"),
        F.min("size").alias("least_size"),
        F.max(col("size") - col("unshared")).alias("most_shared"),
    )
    nodes = node_members.groupBy("block", "node").agg(node_stats.alias("own"))
    own, other = col("own"), col("other")
    max_overlap = least(own.most_shared, other.most_shared)
    node_pairs = (
        nodes.join(nodes.select("block", own.alias("other")), "block")
        .filter(
            (own.leads | other.leads) & ~(own.is_connected & (own.node == other.node))
        )
        .filter(
            meets_jaccard_threshold(
                percent, max_overlap, own.least_size, other.least_size
            )
        )
    )
    own_tile = concat_ws(":", own.node, hash_block_id(own.tiles, "doc_id"))
    other_tile = concat_ws(":", other.node, "other_tile")
    task = concat_ws(" ", least(own_tile, other_tile), greatest(own_tile, other_tile))
    side = (own_tile > other_tile).cast("int")
    return (
        lookup_join(node_members, node_pairs, ["block", "node"])
        .withColumn("other_tile", explode_block_ids(other.tiles))
        .select(
            "block", "doc_id", task.alias("task"), "component_id", side.alias("side")
        )
    )


def _join_tiles(
    tasks: DataFrame, sets: DataFrame, percent: int, *, every_link: bool = False
) -> DataFrame:
    """Find new links by joining the two sides of each task, or self-joining a one-sided task."""
    keys = ["block", "task"]

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, keys):
            sizes, shingles = flatten_lists(batch["shingles"])
            starts, sides = sizes_to_offsets(sizes), np.asarray(batch["side"])
            ids = batch["doc_id"].to_pylist()
            labels = batch["component_id"].to_pylist()
            links = []
            for start, end in pairwise(offsets):
                rows, tokens = slice(start, end), shingles[starts[start] : starts[end]]
                join = SignatureJoin(
                    sizes[rows], tokens, labels[rows], percent, every_link
                )
                trees = [
                    join.tree(np.flatnonzero(sides[rows] == side))
                    for side in set(sides[rows])
                ]
                for a, b in map(sorted, join.links(trees[0], trees[-1])):
                    links.append(
                        (ids[start + a], ids[start + b], join.similarity(a, b))
                    )
            if links:
                yield pa.record_batch(
                    list(zip(*links)), ["left", "right", "similarity"]
                )

    task_sets = tasks.join(sets.select("doc_id", "shingles").dropna(), "doc_id")
    sorted_sets = repartition_by_key_hash(task_sets, *keys).sortWithinPartitions(
        *keys, "doc_id"
    )
    return sorted_sets.mapInArrow(
        join_partition, "left bigint, right bigint, similarity double"
    )
