"""Connected components of an edge list, computed by iterative hooking and shortcutting."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if

from meeplemill.operators.joins import lookup_join
from meeplemill.sources.exports import export
from meeplemill.workspace import (
    materialize,
    resolve_output_folder,
    get_materialized_size,
)


def connected_components(links: DataFrame) -> DataFrame:
    """Map ``doc_id`` to ``component_id``, the minimum ID reachable via ``left``-``right`` edges.

    Each component's root (its minimum ID) is omitted. Every iteration reattaches a node's other
    smaller neighbours to its smallest one, then applies pointer jumping, until each component is
    a star graph. Minima are pre-aggregated, and a root's edges are never gathered in one task.
    """
    edges = materialize(
        links.filter("left != right").selectExpr(
            "greatest(left, right) AS doc_id", "least(left, right) AS component_id"
        )
    )
    changed_count = get_materialized_size(edges).rows
    while changed_count:
        parents = materialize(
            edges.groupBy("doc_id").agg(F.min("component_id").alias("parent"))
        )
        updated_edges = lookup_join(
            lookup_join(edges, parents, "doc_id"),
            parents.toDF("parent", "grandparent"),
            "parent",
            "left",
            lookup_bytes=get_materialized_size(parents).bytes,
        ).selectExpr(
            "if(component_id = parent, doc_id, component_id) AS doc_id",
            "coalesce(grandparent, parent) AS component_id",
            "component_id != parent OR grandparent IS NOT NULL AS moved",
        )
        observation = Observation()
        distinct_edges = updated_edges.groupBy("doc_id", "component_id").agg(
            F.max("moved").alias("moved")
        )
        next_edges = distinct_edges.observe(observation, count_if("moved")).drop(
            "moved"
        )
        # A checkpoint would retain the joins' size estimate, whose digits triple each iteration.
        edges = export(next_edges, resolve_output_folder(links.sparkSession), "links")
        (changed_count,) = observation.get.values()
    return edges


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's ``component_id`` from ``connected_components``."""
    joined = lookup_join(df, components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
