"""Resolve and audit the manually maintained registry that maps slugs to rulebook files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from meeplemill.functions.text import WHITE_SPACE, normalize_title
from meeplemill.operators.joins import lookup_join
from meeplemill.operators.profiling import union_with_label
from meeplemill.operators.top_k import first_per_group
from meeplemill.workspace import materialize


def resolve_registry(entries: DataFrame) -> DataFrame:
    """Return (slug, filename, display_name, game_id) from the latest entry for each slug.

    The filename defaults to ``<slug>.pdf``. Entries without a slug are dropped.
    """
    with_slug = entries.filter(col("slug") != "")
    filename = when(col("filename") != "", col("filename")).otherwise(
        concat("slug", lit(".pdf"))
    )
    latest = first_per_group(with_slug, ["slug"], [desc("entry_no")])
    return latest.select("slug", filename.alias("filename"), "display_name", "game_id")


def diff_registries(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return (slug, action) for the resolved ``current`` registry: 'added', 'repointed' or 'kept'."""
    action = (
        when(isnull("old_filename"), "added")
        .when(col("old_filename") == col("filename"), "kept")
        .otherwise("repointed")
    )
    old_filenames = previous.selectExpr("slug", "filename AS old_filename")
    return current.join(old_filenames, "slug", "left").select(
        "slug", action.alias("action")
    )


def audit_registry(entries: DataFrame, files: DataFrame, games: DataFrame) -> DataFrame:
    """Return (finding, subject) for each inconsistency across the registry, files and catalog."""
    registry = materialize(resolve_registry(entries))
    slug = col("slug")
    with_id = registry.filter(isnotnull("game_id"))
    slug_findings = {
        "missing_file": lookup_join(
            registry, files, "filename", "left_anti", columns=()
        ),
        "bad_slug": registry.filter(slug.rlike(WHITE_SPACE) | (slug != lower(slug))),
        "unknown_game": lookup_join(with_id, games, "game_id", "left_anti", columns=()),
        "repeated_slug": entries.filter(slug != "")
        .groupBy("slug")
        .count()
        .filter("count > 1"),
    }
    unregistered = files.join(
        registry.select("filename").distinct(), "filename", "left_anti"
    )
    missing_slug = entries.filter(slug.isNull() | (slug == ""))
    findings = {
        **{
            finding: df.selectExpr("slug AS subject")
            for finding, df in slug_findings.items()
        },
        "unregistered_file": unregistered.selectExpr("filename AS subject"),
        "no_slug": missing_slug.selectExpr("string(entry_no) AS subject"),
    }
    return union_with_label("finding", findings)


def match_titles(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each slug's ``game_id`` by matching its normalized title against the catalog.

    ``matches`` counts the catalog games with that title and ``agrees`` is true if the id is one
    of them. ``proposed_game_id`` is the current id if it agrees, otherwise the unique match, if any.
    """
    titles = materialize(
        catalog.select("game_id", normalize_title("name").alias("own_title"))
    )
    title_matches = titles.groupBy(col("own_title").alias("title")).agg(
        count("*").alias("matches"), F.min("game_id").alias("match_id")
    )
    normalized = registry.withColumn("title", normalize_title("display_name"))
    with_counts = lookup_join(normalized, title_matches, "title", "left")
    matched = lookup_join(with_counts, titles, "game_id", "left")
    agrees = coalesce(col("title") == col("own_title"), lit(False))
    proposed_id = when(agrees, col("game_id")).when(
        col("matches") == 1, col("match_id")
    )
    return matched.fillna(0, ["matches"]).select(
        "slug",
        "game_id",
        "matches",
        agrees.alias("agrees"),
        proposed_id.alias("proposed_game_id"),
    )
