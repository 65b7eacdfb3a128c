from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from meeplemill.functions.batches import rebatch_by_group
from meeplemill.operators.joins import lookup_join
from meeplemill.session import BROADCAST_BYTES, ROWS_PER_TASK
from meeplemill.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    get_shared_folder,
    get_materialized_size,
)
from tests.support import create_df, physical_plan, collect_sorted_rows


def skewed_data(session):
    """Return fact and lookup DataFrames; a third of the facts share one key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END")
    facts_df = session.range(0, 3000, 1, 12).select(key.alias("key"), "id")
    labels = [(number, f"label {number}") for number in (None, 7, *range(300))]
    return facts_df, create_df(session, "key bigint, label string", labels)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(session, how):
    facts_df, lookup_df = skewed_data(session)
    joined_df = lookup_join(facts_df, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    session = spark.newSession()
    facts_df, lookup_df = skewed_data(session)
    size = get_materialized_size(materialize(lookup_df))
    assert size.rows == 302
    for threshold, is_broadcast in ((size.bytes, True), (size.bytes - 1, False)):
        session.conf.set(BROADCAST_BYTES, threshold)
        assert (
            "Broadcast" in physical_plan(lookup_join(facts_df, lookup_df, "key"))
        ) == is_broadcast


@pytest.fixture
def shuffling(spark):
    """Return a session with broadcasts disabled and AQE off to preserve the join's partitioning."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 0)
    session.conf.set(ROWS_PER_TASK, 100)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


def test_skewed_fact_key_is_spread_across_partitions(shuffling):
    hot_key_df = lookup_join(*skewed_data(shuffling), "key", "left_semi").filter(
        "key = 7"
    )
    partition_sizes = [
        row["count"]
        for row in hot_key_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_skewed_lookup_key_is_spread_across_partitions(shuffling):
    facts_df = shuffling.range(0, 12, 1, 12).selectExpr("id DIV 12 AS key")
    lookup_df = shuffling.range(500).selectExpr("id DIV 500 AS key", "id")
    assert (
        len(
            set(
                collect_sorted_rows(
                    lookup_join(facts_df, lookup_df, "key"), spark_partition_id()
                )
            )
        )
        > 2
    )


def mock_cluster_session(checkpoint_dir):
    """Return a mock SparkSession with a YARN master."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir(monkeypatch):
    monkeypatch.setattr("meeplemill.workspace.qualified", lambda spark, path: path)
    assert get_shared_folder(mock_cluster_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_cluster_session(None))


@pytest.mark.parametrize("batch_rows", [1, 2, 5, 100])
def test_rebatching_never_splits_a_group(batch_rows):
    batches = pa.table({"key": list("abbbbbbcddde")}).to_batches(batch_rows)
    groups = [
        "".join(batch["key"][start:end].to_pylist())
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == ["a", "bbbbbb", "c", "ddd", "e"]
