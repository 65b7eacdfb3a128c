from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meeplemill.llm import arrays, tallies
from meeplemill.llm.tallies import (
    BLOCKS_SCHEMA,
    Tally,
    from_blocks,
    map_shards,
    to_blocks,
)
from tests.support import physical_plan, collect_sorted_rows


@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300))))
def test_block_serialization_round_trips(records):
    keys, counts = np.array(records, np.uint64).reshape(-1, 2).T
    blocks = to_blocks([keys, counts], counts % 3, 3)
    assert sorted(zip(*from_blocks([blocks], 2))) == sorted(records)


@pytest.mark.parametrize(("fan_out", "shuffles"), [(7, 1), (3, 2), (2, 3)])
def test_records_are_routed_to_correct_shard_across_shuffle_stages(
    spark, monkeypatch, fan_out, shuffles
):
    def partition_batches(batches):
        for batch in batches:
            ids = np.asarray(batch["id"], np.uint64)
            yield to_blocks([ids], ids % 7, 7)

    def collect_shard(shard, records):
        return pa.record_batch(
            {"shard": [shard], "numbers": [sorted(records[0].tolist())]}
        )

    monkeypatch.setattr(tallies, "FAN_OUT", fan_out)
    blocks_df = spark.range(0, 500, 1, 5).mapInArrow(partition_batches, BLOCKS_SCHEMA)
    result_df = map_shards(
        blocks_df, 7, 1, collect_shard, "shard bigint, numbers array<bigint>"
    )
    assert physical_plan(result_df).count("Exchange") == shuffles
    assert collect_sorted_rows(result_df) == [
        (shard, list(range(shard, 500, 7))) for shard in range(7)
    ]


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sort_is_exact_and_stable_when_only_low_bits_differ(values):
    sorted_values, indices = arrays.sort_with_indices(np.array(values, np.uint64))
    assert sorted_values.tolist() == sorted(values)
    assert indices.tolist() == sorted(range(len(values)), key=values.__getitem__)


def test_counting_avoids_argsort_on_multibyte_integers(monkeypatch):
    item_sizes, original_argsort = set(), np.argsort

    def argsort_spy(values, **kwargs):
        item_sizes.add(values.itemsize)
        return original_argsort(values, **kwargs)

    monkeypatch.setattr(np, "argsort", argsort_spy)
    keys = list(np.random.default_rng(0).integers(0, 100_000, (2, 40_000), np.uint32))
    assert from_blocks([Tally.of(keys).blocks(5)], 3)[2].sum() == 40_000
    assert item_sizes <= {1}


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize("fields", [1, 3])
@pytest.mark.parametrize(
    ("records", "step"), [(0, 1), (40_000, 1), (40_000, 2**57 + 1)]
)
def test_aggregate_to_blocks_preserves_counts_and_merges_duplicate_keys(
    records, step, fields, weighted
):
    rng = np.random.default_rng(1)
    keys = list(np.minimum(rng.zipf(2, (fields, records)), 99).astype(np.uint64) * step)
    weights = (
        rng.integers(0, 256, records, np.uint8)
        if weighted
        else np.ones(records, np.uint8)
    )
    expected = Counter()
    for key, weight in zip(zip(*keys), weights.tolist()):
        expected[key] += weight
    blocks = tallies.aggregate_to_blocks(keys, [weights] if weighted else None, 5)
    actual = {}
    for row_index, shard in enumerate(blocks["shard"].to_pylist()):
        columns = from_blocks([blocks.slice(row_index, 1)], fields + 1)
        tally = Tally.of(columns[:fields], columns[fields:])
        assert (tally.hashes % 5 == shard).all() and len(columns[0]) <= 1.05 * len(
            tally.hashes
        )
        actual |= zip(zip(*tally.keys), tally.counts[0].tolist())
    assert actual == dict(expected)
