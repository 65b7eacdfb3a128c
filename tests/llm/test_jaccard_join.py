import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meeplemill.llm.components import connected_components
from meeplemill.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicates,
    similar_pairs,
)
from meeplemill.llm.signature_tree import SignatureJoin
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def get_shingles(text, size):
    words = split_words(text)
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def find_similar_pairs(sets, threshold_percent):
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def assert_matches_brute_force(
    session, texts, threshold_percent=75, shingle_size=5, **options
):
    sets = [get_shingles(text, shingle_size) for text in texts]
    expected = zip(
        map(len, sets),
        label_connected_components(
            len(texts), find_similar_pairs(sets, threshold_percent)
        ),
    )
    result_df = near_duplicates(
        documents(session, texts), threshold_percent, shingle_size, **options
    )
    assert collect_by_doc_id(result_df, "n_shingles", "component_id") == dict(
        enumerate(expected)
    )


def edited(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_clusters_chains_and_shared_passage_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nc",
        "a b c d",
        *[generate_text(2, 30)] * 40,
    ]
    texts += [
        edited(generate_text(3, 100), rng, rng.randrange(1, 6)) for _ in range(250)
    ]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randrange(5, 30), 10**6)}"
        for n in range(100)
    ]
    texts += [
        generate_text(4, 16, 10**6),
        generate_text(4, 13, 10**6),
        generate_text(5, 16, 10**6),
        generate_text(5, 12, 10**6),
    ]
    texts += [generate_text(6, 80)]
    for _ in range(30):
        texts.append(edited(texts[-1], rng, 2))
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, tile_shingles=1_500)


@pytest.mark.parametrize(
    ("which", "percent", "tile"), [("spark", 60, 10**5), ("cramped", 70, 40)]
)
def test_dense_random_sets_match_brute_force(request, which, percent, tile):
    texts = [generate_text(seed, 4 + seed % 9, 25) for seed in range(250)]
    assert_matches_brute_force(
        request.getfixturevalue(which), texts, percent, 1, tile_shingles=tile
    )


def test_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = [generate_text(seed % 240, 4 + seed % 8, 25) for seed in range(250)]
    sets = [get_shingles(text, 1) for text in texts]
    pairs_df, duplicates_df = similar_pairs(
        documents(spark, texts), 60, 1, tile_shingles=100
    )
    first_ids = {
        doc_id: sets.index(shingles)
        for doc_id, shingles in enumerate(sets)
        if shingles in sets[:doc_id]
    }
    assert collect_by_doc_id(duplicates_df, "first_id") == first_ids
    assert collect_sorted_rows(pairs_df) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in find_similar_pairs(sets, 60)
        if not first_ids.keys() & {a, b}
    ]


def test_compares_long_texts_without_truncation_and_preserves_columns(spark):
    prefix, suffix_a, suffix_b = (
        generate_text(seed, 60_000, 10**6) for seed in range(3)
    )
    rows = [
        (-5, f"{prefix} {suffix_a}"),
        (2**62, f"{prefix} {suffix_b}"),
        (7, f"new {prefix} {suffix_a}"),
    ]
    rows += [rows[0], (8, None), (9, None), (None, prefix)]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "size", "component_id", "unshared"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (-5,),
        (8,),
        (9,),
        (2**62,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def make_signature_join(sets, threshold_percent):
    tokens = np.array([token for token_set in sets for token in token_set])
    return SignatureJoin(
        np.array(list(map(len, sets))), tokens, range(len(sets)), threshold_percent
    )


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1), st.integers(30, 100)
)
def test_signature_tree_connects_all_similar_sets_without_false_positives(
    sets, threshold_percent
):
    join = make_signature_join(sets, threshold_percent)
    expected = find_similar_pairs(sets, threshold_percent)
    tree = join.tree(range(len(sets)))
    edges = [tuple(sorted(edge)) for edge in join.links(tree, tree)]
    assert set(edges) <= set(expected)
    assert label_connected_components(len(sets), edges) == label_connected_components(
        len(sets), expected
    )


@pytest.mark.parametrize("own_tokens", [2, 40])
def test_comparison_count_is_linear_for_similar_and_dissimilar_sets(own_tokens):
    join = make_signature_join(
        [{*range(100), *range(n * 100, n * 100 + own_tokens)} for n in range(1, 501)],
        75,
    )
    tree = join.tree(range(500))
    with patch.object(join, "_may_link", wraps=join._may_link) as may_link_spy:
        assert len(list(join.links(tree, tree))) == (499 if own_tokens == 2 else 0)
    assert may_link_spy.call_count < 2_500


def test_connected_components_of_shuffled_chain(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges_df = create_df(
        spark, "left bigint, right bigint", [*zip(chain, chain[1:]), (70, 70), (81, 80)]
    )
    expected = dict.fromkeys(range(1, 60), 0) | {81: 80}
    assert collect_by_doc_id(connected_components(edges_df), "component_id") == expected
