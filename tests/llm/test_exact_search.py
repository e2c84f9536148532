import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import embeddings, collect_sorted_rows, brute_force_top_k
from tidegate.llm.cover_tree import CoverTree, dual_tree_search
from tidegate.llm.exact_search import exact_top_k, quantize


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree(np.random.default_rng(0).normal(size=(600, 3)))
    assert sorted(tree.centres[tree.leaves(np.array([0]))]) == list(range(600))
    for node in np.flatnonzero(tree.child_counts)[:, None]:
        leaf_points, children = tree.points[
            tree.centres[tree.leaves(node)]
        ], tree.children(node)
        assert (
            np.linalg.norm(leaf_points - tree.points[tree.centres[node]], axis=1).max()
            <= tree.radii[node]
        )
        assert tree.centres[children[0]] == tree.centres[node]
        distances = [
            math.dist(*pair)
            for pair in combinations(tree.points[tree.centres[children]], 2)
        ]
        assert min(distances) > tree.radii[children].max() - 1e-6


def test_prunes_most_node_pairs_in_low_dimensions(monkeypatch):
    rng = np.random.default_rng(0)
    query_tree = CoverTree(rng.normal(size=(2000, 2)) + 4)
    data_tree = CoverTree(rng.normal(size=(5000, 2)))
    visit_counts = []
    get_children = data_tree.children
    monkeypatch.setattr(
        data_tree,
        "children",
        lambda nodes: visit_counts.append(len(get_children(nodes)))
        or get_children(nodes),
    )
    num_groups = len(list(dual_tree_search(query_tree, data_tree, 5)))
    assert sum(visit_counts) < 0.05 * num_groups * 5000


@pytest.mark.parametrize(("dims", "spread"), [(2, 4), (3, 1000), (40, 9)])
def test_top_k_matches_brute_force_with_ties(spark, dims, spread):
    vectors = np.random.default_rng(dims).integers(-spread, spread, (1200, dims))
    vectors[::3] = vectors[0]
    vectors_by_id = dict(enumerate(vectors.tolist()))
    df = embeddings(spark, vectors_by_id.items(), pa.int64())
    result_df = exact_top_k(
        df, df.filter("vec_id % 4 = 0"), 7, shard_size=500, block_size=200
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors_by_id, {i: vectors_by_id[i] for i in range(0, 1200, 4)}, 7
    )


def test_scores_beyond_double_precision_stay_exact(spark):
    vectors_by_id = {i: [2**31, i % 5] for i in range(40)}
    df = embeddings(spark, vectors_by_id.items(), pa.int64())
    assert collect_sorted_rows(exact_top_k(df, df, 3)) == brute_force_top_k(
        vectors_by_id, vectors_by_id, 3
    )


def test_scores_saturate_on_int64_overflow(spark):
    df = embeddings(spark, [(0, [1e30]), (1, [1]), (2, [-1])]).withColumn(
        "embedding", quantize("embedding", 64)
    )
    assert collect_sorted_rows(exact_top_k(df, df.filter("vec_id = 0"), 2)) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, 1 - 2**63),
    ]


def test_handles_edge_case_rows(spark):
    valid = {
        0: [0.0, 0.0],
        1: [0.5, -0.01],
        2: [0.5, -0.01],
        3: [-1.0, 0.99],
        4: [1.0],
        5: [1e12, 1.0],
    }
    invalid = {10: None, 11: [], 12: [1, None], 13: [math.nan, 1], 14: [math.inf, 1]}
    df = embeddings(
        spark,
        [*valid.items(), *invalid.items(), (None, [1, 1]), (1, [0.5, -0.01])],
        id=1,
        rank=2,
    )
    quantized_df = df.withColumn("embedding", quantize("embedding", 64))
    expected = {
        vec_id: [math.floor(64 * value) for value in vector]
        for vec_id, vector in valid.items()
    }
    assert collect_sorted_rows(
        exact_top_k(quantized_df, quantized_df, 20)
    ) == brute_force_top_k(expected, expected, 20)
    float_df = df.filter("vec_id < 10")
    assert [
        row[:3] for row in collect_sorted_rows(exact_top_k(float_df, float_df, 2))
    ] == [row[:3] for row in brute_force_top_k(valid, valid, 2)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1])])
    assert (
        exact_top_k(empty_df, single_row_df, 5).collect()
        == exact_top_k(single_row_df, empty_df, 5).collect()
        == []
    )
    assert exact_top_k(single_row_df, single_row_df, 5).collect() == []
