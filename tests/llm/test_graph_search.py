import math

import numpy as np
import pytest

from tests.llm.support import embeddings, collect_sorted_rows, brute_force_top_k
from tidegate.llm.graph_search import build_index, search_index
from tidegate.llm.pruned_graph import robust_prune


def generate_vectors(kind, count=4000, dims=48):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, dims))
    if kind == "varied lengths":
        vectors *= rng.lognormal(0, 0.7, (count, 1))
        vectors[:2] *= [[1e35], [1e-35]]
    if kind == "clusters":
        vectors = (
            0.2 * vectors + rng.normal(size=(40, dims))[rng.integers(40, size=count)]
        )
    if kind == "hot copies":
        vectors[::3] = vectors[0] + 0.01 * vectors[::3] * (
            rng.random((len(vectors[::3]), 1)) < 0.5
        )
    return vectors


@pytest.mark.parametrize("kind", ["even", "varied lengths", "clusters", "hot copies"])
def test_recall_against_brute_force(spark, kind):
    vectors = generate_vectors(kind)
    df = embeddings(spark, list(enumerate(vectors)))
    index = build_index(df, shard_size=2000 if kind == "even" else 4000)
    results = search_index(
        index, df.where("vec_id % 20 = 0"), 20, block_size=120
    ).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert sorted(
        vec_id for (ids,) in index.select("ids").collect() for vec_id in ids
    ) == list(range(len(vectors)))
    assert (
        len(results.drop_duplicates(["query_id", "vec_id"])) == len(results) == 200 * 20
    )
    assert np.allclose(
        results.score, scores[results.query_id, results.vec_id], rtol=1e-12
    )
    assert (
        results.score >= np.sort(scores)[results.query_id, -20] * (1 - 1e-9)
    ).mean() >= 0.95


def test_robust_prune_keeps_diverse_edges_and_relaxation_increases_degree():
    points = np.array([[1, 0, 0], [1, 1, 0], [1, 2, 0], [1, 0, 3]], np.float32)
    nodes = np.array([0])
    candidates = np.array([[0, 1, 2, 3, -1]])
    assert robust_prune(points, nodes, candidates, 3, relaxation=1.2).tolist() == [
        [1, 3, -1]
    ]
    assert robust_prune(points, nodes, candidates, 3, relaxation=2.5).tolist() == [
        [1, 2, 3]
    ]


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark, tmp_path):
    valid = {
        0: [1, 0],
        1: [2, 1],
        2: [2, 1],
        3: [2, -1],
        4: [-1e30, 0],
        5: [1, 2, 3],
        6: [3, 2, 1],
        7: [7],
    }
    invalid = {
        10: None,
        11: [],
        12: [0, 0],
        13: [1, None],
        14: [math.nan, 1],
        15: [1, -math.inf],
        None: [9, 9],
    }
    df = embeddings(
        spark,
        [*valid.items(), *invalid.items(), (1, [2, 1]), (3, [5, 5])],
        id=1,
        shard=2,
        score=3,
    )
    build_index(df, shard_size=4).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    for k in (2, 20):
        assert collect_sorted_rows(search_index(index, df, k)) == brute_force_top_k(
            valid, valid, k
        )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    non_empty_df = embeddings(spark, [(0, [1]), (1, [2])])
    assert search_index(build_index(empty_df), non_empty_df, 5).collect() == []
    assert search_index(build_index(non_empty_df), empty_df, 5).collect() == []
