import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    collect_sorted_rows,
)
from tidegate.llm import jaccard_join
from tidegate.llm.jaccard_join import deduplicate_by_component, similarity_classes
from tidegate.llm.set_relations import (
    JaccardThreshold,
    derive_overlaps,
    probe_inverted_lists,
)
from tidegate.llm.shingle_order import build_ordered_shingle_sets


def brute_force_components(texts, width, similarity):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each text, using its index as the id."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    component_ids, degrees, threshold = (
        list(range(len(texts))),
        [0] * len(texts),
        Fraction(str(similarity)),
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * len(shingle_sets[i] | shingle_sets[j]):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_root, max_root = sorted([component_ids[i], component_ids[j]])
            component_ids = (
                [min_root if root == max_root else root for root in component_ids]
                if min_root != max_root
                else component_ids
            )
    return list(zip(range(len(texts)), map(len, shingle_sets), component_ids, degrees))


def generate_near_duplicates(seed, count=400):
    """Generate near-duplicates by repeatedly copying an earlier text and applying a few random edits.

    Edits accumulate, so many pairs fall near any similarity threshold and some form transitive chains.
    """
    rng = random.Random(seed)
    texts = [generate_prose(i, rng.choice([2, 8, 40, 90])).split() for i in range(12)]
    texts += [rng.choices("abc", k=60) for _ in range(12)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = rng.choices(
                ["new", f"w{len(texts)}"], k=rng.randrange(3)
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


def test_block_skipping_matches_brute_force_filtering():
    threshold = JaccardThreshold.of(0.8)
    rng = random.Random(0)
    sizes = rng.choices(range(20, 41), k=300)
    entries = sorted(
        (rng.randrange(3), size, rng.randint(0, size // 5)) for size in sizes
    )
    actual = probe_inverted_lists(
        *np.array(entries).T, np.ones(len(entries), bool), threshold
    )
    expected = [
        (probe, hit)
        for probe, (token, size, pos) in enumerate(entries)
        for hit, (other_token, other_size, other_pos) in enumerate(entries)
        if token == other_token and 4 * size <= 5 * other_size <= 5 * size
        if threshold.is_met(min(size - pos, other_size - other_pos), size, other_size)
    ]
    assert [pair for probes, hits in actual for pair in zip(probes, hits)] == expected


def test_derived_overlaps_match_intersection_sizes():
    rng = random.Random(0)
    left_sets, right_sets = (
        [rng.sample(range(60), rng.randint(1, 58)) for _ in range(count)]
        for count in (9, 14)
    )
    flattened = [
        (np.concatenate(sets), np.array([len(tokens) for tokens in sets]))
        for sets in (left_sets, right_sets)
    ]
    assert derive_overlaps(*flattened).tolist() == [
        [len({*left} & {*right}) for right in right_sets] for left in left_sets
    ]


@pytest.mark.parametrize(
    ("width", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1)]
)
def test_components_match_brute_force(spark, width, similarity):
    texts = [*generate_near_duplicates(width), *EDGE_CASE_TEXTS]
    expected = [row[:3] for row in brute_force_components(texts, width, similarity)]
    assert (
        collect_sorted_rows(
            similarity_classes(documents(spark, texts), width, similarity)
        )
        == expected
    )


def test_splitting_blocks_tiles_and_inverted_lists_preserves_all_edges(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [*generate_near_duplicates(7), *EDGE_CASE_TEXTS]
    size_limits = {"block_bytes": 20_000, "tile_weight": 1500, "list_length": 5}
    components_df = similarity_classes(
        documents(spark, texts), 3, 0.8, count_links=True, **size_limits
    )
    assert collect_sorted_rows(components_df) == brute_force_components(texts, 3, 0.8)


def test_word_matching_and_threshold_boundary_are_exact(spark):
    nine_words = "a b c d e f g h i"
    long_word = "y" * 40
    texts = [
        nine_words,
        f"{nine_words} j",
        "A\tB\x0bC\fD\rE\n F G H I",
        "É",
        "é",
        "k\xa0l",
        "k l",
    ]
    texts += [f"{long_word}1", f"{long_word}2"]
    actual = collect_sorted_rows(similarity_classes(documents(spark, texts), 1, 0.9))
    assert [row[1:] for row in actual] == [
        (9, 0),
        (10, 0),
        (9, 0),
        (1, 3),
        (1, 4),
        (1, 5),
        (2, 6),
        (1, 7),
        (1, 8),
    ]


def test_large_near_duplicate_cluster_produces_no_tile_pairs(spark, monkeypatch):
    tile_pair_counts = []
    original_join_tiles = jaccard_join._join_tiles

    def spy_join_tiles(sets, pairs, threshold):
        tile_pair_counts.append(pairs.count())
        return original_join_tiles(sets, pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    texts = [f"{generate_prose(0, 100)} w{i % 2000}" for i in range(3000)]
    assert {
        row.component_id
        for row in similarity_classes(documents(spark, texts)).collect()
    } == {0}
    assert tile_pair_counts == [0]


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    shingle_sets_df = build_ordered_shingle_sets(
        documents(spark, [(1, generate_prose(1))] * 800),
        5,
        JaccardThreshold.of(0.8),
        block_bytes=50_000,
    )
    partition_sizes = [
        count
        for _, count in shingle_sets_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 200


def test_keeps_one_row_per_component_with_edge_case_ids(spark):
    rows = [
        (None, "same"),
        (7, "same"),
        (9, "same"),
        (9, "more"),
        (-3, "more"),
        (-3, "more"),
        (5, None),
    ]
    docs = documents(spark, rows, size=1, block=2, component_id=3, _dropped=4)
    components_df = similarity_classes(docs)
    assert collect_sorted_rows(components_df) == [
        (None, 1, None),
        *[(-3, 1, -3)] * 2,
        (5, 0, 5),
        (7, 1, -3),
        *[(9, 1, -3)] * 2,
    ]
    expected = [(None, "same"), (-3, "more"), (5, None)]
    assert collect_sorted_rows(deduplicate_by_component(docs, components_df)) == [
        (*row, 1, 2, 3, 4) for row in expected
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert collect_sorted_rows(similarity_classes(documents(spark, texts))) == [
        (i, 0, i) for i in range(len(texts))
    ]
