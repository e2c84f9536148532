"""Tests for row numbering, sampling, connected components and per-key operations, including under heavy skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests.helpers import make_df, get_formatted_plan, values
from tidegate.operators.components import find_connected_components
from tidegate.operators.groups import attach, first_per_key, prune_by_id_ranges
from tidegate.operators.numbering import number_rows
from tidegate.operators.sampling import draw, compute_sample_cutoffs, sample_exactly
from tidegate.schemas import LONG, schema


def make_skewed_df(spark, size):
    """Build a DataFrame with ``id`` and ``key`` columns, where about a third of the rows have key 0."""
    return spark.range(size, numPartitions=12).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 997)")
    )


def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark):
    df = make_skewed_df(spark, 50_000)
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(values(df, "key", "id"), start=101)
    ]
    for input_df in (df, df.repartition(5)):
        numbered = number_rows(input_df, ["key", "id"], "n", after=100)
        assert numbered.last == 50_100
        assert values(numbered.rows, "n", "key", "id") == expected


def test_numbering_distributes_duplicate_rows_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(24_000, numPartitions=12).select(lit("same").alias("v")), ["v"], "n"
    ).rows
    assert values(numbered_df, "n") == list(range(1, 24_001))
    assert (
        max(values(numbered_df.groupBy(spark_partition_id()).count(), "count")) <= 6_000
    )


def test_numbering_empty_input_preserves_high_water_mark(spark):
    numbered = number_rows(spark.range(0), ["id"], "n", after=9)
    assert (numbered.rows.count(), numbered.last) == (0, 9)


def test_numbering_raises_on_int64_overflow(spark):
    with pytest.raises(OverflowError):
        number_rows(spark.range(3), ["id"], "n", after=2**63 - 3)


@pytest.mark.parametrize("k", [0, 5, 1_500, 9_999, 50_000])
def test_sample_selects_k_smallest_draws_per_group(spark, k):
    df = make_skewed_df(spark, 30_000)
    key_window = Window.partitionBy("key")
    ranked_df = df.withColumns(
        {
            "place": F.row_number().over(key_window.orderBy(draw("id", 7, "sample"))),
            "population": F.count("*").over(key_window),
        }
    )
    sample_df = sample_exactly(df.repartition(3), "key", "id", k, seed=7)
    assert values(sample_df, "id", "population") == values(
        ranked_df.filter(col("place") <= k), "id", "population"
    )


def test_samples_are_uniform_and_independent_across_seeds(spark):
    df = spark.range(100_000).withColumn("key", expr("id div 20"))
    sample_a, sample_b = (
        set(values(sample_exactly(df, "key", "id", 5, seed), "id")) for seed in (1, 2)
    )
    counts_by_rank = Counter(row_id % 20 for row_id in sample_a)
    assert all(abs(counts_by_rank[rank] - 1250) < 150 for rank in range(20))
    assert len(sample_a & sample_b) == pytest.approx(len(sample_a) / 4, rel=0.05)


def brute_force_roots(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)),
        (5000, 5000),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges * 2], schema(a=LONG, b=LONG)
    )
    assert values(
        find_connected_components(edges_df, "a", "b"), "node", "root"
    ) == brute_force_roots(edges)


def test_first_per_key_limits_before_shuffle(spark):
    result_df = first_per_key(make_skewed_df(spark, 3_000), ["key"], [desc("id")])
    assert "1, Partial" in get_formatted_plan(result_df)
    assert values(result_df.filter("key = 0"), "id") == [2997]


def test_attach_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = make_skewed_df(spark, 300_000)
    totals_df = attach(df, df.groupBy("key").count(), ["key"]).agg(
        F.count("*"), F.max(col("id") + col("count"))
    )
    assert totals_df.collect()[0][0] == 300_000
    assert "skew=true" in get_formatted_plan(totals_df)


@pytest.mark.parametrize(("recent_ids", "kept"), [(0, 0), (3, 3), (20_000, 20_000)])
def test_history_is_pruned_to_recent_id_ranges_for_any_id_count(
    spark, recent_ids, kept
):
    def make_sparse_ids(count):
        return spark.range(count).select(((col("id") - 1) * 2**30).alias("id"))

    pruned_df = prune_by_id_ranges(make_sparse_ids(50_000), make_sparse_ids(recent_ids))
    assert pruned_df.count() == kept
    assert make_sparse_ids(recent_ids).subtract(pruned_df).isEmpty()


@pytest.mark.parametrize("lowest_draw", [-(2**63), 2**62])
def test_sample_cutoff_outside_expected_range_raises(spark, lowest_draw):
    non_uniform_df = spark.range(100_000).select(
        (col("id") + lowest_draw).alias("draw"), lit("a").alias("key")
    )
    with pytest.raises(Exception, match="not uniform"):
        compute_sample_cutoffs(
            non_uniform_df.withColumns(
                {"quota": lit(5000), "population": lit(100_000)}
            ),
            ["key"],
        ).collect()
