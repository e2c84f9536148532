"""Cluster batches by their defect profile to identify common producer failure modes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    transform,
    when,
)

from tidegate.functions.literals import array_literal
from tidegate.operators.defects import with_defect_flags
from tidegate.session import checkpoint_rows

FEATURES = ("null_share", "no_ts_share", "no_type_share", "user_share")


def compute_defect_shares(raw: DataFrame) -> DataFrame:
    """Compute per-batch shares of JSON objects with a null message, missing timestamp, missing type or extra user id."""
    defect_flags = (
        "null_message",
        "missing_event_ts",
        "missing_event_type",
        "extra_user_id",
    )
    shares = [
        (count_if(flag) / count("*")).alias(name)
        for name, flag in zip(FEATURES, defect_flags)
    ]
    return (
        with_defect_flags(raw)
        .filter(~col("not_object"))
        .groupBy("batch_id")
        .agg(*shares)
    )


def cluster_batches(
    shares: DataFrame, dominance_threshold: float = 0.3, tolerance: float = 0.005
) -> DataFrame:
    """Add a ``cluster`` column (0 to 4) by running k-means on the defect shares.

    Clusters are initialized as healthy batches (0) and one per dominant defect (1 to 4), so cluster ids keep their
    meaning across runs; MLlib's k-means does not accept initial centroids. Each iteration is one aggregation that
    returns five centroids. Iteration stops once the fraction of batches changing cluster is at most ``tolerance``.
    """
    shares = checkpoint_rows(shares)
    features = array(*FEATURES)
    max_share = array_max(features)
    assignment = (
        when(max_share > dominance_threshold, array_position(features, max_share))
        .otherwise(0)
        .cast("int")
    )
    centroids, _ = _update_centroids(shares, assignment, assignment)
    while centroids:
        new_assignment = _nearest_cluster(centroids)
        centroids, reassigned_share = _update_centroids(
            shares, assignment, new_assignment
        )
        if reassigned_share <= tolerance:
            break
        assignment = new_assignment
    return shares.withColumn("cluster", assignment)


def _update_centroids(
    shares: DataFrame, old_assignment: Column, new_assignment: Column
) -> tuple[dict[int, list[float]], float]:
    """Return the centroids under ``new_assignment`` and the share of batches that change cluster."""
    cluster_stats = (
        shares.select(
            *FEATURES, old_assignment.alias("old"), new_assignment.alias("new")
        )
        .groupBy("new")
        .agg(
            array(*map(avg, FEATURES)).alias("mean"),
            count("*").alias("batches"),
            count_if(col("old") != col("new")).alias("moved"),
        )
        .collect()
    )
    reassigned_share = sum(row.moved for row in cluster_stats) / max(
        sum(row.batches for row in cluster_stats), 1
    )
    return {row.new: row.mean for row in cluster_stats}, reassigned_share


def _nearest_cluster(centroids: Mapping[int, Sequence[float]]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return sum(
            (col(name) - centroid[axis]) ** 2 for axis, name in enumerate(FEATURES)
        )

    clusters = sorted(centroids)
    distances = transform(
        array_literal((centroids[cluster] for cluster in clusters), "array<double>"),
        squared_distance,
    )
    return element_at(
        array_literal(clusters, "int"),
        array_position(distances, array_min(distances)).cast("int"),
    )
