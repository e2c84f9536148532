"""Exact-size stratified sampling: k random rows per group, for any k and any group size.

Each row gets a pseudo-random sort key (``draw``), and the k rows with the smallest keys form the sample. The keys are
hashes rather than ``rand()``, so the sample is deterministic across task retries and input partitionings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    raise_error,
    signum,
    sqrt,
    when,
    xxhash64,
)

from tidegate.operators.groups import attach


def draw(row_key: Column | str, seed: int, salt: str) -> Column:
    """Hash the row key to a uniform 64-bit value, independent for each seed and salt.

    The hash is one-to-one on 64-bit integers, so distinct keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), row_key)


def as_fraction(hash_value: Column) -> Column:
    """Scale a signed 64-bit hash to the range 0 to 1."""
    return hash_value / 2.0**64 + 0.5


def compute_sample_cutoffs(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``cutoff``: the ``quota``-th smallest ``draw`` among its ``population`` rows.

    A draw's rank can be estimated from its value, so only draws with an expected rank within ``10 * sqrt(quota) + 100``
    of the quota are sorted; smaller draws are only counted. The cutoff falls outside that band with a probability
    below 1e-21 (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013), in which case the job fails
    rather than silently dropping the group. Groups with a quota of 0 are omitted.
    """
    quota = col("quota")
    expected_rank = as_fraction(col("draw")) * col("population")
    margin = 10 * sqrt(quota) + 100
    in_band = F.abs(expected_rank - quota) <= margin
    side = when(in_band, 0).otherwise(signum(expected_rank - quota)).alias("side")
    eligible_df = df.filter((quota > 0) & col("draw").isNotNull())
    counts_df = eligible_df.groupBy(
        *group_cols, "quota", side, when(in_band, col("draw")).alias("cutoff")
    ).count()
    ranked_df = counts_df.withColumn(
        "rank",
        F.sum("count").over(Window.partitionBy(*group_cols).orderBy("side", "cutoff")),
    )
    cutoff = coalesce(
        "cutoff", raise_error("the draws of a group are not uniform; try another seed")
    )
    return ranked_df.filter("rank - count < quota AND quota <= rank").select(
        *group_cols, cutoff.alias("cutoff")
    )


def sample_exactly(
    df: DataFrame, group_col: str, row_key: str, k: int, seed: int
) -> DataFrame:
    """Sample ``min(k, n)`` of each group's n rows uniformly without replacement, adding n as ``population``.

    ``row_key`` must be a ``bigint`` column that is unique within each group.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    group_sizes = df.groupBy(group_col).agg(count("*").alias("population"))
    hashed_df = df.withColumn("draw", draw(row_key, seed, "sample"))
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark keeps only the top k rows per group in each task before the shuffle.
        row_number = F.row_number().over(Window.partitionBy(group_col).orderBy("draw"))
        sampled_df = (
            hashed_df.withColumn("place", row_number)
            .filter(col("place") <= k)
            .join(group_sizes, group_col)
        )
    else:
        quota_df = attach(hashed_df, group_sizes, [group_col]).withColumn(
            "quota", least(lit(k), "population")
        )
        sampled_df = attach(
            quota_df, compute_sample_cutoffs(quota_df, [group_col]), [group_col]
        ).filter(col("draw") <= col("cutoff"))
    return sampled_df.select(*df.columns, "population")
