"""Expected ranges for audit metrics, learned from historical data."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count_distinct

from tidegate.functions.instants import utc_date
from tidegate.operators.groups import attach, percentiles_by_rank

_CLIPPED_SIZES_SCHEMA = (
    "load_date date, batches bigint, kept_batches bigint, rounds int,"
    " mean_size double, stddev_size double, max_kept_size bigint"
)


def clip_batch_sizes(raw_df: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute batch size statistics per load date, using iterative sigma clipping to remove outliers.

    Spark aggregates each day into a histogram of batch sizes. Since k distinct sizes require k * (k + 1) / 2 rows, even
    a trillion rows produce fewer than 1.5 million entries, so each day can be clipped in a single task.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def sigma_clip(histogram_pdf: pd.DataFrame) -> pd.DataFrame:
        # Use Python integers to avoid overflow, and rounding errors for sizes exactly on the threshold.
        sizes, weights = (
            histogram_pdf[column].to_numpy().astype(object)
            for column in ("size", "batches")
        )
        iterations = 0
        while True:
            count = weights.sum()
            total = (weights * sizes).sum()
            scaled_variance = count * (weights * sizes**2).sum() - total**2
            is_inlier = (count * sizes - total) ** 2 <= num_stddevs**2 * scaled_variance
            if is_inlier.all():
                stats = (
                    count,
                    iterations,
                    total / count,
                    math.sqrt(scaled_variance) / count,
                    sizes.max(),
                )
                return pd.DataFrame(
                    [
                        (
                            histogram_pdf["load_date"].iloc[0],
                            histogram_pdf["batches"].sum(),
                            *stats,
                        )
                    ]
                )
            sizes = sizes[is_inlier]
            weights = weights[is_inlier]
            iterations = iterations + 1

    if num_stddevs < 1:
        raise ValueError(
            f"a limit below 1 deviation could remove every batch, got {num_stddevs}"
        )
    batches = raw_df.groupBy("batch_id").agg(
        utc_date(F.min("loaded_at")).alias("load_date"),
        count_distinct("hashed_json").alias("size"),
    )
    histogram = batches.groupBy("load_date", "size").agg(F.count("*").alias("batches"))
    return histogram.groupBy("load_date").applyInPandas(
        sigma_clip, _CLIPPED_SIZES_SCHEMA
    )


def compute_window_metrics(events: DataFrame) -> DataFrame:
    """Return one row per window and ``metric``, with its ``value``."""
    metrics = {
        "row_count": F.count("*").cast("double"),
        "distinct_id_ratio": count_distinct("id") / F.count("*"),
        "mean_message_length": F.sum(char_length("message")) / F.count("*"),
    }
    metrics_df = events.groupBy("job_run_id").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    return metrics_df.unpivot("job_run_id", list(metrics), "metric", "value")


def learn_limits(
    published: DataFrame, low_percent: int = 5, high_percent: int = 95
) -> DataFrame:
    """Compute each metric's ``low`` and ``high`` limits as percentiles over the published windows."""
    return percentiles_by_rank(
        compute_window_metrics(published),
        ["metric"],
        "value",
        low=low_percent,
        high=high_percent,
    )


def check_limits(staged: DataFrame, limits: DataFrame) -> DataFrame:
    """Check each staged window's metrics against their limits. ``in_range`` is null for metrics without limits."""
    in_range = col("value").between(col("low"), col("high"))
    joined_df = attach(compute_window_metrics(staged), limits, ["metric"], "left")
    return joined_df.select(
        "job_run_id", "metric", "value", "low", "high", in_range.alias("in_range")
    )
