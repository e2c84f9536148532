"""Score batches by their deviation from published batches, to detect anomalies that no audit rule covers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
)

from tidegate.contract import EVENT_TYPES

# Interdecile range (10th to 90th percentile) of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563
_MIN_SPREAD = 0.01


class Feature(NamedTuple):
    """A batch-level aggregate and its per-row standard deviation (0 if the aggregate is not a mean over rows)."""

    value: Column
    row_deviation: float


def _build_features() -> dict[str, Feature]:
    row_count = count("*")
    type_shares = {
        f"{name}_share": Feature(count_if(col("event_type") == name) / row_count, 0.5)
        for name in EVENT_TYPES
    }
    return {
        "log_rows": Feature(log(row_count), 0.0),
        "repeated_id_share": Feature(1 - count_distinct("id") / row_count, 0.25),
        **type_shares,
        "unknown_type_share": Feature(
            count_if(~col("event_type").isin(*EVENT_TYPES)) / row_count, 0.25
        ),
        "empty_message_share": Feature(
            count_if(col("message") == "") / row_count, 0.25
        ),
        "log_message_length": Feature(avg(log(char_length("message"))), 1.0),
    }


def score_batches(
    staged: DataFrame, published: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each staged batch's anomaly ``score``, the ``top_feature`` driving it, and an ``is_anomalous`` flag.

    The score is the largest absolute robust z-score of any feature, relative to its median over the published batches.
    Means over few rows have more sampling noise, so the standard deviation is inflated for small batches. If there are
    no published batches to use as a baseline, all three columns are null.
    """
    features = _build_features()

    def aggregate_features(events: DataFrame) -> DataFrame:
        aggregates = [feature.value.alias(name) for name, feature in features.items()]
        return events.groupBy("batch_id").agg(
            count("*").alias("row_count"), *aggregates
        )

    deciles = (
        aggregate_features(published)
        .agg(*[percentile_approx(name, [0.1, 0.5, 0.9]) for name in features])
        .first()
    )

    def score_feature(name: str, percentiles: list[float] | None) -> Column:
        if percentiles is None:
            return lit(None).cast("struct<score:double,feature:string>")
        p10, median, p90 = percentiles
        spread = max((p90 - p10) / _DECILE_RANGE, _MIN_SPREAD)
        stddev = sqrt(spread**2 + features[name].row_deviation ** 2 / col("row_count"))
        return struct(
            (F.abs(col(name) - median) / stddev).alias("score"),
            lit(name).alias("feature"),
        )

    top_score = array_max(array(*map(score_feature, features, deciles)))
    return (
        aggregate_features(staged)
        .withColumn("farthest", top_score)
        .select(
            "batch_id",
            "row_count",
            "farthest.score",
            col("farthest.feature").alias("top_feature"),
        )
        .withColumn("is_anomalous", col("score") > threshold)
    )
