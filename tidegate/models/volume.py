"""Row count forecasts for each window, based on time of day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    median,
    pmod,
    sequence,
)

from tidegate.functions.literals import array_literal
from tidegate.functions.windows import (
    WINDOWS_PER_DAY,
    Windows,
    timestamp_to_slot,
    slot_start,
)
from tidegate.operators.run_state import is_success

# Candidate pooling radii: the number of windows to include on either side of a time of day.
_POOLING_RADII = (0, 1, 3, 6)
_BACKTEST_WINDOWS = 7 * WINDOWS_PER_DAY


def forecast_volumes(statistics: DataFrame, horizon: Windows) -> DataFrame:
    """Return ``forecast_rows`` and ``actual_rows`` for each window in ``horizon``, training on earlier windows only.

    The forecast is the median volume around the same time of day, which is robust to spikes. The pooling radius is
    chosen by backtesting on the last week: pooling reduces noise in a smooth daily profile but flattens hourly peaks.
    """
    first_slot = min(horizon.slots)
    volumes = (
        statistics.filter(is_success())
        .groupBy("window_start")
        .agg(F.max("rows_read").alias("actual_rows"))
    )
    history = volumes.withColumn("slot", timestamp_to_slot("window_start")).filter(
        col("slot") < first_slot
    )
    daily_profile = _build_daily_profiles(
        history, [_select_best_radius(history, first_slot - _BACKTEST_WINDOWS)]
    )
    return (
        horizon.slot_rows(statistics.sparkSession)
        .withColumns(
            {
                "window_start": slot_start(col("slot")),
                "time_of_day": _time_of_day(col("slot")),
            }
        )
        .join(daily_profile, "time_of_day", "left")
        .join(volumes, "window_start", "left")
        .select(
            "window_start",
            "actual_rows",
            coalesce("forecast_rows", lit(0.0)).alias("forecast_rows"),
        )
    )


def _time_of_day(slot: Column) -> Column:
    return pmod(slot, lit(WINDOWS_PER_DAY))


def _build_daily_profiles(history: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Compute the median volume per radius and time of day. Each group has at most 13 values per day of history."""
    pooled_df = history.withColumn(
        "reach", explode(array_literal(radii, "int"))
    ).withColumn("shift", explode(sequence(-col("reach"), col("reach"))))
    grouped = pooled_df.groupBy(
        "reach", _time_of_day(col("slot") + col("shift")).alias("time_of_day")
    )
    return grouped.agg(median("actual_rows").alias("forecast_rows"))


def _select_best_radius(history: DataFrame, split_slot: int) -> int:
    """Return the radius with the lowest backtest error from ``split_slot`` on, or 0 if there is too little history."""
    holdout_df = history.filter(col("slot") >= split_slot).withColumn(
        "time_of_day", _time_of_day(col("slot"))
    )
    errors = (
        holdout_df.join(
            _build_daily_profiles(
                history.filter(col("slot") < split_slot), _POOLING_RADII
            ),
            "time_of_day",
        )
        .groupBy("reach")
        .agg(avg(F.abs(col("actual_rows") - col("forecast_rows"))).alias("error"))
    )
    best_row = errors.orderBy("error", "reach").first()
    return best_row.reach if best_row else 0
