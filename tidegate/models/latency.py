"""Linear model of staging run latency as a function of row count."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from tidegate.functions.instants import require_timezone
from tidegate.operators.run_state import is_success
from tidegate.session import cached

# Lower bound on the residual, which caps the weight of a run that lies on the fitted line.
_MIN_ERROR_SECONDS = 1e-3


@dataclass(frozen=True)
class LatencyModel:
    """Linear latency model with a fixed overhead and a per-row cost."""

    overhead_seconds: float
    seconds_per_row: float

    def predict(self, rows_read: Column) -> Column:
        """Return the predicted latency in seconds, floored at zero."""
        return greatest(
            self.overhead_seconds + self.seconds_per_row * rows_read, lit(0.0)
        )


def fit_latency(runs: DataFrame, min_improvement: float = 0.002) -> LatencyModel | None:
    """Fit a least absolute deviations regression to the runs, or return None if there are none.

    Ordinary least squares is biased by the stalled runs that the model is meant to detect, so it only provides the
    initial fit for iteratively reweighted least squares. Each iteration is one aggregation, and fitting continues while
    the relative reduction in error exceeds ``min_improvement``.
    """
    with cached(
        runs.selectExpr("double(rows_read) AS x", "latency_seconds AS y")
    ) as points:
        best_model, best_error = None, float("inf")
        model, _ = _fit_weighted_least_squares(points, lit(1.0))
        while model is not None:
            next_model, error = _fit_weighted_least_squares(
                points, F.abs(col("y") - model.predict(col("x")))
            )
            if error >= best_error * (1 - min_improvement):
                return model if error < best_error else best_model
            best_model, best_error, model = model, error, next_model
        return best_model


def _fit_weighted_least_squares(
    points: DataFrame, error: Column
) -> tuple[LatencyModel | None, float]:
    """Fit a line with each point weighted by the inverse of its ``error``. Return the model and the mean ``error``."""
    x = col("x")
    y = col("y")
    weight = 1 / greatest(error, lit(_MIN_ERROR_SECONDS))
    weighted_means = [
        F.sum(weight * term) / F.sum(weight) for term in (x, y, x * x, x * y)
    ]
    mean_x, mean_y, mean_xx, mean_xy, x_varies, mean_error = points.agg(
        *weighted_means, F.min(x) < F.max(x), avg(error)
    ).first()
    if mean_error is None:
        return None, 0.0
    variance = mean_xx - mean_x**2
    slope = (mean_xy - mean_x * mean_y) / variance if x_varies and variance > 0 else 0.0
    return LatencyModel(mean_y - slope * mean_x, slope), mean_error


def predict_latencies(statistics: DataFrame, train_before: datetime) -> DataFrame:
    """Train on successful runs of windows before ``train_before`` and predict the remaining successful runs."""
    runs = statistics.filter(is_success()).distinct()
    is_training = col("window_start") < lit(require_timezone(train_before))
    model = fit_latency(runs.filter(is_training))
    predicted = model.predict(col("rows_read")) if model else lit(None).cast("double")
    return runs.filter(~is_training).select(
        "job_run_id",
        "created_at",
        "rows_read",
        "latency_seconds",
        predicted.alias("predicted_seconds"),
    )
