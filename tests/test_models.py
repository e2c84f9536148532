"""Tests that evaluate the fitted models on held-out data and against simple baselines."""

import random
from datetime import UTC

import numpy as np
import pandas as pd
import pytest

from tests.awkward import EDGE_CASE_PAYLOADS
from tests.helpers import (
    at,
    attempt,
    envelope,
    expected_verdict,
    make_df,
    records,
    staged,
    values,
)
from tidegate import schemas
from tidegate.contract import EVENT_TYPES
from tidegate.functions.windows import Windows
from tidegate.models.anomalies import score_batches
from tidegate.models.failure_modes import (
    FEATURES,
    cluster_batches,
    compute_defect_shares,
)
from tidegate.models.latency import fit_latency, predict_latencies
from tidegate.models.limits import clip_batch_sizes
from tidegate.models.volume import forecast_volumes
from tidegate.plans import learning


def statistics(spark, rows):
    return make_df(spark, rows, schemas.RUN_STATISTICS)


def read_successful_runs(folder):
    runs = (
        pd.read_parquet(folder / "run_stats.parquet")
        .drop(columns="unexpected_columns")
        .drop_duplicates()
    )
    return runs[runs.status == "success"]


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def folder(request, data_dir):
    return data_dir / request.param


def test_latency_model_beats_least_squares_on_held_out_runs(spark, folder):
    runs = read_successful_runs(folder)
    training = runs[runs.window_start < learning.LATENCY_TRAINING_END]
    result = learning.run_latency_model(spark, str(folder)).toArrow().to_pandas()

    baseline = np.polyval(
        np.polyfit(training.rows_read, training.latency_seconds, 1), result.rows_read
    )
    assert len(result) == len(runs) - len(training)
    assert (result.latency_seconds - result.predicted_seconds).abs().mean() <= (
        (result.latency_seconds - baseline).abs().mean()
    )


def test_latency_fit_is_robust_to_outliers(spark):
    runs = [
        attempt(n, rows_read=n, latency_seconds=500.0 if n % 20 == 0 else 2 + n / 10)
        for n in range(200)
    ]
    model = fit_latency(statistics(spark, runs))
    assert (model.overhead_seconds, model.seconds_per_row) == pytest.approx(
        (2, 0.1), rel=0.02
    )


@pytest.mark.parametrize(
    ("history", "predicted"), [([], None), ([attempt(-1), attempt(-2)], 1.0)]
)
def test_latency_prediction_trains_only_on_history(spark, history, predicted):
    runs_df = statistics(
        spark, [*history, attempt(0, rows_read=50, latency_seconds=99.0)]
    )
    assert values(predict_latencies(runs_df, at(0)), "predicted_seconds") == [predicted]


def test_forecast_beats_time_of_day_mean_baseline(spark, folder):
    volumes = read_successful_runs(folder).groupby("window_start").rows_read.max()
    training = volumes[volumes.index < learning.FORECAST_START]
    result = learning.window_volume_forecast(spark, str(folder)).toArrow().to_pandas()
    window_starts = result.window_start.dt.tz_convert(UTC)

    baseline = window_starts.dt.time.map(
        training.groupby(training.index.time).mean()
    ).fillna(0)
    assert (
        window_starts.nunique() == len(result) == 288
        and (result.forecast_rows >= 0).all()
    )
    np.testing.assert_array_equal(result.actual_rows, window_starts.map(volumes))
    assert (result.actual_rows - result.forecast_rows).abs().mean() <= (
        result.actual_rows - baseline
    ).abs().mean()


def test_forecast_preserves_sharp_peaks_without_data_leakage(spark):
    history = [
        attempt(window, rows_read=900 if window % 6 == 0 else 10)
        for window in range(-1500, 0)
    ]
    runs_df = statistics(
        spark, [*history, attempt(1, rows_read=10**9), attempt(2, "failed")]
    )
    forecast_df = forecast_volumes(runs_df, Windows.between(at(0), at(3)))
    assert values(forecast_df, "window_start", "actual_rows", "forecast_rows") == [
        (at(0), None, 900),
        (at(1), 10**9, 10),
        (at(2), None, 10),
    ]


def test_clusters_are_stable_and_tighter_than_grouping_by_dominant_defect(
    spark, folder
):
    result = learning.batch_failure_clusters(spark, str(folder)).toArrow().to_pandas()
    shares = result[list(FEATURES)]

    def compute_inertia(labels):
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = shares.groupby(result.cluster).mean()
    nearest_cluster = centroids.index[
        ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert set(result.cluster) <= set(range(5))
    assert (nearest_cluster == result.cluster).mean() >= 0.99
    assert (
        compute_inertia(result.cluster)
        <= compute_inertia(
            shares.idxmax(axis=1).where(shares.max(axis=1) > 0.3, "healthy")
        )
        + 1e-9
    )


def test_defect_shares_for_edge_case_payloads(spark):
    parsed_events = [
        record
        for record, _ in map(expected_verdict, EDGE_CASE_PAYLOADS)
        if record is not None
    ]
    defect_flags = [
        (
            event.get("message", "") is None,
            "event_ts" not in event,
            "event_type" not in event,
            "user_id" in event,
        )
        for event in parsed_events
    ]
    raw_df = make_df(
        spark,
        [*map(envelope, EDGE_CASE_PAYLOADS), envelope("[]", batch_id="no objects")],
    )
    (row,) = records(cluster_batches(compute_defect_shares(raw_df)))
    assert [row[name] for name in FEATURES] == pytest.approx(
        np.mean(defect_flags, axis=0)
    )


@pytest.mark.parametrize(
    ("sizes", "kept", "passes"),
    [
        ([1] * 9 + [11], 10, 0),
        ([1] * 10 + [11], 10, 1),
        ([2] * 30 + [9, 60, 400], 30, 3),
    ],
)
def test_clipping_removes_only_batches_strictly_beyond_limit(
    spark, sizes, kept, passes
):
    rows = [
        envelope(str(n), batch_id=str(batch))
        for batch, size in enumerate(sizes)
        for n in range(size)
    ]
    assert values(clip_batch_sizes(make_df(spark, rows)), "kept_batches", "rounds") == [
        (kept, passes)
    ]


def test_injected_anomalies_are_flagged_with_top_feature(spark):
    rng = random.Random(8)

    def make_batch(batch_id, size=None, **overrides):
        return [
            staged(
                n,
                batch_id=batch_id,
                event_type=rng.choice(EVENT_TYPES[:2]),
                message="x" * rng.randint(20, 90),
            )
            | overrides
            for n in range(size or rng.randint(40, 80))
        ]

    published_df = make_df(
        spark,
        [row for n in range(80) for row in make_batch(f"old-{n}")],
        schemas.STAGED_EVENT,
    )
    anomalous_rows = [
        *make_batch("log_rows", 3000),
        *make_batch("repeated_id_share", id=1),
        *make_batch("unknown_type_share", event_type="event_nine"),
        *make_batch("event_three_share", event_type="event_three"),
        *make_batch("empty_message_share", message=""),
        *make_batch("log_message_length", message="x" * 5000),
    ]
    candidates_df = make_df(
        spark,
        [*anomalous_rows, *(row for n in range(30) for row in make_batch(f"new-{n}"))],
        schemas.STAGED_EVENT,
    )

    flagged = values(
        score_batches(candidates_df, published_df).where("is_anomalous"),
        "batch_id",
        "top_feature",
    )
    assert flagged == sorted(
        {(row["batch_id"], row["batch_id"]) for row in anomalous_rows}
    )
    assert (
        score_batches(candidates_df, published_df.limit(0))
        .where("score IS NULL")
        .count()
        == 36
    )
