"""Compare sketch-based and sample-based estimates with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_seconds

from tests.awkward import EDGE_CASE_PAYLOADS
from tests.helpers import (
    at,
    envelope,
    expected_verdict,
    payload,
    records,
    staged,
    values,
    write_parquet,
)
from tidegate import schemas
from tidegate.plans import estimates
from tidegate.reports.estimates import (
    build_payload_bloom_filter,
    estimate_distinct_ids,
    build_id_sketches,
)
from tidegate.sources.snapshot import read_snapshot


@pytest.fixture(scope="module")
def raw_rows():
    """Generate rows across two months with more ids than any sketch holds, a few frequent ids and malformed payloads."""
    rng = random.Random(6)
    ids = [*range(40_000), *[1] * 20_000, *[-5] * 130, *[77] * 50]
    payloads = [
        payload(
            event_id, message=None if rng.random() < 0.1 else "x" * rng.randrange(300)
        )
        for event_id in ids
    ]
    rows = [
        envelope(text, at(rng.choice((0, 0, 1, 30, 60))))
        for text in (*payloads, *EDGE_CASE_PAYLOADS)
    ]
    return [*rng.sample(rows, len(rows)), envelope(payload(), at(400))]


@pytest.fixture(scope="module")
def folder(raw_rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("estimates")
    (path / "raw_events.parquet").mkdir()
    for part in range(3):
        write_parquet(
            path / "raw_events.parquet" / f"{part}.parquet", raw_rows[part::3]
        )
    return str(path)


def test_approx_distinct_ids(spark, folder, raw_rows):
    ids_by_period = defaultdict(list)
    for row in raw_rows:
        record, errors = expected_verdict(row["data"])
        day = row["loaded_at"].replace(hour=0, minute=0)
        for period in (
            ()
            if errors
            else (
                ("window", row["loaded_at"]),
                ("day", day),
                ("month", day.replace(day=1)),
            )
        ):
            ids_by_period[period].append(record["id"])

    result = values(
        estimates.approx_distinct_ids(spark, folder),
        "level",
        "period_start",
        "row_count",
        "approx_ids",
    )
    assert [row[:3] for row in result] == sorted(
        (*period, len(ids)) for period, ids in ids_by_period.items()
    )
    for level, start, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(ids_by_period[level, start])), rel=0.03
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, folder):
    def collect_estimates(df):
        return values(
            estimate_distinct_ids(build_id_sketches(df)),
            "level",
            "period_start",
            "approx_ids",
        )

    raw_df = read_snapshot(spark, folder, "raw_events")
    many_windows_df = raw_df.withColumn(
        "loaded_at", timestamp_seconds(pmod(F.hash("data"), lit(86_400)))
    )
    for df in (raw_df, many_windows_df):
        assert collect_estimates(df.coalesce(1)) == collect_estimates(
            df.union(df).repartition(7)
        )


def test_approx_payload_sizes(spark, folder, raw_rows):
    sizes_by_hour = defaultdict(list)
    for row in raw_rows:
        sizes_by_hour[row["loaded_at"].replace(minute=0)].append(
            len(row["data"].encode())
        )

    result = records(estimates.approx_payload_sizes(spark, folder))
    assert len(result) == len(sizes_by_hour)
    for row in result:
        sizes = sorted(sizes_by_hour[row["load_hour"]])
        assert (row["row_count"], row["min_bytes"], row["max_bytes"]) == (
            len(sizes),
            sizes[0],
            sizes[-1],
        )
        for percentile in (50, 90, 99):
            size = row[f"p{percentile}_bytes"]
            rank_tolerance = 0.002 * len(sizes) + 1
            assert size in sizes
            first_rank = bisect_left(sizes, size) + 1
            last_rank = bisect_right(sizes, size)
            assert (
                first_rank - rank_tolerance
                <= percentile * len(sizes) / 100
                <= last_rank + rank_tolerance
            )


def test_approx_heavy_hitter_ids(spark, folder, raw_rows):
    validation_results = (expected_verdict(row["data"]) for row in raw_rows)
    counts = Counter(
        record["id"]
        for record, errors in validation_results
        if record and "id" not in dict(map(reversed, errors))
    )

    result = values(
        estimates.approx_heavy_ids(spark, folder), "id", "approx_rows", "total_rows"
    )
    assert [row[0] for row in result] == [-5, 1]
    for event_id, estimate, total in result:
        assert total == counts.total()
        assert abs(estimate - counts[event_id]) <= 0.0005 * total


def test_sampled_invalid_rate(spark, folder, raw_rows, settings):
    invalid_flags_by_date = defaultdict(list)
    for row in raw_rows:
        invalid_flags_by_date[row["loaded_at"].date()].append(
            bool(expected_verdict(row["data"])[1])
        )

    result = records(estimates.sampled_invalid_rate(spark, folder).orderBy("load_date"))
    settings({"spark.sql.files.minPartitionNum": "1"})
    assert result == records(
        estimates.sampled_invalid_rate(spark, folder).orderBy("load_date")
    )
    assert [row["load_date"] for row in result] == sorted(invalid_flags_by_date)
    for row in result:
        invalid_flags = invalid_flags_by_date[row["load_date"]]
        sample_size = row["sampled_rows"]
        assert row["row_count"] == len(invalid_flags)
        assert abs(sample_size - len(invalid_flags) / 10) <= 2 * math.sqrt(
            len(invalid_flags)
        )
        if sample_size:
            assert row["invalid_rate"] == row["sampled_invalid"] / sample_size
            assert abs(
                row["invalid_rate"] - sum(invalid_flags) / len(invalid_flags)
            ) <= 2 / math.sqrt(sample_size)
        else:
            assert row["invalid_rate"] is None


@pytest.mark.parametrize("published", [0, 3, 20_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, published
):
    rows = [staged(event_id) for event_id in range(40_000)]
    write_parquet(
        tmp_path / "prod_events.parquet", rows[:published] * 2, schemas.STAGED_EVENT
    )
    write_parquet(
        tmp_path / "stg_events.parquet", rows + rows[:1], schemas.STAGED_EVENT
    )

    results_by_hash = {
        row["hashed_json"]: row
        for row in records(estimates.approx_seen_before(spark, str(tmp_path)))
    }
    results = [results_by_hash[row["hashed_json"]] for row in rows]
    assert [result["staged_rows"] for result in results] == [2] + [1] * 39_999
    assert all(result["maybe_published"] for result in results[:published])
    false_positives = sum(result["maybe_published"] for result in results[published:])
    assert false_positives <= (0.01 * (40_000 - published) if published else 0)

    prod_df = spark.read.parquet(str(tmp_path / "prod_events.parquet"))
    assert build_payload_bloom_filter(prod_df, "prod").count() <= math.ceil(
        published / 3
    )
