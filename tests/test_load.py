"""Tests for batch loading and defect injection."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.awkward import EDGE_CASE_TEXTS
from tests.helpers import (
    ABSENT,
    START,
    ONE_MICROSECOND,
    envelope,
    make_df,
    payload,
    quarantined,
    records,
    sha256,
    staged,
    values,
    write_parquet,
)
from tidegate import schemas
from tidegate.jobs.load import Loader, LoadReport
from tidegate.operators.defects import DEFECTS, serialize_with_defects
from tidegate.plans import loading
from tidegate.plans.drills import SimulatedOutage, inject_failure
from tidegate.reports.batches import check_defect_routing
from tidegate.sources.tables import MissingDatabaseError


def make_pending_records(batch_id, size):
    return [
        {
            "record_no": 3 * n + 5,
            "batch_id": batch_id,
            "event_type": "event_one",
            "message": EDGE_CASE_TEXTS[n % 8],
        }
        for n in range(size)
    ]


def run(spark, batch_id, size, run_ts=START, **counts):
    request_df = make_df(
        spark,
        [{"batch_id": batch_id, "run_ts": run_ts, **counts}],
        schemas.LOAD_REQUEST,
    )
    return request_df, make_df(
        spark, make_pending_records(batch_id, size), schemas.PENDING_RECORD
    )


def detect_defects(event, original_id):
    defect_flags = (
        event["message"] is None,
        event["id"] != original_id,
        "user_id" in event,
        "event_ts" not in event,
        "type" in event and "event_type" not in event,
    )
    return {defect for defect, is_present in zip(DEFECTS, defect_flags) if is_present}


def make_clean_events(spark, size):
    fields = {
        "event_type": lit("event_one"),
        "event_ts": lit(START.isoformat()),
        "message": lit("tide"),
    }
    return spark.range(size).withColumns(fields)


def test_ids_continue_across_loads_and_payloads_round_trip(spark, sandbox):
    target = sandbox.name("raw_events")
    assert Loader(spark, target).load(*run(spark, "a", 8)) == LoadReport(8, 1, 8)
    assert Loader(spark, target).load(*run(spark, "b", 0)) == LoadReport(0, 9, 8)
    assert Loader(spark, target).load(
        *run(spark, "c", 8, START + ONE_MICROSECOND)
    ) == LoadReport(8, 9, 16)
    assert Loader(spark, sandbox.name("other")).state.read() == 0

    rows = sorted(
        records(Loader(spark, target).table.read()),
        key=lambda row: json.loads(row["data"])["id"],
    )
    for index, row in enumerate(rows):
        run_ts = START + ONE_MICROSECOND * (index // 8)
        text = EDGE_CASE_TEXTS[index % 8]
        event = {
            "id": index + 1,
            "event_type": "event_one",
            "event_ts": run_ts.isoformat(),
            "message": text,
        }
        assert (row["data"], row["hashed_json"], row["loaded_at"]) == (
            json.dumps(event),
            sha256(row["data"]),
            run_ts,
        )


def test_load_run_assigns_single_batch_id_and_timestamp(spark, sandbox):
    loader, (_, pending_df) = Loader(spark, sandbox.name("raw_events")), run(
        spark, None, 9
    )
    batch_id, report = loader.load_run(
        pending_df, null_message=4, rename_event_type="ALL"
    )
    rows = records(loader.table.read())
    events = [json.loads(row["data"]) for row in rows]

    assert report == LoadReport(9, 1, 9) and len(batch_id) == 32
    assert {(row["batch_id"], row["loaded_at"].isoformat()) for row in rows} == {
        (batch_id, events[0]["event_ts"])
    }
    assert Counter(
        defect for event in events for defect in detect_defects(event, event["id"])
    ) == {
        "null_message": 4,
        "rename_event_type": 9,
    }
    assert loader.load_run(pending_df)[1] == LoadReport(9, 10, 18)
    with pytest.raises(ValueError, match="ALL"):
        loader.load_run(pending_df, null_message=-1)


def test_misrouted_rows_fail_routing_check(spark):
    invalid_payload = payload(1, message=None, event_ts=ABSENT)
    raw = [
        envelope(data, batch_id=batch)
        for batch in "abc"
        for data in (invalid_payload, invalid_payload, payload(2, user_id=5))
    ]
    valid_hash = raw[-1]["hashed_json"]
    result_df = check_defect_routing(
        make_df(spark, raw),
        make_df(
            spark,
            [staged(2, batch_id=batch, hashed_json=valid_hash) for batch in "ab"],
            schemas.STAGED_EVENT,
        ),
        make_df(
            spark,
            [quarantined(invalid_payload, batch_id=batch) for batch in "ac"],
            schemas.QUARANTINED_EVENT,
        ),
    )
    assert values(result_df, *result_df.columns) == [
        ("a", 3, 2, 1, 1, 1, 0, 0, True),
        ("b", 3, 2, 1, 1, 0, 0, 1, False),
        ("c", 3, 2, 1, 0, 1, 0, 1, False),
    ]


def test_failed_append_leaves_state_unchanged(spark, sandbox):
    loader = Loader(spark, sandbox.name("raw_events"))
    loader.state.save(40)
    loader.table = inject_failure(loader.table, "append")
    with pytest.raises(SimulatedOutage):
        loader.load(*run(spark, "a", 3))
    assert loader.state.read() == 40


def test_load_raises_when_target_database_is_missing(spark):
    with pytest.raises(MissingDatabaseError):
        Loader(spark, "nowhere.raw_events").load(*run(spark, "a", 1))


def test_defect_load_reserves_all_ids_and_hashes_modified_payloads(spark, sandbox):
    loader = Loader(spark, sandbox.name("raw_events"))
    loader.load_with_defects(
        *run(spark, "a", 6, duplicate_id="all", null_message="1000"), seed=1
    )
    rows = records(loader.table.read())
    assert loader.state.read() == len(rows) == 6
    assert all(row["hashed_json"] == sha256(row["data"]) for row in rows)
    assert {
        (event["id"], event["message"])
        for event in (json.loads(row["data"]) for row in rows)
    } == {(1, None)}


def test_defect_masks_are_exact_uniform_and_independent(spark):
    injected_df = serialize_with_defects(
        make_clean_events(spark, 32_000), dict.fromkeys(DEFECTS, 16_000), seed=5
    )
    defects_by_id = {
        row["id"]: frozenset(detect_defects(json.loads(row["data"]), row["id"]))
        for row in records(injected_df)
    }

    assert Counter(
        defect for defects in defects_by_id.values() for defect in defects
    ) == dict.fromkeys(DEFECTS, 16_000)
    assert all(
        abs(count - 1000) < 130 for count in Counter(defects_by_id.values()).values()
    )
    for defect in DEFECTS:
        assert sum(
            defect in defects_by_id[event_id] for event_id in range(8000)
        ) == pytest.approx(4000, abs=170)


def test_defect_injection_depends_on_seed_not_partitioning(spark):
    def collect_with_defects(df, seed):
        return values(
            serialize_with_defects(df, {"null_message": 20, "extra_user_id": 9}, seed),
            "id",
            "data",
        )

    events_df = make_clean_events(spark, 500)
    assert (
        collect_with_defects(events_df, 1)
        == collect_with_defects(events_df.repartition(3), 1)
        != collect_with_defects(events_df, 2)
    )


def test_rejects_unknown_defects(spark):
    with pytest.raises(ValueError, match="typo"):
        serialize_with_defects(make_clean_events(spark, 1), {"typo": 1}, seed=1)


def test_injection_applies_configured_defect_rates_and_preserves_other_data(
    spark, tmp_path
):
    originals = {row["record_no"]: row for row in make_pending_records("a", 1999)}
    write_parquet(
        tmp_path / "pending_records.parquet", originals.values(), schemas.PENDING_RECORD
    )
    rows = records(loading.inject_defects(spark, str(tmp_path)))

    defect_counts = Counter()
    for row in rows:
        event = json.loads(row["data"])
        defect_counts.update(detect_defects(event, row["record_no"]))
        assert event["id"] in (row["record_no"], min(originals))
        assert event["message"] in (originals[row["record_no"]]["message"], None)
        assert event.get("event_type", event.get("type")) == "event_one"
        assert (
            event.get("event_ts", "2026-11-02T00:00:00+00:00")
            == "2026-11-02T00:00:00+00:00"
        )
        assert 1 <= event.get("user_id", 1) <= 10_000_000
    assert sorted(row["record_no"] for row in rows) == sorted(originals)
    assert [defect_counts[defect] for defect in DEFECTS] == [99, 19, 73, 45, 57]


def test_samples_up_to_five_records_per_batch(spark, data_dir):
    snapshot_dir = data_dir / "sf0.01"
    batch_by_record = dict(
        values(
            spark.read.parquet(f"{snapshot_dir}/pending_records.parquet"),
            "record_no",
            "batch_id",
        )
    )
    batch_sizes = Counter(batch_by_record.values())
    sample = values(
        loading.exact_k_sample(spark, str(snapshot_dir)),
        "record_no",
        "batch_id",
        "batch_rows",
    )

    assert all(
        batch_by_record[record_no] == batch and size == batch_sizes[batch]
        for record_no, batch, size in sample
    )
    assert Counter(batch for _, batch, _ in set(sample)) == {
        batch: min(size, 5) for batch, size in batch_sizes.items()
    }
