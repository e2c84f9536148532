"""Test that streaming jobs match batch results despite out-of-order data, a crash and restarts."""

import random
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import build_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.helpers import (
    at,
    envelope,
    make_df,
    payload,
    run_id,
    staged,
    values,
    write_parquet,
    write_snapshot,
)
from tidegate import schemas
from tidegate.functions.literals import is_in
from tidegate.operators.groups import count_rows_per_table
from tidegate.operators.run_state import get_latest_attempts
from tidegate.plans import streams_sql
from tidegate.sources import layouts
from tidegate.sources.files import ParquetSource
from tidegate.sources.raw import append_envelopes
from tidegate.sources.snapshot import SNAPSHOT_SCHEMAS
from tidegate.sources.tables import AppendOnlyTable, UnsuitableTableError
from tidegate.streaming import consumers, monitors
from tidegate.streaming.micro_batches import StreamConfig, write_micro_batch
from tidegate.streaming.staging import (
    for_streaming,
    publish_stream,
    quarantine_stream,
    raw_to_prod_stream,
    stage_stream,
)

TABLES = build_edge_case_tables()
# Arrival order determines which duplicate of an invalid payload is kept.
QUARANTINE_SQL = f"SELECT job_run_id, hashed_json, data, error_count FROM ({streams_sql.STREAM_QUARANTINE})"


@dataclass(frozen=True)
class CrashingSchedule(StreamConfig):
    """Stream config that fails after a micro-batch is fully written but before its checkpoint is committed."""

    def start(self, stream_df, process_batch, mode="append"):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return super().start(stream_df, process_and_crash, mode)


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("whole"), TABLES)


@pytest.fixture
def feed(spark, sandbox, tmp_path):
    """Stream a table's rows to a job in random order over three runs, simulating a crash on the second."""

    def stream_table(table_name, start_job):
        rows = random.Random(4).sample(TABLES[table_name], len(TABLES[table_name]))
        schema = SNAPSHOT_SCHEMAS[table_name]
        source = ParquetSource(spark, table_name, str(tmp_path), schema)

        def process_chunk(chunk_index, config_cls):
            write_parquet(
                tmp_path / f"arrival-{chunk_index}.parquet",
                rows[chunk_index::3],
                schema,
            )
            start_job(
                source.stream(), config_cls(sandbox.progress_folder)
            ).awaitTermination()

        process_chunk(0, StreamConfig)
        with pytest.raises(StreamingQueryException, match="power cut"):
            process_chunk(1, CrashingSchedule)
        process_chunk(2, StreamConfig)

    return stream_table


def stored(table):
    return table.read().select(*table.layout.schema.names)


def assert_quarantine_is_complete(quarantine, snapshot):
    payloads_df = quarantine.read().select(
        "job_run_id", "hashed_json", "data", "error_count"
    )
    assert_matches_sql(payloads_df, snapshot, QUARANTINE_SQL)


def test_stage_stream_matches_batch_result(sandbox, feed, snapshot):
    staging = sandbox.table("staging", layouts.EVENTS.streamed())
    quarantine = sandbox.table("quarantine", layouts.QUARANTINE.streamed())
    feed(
        "raw_events",
        lambda stream_df, config: stage_stream(stream_df, staging, quarantine, config),
    )

    assert_matches_sql(
        stored(staging),
        snapshot,
        streams_sql.STREAM_STAGE_EVENTS,
        ignoring=["processed_at"],
    )
    assert_quarantine_is_complete(quarantine, snapshot)
    staging.drop_partitions(staging.partitions())
    assert staging.read().isEmpty()


def test_quarantine_stream_matches_batch_result(sandbox, feed, snapshot):
    quarantine = sandbox.table("quarantine", layouts.QUARANTINE.streamed())
    feed(
        "raw_events",
        lambda stream_df, config: quarantine_stream(stream_df, quarantine, config),
    )
    assert_quarantine_is_complete(quarantine, snapshot)


def test_window_statistics_stream_matches_batch_result(sandbox, feed, snapshot):
    statistics = sandbox.table("live", monitors.LIVE_STATISTICS)
    partial_counts = sandbox.table("tallies", monitors.PARTIAL_COUNTS)
    feed(
        "raw_events",
        lambda stream_df, config: monitors.window_statistics_stream(
            stream_df, statistics, partial_counts, config
        ),
    )
    assert_matches_sql(stored(statistics), snapshot, streams_sql.STREAM_WINDOW_STATS)


@pytest.mark.parametrize(
    ("job", "layout", "sql"),
    [
        (
            consumers.drop_retries_stream,
            consumers.DEDUPLICATED_ENVELOPES,
            streams_sql.STREAM_RETRY_DEDUP,
        ),
        (
            consumers.latest_events_stream,
            consumers.LATEST_EVENTS,
            streams_sql.STREAM_UPSERT_BY_ID,
        ),
        (
            monitors.new_key_alerts_stream,
            monitors.KEY_ALERTS,
            streams_sql.STREAM_NEW_KEY_ALERTS,
        ),
    ],
    ids=["retries", "latest_events", "key_alerts"],
)
def test_single_table_streams_match_batch_results(
    sandbox, feed, snapshot, job, layout, sql
):
    table = sandbox.table("output", layout)
    feed("raw_events", lambda stream_df, config: job(stream_df, table, config))
    assert_matches_sql(stored(table), snapshot, sql)


def test_publish_stream_matches_batch_result(sandbox, feed, snapshot):
    warehouse = sandbox.restore(snapshot, "staging", "prod")
    pending_partitions = warehouse.staging.partitions()
    feed(
        "run_stats",
        lambda stream_df, config: publish_stream(stream_df, warehouse, config),
    )
    counts_df = count_rows_per_table(
        "job_run_id",
        staging_rows=warehouse.staging.read(),
        prod_rows=warehouse.prod.read(),
    )
    result_df = counts_df.withColumn(
        "published",
        is_in("job_run_id", pending_partitions - warehouse.staging.partitions()),
    )
    assert_matches_sql(result_df, snapshot, streams_sql.STREAM_PUBLISH_ON_SUCCESS)


def test_raw_to_prod_stream_matches_batch_result(sandbox, warehouse, feed, snapshot):
    warehouse = for_streaming(warehouse)
    feed(
        "raw_events",
        lambda stream_df, config: raw_to_prod_stream(stream_df, warehouse, config),
    )

    pending_partitions = warehouse.staging.partitions()
    latest_df = (
        warehouse.prod.read()
        .filter(~is_in("job_run_id", pending_partitions))
        .union(warehouse.staging.read())
    )
    assert_matches_sql(
        latest_df, snapshot, streams_sql.STREAM_STAGE_EVENTS, ignoring=["processed_at"]
    )
    failed_audit_sql = f"SELECT job_run_id FROM ({streams_sql.STREAM_RAW_TO_PROD}) WHERE staging_rows > 0"
    assert_matches_sql(
        warehouse.staging.read().select("job_run_id").distinct(),
        snapshot,
        failed_audit_sql,
    )
    assert_quarantine_is_complete(warehouse.quarantine, snapshot)
    stats_df = get_latest_attempts(warehouse.statistics.read()).select(
        "job_run_id", "rows_read"
    )
    assert_matches_sql(
        stats_df,
        snapshot,
        f"SELECT job_run_id, rows_read FROM ({streams_sql.STREAM_WINDOW_STATS})",
    )


def test_late_rows_trigger_full_reaudit_of_published_window(spark, sandbox, warehouse):
    raw = AppendOnlyTable(spark, sandbox.name("raw_events"), layouts.RAW)
    warehouse = for_streaming(warehouse)
    row_counts = []
    for event_ids in ([1, 2], [2], range(3, 10)):
        append_envelopes(
            raw, make_df(spark, [envelope(payload(event_id)) for event_id in event_ids])
        )
        raw_to_prod_stream(
            raw.stream(), warehouse, StreamConfig(sandbox.progress_folder)
        ).awaitTermination()
        row_counts.append(
            (warehouse.staging.read().count(), warehouse.prod.read().count())
        )
    assert row_counts == [(0, 2), (3, 2), (0, 10)]


def test_raw_table_appends_are_streamed_to_correct_windows(spark, sandbox):
    raw = AppendOnlyTable(spark, sandbox.name("raw_events"), layouts.RAW).ensure()
    staging = sandbox.table("staging", layouts.EVENTS.streamed())
    quarantine = sandbox.table("quarantine", layouts.QUARANTINE.streamed())
    for event_id, window in enumerate((5000, 0, 5000)):
        append_envelopes(raw, make_df(spark, [envelope(payload(event_id), at(window))]))
        stage_stream(
            raw.stream(), staging, quarantine, StreamConfig(sandbox.progress_folder)
        ).awaitTermination()
    assert values(staging.read(), "id", "job_run_id") == [
        (0, run_id(5000)),
        (1, run_id(0)),
        (2, run_id(5000)),
    ]


def test_batch_table_is_rejected_as_streaming_sink(spark, warehouse):
    with pytest.raises(UnsuitableTableError):
        write_micro_batch(
            warehouse.staging, make_df(spark, [staged(1)], schemas.STAGED_EVENT), 0
        )
