"""Tests for catalog tables, the raw table and the shared directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.helpers import (
    START,
    ONE_MICROSECOND,
    at,
    attempt,
    envelope,
    make_df,
    payload,
    get_formatted_plan,
    run_id,
    staged,
    values,
)
from tidegate import schemas
from tidegate.functions.windows import Windows
from tidegate.session import run_concurrently, shared_folder
from tidegate.sources import layouts
from tidegate.sources.raw import append_envelopes, scan_range, scan_windows
from tidegate.sources.tables import (
    AppendOnlyTable,
    MissingDatabaseError,
    Table,
    UnsuitableTableError,
)


def events(spark, *rows):
    return make_df(spark, rows, schemas.STAGED_EVENT)


def list_data_files(table):
    return sorted(
        (Path(urlparse(file).path) for file in table.read().inputFiles()),
        key=lambda path: path.parts[-2:],
    )


@pytest.fixture
def raw(spark, sandbox):
    return AppendOnlyTable(spark, sandbox.name("raw_events"), layouts.RAW)


@pytest.mark.parametrize(
    "name", ["events", "a.b.c", ".events", "raw.", "raw.x; DROP TABLE y"]
)
def test_rejects_invalid_table_names(spark, name):
    with pytest.raises(ValueError, match="database.table"):
        Table(spark, name, layouts.RAW)


def test_missing_database_raises_and_is_not_created(spark):
    with pytest.raises(MissingDatabaseError, match="nowhere"):
        Table(spark, "nowhere.events", layouts.RAW).ensure()
    assert not spark.catalog.databaseExists("nowhere")


@pytest.mark.parametrize("versioned", [False, True])
def test_overwrite_affects_only_written_and_emptied_partitions(
    spark, sandbox, warehouse, versioned
):
    staging = (
        (warehouse.staging if versioned else sandbox.table("plain", layouts.EVENTS))
        .ensure()
        .ensure()
    )
    staging.overwrite(events(spark, staged(1, 0), staged(2, 1), staged(3, 2)))
    unchanged_file = list_data_files(staging)[-1]
    staging.overwrite(events(spark, staged(9, 0)), emptied=[run_id(1), run_id(7)])
    assert values(staging.read(), "job_run_id", "id") == [
        (run_id(0), 9),
        (run_id(2), 3),
    ]
    assert staging.partitions() == {run_id(0), run_id(2)}
    assert list_data_files(staging)[1:] == [unchanged_file]


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    staging = warehouse.staging.ensure()
    staging.overwrite(events(spark, staged(1)))
    with pytest.raises(Exception, match="broken row"):
        staging.overwrite(
            staging.read().withColumn("id", raise_error("broken row").cast("bigint")),
            clustered=True,
        )
    assert values(staging.read(), "id") == [1]


@pytest.mark.parametrize(
    ("options", "first_column"),
    [("", "id"), ("OPTIONS (partitionOverwriteMode 'dynamic')", "other")],
)
def test_rejects_incompatible_table_definition(spark, warehouse, options, first_column):
    columns = layouts.EVENTS.stored_schema.toDDL().replace("id", first_column, 1)
    spark.sql(
        f"CREATE TABLE {warehouse.staging.name} ({columns}) USING parquet {options} PARTITIONED BY (job_run_id)"
    )
    with pytest.raises(UnsuitableTableError):
        warehouse.staging.ensure().overwrite(events(spark, staged(1)))


def test_concurrent_appends_preserve_all_rows(spark, warehouse):
    statistics = warehouse.statistics.ensure()
    statistics.add_partitions(Windows.between(at(0), at(24)).months)
    dfs = [
        make_df(spark, [attempt(window)], schemas.RUN_STATISTICS)
        for window in range(24)
    ]
    assert (
        run_concurrently(spark, [partial(statistics.append, df) for df in dfs])
        == [1] * 24
    )
    assert values(statistics.read(), "job_run_id") == list(map(run_id, range(24)))


def test_raw_rows_are_appended_in_sorted_chunks_by_month(spark, raw):
    rows = [envelope(payload(event_id), at(60 - event_id)) for event_id in range(10)]
    assert append_envelopes(raw, make_df(spark, rows), chunk_rows=2) == 10
    initial_files = list_data_files(raw)
    assert append_envelopes(raw, make_df(spark, rows[:3])) == 3
    assert append_envelopes(raw, make_df(spark, [])) == 0

    assert values(raw.read().groupBy("ym").count(), "ym", "count") == [
        ("202610", 7),
        ("202611", 6),
    ]
    assert set(initial_files) < set(list_data_files(raw))
    for file in initial_files:
        timestamps = pq.ParquetFile(file).read()["loaded_at"].to_pylist()
        assert len(timestamps) <= 2 and timestamps == sorted(timestamps)


@pytest.mark.parametrize("size", [0, -1])
def test_rejects_non_positive_chunk_size(spark, raw, size):
    with pytest.raises(ValueError, match="at least 1"):
        append_envelopes(raw, make_df(spark, []), chunk_rows=size)


def test_scans_are_half_open_and_prune_partitions(spark, raw):
    timestamps = [
        START - ONE_MICROSECOND,
        START,
        at(1) - ONE_MICROSECOND,
        at(1),
        at(5000),
    ]
    append_envelopes(
        raw,
        make_df(spark, [envelope(payload(), timestamp) for timestamp in timestamps]),
    )
    for scan_df in (
        scan_range(raw.read(), START, at(1)),
        scan_windows(raw.read(), Windows.single(START, at(1))),
    ):
        assert values(scan_df, "loaded_at") == timestamps[1:3]
        assert "GreaterThanOrEqual(loaded_at" in get_formatted_plan(scan_df)
        assert "PartitionFilters: [isnotnull(ym" in get_formatted_plan(scan_df)


def test_scans_many_non_contiguous_windows(spark):
    df = make_df(spark, [envelope(payload(), at(window)) for window in range(100)])
    selected = range(1, 90, 2)
    assert values(
        scan_windows(df, Windows.named(map(run_id, selected))), "loaded_at"
    ) == list(map(at, selected))


def test_scratch_tables_use_configured_shared_folder(spark, warehouse):
    assert spark.conf.get("spark.checkpoint.dir") in warehouse.staging.ensure().location


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
