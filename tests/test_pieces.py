"""Tests for incrementally written tables: compaction, interrupted compaction and append-only merges."""

import pytest

from tests.helpers import make_df, quarantined, run_id, staged, values
from tidegate import schemas
from tidegate.jobs import merge
from tidegate.jobs.housekeeping import compact_tables
from tidegate.plans.drills import SimulatedOutage, inject_failure
from tidegate.sources import layouts, pieces


def events(spark, *rows):
    return make_df(spark, rows, schemas.STAGED_EVENT)


@pytest.fixture
def table(sandbox):
    return sandbox.table("streamed", layouts.EVENTS.streamed())


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, table):
    for micro_batch in range(3):
        table.add_piece(
            events(
                spark,
                staged(micro_batch),
                staged(micro_batch),
                staged(10 + micro_batch, micro_batch + 1),
            ),
            micro_batch,
        )
    expected = values(table.read(), "id", "job_run_id")

    with pytest.raises(SimulatedOutage):
        inject_failure(table, "drop_superseded").compact(through=1)
    assert values(table.read(), "id", "job_run_id") == expected
    table.add_piece(events(spark, staged(1), staged(1), staged(11, 2)), 1)
    assert values(table.read(), "id", "job_run_id") == expected

    assert compact_tables([table]) == {table.name: {run_id(0)}}
    compacted_files = set(table.read().inputFiles())
    assert values(spark.table(table.name), "id", "job_run_id") == expected
    assert len(table.directories()) == len(compacted_files) == 4
    assert (
        table.compact() == set() and set(table.read().inputFiles()) == compacted_files
    )


def test_periodic_compaction_keeps_about_one_partition_per_window(
    spark, table, monkeypatch
):
    monkeypatch.setattr(pieces, "COMPACTION_PERIOD", 4)
    for micro_batch in range(13):
        table.add_piece(
            events(spark, staged(micro_batch, micro_batch // 4)), micro_batch
        )
    assert values(table.read(), "id") == list(range(13))
    assert len(table.directories()) == len(table.partitions()) == 4


def test_compaction_splits_large_window_of_duplicates_into_multiple_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr(pieces, "ROWS_PER_FILE", 30_000)
    for micro_batch in range(2):
        table.add_piece(
            events(spark, staged(1)).join(spark.range(60_000).select()), micro_batch
        )
    table.compact()
    assert table.read().count() == 120_000 and 1 < len(table.read().inputFiles()) <= 4


def test_compaction_removes_empty_and_unregistered_partitions(spark, table):
    for micro_batch in range(2):
        table.add_piece(events(spark, staged(micro_batch)), micro_batch)
    table.add_directories({(run_id(5), "0"): None})
    unregistered_path = f"{table.location}/job_run_id={run_id(0)}/micro_batch=-2"
    table.read().drop("job_run_id", "micro_batch").write.parquet(unregistered_path)
    table.add_piece(events(spark, staged(2)), 2)

    compact_tables([table])
    assert table.pieces() == {run_id(0): [-3]}
    assert values(spark.read.parquet(table.location), "id") == [0, 1, 2]


def test_merge_preserves_existing_files_until_compaction(spark, sandbox):
    table = sandbox.table("by_id", layouts.EVENTS_BY_ID)
    merge.merge_events(
        table, events(spark, staged(1, message="z"), staged(2, message="z"))
    )
    files_before = set(table.read().inputFiles())
    merge.merge_events(table, events(spark, staged(1, message="y")))
    assert files_before < set(table.read().inputFiles())

    table.compact()
    assert values(spark.table(table.name), "id", "message") == [(1, "y"), (2, "z")]
    merge.merge_events(table, events(spark, staged(1, message="x")))
    assert values(table.read(), "id", "message") == [(1, "x"), (2, "z")]


def test_replayed_window_does_not_rewrite_archive_month_partition(spark, sandbox):
    archive = sandbox.table("archive", layouts.QUARANTINE_ARCHIVE)
    merge.archive_quarantine(
        archive,
        make_df(
            spark, [quarantined("x"), quarantined("y", 1)], schemas.QUARANTINED_EVENT
        ),
    )
    files_before = set(archive.read().inputFiles())
    merge.archive_quarantine(
        archive,
        make_df(spark, [quarantined("x", batch_id="b")], schemas.QUARANTINED_EVENT),
    )
    assert files_before < set(archive.read().inputFiles())
    assert values(archive.read(), "data", "batch_id") == [("x", "b"), ("y", "a")]
