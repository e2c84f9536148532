"""Test jobs on skewed data, where one batch, window, id or duplicate group holds at least a third of the rows."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    regexp_extract,
    timestamp_seconds,
    unix_seconds,
)

from tests.helpers import START, at, make_df, get_formatted_plan, run_id, values
from tidegate import schemas
from tidegate.jobs import load, merge, stage
from tidegate.operators.envelopes import build_envelopes, serialize
from tidegate.operators.groups import first_per_key, without
from tidegate.sources import layouts
from tidegate.sources.files import ParquetSource
from tidegate.sources.raw import is_in_window_order

ROWS = 120_000
NUM_FILES = 12


def make_skewed_records(spark):
    """Generate records with every third row assigned to batch ``hot``."""
    return spark.range(ROWS, numPartitions=NUM_FILES).select(
        col("id").alias("record_no"),
        expr("if(id % 3 = 0, 'hot', string(id div 500))").alias("batch_id"),
        lit("event_one").alias("event_type"),
        lit("tide").alias("message"),
    )


def make_raw_files(spark, output_dir, window_expr):
    """Write raw envelopes and return their source. The SQL expression ``window_expr`` maps each id to a window."""
    events_df = (
        make_skewed_records(spark)
        .withColumnRenamed("record_no", "id")
        .withColumn("event_ts", lit(""))
    )
    loaded_at = timestamp_seconds(int(START.timestamp()) + 600 * expr(window_expr))
    build_envelopes(
        serialize(events_df.withColumn("loaded_at", loaded_at))
    ).write.parquet(str(output_dir))
    return ParquetSource(spark, "raw.raw_events", str(output_dir), schemas.ENVELOPE)


def count_rows_per_task(table):
    """Count the rows written by each task, using the task number at the start of each file name."""
    task_number = regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    return values(table.read().groupBy(task_number).count(), "count")


def test_time_ordered_hot_window_is_staged_by_all_read_tasks(
    spark, warehouse, tmp_path
):
    raw = make_raw_files(
        spark, tmp_path / "raw", f"greatest(id - {ROWS // 2}, 0) div 12000"
    )
    assert is_in_window_order(raw.read())

    stats_df = stage.run_range(raw, warehouse, at(0), at(5))
    assert values(stats_df, "job_run_id", "rows_written_staging")[0] == (
        run_id(0),
        72_000,
    )
    assert sum(count_rows_per_task(warehouse.staging)) == ROWS
    assert max(count_rows_per_task(warehouse.staging)) <= ROWS / 4


def test_interleaved_windows_are_written_to_one_file_each(spark, warehouse, tmp_path):
    raw = make_raw_files(spark, tmp_path / "raw", "id % 30")
    assert not is_in_window_order(raw.read())

    stage.run_range(raw, warehouse, at(0), at(30))
    assert warehouse.staging.read().count() == ROWS
    assert len(warehouse.staging.read().inputFiles()) == 30


def test_hot_window_is_split_across_tasks_when_shuffled(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"})
    stage.run_range(
        make_raw_files(spark, tmp_path / "raw", "if(id % 2 = 0, 0, id % 30)"),
        warehouse,
        at(0),
        at(30),
    )
    assert sum(count_rows_per_task(warehouse.staging)) == ROWS
    assert max(count_rows_per_task(warehouse.staging)) <= ROWS / 4


@pytest.mark.parametrize("most_broadcast_blocks", [0, 100_000])
def test_hot_batch_is_loaded_in_parallel_preserving_order(
    spark, sandbox, settings, monkeypatch, most_broadcast_blocks
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(load, "_MOST_BROADCAST_BLOCKS", most_broadcast_blocks)
    records_df = make_skewed_records(spark).withColumn(
        "message", col("record_no").cast("string")
    )
    batch_ids = values(records_df.select("batch_id").distinct(), "batch_id")
    requests = [
        {"batch_id": batch_id, "run_ts": at(i % 7)}
        for i, batch_id in enumerate(batch_ids)
    ]
    requests[-1]["extra_user_id"] = "12345"

    loader = load.Loader(spark, sandbox.name("raw_events"))
    loader.load_with_defects(
        make_df(spark, requests, schemas.LOAD_REQUEST), records_df, seed=3
    )

    event = from_json("data", "id bigint, message string, user_id bigint")
    loaded_df = (
        loader.table.read()
        .select("*", event.alias("event"))
        .select("loaded_at", "batch_id", "event.*")
    )
    sorted_rows = values(
        loaded_df, "loaded_at", "batch_id", col("message").cast("bigint"), "id"
    )
    assert [row[-1] for row in sorted_rows] == list(range(1, ROWS + 1))
    assert (
        values(loaded_df.filter("user_id IS NOT NULL"), "batch_id") == ["hot"] * 12345
    )
    assert max(count_rows_per_task(loader.table)) <= ROWS / 4


def test_rows_are_deduplicated_before_anti_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records_df = make_skewed_records(spark)
    deduplicated_df = first_per_key(records_df, ["batch_id"], ["record_no"])
    new_df = without(
        deduplicated_df, records_df.filter("batch_id NOT IN ('hot', '0')"), ["batch_id"]
    )

    operators_top_down = re.findall(
        r"SortMergeJoin|WindowGroupLimit|Exchange", get_formatted_plan(new_df)
    )
    assert operators_top_down[:4] == [
        "SortMergeJoin",
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]
    assert values(new_df, "batch_id", "record_no") == [("0", 1), ("hot", 0)]


def test_merge_with_hot_id_rewrites_only_affected_buckets(spark, sandbox):
    def make_events(id_expr):
        lineage_columns = {
            "hashed_json": lit(""),
            "source_loaded_at": timestamp_seconds("record_no"),
        }
        return make_skewed_records(spark).withColumns(
            {"id": expr(id_expr), "event_ts": lit(""), **lineage_columns}
        )

    table = sandbox.table("by_id", layouts.EVENTS_BY_ID)
    merge.merge_events(table, make_events("900000000 + record_no % 10"))
    original_files = set(table.read().inputFiles())
    merge.merge_events(table, make_events("if(record_no % 3 = 0, 0, record_no)"))

    assert original_files < set(table.read().inputFiles())
    assert table.read().count() == 10 + 1 + ROWS * 2 // 3
    assert values(table.read().filter("id = 0"), unix_seconds("source_loaded_at")) == [
        ROWS - 3
    ]
