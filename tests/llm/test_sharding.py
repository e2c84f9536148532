from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    collect_sorted_rows,
)
from tidegate.llm.sharding import (
    ShardTable,
    assign_shards,
    find_reassigned_rows,
    write_shards,
)

SHARD_NAMES = [f"shard-{i}" for i in range(20)]


def test_slot_assignment_is_balanced_and_independent_of_name_order():
    table = ShardTable.build(SHARD_NAMES, 2003)
    assert set(Counter(table.owners).values()) == {100, 101}
    assert table == ShardTable.build(reversed(SHARD_NAMES), 2003)


def test_slot_counts_are_proportional_to_weights():
    assert Counter(ShardTable.build({"a": 1, "b": 3}, 401).owners) == {
        "a": 101,
        "b": 300,
    }


def test_removing_a_shard_reassigns_few_other_slots():
    before = ShardTable.build(SHARD_NAMES)
    after = ShardTable.build(SHARD_NAMES[1:])
    assert sum(
        old not in (new, SHARD_NAMES[0])
        for old, new in zip(before.owners, after.owners)
    ) < 0.01 * len(before.owners)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [
        (SHARD_NAMES, 2001),
        (SHARD_NAMES, 19),
        ([], 7),
        ({"a": 0}, 7),
        (SHARD_NAMES, 2**31 - 1),
    ],
)
def test_rejects_invalid_shard_table_config(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.build(shards, slots)


def test_edge_case_rows_are_assigned_to_their_slot_owner(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b"), (0, None)]
    table = ShardTable.build(SHARD_NAMES, 2003)
    assigned_rows = assign_shards(
        documents(spark, rows, slot="old", shard=0, _slot="mine"), table
    ).collect()
    assert len(assigned_rows) == len(rows) and all(
        row.shard == table.owners[row.slot] for row in assigned_rows
    )
    assert len({(row.doc_id, row.slot) for row in assigned_rows}) == len(
        {row.doc_id for row in assigned_rows}
    )
    assert {row["_slot"] for row in assigned_rows} == {"mine"}
    assert assign_shards(documents(spark, []), table).collect() == []


def test_rows_are_distributed_evenly_without_a_shuffle(spark):
    assigned_df = assign_shards(
        spark.range(40_000).toDF("doc_id"), ShardTable.build(SHARD_NAMES, 2003)
    )
    assert "hashpartitioning" not in get_executed_plan(assigned_df)
    assert all(
        1800 < count < 2200
        for _, count in assigned_df.groupBy("shard").count().collect()
    )


def test_adding_a_shard_reassigns_a_proportional_number_of_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    reassigned_df = find_reassigned_rows(
        df,
        ShardTable.build(SHARD_NAMES[1:], 20_011),
        ShardTable.build(SHARD_NAMES, 20_011),
    )
    assert (
        900
        < reassigned_df.filter(col("shard") == SHARD_NAMES[0]).count()
        <= reassigned_df.count()
        < 1300
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    assigned_df = assign_shards(
        documents(spark, ["a", None] * 30), ShardTable.build(SHARD_NAMES[:3], 101)
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted_rows(assigned_df)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
