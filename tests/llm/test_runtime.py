"""Test scratch tables and operator recovery from executor loss between any two steps."""

import pytest

from tests.llm.support import documents, generate_prose, collect_sorted_rows
from tests.test_executor_loss import simulate_executor_loss
from tidegate.llm.jaccard_join import similarity_classes
from tidegate.llm.queries import pack_for_training
from tidegate.llm.runtime import ScratchDirectory
from tidegate.llm.suffix_dedup import remove_repeats
from tidegate.session import shared_folder
from tidegate.storage import StoragePath


def test_scratch_tables_use_shared_storage_and_are_deleted_on_exit(spark):
    def list_scratch_dirs():
        return {
            name
            for name in StoragePath(spark, shared_folder(spark)).names()
            if name.startswith("scratch-")
        }

    before = list_scratch_dirs()
    with ScratchDirectory(spark) as scratch:
        scratch_df = scratch.table(spark.range(5))
        assert scratch_df.count() == 5 and all(
            spark.conf.get("spark.checkpoint.dir") in file
            for file in scratch_df.inputFiles()
        )
    assert list_scratch_dirs() == before


@pytest.mark.parametrize(
    "operator", [similarity_classes, remove_repeats, pack_for_training]
)
def test_executor_loss_does_not_change_results(spark, monkeypatch, operator):
    docs = documents(
        spark,
        [
            f"{generate_prose(doc_id % 7)} {generate_prose(doc_id, doc_id % 4)}"
            for doc_id in range(40)
        ],
    )
    expected = collect_sorted_rows(operator(docs))
    original_write = ScratchDirectory.table

    def write_then_simulate_executor_loss(scratch, df):
        scratch_df = original_write(scratch, df)
        simulate_executor_loss(spark)
        return scratch_df

    monkeypatch.setattr(ScratchDirectory, "table", write_then_simulate_executor_loss)
    result_df = operator(docs)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == expected
