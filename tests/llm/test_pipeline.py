"""Test the corpus pipeline on a synthetic corpus with cases injected for each stage."""

import pytest
from pyspark.sql.functions import char_length, lit

import corpus_pipeline
from tests.llm.support import documents, labels, generate_prose

PASSAGE = generate_prose(5000, 60)
INJECTED_DOCS = {
    1000: f"{generate_prose(1000)} You idiot.",
    1001: " | ".join(generate_prose(1001).split()),
    1002: generate_prose(1),
    1003: generate_prose(2) + " Again.",
    1004: f"{generate_prose(1004)}\n{PASSAGE}",
    1005: f"{PASSAGE}\n{generate_prose(1005)}",
    1006: generate_prose(3)[:150],
}
CLEAN_DOC_IDS = [doc_id for doc_id in range(200) if doc_id % 5]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: (
            generate_prose(doc_id)
            if doc_id % 5
            else " | ".join(generate_prose(doc_id).split())
        )
        for doc_id in range(200)
    }
    docs = documents(
        spark,
        [*(texts | INJECTED_DOCS).items(), (4, texts[4])],
        lang="xx",
        kept="mine",
        score="mine",
    )
    docs.withColumn("n_chars", char_length("text").cast("long")).write.parquet(
        str(path / "documents.parquet")
    )
    labels_df = labels(
        spark,
        "quality",
        [(doc_id, int(doc_id in CLEAN_DOC_IDS)) for doc_id in range(200)],
    )
    labels_df.withColumn("toxic", lit(0)).write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_handles_its_injected_documents(spark, folder):
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs = output_df
    assert dropped_ids == [[1000], [*range(0, 200, 5), 1001], [4, 1002, 1003], [1006]]
    remaining_rows = docs.collect()
    assert {row.doc_id: row.text for row in remaining_rows} == {
        **{doc_id: generate_prose(doc_id) for doc_id in CLEAN_DOC_IDS},
        1004: INJECTED_DOCS[1004],
        1005: f"\n{generate_prose(1005)}",
    }
    assert all(
        (row.n_chars, row.kept, row.score) == (len(row.text), "mine", "mine")
        for row in remaining_rows
    )


def test_pipeline_packs_remaining_documents(spark, folder):
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == {
        *CLEAN_DOC_IDS,
        1004,
        1005,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, name, stage):
    edge_case_df = documents(
        spark,
        [(1, None), (2, ""), (None, generate_prose(7)), (3, generate_prose(8, 20_000))],
    )
    edge_case_df = edge_case_df.withColumns(
        {
            "lang": lit(None).cast("string"),
            "n_chars": lit(None).cast("long"),
            "a.b": lit(1),
        }
    )
    remaining_ids = {row.doc_id for row in stage(spark, edge_case_df, folder).collect()}
    assert (
        remaining_ids >= {None, 3}
        if name == "quality"
        else remaining_ids == {1, 2, None, 3}
    )
    assert stage(spark, edge_case_df.limit(0), folder).collect() == []
