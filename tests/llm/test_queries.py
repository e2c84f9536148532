"""Test the production queries on the synthetic corpus."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from tidegate.llm import queries, queries_sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def join_texts(result_df, folder):
    docs_pdf = table(folder, "documents")
    joined_pdf = (
        result_df.drop("text")
        .toPandas()
        .merge(docs_pdf[["doc_id", "text"]], on="doc_id")
    )
    assert joined_pdf.doc_id.nunique() == len(docs_pdf)
    return joined_pdf


@pytest.mark.parametrize("name", ["exact_neighbours", "near_duplicate_classes"])
def test_queries_match_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{view}.parquet").create_view(view)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, folder).toArrow(), expected)


def test_graph_neighbours_have_high_recall(spark, data_dir):
    vectors = np.stack(
        table(data_dir / "sf0.1", "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    neighbours_pdf = queries.graph_neighbours(spark, str(data_dir / "sf0.1")).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        len(neighbours_pdf) == len(vectors)
        and (
            neighbours_pdf.score >= np.sort(scores)[neighbours_pdf.query_id, -20] - 1e-9
        ).mean()
        > 0.98
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "mark", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 0, 5, 0.5, 0.9),
        (queries.quality_scores, "quality", 2, 4, 0.7, 0.99),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, data_dir, query, label, fold, folds, mark, least_f1
):
    scored_pdf = join_texts(query(spark, str(data_dir / "sf0.1")), data_dir / "sf0.1")
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored_pdf.doc_id
    ]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= mark)).all()
    )
    test_pdf = scored_pdf[scored_pdf.held_out].merge(
        table(data_dir / "sf0.1", "labels")
    )
    assert (
        2
        * (test_pdf.predicted & test_pdf[label]).sum()
        / (test_pdf.predicted.sum() + test_pdf[label].sum())
        >= least_f1
    )


def test_tokens_round_trip_and_are_all_packed(spark, folder):
    tokens_pdf = (
        join_texts(queries.token_round_trip(spark, folder), folder)
        .set_index("doc_id")
        .sort_index()
    )
    assert tokens_pdf.decoded_sha256.tolist() == [
        hashlib.sha256(text.encode()).hexdigest() for text in tokens_pdf.text
    ]
    pieces_pdf = queries.packed_pieces(spark, folder).toPandas()
    assert (
        pieces_pdf.groupby("doc_id").length.sum().tolist()
        == (tokens_pdf.n_tokens + 1).tolist()
    )
    assert pieces_pdf.length.sum() / (2048 * pieces_pdf.sequence_id.nunique()) > 0.99


def test_detects_license_lines(spark, folder):
    report_pdf = join_texts(queries.license_report(spark, folder), folder)
    assert (
        report_pdf.license.notna().tolist()
        == report_pdf.text.str.contains("[Ll]icense|rights reserved").tolist()
    )


def test_every_document_is_assigned_a_shard(spark, folder):
    assigned_pdf = join_texts(queries.shard_placement(spark, folder), folder)
    assert (
        assigned_pdf.doc_id.is_unique
        and assigned_pdf.shard.nunique() > 0.9 * queries.SHARD_COUNT
    )


def test_repeat_removal_empties_later_duplicates(spark, folder):
    deduped_pdf = join_texts(queries.repeat_removal(spark, folder), folder).sort_values(
        "doc_id"
    )
    duplicates_pdf = deduped_pdf[
        deduped_pdf.text.duplicated() & (deduped_pdf.n_bytes >= 50)
    ]
    assert (
        len(duplicates_pdf)
        and (duplicates_pdf.n_removed == duplicates_pdf.n_bytes).all()
        and (duplicates_pdf.n_spans == 1).all()
    )
    assert (
        deduped_pdf.iloc[0].kept_sha256
        == hashlib.sha256(deduped_pdf.iloc[0].text.encode()).hexdigest()
    )
