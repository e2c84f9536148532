"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which holds the labelled
documents used to train the classifiers. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.llm import queries
from tidegate.llm.corpus import read_corpus
from tidegate.llm.jaccard_join import deduplicate_by_component, similarity_classes
from tidegate.llm.quality import filter_by_quality
from tidegate.llm.runtime import ScratchDirectory
from tidegate.llm.suffix_dedup import deduplicate_substrings
from tidegate.llm.toxicity import drop_toxic


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by the grammar-based toxicity model. Null and empty texts are kept."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold.

    Identical texts are kept or dropped together. If there are no labels, all documents are kept.
    """
    return filter_by_quality(docs, queries.quality_ranker(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Texts with no words are kept.
    """
    return deduplicate_by_component(
        docs, similarity_classes(docs, words=5, similarity=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, dropping documents this leaves empty.

    Null and empty input texts pass through unchanged. ``n_chars`` is updated for modified texts.
    """
    return deduplicate_substrings(docs, length=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per chunk with its token ids and position in a sequence."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materialising each stage's output in the shared scratch directory."""
    scratch = ScratchDirectory(spark)
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir))
    return docs
