"""Read and measure a corpus: a read-only directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when

from tidegate.session import apply_performance_defaults


class CorpusSize(NamedTuple):
    """Total row and byte counts of a corpus, plus the maximum of each for any duplicated id."""

    rows: int
    size: int
    rows_of_one_id: int
    size_of_one_id: int


def measure(
    docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> CorpusSize:
    """Compute size and key skew statistics for the documents. Null ids are grouped as a single id."""
    sizes_df = docs_df.select(
        col(id_col).alias("id"), octet_length(text_col).alias("size")
    )
    per_id_df = sizes_df.groupBy("id").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    skew_aggs = (F.max(when(col("rows") > 1, col(name))) for name in ("rows", "size"))
    return CorpusSize(
        *(
            value or 0
            for value in per_id_df.agg(F.sum("rows"), F.sum("size"), *skew_aggs).first()
        )
    )


def read_corpus(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read one table of the corpus in ``corpus_dir`` without enforcing a schema.

    ``documents`` requires ``doc_id`` and ``text``; ``embeddings`` requires ``vec_id`` and ``embedding``; ``labels``
    requires ``doc_id``, ``quality`` and ``toxic``.
    """
    return apply_performance_defaults(spark).read.parquet(
        f"{str(corpus_dir).rstrip('/')}/{table}.parquet"
    )
