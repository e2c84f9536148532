"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

# Cap the sample size because the sampled ids are broadcast.
MAX_EXAMPLES = 2_000_000
_HASH_RANGE = 1 << 40


def in_fold(doc_id: Column | str, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    id_string = (col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return (crc32(id_string) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes. Keys are expected to be unique.

    A hash prefilter limits the rows that reach a single task to about twice ``max_rows``.
    """
    if not 0 < max_rows <= MAX_EXAMPLES:
        raise ValueError(f"a sample has 1 to {MAX_EXAMPLES} rows, not {max_rows}")
    key_hash = pmod(xxhash64(*key_cols), lit(_HASH_RANGE))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *key_cols)
        .limit(max_rows)
    )


def sample_labelled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_rows`` labelled documents without shuffling the corpus.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels. Documents are deduplicated by id.
    """
    label = col(label_col).try_cast("int")
    valid_df = labels_df.filter(label.isin(0, 1)).select(
        col(id_col).alias("doc_id"), label.alias("label")
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    ids_df = docs_df.select(col(id_col).alias("doc_id"))
    sample_df = bounded_sample(
        label_range_df.filter("label = highest").join(ids_df, "doc_id", "left_semi"),
        ["doc_id"],
        max_rows,
    )
    return join_texts(sample_df.select("doc_id", "label"), docs_df, id_col, text_col)


def join_texts(
    sample_df: DataFrame, docs_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Broadcast a bounded sample and inner join it to documents on ``doc_id``, keeping the minimum ``text`` per id."""
    texts_df = docs_df.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    return (
        texts_df.join(broadcast(sample_df), "doc_id")
        .groupBy(sample_df.columns)
        .agg(F.min("text").alias("text"))
    )
