"""Per-key operations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright, when

# Block sizes, in bits, for bucketing ids. Each is tried in turn until there are few enough blocks to collect.
_ID_BLOCK_BITS = (16, 34, 52)
_MAX_ID_BLOCKS = 10_000
_MAX_ID_RANGES = 64


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark plans ``row_number() = 1`` as a group limit before the shuffle, so a task sends at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def without(rows: DataFrame, existing_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``existing_df``. Intended for rows just deduplicated by ``key``.

    Catalyst would push an anti join below the deduplication, shuffling every duplicate of a hot key to one task. An
    outer join is not pushed down, and it also reuses the deduplication's shuffle.
    """
    existing_keys = existing_df.select(*key).distinct().withColumn("_known", lit(True))
    return (
        rows.join(existing_keys, list(key), "left")
        .filter(col("_known").isNull())
        .select(*rows.columns)
    )


def attach(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df``, which has one row per key.

    Spark broadcasts the lookup if it is under the size threshold, and otherwise splits the skewed partitions of
    ``rows``. Skew join optimization requires both sides to come directly from a shuffle. A lookup that was just
    aggregated by the join key does not, so the rebalance hint adds one.
    """
    return rows.join(lookup_df.hint("rebalance"), list(key), how)


def prune_by_id_ranges(history: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Filter ``history`` to id ranges that cover every ``id`` in ``recent_df``. Other rows may be included.

    Ids are assigned sequentially, so recent ones fall in a few ranges. The range predicates are pushed down to the
    Parquet scan, which skips the rest of a history sorted by id. If there are too many ranges, the closest are merged.
    """
    for bits in _ID_BLOCK_BITS:
        bounds_df = (
            recent_df.filter("id IS NOT NULL")
            .groupBy(shiftright("id", bits))
            .agg(F.min("id"), F.max("id"))
        )
        blocks = sorted(
            (min_id, max_id) for _, min_id, max_id in bounds_df.take(_MAX_ID_BLOCKS + 1)
        )
        if len(blocks) <= _MAX_ID_BLOCKS:
            break
    if not blocks:
        return history.filter("false")
    indices_by_gap = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
    )
    boundaries = sorted([0, *indices_by_gap[: _MAX_ID_RANGES - 1], len(blocks)])
    predicates = (
        f"id >= {blocks[start][0]} AND id <= {blocks[stop - 1][1]}"
        for start, stop in pairwise(boundaries)
    )
    return history.filter(" OR ".join(predicates))


def collect_as_literals(summary_df: DataFrame) -> dict[str, Column]:
    """Eagerly collect a single-row aggregate and return its columns as typed literals."""
    row = summary_df.first()
    return {
        field.name: lit(row[field.name]).cast(field.dataType)
        for field in summary_df.schema
    }


def count_rows_per_table(key: str, **tables: DataFrame) -> DataFrame:
    """Count rows per key, with one column named after each table. The count is zero where a table lacks the key."""
    tagged_dfs = [
        df.select(key, lit(i).alias("_table")) for i, df in enumerate(tables.values())
    ]
    count_cols = [
        count_if(col("_table") == i).alias(name) for i, name in enumerate(tables)
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy(key).agg(*count_cols)


def percentiles_by_rank(
    rows: DataFrame, key: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute ``row_count`` and the named nearest-rank percentiles for each key.

    For n rows, a percentile is the value at ascending rank ``ceil(n * percent / 100)``; 0 gives the minimum. Rows are
    aggregated into a histogram and only its entries are sorted, so use this for low-cardinality values, such as sizes,
    or values that occur once per window.
    """
    window_spec = Window.partitionBy(*key)
    ranked_df = (
        rows.groupBy(*key, value_col)
        .count()
        .withColumns(
            {
                "_rank": F.sum("count").over(window_spec.orderBy(value_col)),
                "_size": F.sum("count").over(window_spec),
            }
        )
    )
    percentile_cols = [
        F.min(when(col("_rank") * 100 >= col("_size") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return ranked_df.groupBy(*key).agg(
        F.sum("count").alias("row_count"), *percentile_cols
    )
