"""Low-cost estimates from sketches and samples, for queries that run too often to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import BinaryType

from tidegate.functions.instants import (
    HOUR_SECONDS,
    floor_timestamp,
    utc_date,
    year_month,
)
from tidegate.functions.windows import WINDOW_SECONDS, enclosing_periods
from tidegate.operators.bloom import (
    KEYS_PER_WORD,
    build_bloom_filter,
    might_contain,
    word_index,
)
from tidegate.operators.groups import percentiles_by_rank
from tidegate.operators.payloads import identified
from tidegate.operators.sampling import as_fraction, draw
from tidegate.operators.validation import validate
from tidegate.schemas import INSTANT, LONG, TEXT, schema
from tidegate.sources.layouts import Layout

ID_SKETCHES = Layout(
    schema(window_start=INSTANT, row_count=LONG, sketch=BinaryType()),
    "ym",
    ("window_start",),
    derive=lambda: year_month("window_start"),
)

PAYLOAD_FILTERS = Layout(
    schema(summary_of=TEXT, word_count=LONG, word_no=LONG, bits=LONG),
    "summary_of",
    ("word_no",),
)

# 2^14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
# The error of a frequent-items sketch with m counters is less than this factor times N / m.
_FREQUENCY_ERROR = 3.5
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    """Return the grouping key for a partial merge, so no single task receives a sketch from every other task."""
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS))


def build_id_sketches(raw: DataFrame) -> DataFrame:
    """Return each window's valid row count and a HyperLogLog sketch of its ids, in the :data:`ID_SKETCHES` schema."""
    return (
        validate(raw)
        .filter("valid")
        .select(
            floor_timestamp("loaded_at", WINDOW_SECONDS).alias("window_start"),
            "event.id",
        )
        .groupBy("window_start", _merge_group())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", _HLL_PRECISION).alias("sketch"),
        )
        .groupBy("window_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per window, day and month using only the per-window sketches."""
    merged = hll_union_agg("sketch")
    # A sketch's running estimate depends on insertion order. After a union it is computed from the registers only.
    estimate = hll_sketch_estimate(hll_union(merged, merged))
    return (
        sketches.select(
            "row_count",
            "sketch",
            enclosing_periods(col("window_start"), ["window", "day", "month"]),
        )
        .groupBy("level", "period_start")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("approx_ids"))
    )


def estimate_payload_sizes(raw: DataFrame) -> DataFrame:
    """Return the minimum, maximum and percentiles of payload size in bytes for each load hour.

    Sizes have low cardinality, so their histogram is as small as a sketch: k distinct sizes require k * (k - 1) / 2
    bytes of payload. The histogram is also exact, and a skewed hour is aggregated by many tasks rather than one.
    """
    sizes = raw.select(
        floor_timestamp("loaded_at", HOUR_SECONDS).alias("load_hour"),
        octet_length("data").cast("bigint").alias("bytes"),
    )
    percentiles = {
        "min_bytes": 0,
        "max_bytes": 100,
        "p50_bytes": 50,
        "p90_bytes": 90,
        "p99_bytes": 99,
    }
    return percentiles_by_rank(sizes, ["load_hour"], "bytes", **percentiles)


def estimate_frequent_ids(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every id found in at least ``min_share`` of the rows with an id, and none below half that share.

    Only fixed-size frequent-items sketches are shuffled, never the ids. The count error is less than
    ``min_share / 4`` of the rows.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, got {min_share}")
    num_counters = math.ceil(_FREQUENCY_ERROR * 4 / min_share)
    partial_sketches = (
        identified(raw)
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(id, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    # At most 2 / min_share ids can each account for min_share / 2 of the rows.
    candidates = inline(
        expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    )
    estimates = merged.select(candidates.alias("id", "approx_rows"), "total_rows")
    return estimates.filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))


def build_payload_bloom_filter(df: DataFrame, source_name: str) -> DataFrame:
    """Build a blocked Bloom filter on ``hashed_json``, in the :data:`PAYLOAD_FILTERS` schema.

    All bits for a hash fall in one 64-bit word, and each word is a row. The filter uses 2 bytes per 64-byte hash and
    is stored as a table, so it never has to fit in a single machine's memory.
    """
    (distinct_hash_count,) = df.agg(approx_count_distinct("hashed_json", 0.03)).first()
    word_count = distinct_hash_count // KEYS_PER_WORD + 1
    metadata_cols = {
        "summary_of": lit(source_name),
        "word_count": lit(word_count).cast("bigint"),
    }
    return build_bloom_filter(df, "hashed_json", word_count).withColumns(metadata_cols)


def probe_payload_bloom_filter(staged: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each staged payload as ``maybe_published`` if it matches the filter. A few false positives are possible."""
    first_row = bloom_filter.first()
    return (
        staged.groupBy("hashed_json")
        .agg(count("*").alias("staged_rows"))
        .withColumn(
            "word_no",
            word_index("hashed_json", first_row.word_count if first_row else 1),
        )
        .join(bloom_filter, "word_no", "left")
        .select(
            "hashed_json",
            "staged_rows",
            might_contain(col("bits"), "hashed_json").alias("maybe_published"),
        )
    )


def estimate_invalid_rate(raw: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Estimate the invalid row rate per load day from a Bernoulli sample. Unsampled rows are counted but not parsed.

    ``raw`` must be read from Parquet files. Rows are sampled by file name and row index, so duplicates are sampled
    independently and the sample does not depend on cluster size.
    """
    row_position = struct("_metadata.file_name", "_metadata.row_index")
    flagged = raw.withColumn(
        "drawn", as_fraction(draw(row_position, seed, "spot check")) < fraction
    )
    sampled_count = count_if("drawn")
    invalid_count = count_if(col("drawn") & ~col("valid"))
    return (
        validate(flagged.withColumn("data", when(col("drawn"), col("data"))))
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            sampled_count.alias("sampled_rows"),
            invalid_count.alias("sampled_invalid"),
            try_divide(invalid_count, sampled_count).alias("invalid_rate"),
        )
    )
