"""Remove substrings that also occur in an earlier document, using a distributed suffix array.

Suffixes are range-partitioned by prefix, using splitters drawn from a sample. Each bucket is sorted with multikey
quicksort so that duplicates are adjacent. Suffixes whose prefix equals a splitter are salted across all adjacent
buckets and compared across those boundaries afterwards. This avoids skew even when one prefix accounts for a third of
the corpus. Matching compares bytes rather than hashes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    char_length,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tidegate.functions.binding import let
from tidegate.llm.arrays import (
    decompress_array,
    mix64,
    split_by_budget,
    runs,
    compress_array,
)
from tidegate.llm.corpus import measure
from tidegate.llm.runtime import (
    ScratchDirectory,
    prepare,
    releasing_memory,
    compute_task_count,
    get_unique_column_name,
)
from tidegate.llm.suffixes import (
    PREFIX_BYTES,
    PREFIX_DTYPE,
    LOCATION_DTYPE,
    Records,
    Windows,
)
from tidegate.llm.texts import Texts
from tidegate.operators.groups import attach
from tidegate.operators.numbering import number_rows
from tidegate.session import checkpoint_rows

BUCKET_SIZE = 200_000
WAVES = 2
# Each wave's splitters are broadcast, so cap their number.
MAX_BUCKETS_PER_WAVE = 250_000
_SAMPLES_PER_BUCKET = 128
_WINDOWS_PER_SNIPPET = 128
_ROWS_PER_FLUSH = 200_000
_SPANS_TYPE = "array<struct<start: long, end: long>>"
# A row is either a confirmed duplicate span or a boundary ``window`` that still needs a cross-bucket comparison.
_MATCH_SCHEMA = "doc_id long, variant long, start long, end long, window binary"


class _Splitters(NamedTuple):
    """Sorted, distinct prefixes (``leads``), each the upper bound of buckets ``first`` through ``last``."""

    leads: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def locate(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first candidate bucket and the number of candidate buckets for each prefix."""
        if not len(self.leads):
            return np.zeros(len(prefixes), int), np.ones(len(prefixes), int)
        idx = np.searchsorted(self.leads, prefixes)
        is_past_end = idx == len(self.leads)
        idx = np.minimum(idx, len(self.leads) - 1)
        candidate_counts = np.where(
            self.leads[idx] == prefixes, self.last[idx] - self.first[idx] + 2, 1
        )
        return (
            np.where(is_past_end, self.last[-1] + 1, self.first[idx]),
            candidate_counts,
        )


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    bucket_size: int = BUCKET_SIZE,
    waves: int = WAVES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the columns ``removed`` (maximal duplicate byte spans, ``[start, end)``) and ``kept`` (the remaining bytes).

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document with a smaller id.
    Substrings are matched against the original input and never cross documents. With ``whole_characters``, spans
    shrink to character boundaries so that ``kept`` stays valid UTF-8.

    Each task sorts about ``bucket_size`` records. Buckets are processed in at least ``waves`` sequential passes. Each
    pass rescans the corpus, and only one pass's shuffle files are on disk at a time. Neither setting affects the result.

    Nothing is removed from null, empty or short texts. Rows that share an id are not deduplicated against each other,
    and each gets the spans for its own text. Rows with a null id are excluded from matching and left intact.
    """
    result_df, result_col = _with_dedup_result(
        docs, Windows(length), whole_characters, bucket_size, waves, key, text
    )
    return result_df.withColumns(
        {"removed": col(result_col).removed, "kept": col(result_col).kept}
    ).drop(result_col)


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    key: str = "doc_id",
    text: str = "text",
    size: str = "n_chars",
) -> DataFrame:
    """Remove duplicate substrings at character boundaries, keeping the input columns. See :func:`remove_repeats`.

    Documents whose text is removed entirely are dropped. The ``size`` column, if present, is updated for changed texts.
    """
    result_df, result_col = _with_dedup_result(
        docs, Windows(length), True, BUCKET_SIZE, WAVES, key, text
    )
    is_modified = F.size(col(result_col).removed) > 0
    kept_text = col(result_col).kept.cast("string")
    # Drop rows with explode: a filter would be pushed below the projection and evaluate the span removal twice.
    remaining_df = result_df.withColumn(
        result_col, explode(when(~is_modified | (kept_text != ""), array(result_col)))
    )
    new_values = {text: kept_text} | (
        {size: char_length(kept_text)} if size in docs.columns else {}
    )
    updates = {
        name: when(is_modified, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return remaining_df.withColumns(updates).drop(result_col)


def _with_dedup_result(
    docs: DataFrame,
    windows: Windows,
    whole_characters: bool,
    bucket_size: int,
    waves: int,
    key: str,
    text: str,
) -> tuple[DataFrame, str]:
    """Add a struct column with ``removed`` and ``kept`` fields, and return the DataFrame and that column's name."""
    spark = prepare(docs.sparkSession)
    doc_id = col(key).cast("long")
    text_bytes = col(text).cast("binary")
    stats = measure(docs, key, text)
    # Suffixes need a text hash to identify their source row only when ids are not unique.
    variant = xxhash64(text) if stats.rows_of_one_id else lit(0).cast("long")
    corpus = docs.select(
        doc_id.alias("doc_id"), variant.alias("variant"), text_bytes.alias("text")
    ).dropna()
    bucket_bytes = math.ceil(bucket_size * windows.per_record)
    if stats.size_of_one_id > bucket_bytes:
        # Splitters cannot separate the suffixes of a heavily duplicated row, and one copy is enough.
        corpus = checkpoint_rows(corpus.dropDuplicates(["doc_id", "variant"]))

    splitters_df, num_buckets = _sample_splitters(
        corpus, windows, stats.size, compute_task_count(spark, stats.size, bucket_bytes)
    )
    wave_size = min(math.ceil(num_buckets / waves), MAX_BUCKETS_PER_WAVE)
    with ScratchDirectory(spark) as scratch:
        wave_ranges = (
            range(start, min(start + wave_size, num_buckets))
            for start in range(0, num_buckets, wave_size)
        )
        match_dfs = [
            scratch.table(_search_wave(corpus, windows, splitters_df, wave))
            for wave in wave_ranges
        ]
        spans_df = checkpoint_rows(
            _merge_spans(_compare_across_boundaries(reduce(DataFrame.union, match_dfs)))
        )

    result_col = get_unique_column_name(docs, "_spans")
    join_condition = (doc_id == col(result_col).doc_id) & (
        variant == col(result_col).variant
    )
    joined_df = docs.join(
        spans_df.select(struct("*").alias(result_col)), join_condition, "left"
    )
    return (
        joined_df.withColumn(
            result_col,
            _remove_spans(
                text_bytes,
                col(result_col).starts,
                col(result_col).ends,
                whole_characters,
            ),
        ),
        result_col,
    )


def _iter_records(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    for batch in batches:
        yield from windows.records(
            Texts.of(batch["text"]),
            batch["doc_id"].to_numpy(),
            batch["variant"].to_numpy(),
        )


def _sample_splitters(
    corpus: DataFrame, windows: Windows, total_bytes: int, target_buckets: int
) -> tuple[DataFrame, int]:
    """Return :class:`_Splitters` rows for roughly ``target_buckets`` buckets, and the actual bucket count.

    Snippets are sampled at a fixed stride, so documents are weighted by length. Text with a very short period produces
    more records than usual, which the sample reflects, so it gets additional buckets.
    """
    num_snippets = (
        target_buckets
        * _SAMPLES_PER_BUCKET
        / (_WINDOWS_PER_SNIPPET / windows.per_record + 1)
    )
    stride = max(int(total_bytes / num_snippets), _WINDOWS_PER_SNIPPET)
    snippet_bytes = _WINDOWS_PER_SNIPPET + windows.length - 1
    first_pos = pmod(xxhash64("doc_id", "variant"), lit(stride)) + 1
    last_pos = octet_length("text")
    positions_df = corpus.filter(first_pos <= last_pos).withColumn(
        "at", explode(sequence(first_pos, last_pos, lit(stride)))
    )
    snippets_df = positions_df.select(
        "doc_id",
        "variant",
        substring("text", col("at").cast("int"), snippet_bytes).alias("text"),
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _iter_records(windows, batches):
            yield pa.record_batch(
                {"lead": _to_fixed_width_array(windows.leads(records), PREFIX_BYTES)}
            )

    numbered = number_rows(
        checkpoint_rows(snippets_df.mapInArrow(extract_prefixes, "lead binary")),
        ["lead"],
        "number",
    )
    step = min(numbered.last // target_buckets + 1, _SAMPLES_PER_BUCKET)
    bounds_df = numbered.rows.filter(col("number") % step == 0).withColumn(
        "bucket", expr(f"number div {step} - 1")
    )
    splitters_df = bounds_df.groupBy("lead").agg(
        F.min("bucket").alias("first"), F.max("bucket").alias("last")
    )
    return splitters_df, numbered.last // step + 1


def _search_wave(
    corpus: DataFrame, windows: Windows, splitters_df: DataFrame, wave: range
) -> DataFrame:
    """Return the duplicate spans and unresolved boundary windows for the buckets in ``wave``."""
    splitter_table = (
        splitters_df.filter(f"last >= {wave.start - 1} AND first < {wave.stop}")
        .toArrow()
        .sort_by("first")
    )
    prefixes = Texts.of(splitter_table["lead"]).data.view(PREFIX_DTYPE)
    wave_splitters = _Splitters(
        prefixes, splitter_table["first"].to_numpy(), splitter_table["last"].to_numpy()
    )
    broadcast_splitters = corpus.sparkSession.sparkContext.broadcast(wave_splitters)

    @releasing_memory
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_buffer = []
        bucket_buffer = []
        num_buffered = 0
        for records in _iter_records(windows, batches):
            bucket_ids, candidate_counts = broadcast_splitters.value.locate(
                windows.leads(records)
            )
            boundary_rows = np.flatnonzero(candidate_counts > 1)
            locations = records.places[boundary_rows]
            doc_hashes = mix64(
                (locations["doc_id"] ^ locations["variant"]).astype(np.uint64)
            )
            salt = mix64(doc_hashes + locations["anchor"].astype(np.uint64))
            bucket_ids[boundary_rows] += (salt >> 1).astype(int) % candidate_counts[
                boundary_rows
            ]
            wave_rows = np.flatnonzero(
                (bucket_ids >= wave.start) & (bucket_ids < wave.stop)
            )
            record_buffer.append(records.take(wave_rows))
            bucket_buffer.append(bucket_ids[wave_rows] - wave.start)
            if (num_buffered := num_buffered + len(wave_rows)) >= _ROWS_PER_FLUSH:
                yield _pack_records(
                    Records.concatenate(record_buffer), np.concatenate(bucket_buffer)
                )
                record_buffer = []
                bucket_buffer = []
                num_buffered = 0
        if num_buffered:
            yield _pack_records(
                Records.concatenate(record_buffer), np.concatenate(bucket_buffer)
            )

    @releasing_memory
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := [
            _unpack_records(row["places"], row["contexts"])
            for batch in batches
            for row in batch.to_pylist()
        ]:
            records = Records.concatenate(chunks)
            chunks.clear()
            yield from _search_bucket(records, windows, broadcast_splitters.value)

    packed_df = corpus.mapInArrow(
        assign_buckets, "bucket int, places binary, contexts binary"
    )
    return packed_df.repartitionById(len(wave), "bucket").mapInArrow(
        search_partition, _MATCH_SCHEMA
    )


def _pack_records(records: Records, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per bucket. Locations are stored as byte planes, which compress far better."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
    )
    starts, _ = runs(bucket_ids[order])
    locations, contexts = [], []
    for chunk in map(records.take, np.split(order, starts[1:])):
        locations.append(
            compress_array(
                chunk.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
            )
        )
        contexts.append(compress_array(chunk.contexts))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "places": locations,
            "contexts": contexts,
        }
    )


def _unpack_records(locations: bytes, contexts: bytes) -> Records:
    byte_planes = decompress_array(locations, np.uint8).reshape(
        LOCATION_DTYPE.itemsize, -1
    )
    return Records(
        byte_planes.T.ravel().view(LOCATION_DTYPE),
        decompress_array(contexts, np.uint8).reshape(byte_planes.shape[1], -1),
    )


def _search_bucket(
    records: Records, windows: Windows, splitters: _Splitters
) -> Iterator[pa.RecordBatch]:
    before, after, duplicate_counts = windows.repeated_parts(records)
    matched_rows = np.flatnonzero(after)
    yield _build_match_batch(
        records.places[matched_rows],
        before[matched_rows],
        after[matched_rows],
        pa.nulls(len(matched_rows), pa.binary()),
    )

    # A record can skip the cross-bucket comparison only if every one of its windows has an earlier match in this
    # bucket. Having all of its bytes removed is not sufficient.
    is_unresolved = duplicate_counts < windows.counts(records)
    boundary_records = records.take(
        is_unresolved & (splitters.locate(windows.leads(records))[1] > 1)
    )
    for chunk in map(
        boundary_records.take,
        split_by_budget(windows.counts(boundary_records), _ROWS_PER_FLUSH),
    ):
        rows, shifts = windows.unfold(chunk)
        window_bytes = _to_fixed_width_array(
            windows.contents(chunk, rows, shifts), windows.length
        )
        yield _build_match_batch(
            chunk.places[rows], shifts, windows.length - shifts, window_bytes
        )


def _build_match_batch(
    locations: np.ndarray, before: np.ndarray, after: np.ndarray, window_bytes: pa.Array
) -> pa.RecordBatch:
    key_columns = {name: locations[name].copy() for name in ("doc_id", "variant")}
    anchors = locations["anchor"].astype(np.int64)
    return pa.record_batch(
        {
            **key_columns,
            "start": anchors - before,
            "end": anchors + after,
            "window": window_bytes,
        }
    )


def _to_fixed_width_array(strings: np.ndarray, width: int) -> pa.Array:
    return Texts(
        strings.ravel().view(np.uint8), width * np.arange(len(strings) + 1)
    ).to_arrow()


def _compare_across_boundaries(matches_df: DataFrame) -> DataFrame:
    """Return all duplicate spans: in-bucket matches, plus boundary windows with an earlier match in another bucket."""
    unresolved_df = matches_df.filter(col("window").isNotNull())
    earliest_df = unresolved_df.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    duplicates_df = attach(unresolved_df, earliest_df, ["window"]).filter(
        "doc_id > earliest"
    )
    span_columns = ["doc_id", "variant", "start", "end"]
    return (
        matches_df.filter(col("window").isNull())
        .select(span_columns)
        .union(duplicates_df.select(span_columns))
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one row per text, with sorted ``starts`` and ``ends`` arrays.

    The array sizes are bounded by the text length.
    """
    preceding_rows = (
        Window.partitionBy("doc_id", "variant")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = col("start") > coalesce("reached", lit(-1))
    ends = array_append(collect_list(when(is_new_span, col("reached"))), F.max("end"))
    starts = collect_list(when(is_new_span, col("start")))
    by_text = spans_df.withColumn("reached", F.max("end").over(preceding_rows)).groupBy(
        "doc_id", "variant"
    )
    return by_text.agg(
        sort_array(starts).alias("starts"), sort_array(ends).alias("ends")
    )


def _remove_spans(
    text_bytes: Column, starts: Column, ends: Column, whole_characters: bool
) -> Column:
    """Remove the spans from the text and return a struct of ``removed`` and ``kept``.

    Uses built-in functions because a Python UDF would make the executor queue and copy every text in full.
    """

    def build_spans(data: Column) -> Column:
        def build_span(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _align_to_char_boundary(data, start, 1)
                end = _align_to_char_boundary(data, end, -1)
            return struct(start.alias("start"), end.alias("end"))

        spans = F.filter(
            zip_with(starts, ends, build_span), lambda span: span.start < span.end
        )
        return coalesce(spans, array().cast(_SPANS_TYPE))

    def build_result(data: Column, removed: Column) -> Column:
        # Only strings can be concatenated in one pass. The casts preserve the bytes, even for invalid UTF-8.
        def extract_segment(start: Column, end: Column) -> Column:
            return substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        text_start = lit(0).cast("long")
        text_end = F.length(data).cast("long")
        segments = zip_with(
            array_prepend(removed.end, text_start),
            array_append(removed.start, text_end),
            extract_segment,
        )
        return struct(
            removed.alias("removed"),
            array_join(segments, "").cast("binary").alias("kept"),
        )

    return let(
        coalesce(text_bytes, lit(b"")),
        lambda data: let(build_spans(data), partial(build_result, data)),
    )


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``data``, searching from ``offset`` in the given direction."""

    def boundary_or_null(pos: Column) -> Column:
        is_continuation_byte = substring(data, (pos + 1).cast("int"), 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        return when((pos <= 0) | ~is_continuation_byte, pos)

    return coalesce(
        *(boundary_or_null(offset + direction * step) for step in range(3)),
        offset + direction * 3,
    )
