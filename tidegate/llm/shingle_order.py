"""Sort each document's shingles by corpus-wide document frequency, rarest first.

Each block of documents shuffles its distinct shingles to reducers, which return a one-byte frequency level for each.
Shingles are shuffled without document ids and pre-aggregated, so even the most frequent is sent only once per block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from tidegate.llm.arrays import (
    decompress_array,
    nest,
    sizes_to_offsets,
    runs,
    compress_array,
)
from tidegate.llm.corpus import measure
from tidegate.llm.runtime import compute_task_count
from tidegate.llm.set_relations import JaccardThreshold
from tidegate.llm.shingles import build_shingle_sets, hash_words
from tidegate.llm.texts import Texts
from tidegate.session import checkpoint_rows

_ROW_BYTES = 64
# A token is a shingle's frequency level, followed by this many bits of its hash.
_HASH_BITS = 58
# Level n covers document frequencies up to 4**n, so level 0 holds the shingles unique to one document.
_LEVEL_BOUNDS = 4 ** np.arange(15)
_SHINGLE_SET_SCHEMA = "doc_id long, size long, tokens array<long>, prefix int, landmark long, oddness long, fingerprint binary"


def build_ordered_shingle_sets(
    docs: DataFrame, shingle_width: int, threshold: JaccardThreshold, block_bytes: int
) -> DataFrame:
    """Return one row per input (``doc_id``, ``text``) row, with the ``size`` of its shingle set.

    A set whose prefix shares no shingle with another document cannot match, so its other columns are null or empty.

    - ``tokens``: the shingles shared with other documents, ascending; the first ``prefix`` are in the set's prefix.
    - ``landmark``: the first token of the last level in the prefix. Most sets in a near-duplicate cluster share it.
    - ``oddness``: the number of rarer shingles before the landmark, which is lowest for the cluster's original.
    - ``fingerprint``: a 128-bit digest of the whole set.
    """
    stats = measure(docs)
    num_partitions = compute_task_count(
        docs.sparkSession, stats.size + _ROW_BYTES * stats.rows, block_bytes
    )
    if stats.size_of_one_id + _ROW_BYTES * stats.rows_of_one_id > block_bytes:
        # Duplicate rows would hash to one block, so salt them with ids. Checkpoint to keep the ids stable on retry.
        docs = checkpoint_rows(docs.withColumn("copy", monotonically_increasing_id()))

    def build_frequency_requests(block: pa.Table) -> pa.Table:
        unique_shingles, counts = np.unique(
            _compute_block_shingles(block, shingle_width)[0], return_counts=True
        )
        reducer_ids = (
            (unique_shingles >> 32) * np.uint64(num_partitions) >> 32
        ).astype(np.int32)
        starts, sizes = runs(reducer_ids)
        spans = [slice(start, start + size) for start, size in zip(starts, sizes)]
        # Reducers key shingles by their low 32 bits. A rare hash collision inflates a frequency, which is harmless.
        return pa.table(
            {
                "counter": reducer_ids[starts],
                "block": pa.repeat(block["block"][0], len(starts)),
                "shingles": pa.array(
                    [
                        unique_shingles[span].astype(np.uint32).tobytes()
                        for span in spans
                    ],
                    pa.binary(),
                ),
                "counts": pa.array(
                    [compress_array(counts[span].astype(np.uint32)) for span in spans],
                    pa.binary(),
                ),
            }
        )

    def sort_by_frequency(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        shingles, sizes = _compute_block_shingles(block, shingle_width)
        payloads = block_responses.sort_by("counter")["levels"].to_pylist()
        levels = np.concatenate(
            [
                np.zeros(0, np.uint8),
                *(decompress_array(payload, np.uint8) for payload in payloads),
            ]
        )
        codes = np.unique(shingles, return_inverse=True)[1]
        return _build_set_table(
            block["doc_id"], shingles, levels[codes], sizes, threshold
        )

    block_id = pmod(xxhash64(*docs.columns), lit(num_partitions)).cast("int")
    blocks = (
        docs.withColumn("block", block_id)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )
    requests = blocks.applyInArrow(
        build_frequency_requests,
        "counter int, block int, shingles binary, counts binary",
    )
    requests_by_reducer = requests.repartitionById(num_partitions, "counter").groupBy(
        "counter"
    )
    responses = requests_by_reducer.applyInArrow(
        _lookup_frequency_levels, "counter int, block int, levels binary"
    )
    return blocks.cogroup(
        responses.repartitionById(num_partitions, "block").groupBy("block")
    ).applyInArrow(sort_by_frequency, _SHINGLE_SET_SCHEMA)


def _compute_block_shingles(
    block: pa.Table, shingle_width: int
) -> tuple[np.ndarray, np.ndarray]:
    chunks = [
        build_shingle_sets(*hash_words(texts), shingle_width)
        for texts in Texts.of(block["text"]).in_portions()
    ]
    return tuple(map(np.concatenate, zip(*chunks)))


def _lookup_frequency_levels(questions: pa.Table) -> pa.Table:
    packed_shingles = Texts.of(questions["shingles"])
    counts = np.concatenate(
        [
            decompress_array(payload, np.uint32)
            for payload in questions["counts"].to_pylist()
        ]
    )
    codes = np.unique(packed_shingles.data.view(np.uint32), return_inverse=True)[1]
    levels = np.searchsorted(_LEVEL_BOUNDS, np.bincount(codes, counts)).astype(
        np.uint8
    )[codes]
    payloads = [
        compress_array(block_levels)
        for block_levels in np.split(levels, packed_shingles.offsets[1:-1] // 4)
    ]
    return questions.select(["counter", "block"]).append_column(
        "levels", pa.array(payloads)
    )


def _build_set_table(
    doc_ids: pa.ChunkedArray,
    shingles: np.ndarray,
    levels: np.ndarray,
    sizes: np.ndarray,
    threshold: JaccardThreshold,
) -> pa.Table:
    is_shared = levels > 0
    singleton_counts = sizes - np.diff(
        sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
    )
    prefix_lengths = threshold.prefix_length(sizes) - singleton_counts
    is_candidate = (sizes > 0) & (prefix_lengths > 0) & np.asarray(doc_ids.is_valid())
    mask = is_shared & np.repeat(is_candidate, sizes)
    tokens = levels[mask].astype(np.int64) << _HASH_BITS | (
        shingles[mask] >> 64 - _HASH_BITS
    ).astype(np.int64)
    token_counts = (sizes - singleton_counts) * is_candidate

    landmarks = np.zeros_like(sizes)
    landmark_ranks = singleton_counts.copy()
    fingerprints = [None] * len(sizes)
    token_offsets = sizes_to_offsets(token_counts)
    shingle_offsets = sizes_to_offsets(sizes)
    for row in np.flatnonzero(is_candidate):
        doc_tokens = tokens[token_offsets[row] : token_offsets[row + 1]]
        doc_tokens.sort()
        landmark_index = doc_tokens.searchsorted(
            doc_tokens[prefix_lengths[row] - 1] >> _HASH_BITS << _HASH_BITS
        )
        landmarks[row], landmark_ranks[row] = (
            doc_tokens[landmark_index],
            singleton_counts[row] + landmark_index,
        )
        fingerprints[row] = hashlib.sha1(
            shingles[shingle_offsets[row] : shingle_offsets[row + 1]]
        ).digest()[:16]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "tokens": nest(tokens, token_counts),
            "prefix": pa.array(prefix_lengths.astype(np.int32), mask=~is_candidate),
            "landmark": pa.array(landmarks, mask=~is_candidate),
            "oddness": pa.array(landmark_ranks, mask=~is_candidate),
            "fingerprint": pa.array(fingerprints, pa.binary()),
        }
    )
