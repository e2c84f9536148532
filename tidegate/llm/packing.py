"""Pack tokenised documents into fixed-length sequences with little padding.

Documents are tokenised once and split into pieces no longer than the context window. The planner only needs a histogram
of piece lengths. Each piece is then assigned a slot by its rank among pieces of the same length: its ordinal within its
task plus the counts from earlier tasks. This avoids a global sort and keeps common lengths from becoming hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    struct,
)

from tidegate.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    positions_within_runs,
    split_by_budget,
    concat_ranges,
)
from tidegate.llm.bpe import Encoder, slice_ids
from tidegate.llm.packing_plan import Slots, plan_slots
from tidegate.llm.runtime import ScratchDirectory, prepare
from tidegate.llm.texts import CHUNK_BYTES, Texts, clean_text
from tidegate.llm.vocabulary import ID_BYTES, ID_DTYPE, Vocabulary

# Row limit for broadcasting the rank offset table (one row per task and length). Larger tables use a shuffle join.
MOST_BROADCAST_RANKS = 4_000_000
_PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary, task long, ordinal long"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    window: int = 2048,
    depth: int = 3,
    most_padding: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    Each document is encoded as its token ids followed by ``eos_id``, and each token belongs to exactly one piece.
    Sequences are numbered from 0 and filled contiguously from offset 0. Combinations of up to ``depth`` pieces are
    chosen by non-negative least squares, and the rest are packed greedily. Documents are split at multiples of the
    window, and a piece is split again only where a sequence would otherwise need more than ``most_padding`` padding
    tokens (by default a sixteenth of the window).

    A null or empty text encodes to just ``eos_id``. Duplicate rows are packed separately, and a null key stays null.
    """
    if window < 1 or depth < 1:
        raise ValueError(f"window and depth must be positive, got {window} and {depth}")
    spark = prepare(docs.sparkSession)
    scratch = ScratchDirectory(spark)
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), clean_text(text).alias("text")
    )
    pieces = scratch.table(_split_into_pieces(texts, vocabulary, eos_id, window))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    counts = scratch.table(
        pieces.groupBy("length", "task").count().withColumn("earlier", preceding_count)
    )
    histogram = np.zeros(window + 1, np.int64)
    num_rank_offsets = 0
    for length, num_pieces, num_tasks in (
        counts.groupBy("length").agg(F.sum("count"), count("*")).collect()
    ):
        histogram[length], num_rank_offsets = num_pieces, num_rank_offsets + num_tasks

    join_key = (col("task") * (window + 1) + col("length")).alias("origin")
    rank_offsets = counts.select(join_key, "earlier")
    if num_rank_offsets <= MOST_BROADCAST_RANKS:
        rank_offsets = broadcast(rank_offsets)
    ranked = (
        pieces.select("*", join_key)
        .join(rank_offsets, "origin")
        .withColumn("rank", expr("earlier + ordinal"))
    )
    slots = plan_slots(
        histogram, depth, window // 16 if most_padding is None else most_padding
    )
    return _place(ranked, slots, window)


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids`` padded to the window, and the ``lengths`` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        token_ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("parts.length").alias("lengths")
    )


def _split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, window: int
) -> DataFrame:
    """Tokenise and split documents, tagging each piece with its task and its ordinal within that task and length."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        length_counts = np.zeros(window + 1, np.int64)
        for batch in batches:
            texts = Texts.of(batch["text"])
            for rows in split_by_budget(texts.sizes, CHUNK_BYTES):
                encoded = encoder.value.encode(texts[rows])
                ids = np.insert(
                    encoded.data.view(ID_DTYPE), encoded.offsets[1:] // ID_BYTES, eos_id
                )
                doc_tokens = encoded.sizes // ID_BYTES + 1
                piece_counts = -(-doc_tokens // window)
                doc_indices = sizes_to_parent_indices(piece_counts)
                starts = window * concat_ranges(0, piece_counts)
                lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
                ordinals = length_counts[lengths]
                length_order = np.argsort(lengths, kind="stable")
                ordinals[length_order] += positions_within_runs(lengths[length_order])
                length_counts += np.bincount(lengths, minlength=len(length_counts))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": Texts(
                            ids.view(np.uint8), ID_BYTES * sizes_to_offsets(lengths)
                        ).to_arrow(),
                        "task": np.full(
                            len(doc_indices), TaskContext.get().partitionId()
                        ),
                        "ordinal": ordinals,
                    }
                )

    return docs.mapInArrow(tokenize_and_split, _PIECE)


def _place(ranked: DataFrame, slots: list[Slots], window: int) -> DataFrame:
    """Look up each piece's position and split any piece that crosses a sequence boundary."""
    slot_table = pa.table(
        dict(
            zip(
                Slots._fields,
                np.array(slots, np.int64).reshape(-1, len(Slots._fields)).T,
            )
        )
    )
    positioned = (
        ranked.join(
            broadcast(ranked.sparkSession.createDataFrame(slot_table)), "length"
        )
        .withColumn("turn", expr("rank - first_rank"))
        .filter("turn >= 0 AND turn < count")
        .withColumn(
            "position",
            expr(f"position + turn div abreast * {window} + turn % abreast * length"),
        )
    )
    sequence_ids = expr(
        f"sequence(position div {window}, (position + length - 1) div {window})"
    )
    sequence_start = col("sequence_id") * window
    position = col("position")
    slice_start = greatest(position, sequence_start)
    slice_length = (
        least(position + col("length"), sequence_start + window) - slice_start
    )
    return positioned.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (col("start") + slice_start - position).alias("start"),
        slice_length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (slice_start - sequence_start).alias("offset"),
        slice_ids("ids", slice_start - position, slice_length).alias("ids"),
    )
