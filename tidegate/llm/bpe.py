"""Byte-level BPE encoding and decoding of whole texts, without a shuffle.

Token ids are packed into one binary value per text as little-endian uint32. Trainers read this format directly, and
Spark can slice, concatenate and hash it without unpacking the ids. The vocabulary (a few megabytes) is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, substring

from tidegate.llm.pretokenizer import find_pretoken_starts
from tidegate.llm.runtime import prepare
from tidegate.llm.texts import Texts, clean_text, map_texts
from tidegate.llm.vocabulary import ID_BYTES, ID_DTYPE, Vocabulary

MAX_CACHED_PRETOKENS = 1 << 17


class Encoder:
    """Batch encoder that caches the token ids of the most frequent pretokens. Each Python worker has its own copy."""

    def __init__(
        self, vocabulary: Vocabulary, cached_slices: int = MAX_CACHED_PRETOKENS
    ) -> None:
        self.vocabulary = vocabulary
        pinned = {
            token: token_id
            for token_id, token in enumerate(vocabulary.tokens)
            if vocabulary.prefers_whole_slices
        }
        self._slices = pa.array(list(pinned), pa.binary())
        self._ids = pa.array(
            [token_id.to_bytes(ID_BYTES, "little") for token_id in pinned.values()],
            pa.binary(),
        )
        # Never evict exact vocabulary matches, since BPE merges might not reproduce them.
        self._uses = np.full(len(pinned), np.inf)
        self._capacity = len(pinned) + cached_slices

    def encode(self, texts: Texts) -> Texts:
        """Return the packed token ids of each text."""
        starts = find_pretoken_starts(texts)
        pretokens = Texts(texts.data, np.append(starts, len(texts.data))).to_arrow()
        # Dictionary indices are assigned in order of appearance, so cached pretokens keep theirs and new ones follow.
        num_cached = len(self._slices)
        dict_array = pa.concat_arrays([self._slices, pretokens]).dictionary_encode()
        indices = dict_array.indices[num_cached:]
        ids = pa.concat_arrays(
            [
                self._ids,
                self.vocabulary.merge(
                    Texts.of(dict_array.dictionary[num_cached:])
                ).to_arrow(),
            ]
        )
        self._remember(
            dict_array.dictionary,
            ids,
            np.bincount(indices, minlength=len(ids)).astype(float),
        )
        encoded = Texts.of(ids.take(indices))
        return Texts(
            encoded.data, encoded.offsets[np.searchsorted(starts, texts.offsets)]
        )

    def _remember(self, pretokens: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        counts[: len(self._uses)] += self._uses
        top_indices = np.sort(np.argsort(-counts)[: self._capacity])
        self._slices, self._ids, self._uses = (
            pretokens.take(top_indices),
            ids.take(top_indices),
            counts[top_indices],
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, adding the packed columns ``ids`` and ``offsets`` (each token's starting byte offset).

    Null or empty text produces no tokens. Invalid UTF-8 is replaced with U+FFFD. Special tokens are neither added nor
    recognised. Rows are encoded independently, without truncation or deduplication.
    """
    encoder = prepare(docs_df.sparkSession).sparkContext.broadcast(Encoder(vocabulary))

    def encode_batch(texts: Texts) -> pa.Array:
        ids = encoder.value.encode(texts)
        sizes = encoder.value.vocabulary.token_sizes[ids.data.view(ID_DTYPE)]
        text_starts = np.repeat(
            texts.offsets[:-1].astype(ID_DTYPE), ids.sizes // ID_BYTES
        )
        offsets = Texts(
            (np.cumsum(sizes, dtype=ID_DTYPE) - sizes - text_starts).view(np.uint8),
            ids.offsets,
        )
        return pa.StructArray.from_arrays(
            [ids.to_arrow(), offsets.to_arrow()], ["ids", "offsets"]
        )

    encoded_df = docs_df.withColumn(
        "ids",
        map_texts(encode_batch, clean_text(text_col), "ids binary, offsets binary"),
    )
    return encoded_df.withColumns(
        {"ids": col("ids.ids"), "offsets": col("ids.offsets")}
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: Column | str = "ids"
) -> DataFrame:
    """Decode packed token ids into a binary ``decoded`` column. Nulls and out-of-vocabulary ids produce no bytes."""
    tokens = prepare(df.sparkSession).sparkContext.broadcast(
        pa.array([*vocabulary.tokens, b""], pa.binary())
    )

    def decode_batch(packed: Texts) -> pa.Array:
        decoded = Texts.of(
            tokens.value.take(
                np.minimum(packed.data.view(ID_DTYPE), len(tokens.value) - 1)
            )
        )
        return Texts(
            decoded.data, decoded.offsets[packed.offsets // ID_BYTES]
        ).to_arrow()

    return df.withColumn(
        "decoded",
        map_texts(decode_batch, slice_ids(ids, lit(0), count_ids(ids)), "binary"),
    )


def decode_byte_range(
    encoded_df: DataFrame, vocabulary: Vocabulary, start: Column, end: Column
) -> DataFrame:
    """Decode the tokens from :func:`encode` that start in byte range ``[start, end)``. Null bounds are treated as 0."""

    @arrow_udf("long")
    def count_tokens_before(offsets: pa.Array, bounds: pa.Array) -> pa.Array:
        pairs = zip(offsets.to_pylist(), bounds.to_pylist())
        return pa.array(
            [
                np.searchsorted(np.frombuffer(packed or b"", ID_DTYPE), bound or 0)
                for packed, bound in pairs
            ]
        )

    start_index = count_tokens_before("offsets", start)
    end_index = count_tokens_before("offsets", end)
    return decode(
        encoded_df, vocabulary, slice_ids("ids", start_index, end_index - start_index)
    )


def count_ids(ids: Column | str) -> Column:
    """Return the number of packed token ids."""
    return (octet_length(ids) / ID_BYTES).cast("long")


def slice_ids(ids: Column | str, start_index: Column, count: Column) -> Column:
    """Return ``count`` packed token ids starting at the zero-based ``start_index``."""
    return substring(
        ids, (ID_BYTES * start_index + 1).cast("int"), (ID_BYTES * count).cast("int")
    )
