"""Blocked Bloom filters stored as DataFrames, with one 64-bit word per row and all of a key's bits in one word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 4 keys per word and 6 bits per key give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
# Maximum number of words to broadcast. Each takes 16 bytes, including its index.
MAX_BROADCAST_WORDS = 1 << 22


def word_index(key: str, word_count: int) -> Column:
    """Return the index of the word that holds the key's bits."""
    return pmod(xxhash64(lit("word"), key), lit(word_count))


def build_bloom_filter(df: DataFrame, key: str, word_count: int) -> DataFrame:
    """Build a Bloom filter on ``key``, returning ``word_no`` and ``bits`` for each non-zero word."""
    return df.groupBy(word_index(key, word_count).alias("word_no")).agg(
        bit_or(_bit_mask(key)).alias("bits")
    )


def might_contain(bits: Column, key: str) -> Column:
    """Return whether all of the key's bits are set in the word. A null word returns false."""
    return bits.bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The filter size is capped. Above 16 million keys the false positive rate rises, but there are no false negatives.
    """
    word_count = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_BROADCAST_WORDS)
    bloom_df = broadcast(build_bloom_filter(keys_df, key, word_count))
    return df.join(
        bloom_df,
        (word_index(key, word_count) == col("word_no"))
        & might_contain(col("bits"), key),
        "semi",
    )


def _bit_mask(key: str) -> Column:
    key_hash = xxhash64(lit("bits"), key)
    positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
