"""Bloom filter that rules out rows with non-matching keys without shuffling the large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from matwarden.operators.keyed import aggregate

# Maximum number of 64-bit words in the bitmap, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``lookup_df`` and definite non-matches.

    Each key sets two bits in one word of a broadcast bitmap; null is treated like any other key.
    False positives become more likely as the bitmap fills, so an exact join must follow.
    """
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))

    def build_bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = build_bit_mask(52).bitwiseOR(build_bit_mask(58))
    bitmap_df = aggregate(
        lookup_df.withColumn("_word", word_index), ["_word"], _bits=bit_or(mask)
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap_df), "_word", "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    candidates_df = joined_df.filter(might_match)
    unmatched_df = joined_df.filter(~might_match)
    return candidates_df.select(df.columns), unmatched_df.select(df.columns)
