"""Bloom filters built from SQL aggregates, used to prefilter rows so that most avoid a shuffle.

These are blocked Bloom filters: each value hashes to one 64-bit word and sets one bit in each of
its four lanes. To detect duplicates, each word tracks the OR, XOR and count of its entries. All
three aggregates are mergeable across tasks, and together they identify the bits that may have been
set more than once. All bits of a duplicated value are among them.
"""

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from matwarden.operators.keyed import aggregate
from matwarden.sources.scratch import materialize_pass

# Maximum number of words to broadcast, enough for about 20 million values.
MAX_WORDS = 1 << 21

_ROWS_PER_WORD, _VALUES_PER_WORD = 2, 6
_LANES, _LANE_BITS = 4, 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with no false negatives and a false positive rate of a few percent.

    The filter is capped at ``max_words`` words. An undersized filter has a higher false positive
    rate, but still no false negatives.
    """

    words: DataFrame
    size: int
    max_words: int

    @classmethod
    def of_values(
        cls, df: DataFrame, column: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter of all values in ``column`` of a materialized DataFrame."""
        size = min(df.count() // _VALUES_PER_WORD + 1, max_words)
        words = aggregate(
            _build_filter_entries(df, column, size), ["word"], marks="bit_or(bits)"
        )
        return cls(materialize_pass(words), size, max_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, column: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter of the duplicated values in ``column`` of a materialized DataFrame.

        During the build, the filter is distributed and its size scales with the row count. Only
        words with possible duplicates are kept, and these are folded into at most ``max_words``.
        """
        size = df.count() // _ROWS_PER_WORD + 1
        entries = _build_filter_entries(df, column, size)
        word_stats = aggregate(
            entries,
            ["word"],
            entries="count(*)",
            seen="bit_or(bits)",
            odd="bit_xor(bits)",
        )
        lanes = [_duplicate_bits(lane) for lane in range(_LANES)]
        dup_words = word_stats.filter(
            functools.reduce(operator.and_, [lane != 0 for lane in lanes])
        )
        folded_words = dup_words.groupBy((col("word") % max_words).alias("word")).agg(
            bit_or(functools.reduce(_bitwise_or, lanes)).alias("marks")
        )
        return cls(materialize_pass(folded_words), size, max_words)

    def split(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and candidate matches, without a shuffle."""
        word_index = _word(column, self.size) % self.max_words
        probed = df.join(broadcast(self.words), word_index == col("word"), "left")
        is_candidate = col("marks").bitwiseAND(_bits(column)).eqNullSafe(_bits(column))
        non_matches = probed.filter(~is_candidate)
        candidates = probed.filter(is_candidate)
        return non_matches.select(df.columns), candidates.select(df.columns)


def _build_filter_entries(df: DataFrame, column: str, size: int) -> DataFrame:
    return df.select(_word(column, size).alias("word"), _bits(column).alias("bits"))


def _word(column: str, size: int) -> Column:
    return pmod(xxhash64(column), lit(size))


def _bits(column: str) -> Column:
    lane_masks = [
        expr(
            f"shiftleft(1L, {lane * _LANE_BITS} + pmod(hash({lane}, {column}), {_LANE_BITS}))"
        )
        for lane in range(_LANES)
    ]
    return functools.reduce(_bitwise_or, lane_masks)


def _duplicate_bits(lane: int) -> Column:
    """Return the bits in a lane that may have been set by more than one entry.

    A bit present in ``seen`` (OR) but not in ``odd`` (XOR) was set at least twice. If counting
    those bits twice and the odd bits once matches the entry count, no other bit is duplicated.
    Otherwise some unknown bit was set three or more times, so all seen bits are returned.
    """
    mask = shiftleft(lit((1 << _LANE_BITS) - 1).cast("long"), lane * _LANE_BITS)
    seen = col("seen").bitwiseAND(mask)
    odd = col("odd").bitwiseAND(mask)
    even = seen.bitwiseXOR(odd)
    matches_entry_count = bit_count(odd) + 2 * bit_count(even) == col("entries")
    return when(matches_entry_count, even).otherwise(seen)


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
