"""Pre-filter a shuffle join with a Bloom filter, excluding rows whose join key cannot match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4

# Caps the broadcast size. Exceeding the filter's capacity only raises the false positive rate.
_MAX_WORDS = 2**20


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], expected: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``keys`` may match ``build_df`` and rows that cannot match.

    Each key in ``build_df`` sets a few bits of one word in a broadcast Bloom filter, sized for ``expected`` keys.
    The key columns must have the same types in both tables. Both outputs are evaluated lazily.
    """
    num_words = min(_MAX_WORDS, expected // _KEYS_PER_WORD + 1)
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = broadcast(
        build_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (
        bitwise_not("_bits").bitwiseAND(bitmask) == 0
    )
    return df.join(bloom_filter, might_match, "semi"), df.join(
        bloom_filter, might_match, "anti"
    )
