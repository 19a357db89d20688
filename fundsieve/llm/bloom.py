"""A blocked Bloom filter that is built with an aggregation and probed with a broadcast join.

See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007). Each key
hashes to one block of eight 64-bit words and sets one bit per word, so a probe is a single lookup.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.scratch import materialize

MAYBE_MEMBER = "maybe_member"

# 16 bits per key gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the broadcast bit array at 64 MiB, enough for 33 million keys at 16 bits each.
MAX_BLOCKS = 1 << 20

_WORD_COLUMNS = [f"_word_{n}" for n in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


class BlockedBloomFilter:
    """Bloom filter over the values of ``key`` in ``members``, sized for about ``n_keys`` keys.

    The filter has at most ``max_blocks`` rows. Exceeding that capacity only raises the false
    positive rate; there are never false negatives.
    """

    def __init__(
        self, members: DataFrame, key: Column, n_keys: int, max_blocks: int = MAX_BLOCKS
    ):
        block_index_bits = (n_keys * BITS_PER_KEY // _BLOCK_BITS).bit_length()
        self.n_blocks = 1 << min(block_index_bits, max_blocks.bit_length() - 1)
        word_aggs = [
            F.bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, _build_bit_masks())
        ]
        self._blocks = materialize(
            self._hashed(members, key).groupBy("_block").agg(*word_aggs)
        )

    def probe(self, df: DataFrame, key: Column) -> DataFrame:
        """Add ``maybe_member`` without shuffling ``df``. False means ``key`` is definitely absent."""
        bit_checks = [
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _build_bit_masks())
        ]
        return (
            self._hashed(df, key)
            .join(F.broadcast(self._blocks), "_block", "left")
            .withColumn(
                MAYBE_MEMBER,
                F.coalesce(reduce(operator.and_, bit_checks), F.lit(False)),
            )
            .drop("_hash", "_block", *_WORD_COLUMNS)
        )

    def _hashed(self, df: DataFrame, key: Column) -> DataFrame:
        block_index = F.xxhash64("_hash").bitwiseAND(self.n_blocks - 1)
        return df.withColumn("_hash", F.xxhash64(key)).withColumn("_block", block_index)


def _build_bit_masks() -> list[Column]:
    """Build the key's bit mask for each word. A shift uses only the low six bits of its distance."""
    return [
        F.expr(f"shiftleft(1L, int(_hash >>> {6 * n} & 63))")
        for n in range(len(_WORD_COLUMNS))
    ]
