"""A distributed Bloom filter stored as a table, so that it can scale beyond a single machine's memory.

Each key sets a few bits within a single 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building the filter therefore takes one aggregation by word, and
probing it takes one join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# These settings give a false positive rate of about 0.2%.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 6


def _word_index(key: str, num_words: Column) -> Column:
    return pmod(xxhash64(key), num_words)


def _bit_mask(key: str) -> Column:
    """Build the key's 64-bit mask. Each 6-bit chunk of a second hash selects one bit position."""
    key_hash = xxhash64(lit("bits"), key)
    offsets = [
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter with one row per non-zero word: ``word_no``, ``bits``, and the total word count ``words``."""

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized for the row count of ``df``."""
        num_words = lit(df.count() // _KEYS_PER_WORD + 1).cast("long")
        grouped = df.groupBy(_word_index(key, num_words).alias("word_no"))
        return cls(
            grouped.agg(bit_or(_bit_mask(key)).alias("bits"), num_words.alias("words"))
        )

    def screen(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a membership flag, with rare false positives and no false negatives. Keys should be distinct."""
        num_words = coalesce(self.table.select(F.max("words")).scalar(), lit(1))
        probed = df.withColumn("word_no", _word_index(key, num_words)).join(
            self.table, "word_no", "left"
        )
        all_bits_set = _bit_mask(key).bitwiseAND(bitwise_not("bits")) == 0
        return probed.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias(flag_col)
        )
