"""A blocked Bloom filter stored as a table, so it does not have to fit on one machine.

All bits for a key are in one 64-bit word, so building the filter is an aggregation and probing
it is a join on the word index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import column
from furrow.operators.joins import lookup_join

# This load factor gives a false positive rate of about 1%. A word and its index take 16 bytes.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 6
_MIN_WORDS = 2048


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter of the non-null ``key`` values, with columns ``word_no``, ``bits`` and ``n_words``."""
    n_words = max(df.count() // _KEYS_PER_WORD, _MIN_WORDS)
    return (
        df.filter(column(key).isNotNull())
        .groupBy(_word_index(key, n_words))
        .agg(
            F.bit_or(_bit_mask(key)).alias("bits"),
            F.lit(n_words).cast("bigint").alias("n_words"),
        )
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Add column ``name``: false if the key is definitely not in ``bloom_filter``, otherwise true."""
    size_row = bloom_filter.select("n_words").first()
    indexed = df.select("*", _word_index(key, size_row[0] if size_row else 1))
    has_all_bits = F.col("bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
    joined = lookup_join(indexed, bloom_filter.select("word_no", "bits"), ["word_no"])
    return joined.withColumn(name, has_all_bits).drop("word_no", "bits")


def _word_index(key: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(column(key)), F.lit(n_words)).alias("word_no")


def _bit_mask(key: str) -> Column:
    """Build the key's bit mask, using six-bit slices of a second hash as bit positions."""
    second_hash = F.xxhash64(F.lit(1), column(key))
    positions = (
        F.shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.expr("1L"), position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
