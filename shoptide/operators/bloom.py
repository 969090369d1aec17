"""A Bloom filter stored as a table, so it can scale far beyond a single machine's memory.

All bits of a key fall in one 64-bit word (Putze et al., "Cache-, hash- and space-efficient Bloom
filters", 2007), so membership tests reduce to grouping by word. When a filter fills up, new keys go
into one at least twice as large, and keys are tested against every size (Almeida et al.,
"Scalable Bloom filters", 2007). Bits are stored by day to support point-in-time queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    explode,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from shoptide.functions.bits import WORD_BITS, bloom_mask

# ``words`` is the size of the filter that a word belongs to; ``added`` is the row's key count.
FILTER_SCHEMA = "day date, words bigint, word bigint, bits bigint, added bigint"

# These settings give a full filter a false positive rate of about 1 in 500.
_BITS_PER_KEY = 20
_PROBES = 6
_MIN_WORDS = 1 << 14


class DatedBloomFilter:
    """Bloom filter on column ``key``, backed by ``stored_df`` and sized for ``n_new_keys`` more."""

    def __init__(self, stored_df: DataFrame, key: str, n_new_keys: int):
        self._stored, self._key = stored_df, key
        key_counts_by_size = dict(
            stored_df.groupBy("words").agg(F.sum("added")).collect()
        )
        required_words = (
            (sum(key_counts_by_size.values()) + n_new_keys) * _BITS_PER_KEY // WORD_BITS
        )
        self._words = max(_MIN_WORDS, 1 << required_words.bit_length())
        self._sizes = sorted({self._words, *key_counts_by_size})

    def mark_new(self, keys_df: DataFrame) -> DataFrame:
        """Return the distinct ``day`` and key pairs with an ``is_new`` flag.

        The flag is false for keys stored or seen on an earlier day, and for rare false positives.
        """
        probes_df = self._placed(
            keys_df, explode(lit(self._sizes).cast("array<bigint>"))
        )
        combined_df = probes_df.unionByName(
            self._stored.drop("added"), allowMissingColumns=True
        )
        is_stored = col(self._key).isNull()
        sets_bits = is_stored | (col("words") == self._words)
        prior_days_window = (
            Window.partitionBy("words", "word")
            .orderBy(unix_date("day"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        prior_bits = bit_or(when(sets_bits, col("bits"))).over(prior_days_window)
        is_known = prior_bits.bitwiseAND(col("bits")).eqNullSafe(col("bits"))
        membership_df = combined_df.withColumn("is_known", is_known).filter(~is_stored)
        return membership_df.groupBy("day", self._key).agg(
            (~bool_or("is_known")).alias("is_new")
        )

    def additions(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows to append to the stored filter to insert each key as of its ``day``."""
        return (
            self._placed(keys_df, lit(self._words).cast("bigint"))
            .groupBy("day", "words", "word")
            .agg(bit_or("bits").alias("bits"), count("*").alias("added"))
        )

    def _placed(self, keys_df: DataFrame, n_words: Column) -> DataFrame:
        word_index = pmod(xxhash64(self._key), col("words"))
        bit_mask = bloom_mask(xxhash64(self._key, lit("bits")), _PROBES)
        sized_df = keys_df.select("day", self._key, n_words.alias("words"))
        return sized_df.withColumns({"word": word_index, "bits": bit_mask})
