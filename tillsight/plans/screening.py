"""Pre-filter a large table to its candidate join matches without shuffling the other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.plans.names import unique_column_name

MAX_FILTER_WORDS = 2**20
KEYS_PER_WORD = 2
BITS_PER_KEY = 4


def split_by_bloom_filter(
    facts: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `facts` into possible matches and definite non-matches on the 64-bit `key_hash`.

    `lookup_hashes` has one column and is read twice to build a bounded, broadcast Bloom filter.
    The false positive rate is about 2% at six million lookup hashes and increases beyond that.
    """
    n_words = min(lookup_hashes.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    hash_col, word_col, bits_col = (
        unique_column_name(facts, name) for name in ("_digest", "_word", "_bits")
    )
    word_index = F.pmod(F.shiftright(hash_col, 6 * BITS_PER_KEY), F.lit(n_words))
    mask = " | ".join(
        f"(1L << int(({hash_col} >> {6 * i}) & 63))" for i in range(BITS_PER_KEY)
    )
    bloom_filter = (
        lookup_hashes.toDF(hash_col)
        .groupBy(word_index.alias(word_col))
        .agg(F.bit_or(F.expr(mask)).alias(bits_col))
    )
    hashed_facts = facts.withColumn(hash_col, key_hash).withColumn(word_col, word_index)
    joined = hashed_facts.join(F.broadcast(bloom_filter), word_col, "left")
    might_match = F.expr(f"(({mask}) & ~nvl({bits_col}, 0L)) = 0")
    return tuple(
        joined.filter(predicate).drop(hash_col, word_col, bits_col)
        for predicate in (might_match, ~might_match)
    )
