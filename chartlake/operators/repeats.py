"""Separate rows with potentially duplicate keys from unique rows, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.staging import materialize

# Bloom filter size in words, which caps the broadcast. A duplicate key sets three bits in one word.
_WORDS = 2**20
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique ``key`` and duplicate candidates.

    Null counts as a key. Only key hashes are shuffled: duplicate hashes form a Bloom filter that
    each row is checked against map-side. The candidates include every row with a duplicate key,
    plus false positives, which increase as the filter saturates from about ten million keys.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    word_index = F.pmod("_hash", F.lit(_WORDS))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _marks")
    )
    joined = hashed.withColumn("_word", word_index).join(
        F.broadcast(materialize(bloom_filter)), "_word", "left"
    )
    is_unique = F.expr(f"(({_BLOOM_MASK_SQL}) & ~coalesce(_marks, 0L)) != 0")
    unique_rows = joined.filter(is_unique)
    candidates = joined.filter(~is_unique)
    return unique_rows.select(rows.columns), candidates.select(rows.columns)
