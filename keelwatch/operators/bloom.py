"""A Bloom filter made of built-in functions, to thin out the large side of a join where it lies.

All bits of a key fall in one 64-bit word (Putze, Sanders and Singler, 2007). The filter is then an
ordinary table of its non-empty words: an aggregation builds it, and a broadcast join probes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 4

_WORD_INDEX_SQL = f"shiftrightunsigned(_hash, {64 - _WORD_INDEX_BITS})"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, CAST(shiftright(_hash, {6 * n}) & 63 AS INT))"
    for n in range(_BITS_PER_KEY)
)


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows that agree with one of `keys` in its columns, and few others, without a shuffle.

    The columns must have the same types on both sides. However many keys there are, the broadcast
    has at most 2**20 rows of two numbers. About one other row in 200 passes at four million keys,
    and one in five at sixteen million.
    """
    return _probe(rows, keys, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that `probably_among` leaves out."""
    return _probe(rows, keys, "left_anti")


def _probe(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # The constant keeps this hash apart from the one that buckets the stored tables.
    hashed = F.xxhash64(F.lit("bloom"), *keys.columns).alias("_hash")
    words = keys.select(hashed).groupBy(F.expr(f"{_WORD_INDEX_SQL} AS _word"))
    bloom = F.broadcast(words.agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")))
    passes = F.expr(f"{_WORD_INDEX_SQL} = _word AND ({_BIT_MASK_SQL}) & ~_bits = 0")
    return rows.select("*", hashed).join(bloom, passes, how).drop("_hash")
