"""A counting Bloom filter built from Spark SQL functions that separates unique keys from possible duplicates.

The filter is blocked: a key hashes to one block, and to one counter in each of its three sectors. A block's
15 four-bit counters fit in a long, so Spark's partial ``sum`` aggregation builds and merges the filter.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from shapescan.plans.settings import get_broadcast_bytes
from shapescan.plans.staging import stage

_SECTORS, _SECTOR_SIZE, _COUNTER_BITS = 3, 5, 4
_COUNTER_MAX = (1 << _COUNTER_BITS) - 1
_SECTOR_ONES = [
    sum(
        1 << _COUNTER_BITS * (sector * _SECTOR_SIZE + counter)
        for counter in range(_SECTOR_SIZE)
    )
    for sector in range(_SECTORS)
]
_WORD_BYTES = 24


def split_duplicate_candidates(
    df: DataFrame, key: Column, n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique ``key`` and duplicate candidates, without shuffling it.

    The first pass builds a filter with one block for each of about ``n_rows`` keys; tasks shuffle only
    the blocks they updated. The second pass probes the filter. Every row with a duplicate key is a
    candidate, and the false positive rate is about 2%. The broadcast never exceeds the session's limit:
    if there are too many duplicates to fit, the false positive rate rises instead.
    """
    n_words = max(1, get_broadcast_bytes(df.sparkSession) // _WORD_BYTES)
    block_idx = pmod(col("_hash"), lit(max(1, n_rows)))
    hashed = df.withColumn("_hash", xxhash64(key)).withColumns(
        {"_block": block_idx, "_ones": _counter_increments(col("_hash"))}
    )

    blocks = hashed.groupBy("_block").agg(
        try_sum("_ones").alias("_counters"), count("*").alias("_n")
    )
    block_masks = blocks.select(
        "_block", _repeated_counter_mask(col("_counters"), col("_n")).alias("_ones")
    )
    may_have_duplicates = reduce(
        operator.and_,
        (col("_ones").bitwiseAND(sector_mask) != 0 for sector_mask in _SECTOR_ONES),
    )
    duplicate_filter = stage(
        _fold(block_masks.filter(may_have_duplicates), n_words)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_twice"))
    )

    probed = _fold(hashed, n_words).join(
        broadcast(duplicate_filter.frame), "_word", "left"
    )
    is_candidate = col("_twice").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
    return probed.filter(~is_candidate).select(*df.columns), probed.filter(
        is_candidate
    ).select(*df.columns)


def _counter_increments(key_hash: Column) -> Column:
    """Return a block with the key's counters set to one and all others set to zero."""
    offsets = (
        pmod(xxhash64(key_hash, lit(sector)), lit(_SECTOR_SIZE))
        for sector in range(_SECTORS)
    )
    counters = (offset + sector * _SECTOR_SIZE for sector, offset in enumerate(offsets))
    return reduce(
        operator.add,
        (
            _shift_left(lit(1).cast("long"), counter * _COUNTER_BITS)
            for counter in counters
        ),
    )


def _repeated_counter_mask(counters: Column, n_keys: Column) -> Column:
    """Return a bitmask of the counters that reached two, or of all counters if any may have overflowed."""
    high_bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        (shiftright(counters, bit) for bit in range(1, _COUNTER_BITS)),
    )
    return when(
        n_keys <= _COUNTER_MAX, high_bits.bitwiseAND(sum(_SECTOR_ONES))
    ).otherwise(sum(_SECTOR_ONES))


def _fold(blocks: DataFrame, n_words: int) -> DataFrame:
    """Interleave four blocks per word, as each counter is now one bit. Word indices wrap modulo ``n_words``."""
    word_idx = shiftright("_block", 2) % n_words
    return blocks.withColumns(
        {
            "_word": word_idx,
            "_bits": _shift_left(col("_ones"), col("_block") % _COUNTER_BITS),
        }
    )


def _shift_left(value: Column, n_bits: Column) -> Column:
    return call_function("shiftleft", value, n_bits.cast("int"))
