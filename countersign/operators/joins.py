"""Efficient joins for skewed keys and wide tables.

Spark splits a skewed partition only if both sides of the join come directly from a shuffle, and in
a left join only on the left side. Two common join patterns miss those conditions when written
naively.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    from_json,
    getbit,
    lit,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
_FILTER_WORDS = 1 << 20
# Offsets into a key's hash from which its bit positions within the word are read.
_BIT_FIELDS = (32, 40, 48, 56)
# Number of 64-bit words in a bitmap inlined in the query plan.
_INLINE_FILTER_WORDS = 1 << 12


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a summary grouped by ``keys``. Null keys match, as they do in ``groupBy``.

    A plain join would reuse the summary's aggregation shuffle and send all rows of a skewed key to
    one task. The null-safe comparison is partitioned differently, which forces a separate shuffle.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(summary_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def pad_children(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Add a null-padded row for each unmatched parent. ``key`` must be unique in ``parent_df``.

    An inner join to the result is equivalent to a left join to ``child_df``, but lets Spark split
    the skewed partition of a parent with a large share of the children.
    """
    unmatched_df = parent_df.select(key).join(
        child_df.select(key).distinct(), key, "anti"
    )
    return child_df.unionByName(unmatched_df, allowMissingColumns=True)


def prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df`` before any shuffle, keeping all matches.

    Uses a fixed-size blocked Bloom filter, so an exact join must follow. The false positive rate is
    3% at eight million keys and nearly 100% at a hundred million. The key must have the same type
    on both sides, and null keys match. ``how="anti"`` returns the dropped rows instead.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    word_index = key_hash.bitwiseAND(_FILTER_WORDS - 1)
    bit_positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELDS
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    all_bits_set = col("_bits").bitwiseAND(mask) == mask
    return df.join(
        broadcast(bloom_df), (word_index == col("_word")) & all_bits_set, how
    )


def might_contain(keys_df: DataFrame, key: str) -> Column:
    """Build an approximate membership predicate that is true for every ``key`` in ``keys_df``.

    The fixed-size bitmap is inlined in the query plan, so unlike a join it allows file pruning.
    False positives are rare as long as the key set is small, but an exact join must follow.
    """
    key_hash = xxhash64(key)
    word_index = key_hash.bitwiseAND(_INLINE_FILTER_WORDS - 1).cast("int")
    bit_position = shiftright(key_hash, _BIT_FIELDS[0]).bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    words = dict(
        keys_df.select(key).distinct().groupBy(word_index).agg(bit_or(mask)).collect()
    )
    bitmap = json.dumps([words.get(index, 0) for index in range(_INLINE_FILTER_WORDS)])
    return (
        getbit(from_json(lit(bitmap), "array<bigint>")[word_index], bit_position) == 1
    )
