"""Rank rows by id within each group, using bitmaps instead of sorting the rows.

A group's ids are the set bits of a bitmap. Only non-empty 64-bit words are stored, and they are
merged across tasks with bitwise OR. A two-level rank directory (Jacobson, 1989) counts the rows
before each container of words and before each word within its container. An id's rank is the sum
of these two offsets and the number of set bits below it in its word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from countersign.operators.joins import join_summary
from countersign.operators.ordered import (
    with_row_numbers,
    running_total,
    with_window_aggregates,
)
from countersign.sources.scratch import materialize

_WORD_BITS = 6
_CONTAINER_BITS = 10


def rank_by_id(df: DataFrame, tiebreaker: str) -> DataFrame:
    """Add the 0-based ``position`` by ``doc_id`` in each ``group``, and the group size (``width``).

    Null ids sort first. A bitmap cannot distinguish duplicate ids, so rows in a word that contains
    any are numbered by sorting on id and ``tiebreaker``. ``df`` is scanned more than once.
    """
    df = df.withColumn("word", shiftright(col("doc_id").cast("bigint"), _WORD_BITS))
    directory = materialize(build_rank_directory(df))
    joined = join_summary(df, directory, ["group", "word"], "inner")
    lower_bits = col("bits").bitwiseAND(bitwise_not(_shift_to_id_bit(-1)))
    ranked = joined.filter(col("surplus") == 0).withColumn(
        "in_word", bit_count(lower_bits) + 1
    )
    if not directory.filter(col("surplus") > 0).isEmpty():
        # A unique final sort key lets identical rows be split across tasks.
        tied = joined.filter(col("surplus") > 0).withColumn(
            "copy", monotonically_increasing_id()
        )
        sort_keys = ["doc_id", tiebreaker, "copy"]
        numbered = with_row_numbers(
            materialize(tied), sort_keys, "in_word", ["group", "word"]
        )
        ranked = ranked.unionByName(numbered.drop("copy"))
    position = (col("before") + col("in_word") - 1).alias("position")
    return ranked.select(*df.drop("word").columns, position, "width")


def build_rank_directory(df: DataFrame) -> DataFrame:
    """Build the rank directory, with one row per ``group`` and ``word``.

    ``bits`` is the word's bitmap, ``surplus`` its row count minus its set bit count, ``before``
    the number of preceding rows in the group, and ``width`` the group size.
    """
    bits = zeroifnull(bit_or(_shift_to_id_bit(1)))
    words = materialize(
        df.groupBy("group", "word")
        .agg(bits.alias("bits"), (count("*") - bit_count(bits)).alias("surplus"))
        .withColumn("container", shiftright("word", _CONTAINER_BITS))
    )
    rows_in_word = bit_count("bits") + col("surplus")
    container_size = col("size")
    containers = with_window_aggregates(
        words.groupBy("group", "container").agg(F.sum(rows_in_word).alias("size")),
        ["group"],
        ["container"],
        up_to=running_total(container_size),
        onward=running_total(container_size, backwards=True),
    )
    word_offset = (
        F.sum(rows_in_word).over(
            Window.partitionBy("group", "container").orderBy("word")
        )
        - rows_in_word
    )
    joined = join_summary(
        words.withColumn("inner", word_offset), containers, ["group", "container"]
    )
    container_offset = col("up_to") - container_size
    return joined.select(
        *words.drop("container").columns,
        (container_offset + col("inner")).alias("before"),
        (container_offset + col("onward")).alias("width"),
    )


def _shift_to_id_bit(pattern: int) -> Column:
    """Left-shift a 64-bit pattern by the id's bit offset within its word."""
    bit_offset = col("doc_id").bitwiseAND((1 << _WORD_BITS) - 1).cast("int")
    return call_function("shiftleft", lit(pattern).cast("bigint"), bit_offset)
