"""Array expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside a lambda, Spark would otherwise re-evaluate it at every reference.
    """
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate of integers: n values give n + 1 results, starting with 0.

    Appending copies the array, so results are accumulated in blocks.
    """

    def step(acc: Column, x: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), x))

    def scan(items: Column) -> Column:
        def scan_block(acc: Column, start: Column) -> Column:
            block = aggregate(
                F.slice(items, start + 1, _BLOCK_SIZE), F.slice(acc, -1, 1), step
            )
            return concat(acc, F.slice(block, 2, _BLOCK_SIZE))

        block_starts = sequence(lit(0), size(items), lit(_BLOCK_SIZE))
        return aggregate(block_starts, array(lit(0)), scan_block)

    return let(values, scan)
