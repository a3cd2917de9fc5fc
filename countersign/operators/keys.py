"""Gap-free surrogate keys, assigned by sort order instead of from a shared counter."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from countersign.operators.changes import append_rows
from countersign.operators.ordered import with_row_numbers
from countersign.schemas import WIDE_ID_TYPE

# Maximum absolute value of a sequence (18 digits).
SEQUENCE_LIMIT = 999_999_999_999_999_999


class SequenceExhausted(OverflowError):
    """Raised when a load needs keys outside the sequence's range."""


@dataclass(frozen=True)
class KeySequence:
    """Key sequence for ``column``, defined by ``start``, ``step`` and the ``last`` key used."""

    column: str
    start: int = 1
    step: int = 1
    last: int | None = None

    @property
    def next_key(self) -> int:
        return self.start if self.last is None else self.last + self.step

    def assign(self, df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        """Assign the next keys in the sequence using ``assign_keys``."""
        return assign_keys(df, self.column, order_by, self.next_key, self.step)

    def furthest(self, condition: Column) -> Column:
        """Aggregate rows matching ``condition`` to their maximum key (minimum if descending)."""
        return (F.max if self.step > 0 else F.min)(when(condition, col(self.column)))

    def after(self, key: int | Decimal | None) -> KeySequence:
        """Return a copy with ``key`` marked as used. The sequence never moves backwards."""
        used_keys = [int(value) for value in (self.last, key) if value is not None]
        return replace(
            self, last=max(used_keys, key=lambda value: value * self.step, default=None)
        )


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Prepend a column of keys ``start``, ``start + step``, ... ordered by ``order_by``.

    Raises ``SequenceExhausted`` eagerly, before the caller can write any rows, if the keys
    would be out of range.
    """
    if step == 0:
        raise ValueError("A sequence's step cannot be 0.")
    numbered_df = with_row_numbers(df, order_by, key_col)
    row_count = numbered_df.count()
    last = start + (row_count - 1) * step
    if row_count and max(abs(start), abs(last)) > SEQUENCE_LIMIT:
        raise SequenceExhausted(
            f"{key_col} would run from {start} to {last}: more than 18 digits."
        )
    key = lit(start) + (col(key_col) - 1) * step
    return numbered_df.select(key.cast(WIDE_ID_TYPE).alias(key_col), *df.columns)


def next_key(target_df: DataFrame, key_col: str) -> int:
    """Return the target's maximum key plus one, or 1 if the target is empty."""
    max_key = target_df.agg(F.max(key_col)).first()[0]
    return 1 if max_key is None else int(max_key) + 1


def append_with_identity(
    target_df: DataFrame,
    incoming_df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Append rows with keys that continue from the target's maximum, ordered by ``order_by``."""
    return append_rows(
        target_df,
        assign_keys(incoming_df, key_col, order_by, start=next_key(target_df, key_col)),
    )
