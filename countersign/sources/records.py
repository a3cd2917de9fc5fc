"""Read data files, optionally flagging corrupt records for quarantine instead of failing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline_outer,
    is_valid_utf8,
    json_array_length,
    length,
    lit,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from countersign.functions.labels import is_true

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

_CORRUPT_RECORD_COLUMN = "_corrupt_line"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its reader ``options``. A corrupt record fails the read."""

    name: str
    struct: StructType
    options: Mapping[str, str] = field(default_factory=dict)

    def prepare(self, reader: Reader) -> Reader:
        """Configure a batch or streaming reader for this format."""
        reader = reader.format(self.name).schema(self.struct).option("mode", "FAILFAST")
        return reader.options(**self.options)

    def finish(self, df: DataFrame) -> DataFrame:
        """Convert the reader's output to the declared columns, preserving any other columns."""
        return df


class PermissiveFormat(FileFormat):
    """A format that adds ``parsable`` and ``raw_line`` columns and nulls corrupt records' fields.

    Every JSON line produces a row, even if blank, and must hold exactly one object. Other formats
    keep the raw text of corrupt records only, so a valid row's ``raw_line`` is its values as JSON.
    """

    def prepare(self, reader: Reader) -> Reader:
        if self._is_json_lines():
            return (
                reader.format("text").schema("raw_line string").options(**self.options)
            )
        return (
            reader.format(self.name)
            .schema(self._widened())
            .options(**self._capturing())
        )

    def finish(self, df: DataFrame) -> DataFrame:
        raw_line = col("raw_line")
        columns = self.struct.names
        if self._is_json_lines():
            record = from_json(raw_line, self._widened(), self._capturing())
            df = df.select(inline_outer(array(record)), "*")
            # from_json stops after the first object and silently drops any trailing content.
            object_count = json_array_length(concat(lit("["), raw_line, lit("]")))
            is_valid = (object_count == 1) & is_valid_utf8(raw_line)
        else:
            df = df.withColumn(
                "raw_line",
                coalesce(_CORRUPT_RECORD_COLUMN, to_json(F.struct(*columns))),
            )
            # Force a read of every column: Spark does not detect parse errors in pruned columns.
            is_valid = length(raw_line) >= 0
        flagged_df = df.withColumn(
            "parsable", is_true(col(_CORRUPT_RECORD_COLUMN).isNull() & is_valid)
        )
        values = {name: when(col("parsable"), col(name)) for name in columns}
        return flagged_df.withColumns(values).drop(_CORRUPT_RECORD_COLUMN)

    def _is_json_lines(self) -> bool:
        incompatible_options = {"multiline", "encoding", "charset"}
        return self.name == "json" and incompatible_options.isdisjoint(
            map(str.lower, self.options)
        )

    def _widened(self) -> StructType:
        return StructType(list(self.struct)).add(_CORRUPT_RECORD_COLUMN, "string")

    def _capturing(self) -> dict[str, str]:
        return {**self.options, **_PERMISSIVE_OPTIONS}
