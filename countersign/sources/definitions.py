"""Stored table metadata. Each write saves a JSON copy alongside its data files."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql.types import StructType

from countersign.operators.keys import KeySequence
from countersign.schemas import Field, TableSchema
from countersign.sources.layouts import LAYOUTS, Layout


@dataclass(frozen=True)
class TableDefinition:
    """A table's ``constraints`` (enforced on every write), file ``layout`` and key ``sequence``."""

    constraints: TableSchema | None = None
    layout: Layout = Layout()
    sequence: KeySequence | None = None

    def to_json(self) -> dict:
        return {
            "constraints": self.constraints and _constraints_to_json(self.constraints),
            "layout": [type(self.layout).__name__, asdict(self.layout)],
            "sequence": self.sequence and asdict(self.sequence),
        }

    @classmethod
    def from_json(cls, data: dict) -> TableDefinition:
        layout_type, layout_options = data["layout"]
        return cls(
            data["constraints"] and _constraints_from_json(data["constraints"]),
            LAYOUTS[layout_type](**layout_options),
            data["sequence"] and KeySequence(**data["sequence"]),
        )


def _constraints_to_json(schema: TableSchema) -> dict:
    return {
        "name": schema.name,
        "key": schema.key,
        "columns": schema.struct.jsonValue(),
        "required": [field.name for field in schema.fields if field.required],
        "limits": {
            f.name: f.max_length for f in schema.fields if f.max_length is not None
        },
    }


def _constraints_from_json(data: dict) -> TableSchema:
    fields = (
        Field(
            f.name, f.dataType, f.name in data["required"], data["limits"].get(f.name)
        )
        for f in StructType.fromJson(data["columns"])
    )
    return TableSchema(data["name"], tuple(data["key"]), tuple(fields))
