"""Read the input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from countersign import schemas
from countersign.schemas import TableSchema
from countersign.sources.folders import UNLIMITED_FILE_AGE, canonical_path, escape_glob
from countersign.sources.views import View


@dataclass(frozen=True)
class TableSubset:
    """The inventory or codes table filtered to one ``kind``, with aliased columns."""

    table: str
    kind: str
    columns: tuple[str, ...]

    def of(self, tables: Inputs) -> DataFrame:
        return (
            tables[self.table]
            .filter(col("kind") == self.kind)
            .selectExpr(*self.columns)
        )

    def subquery(self, relation: str) -> str:
        return f"(SELECT {', '.join(self.columns)} FROM {relation} WHERE kind = '{self.kind}')"


# The subsets that views read.
TABLE_SUBSETS = {
    "models": TableSubset(
        "inventory", "model", ("item_id AS model_id", "item_name AS model_name")
    ),
    "submissions": TableSubset(
        "inventory",
        "submission",
        ("item_id AS submission_id", "model_id", "submission_status"),
    ),
    "implementations": TableSubset(
        "inventory",
        "implementation",
        (
            "item_id AS fact_impl_sys_id",
            "sys_id",
            "ait",
            "item_name AS non_ait_platform",
            "pre_dsr",
        ),
    ),
    "statuses": TableSubset(
        "codes", "dsr_status", ("code_id AS dsr_status_id", "code_name AS dsr_status")
    ),
    "systems": TableSubset(
        "codes", "system", ("code_id AS sys_id", "code_name AS system_name")
    ),
    "task_types": TableSubset(
        "codes",
        "task_type",
        (
            "code_id AS task_type_id",
            "tool_type",
            "workflow_type",
            "workflow_name",
            "code_name AS task_type_name",
            "task_recipient",
            "timeline_days",
            "task_type_desc",
            "is_computed",
        ),
    ),
}

# Schemas of the input tables that jobs store a copy of.
SCHEMAS = {
    "reviews": schemas.REVIEWS,
    "associations": schemas.ASSOCIATIONS,
    "platform_links": schemas.PLATFORM_LINKS,
    "child_links": schemas.CHILD_LINKS,
    "tasks": schemas.TASKS,
    "assignments": schemas.ASSIGNMENTS,
    "users": schemas.USERS,
    "inventory": schemas.INVENTORY,
    "codes": schemas.CODES,
    "statuses": schemas.STATUSES,
    "task_types": schemas.TASK_TYPES,
    "implementations": schemas.IMPLEMENTATIONS,
    "submissions": schemas.SUBMISSIONS,
}


class Inputs:
    """The input tables in a folder, each a Parquet file or folder named ``<name>.parquet``.

    A DataFrame can override any table, as in ``Inputs(spark, folder, reviews=df)``.
    Tables are loaded lazily, so a job needs only those that it reads. The inventory and codes
    tables hold several kinds of records; each kind is exposed as a separate table.
    """

    def __init__(
        self, spark: SparkSession, source: Source | None = None, **overrides: DataFrame
    ):
        known = [
            name
            for name, value in vars(Inputs).items()
            if isinstance(value, cached_property)
        ]
        if unknown := sorted(set(overrides) - set(known)):
            raise ValueError(f"Unknown input tables {unknown}; choose from {known}.")
        if isinstance(source, Inputs):
            source, overrides = source._folder, source._given | overrides
        self.spark = spark
        self._folder = source
        self._given = overrides
        vars(self).update(overrides)

    def replace(self, **overrides: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self, **overrides)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def read(self, view: View) -> DataFrame:
        """Return the DataFrame for a view over these tables."""
        return view.over(self.spark, self.__getitem__)

    def is_given(self, name: str) -> bool:
        """Return whether a table is overridden with a DataFrame."""
        return name in self._given

    def held_in(self, name: str) -> str | None:
        """Return the base table name for a table or subset, or None if either is overridden."""
        base_table = TABLE_SUBSETS[name].table if name in TABLE_SUBSETS else name
        return None if self.is_given(name) or self.is_given(base_table) else base_table

    def origin(self) -> str | None:
        """Return the input folder's canonical path, or None if unset or any table is overridden."""
        if self._folder is None or self._given:
            return None
        return canonical_path(self.spark, self._folder)

    def location(self, schema: TableSchema) -> str:
        """Return the glob pattern for a table's files in the input folder."""
        return self._path(f"{schema.name}.parquet")

    def scan(self, schema: TableSchema) -> DataFrame:
        """Read a table from the input folder."""
        return self.spark.read.schema(schema.struct).parquet(self.location(schema))

    def stream(self, schema: TableSchema, batch_bytes: int) -> DataFrame:
        """Stream a table's files as they arrive, in micro-batches of about ``batch_bytes``."""
        reader = self.spark.readStream.schema(schema.struct)
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        # A streaming path must be a folder or a glob; the braces let it match a single file too.
        return reader.parquet(self._path(f"{{{schema.name}.parquet}}"))

    @cached_property
    def reviews(self) -> DataFrame:
        return self.scan(schemas.REVIEWS)

    @cached_property
    def associations(self) -> DataFrame:
        return self.scan(schemas.ASSOCIATIONS)

    @cached_property
    def platform_links(self) -> DataFrame:
        return self.scan(schemas.PLATFORM_LINKS)

    @cached_property
    def child_links(self) -> DataFrame:
        return self.scan(schemas.CHILD_LINKS)

    @cached_property
    def tasks(self) -> DataFrame:
        return self.scan(schemas.TASKS)

    @cached_property
    def assignments(self) -> DataFrame:
        return self.scan(schemas.ASSIGNMENTS)

    @cached_property
    def users(self) -> DataFrame:
        return self.scan(schemas.USERS)

    @cached_property
    def inbox(self) -> DataFrame:
        return self.scan(schemas.INBOX)

    @cached_property
    def release_files(self) -> DataFrame:
        return self.scan(schemas.RELEASE_FILES)

    @cached_property
    def targets(self) -> DataFrame:
        return self.scan(schemas.TARGETS)

    @cached_property
    def inventory(self) -> DataFrame:
        return self.scan(schemas.INVENTORY)

    @cached_property
    def codes(self) -> DataFrame:
        return self.scan(schemas.CODES)

    @cached_property
    def models(self) -> DataFrame:
        return TABLE_SUBSETS["models"].of(self)

    @cached_property
    def submissions(self) -> DataFrame:
        return TABLE_SUBSETS["submissions"].of(self)

    @cached_property
    def submission_models(self) -> DataFrame:
        """Additional models linked to a submission, zero or more per submission."""
        return self._items("oi").selectExpr("ref_id AS submission_id", "model_id")

    @cached_property
    def implementations(self) -> DataFrame:
        return TABLE_SUBSETS["implementations"].of(self)

    @cached_property
    def tools(self) -> DataFrame:
        return self._items("cus").selectExpr(
            "item_id AS cus_id", "item_name AS tool_name", "model_id"
        )

    @cached_property
    def tool_actions(self) -> DataFrame:
        return self._items("cus_rai").selectExpr(
            "item_id AS cus_rai_id", "ref_id AS cus_id"
        )

    @cached_property
    def raised_items(self) -> DataFrame:
        """RAI and RM items, each with the type and id of the record it was raised from."""
        return self._items("rai", "rm").select("kind", "item_id", "ref_type", "ref_id")

    @cached_property
    def statuses(self) -> DataFrame:
        return TABLE_SUBSETS["statuses"].of(self)

    @cached_property
    def systems(self) -> DataFrame:
        return TABLE_SUBSETS["systems"].of(self)

    @cached_property
    def task_types(self) -> DataFrame:
        return TABLE_SUBSETS["task_types"].of(self)

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise LookupError(f"These inputs have no folder to read {name} from.")
        return f"{escape_glob(self._folder)}/{name}"

    def _items(self, *kinds: str) -> DataFrame:
        return self.inventory.filter(col("kind").isin(*kinds))


def file_fingerprint() -> Column:
    """Return a hash of the path, size and modification time of each row's source file."""
    return xxhash64(
        *(f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time"))
    )


# A job's input: the path to the input folder, or a manually constructed Inputs.
Source = str | Inputs
