"""Schemas, keys and constraints for every table that the jobs read or maintain."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Input IDs are 64-bit integers, but the tables maintained by the jobs allow 24 digits.
WIDE_ID_TYPE = DecimalType(24, 0)


class ConstraintViolation(ValueError):
    """Raised when a write violates a key, not-null or length constraint."""


@dataclass(frozen=True)
class Field:
    """A column with the constraints that Parquet cannot enforce. Lengths are in code points."""

    name: str
    dtype: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSchema:
    """A table's name, unique key (empty if duplicates are allowed) and columns."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    def pick(self, *names: str) -> TableSchema:
        """Return a copy of the schema with only the named columns, in the given order."""
        by_name = {field.name: field for field in self.fields}
        return replace(self, fields=tuple(by_name[name] for name in names))

    def concerning(self, names: Collection[str] | None) -> TableSchema:
        """Return the constraints that updating these columns could violate, or all for None."""
        if names is None:
            return self
        key = () if set(names).isdisjoint(self.key) else self.key
        return replace(
            self.pick(*(name for name in self.columns if name in names)), key=key
        )

    def widened(self) -> TableSchema:
        """Return a copy of the schema with ID columns widened to 24-digit decimals."""
        fields = (
            replace(field, dtype=WIDE_ID_TYPE) if field.dtype == LongType() else field
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


def _id_field(name: str, required: bool = False) -> Field:
    return Field(name, LongType(), required)


def _text(name: str, max_length: int | None = None, required: bool = False) -> Field:
    return Field(name, StringType(), required, max_length)


def _timestamp_field(name: str, required: bool = False) -> Field:
    return Field(name, TimestampNTZType(), required)


def _array_field(name: str, *element_fields: Field) -> Field:
    return Field(name, ArrayType(TableSchema(name, (), element_fields).struct))


_AUDIT_FIELDS = (
    _timestamp_field("audit_created_date_time"),
    _id_field("audit_created_by"),
    _timestamp_field("updated_date_time"),
    _id_field("updated_by"),
)

# Input tables.

REVIEWS = TableSchema(
    "fact_dsr",
    key=("dsr_id",),
    fields=(
        _id_field("dsr_id", required=True),
        _id_field("model_id", required=True),
        _text("dsr_title", 500, required=True),
        _text("deployment_prior_to_approval", 1),
        _text("rationale", 1000),
        _text("mrm_acceptance_of_rationale", 1),
        _timestamp_field("impl_testing_due_date"),
        _timestamp_field("target_deployment_date"),
        _timestamp_field("actual_deployment_date"),
        _text("release_identifier", 50),
        _id_field("dsr_reviewer_id"),
        _text("source_type", 50),
        _id_field("source_id"),
        _text("dsr_status", 50),
        *_AUDIT_FIELDS,
        _timestamp_field("dsr_closure_date"),
        _text("is_active", 1, required=True),
        _id_field("dsr_submitter_id"),
        _id_field("dsr_status_id"),
        _text("dsr_approve_comments", 1000),
        _text("dsr_reject_comments", 1000),
        _text("acknowledgement_approve_comments", 1000),
        _timestamp_field("dsr_submission_date"),
        _id_field("dsr_acknowledge_by"),
        _timestamp_field("dsr_reviewer_approval_date"),
    ),
)

ASSOCIATIONS = TableSchema(
    "rel_dsr_association",
    key=("id",),
    fields=(
        _id_field("id", required=True),
        _id_field("dsr_id", required=True),
        _text("entity_type", 50),
        _id_field("entity_id"),
        _id_field("model_id"),
        _timestamp_field("association_date"),
        _text("entity_in_progress", 1),
        _text("is_active", 1, required=True),
    ),
)

PLATFORM_LINKS = TableSchema(
    "rel_dsr_platform",
    key=("id",),
    fields=(
        _id_field("id", required=True),
        _id_field("dsr_id", required=True),
        _id_field("platform_id"),
        _id_field("model_id"),
        _text("ait", 1, required=True),
        _text("platform", 100),
        _id_field("fact_sys_id"),
        _timestamp_field("association_date"),
        _text("is_active", 1, required=True),
        *_AUDIT_FIELDS,
    ),
)

CHILD_LINKS = TableSchema(
    "rel_dsr_ims_association",
    key=("dsr_ims_association_id",),
    fields=(
        _id_field("dsr_ims_association_id", required=True),
        _id_field("dsr_id", required=True),
        _id_field("ims_model_number_parent"),
        _id_field("ims_model_number_child"),
        _timestamp_field("association_date"),
        _text("is_active", 1, required=True),
        *_AUDIT_FIELDS,
    ),
)

TASKS = TableSchema(
    "fact_task",
    key=("task_id",),
    fields=(
        _id_field("task_id", required=True),
        _id_field("task_type_id"),
        _timestamp_field("start_date"),
        _timestamp_field("end_date"),
        _timestamp_field("due_date"),
        _id_field("generic_id"),
        _text("generic_type"),
        _id_field("tool_id"),
    ),
)

ASSIGNMENTS = TableSchema(
    "rel_task_user",
    key=(),
    fields=(
        _id_field("task_user_id", required=True),
        _id_field("task_id"),
        _id_field("user_id"),
        _text("status"),
        _text("role_type_code"),
        _text("task_user_status"),
    ),
)

USERS = TableSchema(
    "ref_user_base",
    key=(),
    fields=(
        _id_field("user_id", required=True),
        _text("full_name"),
        _text("display_name"),
        _text("last_name"),
        _text("first_name"),
    ),
)

INVENTORY = TableSchema(
    "inventory",
    key=("item_id", "kind"),
    fields=(
        _id_field("item_id", required=True),
        _text("kind", required=True),
        _text("item_name"),
        _id_field("model_id"),
        _text("submission_status"),
        _id_field("sys_id"),
        _text("ait", 1),
        _text("pre_dsr", 1),
        _id_field("ref_id"),
        _text("ref_type"),
    ),
)

CODES = TableSchema(
    "ref_codes",
    key=("code_id", "kind"),
    fields=(
        _id_field("code_id", required=True),
        _text("kind", required=True),
        _text("code_name"),
        _text("tool_type"),
        _text("workflow_type"),
        _text("workflow_name"),
        _text("task_recipient"),
        Field("timeline_days", IntegerType()),
        _text("task_type_desc"),
        _text("is_computed", 1),
    ),
)

# The review columns present in an incoming record, with their storage types.
REVIEW_RECORD = REVIEWS.widened().pick(
    "dsr_id",
    "model_id",
    "dsr_title",
    "rationale",
    "target_deployment_date",
    "updated_date_time",
    "is_active",
    "dsr_status_id",
)

INBOX = TableSchema(
    "dsr_inbox",
    key=(),
    fields=(
        _id_field("record_id", required=True),
        _timestamp_field("received_at", required=True),
        *(_text(name) for name in REVIEW_RECORD.columns),
    ),
)

# One row that a release file inserts into its target's user table.
BATCH_ROW = TableSchema(
    "batch_row",
    key=(),
    fields=(
        _text("first_name", 250, required=True),
        _text("last_name", 250, required=True),
        _text("email_id", 250, required=True),
    ),
)

# One row of a data file in a version folder, with its target and row number within that target.
FOLDER_ROW = TableSchema(
    "folder_row",
    key=(),
    fields=(
        _id_field("target_id", required=True),
        _id_field("file_id"),
        Field("row_no", IntegerType()),
        *BATCH_ROW.fields,
    ),
)

RELEASE_FILES = TableSchema(
    "release_files",
    key=("file_id",),
    fields=(
        _id_field("file_id", required=True),
        _id_field("target_id", required=True),
        _text("folder", required=True),
        _text("file_name", required=True),
        _timestamp_field("arrived_at", required=True),
        _array_field("batch_rows", *BATCH_ROW.fields),
        Field("output_lines", ArrayType(StringType())),
    ),
)

TARGETS = TableSchema(
    "deploy_targets",
    key=("target_id",),
    fields=(
        _id_field("target_id", required=True),
        _text("requested_version"),
        _text("previous_version"),
        _text("current_version"),
        _text("last_executed"),
        _text("created_text"),
        _text("last_message"),
        _id_field("last_identity"),
        _array_field("version_logs", _text("version_no"), _text("last_executed")),
        _array_field(
            "past_requests", _text("version_no"), _timestamp_field("requested_at")
        ),
    ),
)

INPUT_TABLES = (
    REVIEWS,
    ASSOCIATIONS,
    PLATFORM_LINKS,
    CHILD_LINKS,
    TASKS,
    ASSIGNMENTS,
    USERS,
    INVENTORY,
    CODES,
    INBOX,
    RELEASE_FILES,
    TARGETS,
)

# Tables installed by the sign-off release alongside the review and link tables.

STATUSES = TableSchema(
    "ref_dsr_status",
    key=("dsr_status_id",),
    fields=(
        _id_field("dsr_status_id", required=True),
        _text("dsr_status", 100, required=True),
        _text("is_active", 1, required=True),
        *_AUDIT_FIELDS,
    ),
)

TASK_TYPES = TableSchema(
    "ref_task_type",
    key=("task_type_id",),
    fields=(
        _id_field("task_type_id", required=True),
        _text("tool_type"),
        _text("workflow_type"),
        _text("workflow_name"),
        _text("task_type_name"),
        _text("task_recipient"),
        Field("timeline_days", IntegerType()),
        _text("task_type_desc"),
        _text("is_computed", 1),
    ),
)

IMPLEMENTATIONS = TableSchema(
    "fact_implementation_system",
    key=("fact_impl_sys_id",),
    fields=(
        _id_field("fact_impl_sys_id", required=True),
        _id_field("sys_id"),
        _text("ait", 1),
        _text("non_ait_platform"),
        _text("pre_dsr", 1),
    ),
)

SUBMISSIONS = TableSchema(
    "fact_submission",
    key=("submission_id",),
    fields=(
        _id_field("submission_id", required=True),
        _id_field("model_id"),
        _text("submission_status"),
    ),
)

# Tables maintained by deployments.

DEPLOY_STATE = replace(
    TARGETS.pick(
        "target_id",
        "previous_version",
        "current_version",
        "last_executed",
        "created_text",
        "last_message",
        "last_identity",
    ),
    name="deploy_state",
)

DEPLOY_LEDGER = TableSchema(
    "deploy_ledger",
    key=("target_id", "version_no"),
    fields=(
        _id_field("target_id", required=True),
        _text("version_no", required=True),
        _text("last_executed"),
    ),
)

TARGET_USERS = TableSchema(
    "target_users",
    key=("target_id", "user_id"),
    fields=(
        _id_field("target_id", required=True),
        _id_field("user_id", required=True),
        *BATCH_ROW.fields,
        _id_field("file_id", required=True),
    ),
)
