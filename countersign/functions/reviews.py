"""Business rules for the sign-off process. String comparisons are case and whitespace sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# Values of is_active on reviews and their links. Anything but ACTIVE is inactive, even 'Y'.
ACTIVE = "1"
INACTIVE = "0"

# Status values used by the reports: in-progress submission statuses, then review statuses.
IN_PROGRESS_STATUSES = ("Initial Assessment", "Model Development", "Model Validation")
AWAITING_ACKNOWLEDGEMENT = "Deployed - Pending MRM Review"
COMPLETE = "Complete"

# The generic_type of tasks that belong to a sign-off review.
SIGNOFF_TASK = "DSR"


def is_active() -> Column:
    """Check the ``is_active`` flag of a review or link."""
    return col("is_active") == ACTIVE


def is_signoff_task() -> Column:
    """Check whether a task's ``generic_id`` references a review."""
    return col("generic_type") == SIGNOFF_TASK


def is_open_task() -> Column:
    """Check whether a task has no end date."""
    return col("end_date").isNull()


def in_progress(submission_status: Column) -> Column:
    """Check whether a submission is still in progress."""
    return submission_status.isin(*IN_PROGRESS_STATUSES)


def is_complete(review_status: Column) -> Column:
    """Check whether a review has been approved and acknowledged."""
    return review_status == COMPLETE
