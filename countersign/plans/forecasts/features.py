"""Review features shared by several scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from countersign.operators.changes import union_all
from countersign.sources.inputs import Inputs

LINK_COUNT_COLUMNS = ["associations", "platform_links", "child_links"]


def with_link_counts(reviews: DataFrame, tables: Inputs) -> DataFrame:
    """Add each review's link counts, including inactive links, as ``LINK_COUNT_COLUMNS``."""
    links = union_all(
        getattr(tables, name).select("dsr_id", lit(1).alias(name))
        for name in LINK_COUNT_COLUMNS
    )
    counts = links.groupBy("dsr_id").agg(
        *(count(name).alias(name) for name in LINK_COUNT_COLUMNS)
    )
    return reviews.join(counts, "dsr_id", "left").fillna(0, LINK_COUNT_COLUMNS)
