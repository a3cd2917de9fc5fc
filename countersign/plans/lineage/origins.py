"""Lineage chains of RAI and RM items that were raised from one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from countersign.functions.labels import first_matching_label
from countersign.operators.graphs import find_chain_ends
from countersign.plans.reports.tasks import ORIGIN_KINDS
from countersign.sources.inputs import Inputs, Source


def origin_chain_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each raised item's origin chain to its root record.

    ``outcome`` is ``"broken"`` if the chain ends at a missing item or an incomplete reference,
    ``"cycle"`` if it never terminates, and ``"resolved"`` otherwise.
    """
    items = Inputs(spark, source).raised_items.withColumn(
        "node", struct("kind", "item_id")
    )
    ref_type = col("ref_type")
    origin_kind = first_matching_label(
        {kind: ref_type == tag for tag, kind in ORIGIN_KINDS.items()}
    )
    origin_key = struct(origin_kind.alias("kind"), col("ref_id").alias("item_id"))
    edges = items.join(
        items.selectExpr("node AS next"), origin_key == col("next"), "left"
    )

    roots = items.selectExpr(
        "node AS end", "ref_type AS root_type", "ref_id AS root_id"
    )
    is_resolved = col("root_id").isNotNull() & ~col("root_type").isin(*ORIGIN_KINDS)
    outcome = first_matching_label(
        {"cycle": col("end").isNull(), "resolved": is_resolved}, "broken"
    )
    items_with_roots = find_chain_ends(edges.select("node", "next")).join(
        roots, "end", "left"
    )
    return items_with_roots.select(
        "node.*",
        outcome.alias("outcome"),
        col("hops").cast("int"),
        "root_type",
        "root_id",
    )
