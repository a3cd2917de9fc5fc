"""The graph of active parent-child links between models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countersign.functions.reviews import is_active
from countersign.operators import graphs
from countersign.sources.inputs import Inputs, Source


def model_descendants(spark: SparkSession, source: Source) -> DataFrame:
    """Find each model's descendants at any depth, for change impact analysis."""
    pairs = graphs.find_reachable_pairs(
        build_model_edges(Inputs(spark, source).child_links)
    )
    return pairs.selectExpr("src AS ancestor_id", "dst AS descendant_id", "hops")


def model_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group linked models into connected components, each identified by its smallest model id."""
    components = graphs.connected_components(
        build_model_edges(Inputs(spark, source).child_links)
    )
    return components.selectExpr(
        "node AS model_id", "group_id AS family_id", "group_size AS family_size"
    )


def model_link_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of models with circular dependencies, which have no valid sign-off order."""
    groups = graphs.cycle_groups(build_model_edges(Inputs(spark, source).child_links))
    return groups.withColumnRenamed("node", "model_id")


def build_model_edges(child_links: DataFrame) -> DataFrame:
    """Return the distinct active parent-to-child edges, excluding self-loops."""
    return (
        child_links.filter(is_active())
        .selectExpr("ims_model_number_parent AS src", "ims_model_number_child AS dst")
        .filter(col("src") != col("dst"))
        .distinct()
    )
