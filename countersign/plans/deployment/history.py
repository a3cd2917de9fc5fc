"""Analysis of past deployment requests and their outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    lower,
    struct,
    transform,
)

from countersign.functions.labels import first_matching_label
from countersign.operators.changes import union_all
from countersign.operators.joins import join_summary
from countersign.operators.ordered import reverse_running_min, with_window_aggregates
from countersign.plans.deployment.control import NO_VERSION, START_CURSOR
from countersign.plans.deployment.manifest import (
    filter_runnable_files,
    filter_versioned_files,
)
from countersign.plans.deployment.planning import TARGET_VERSION_KEY, FileOrder
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize


def version_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each past request with the previous version, flagging changed and resumed versions.

    Each target's requests are already stored in an ordered array, so no shuffle is needed.
    """
    valid_requests = F.filter(
        "past_requests", lambda request: request["version_no"].isNotNull()
    )
    histories = Inputs(spark, source).targets.select(
        "target_id", valid_requests.alias("requests")
    )
    histories = histories.withColumn(
        "versions", transform("requests.version_no", lower)
    )

    def build_transition(request: Column, index: Column) -> Column:
        version = lower(request["version_no"])
        previous_version = coalesce(
            get("requests", index - 1)["version_no"], lit(NO_VERSION)
        )
        changed = version != lower(previous_version)
        return struct(
            (index + 1).alias("request_no"),
            request["requested_at"].alias("requested_at"),
            request["version_no"].alias("version_no"),
            previous_version.alias("previous_version"),
            changed.alias("changed"),
            (changed & (array_position("versions", version) <= index)).alias("resumed"),
        )

    return histories.select(
        "target_id", inline(transform("requests", build_transition))
    )


def missing_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Find each target's requested versions, past or upcoming, that have no valid folder."""
    tables = Inputs(spark, source)
    upcoming = tables.targets.selectExpr(
        "target_id", "requested_version AS asked", "true AS next"
    )
    past = tables.targets.selectExpr(
        "target_id", "explode(past_requests.version_no)", "false"
    )
    requests = (
        upcoming.union(past)
        .dropna(subset=["asked"])
        .groupBy("target_id", lower("asked").alias("version_no"))
        .agg(count("*").alias("request_count"), bool_or("next").alias("is_next"))
    )
    available = (
        filter_versioned_files(tables.release_files)
        .select(TARGET_VERSION_KEY)
        .distinct()
    )
    return requests.join(available, TARGET_VERSION_KEY, "anti")


def deploy_history_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all past requests to find late-arriving files that were skipped.

    Cursors are monotonic, so a file's outcome is determined by the first request that sees it. The
    cursor at that point is the maximum prefix seen by earlier requests. Both can be computed
    without iterating over runs.
    """
    tables = Inputs(spark, source)
    files = materialize(_with_first_seen_at(tables.release_files, tables.targets))

    # One row per request that saw a new file, so a target's request count bounds the partition size.
    window = Window.partitionBy(TARGET_VERSION_KEY).orderBy("seen_at")
    previous_max_rank = F.max(F.max("rank")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    request_key = [*TARGET_VERSION_KEY, "seen_at"]
    cursors = (
        files.dropna(subset=["seen_at"])
        .groupBy(request_key)
        .agg(greatest(previous_max_rank, lit(START_CURSOR)).alias("cursor"))
    )
    outcome = first_matching_label(
        {"waiting": col("seen_at").isNull(), "applied": col("rank") > col("cursor")},
        otherwise="skipped",
    )
    files_with_cursor = join_summary(files, cursors, request_key)
    return files_with_cursor.select(
        "file_id", "target_id", outcome.alias("outcome"), "seen_at"
    )


def _with_first_seen_at(release_files: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``seen_at``: the time of the first request for a file's version at or after its arrival.

    Files and requests are unioned into one timeline to avoid joining each file to every request.
    """
    arrivals = filter_runnable_files(release_files).select(
        *TARGET_VERSION_KEY,
        col("arrived_at").alias("moment"),
        "file_id",
        FileOrder.TEXT.rank(col("prefix")).alias("rank"),
    )
    requests = (
        targets.select("target_id", inline("past_requests"))
        .dropna()
        .withColumns({"version_no": lower("version_no"), "moment": col("requested_at")})
    )
    timeline = with_window_aggregates(
        union_all([arrivals, requests]),
        TARGET_VERSION_KEY,
        ["moment", asc_nulls_last("file_id")],
        seen_at=reverse_running_min(col("requested_at")),
    )
    return timeline.dropna(subset=["file_id"]).drop("moment", "requested_at")
