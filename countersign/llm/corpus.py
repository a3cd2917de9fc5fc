"""Read corpus tables, assign folds, sample documents and apply deduplication decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from countersign.operators.joins import prefilter
from countersign.sources.folders import escape_glob
from countersign.sources.scratch import materialize

_HASH_BUCKETS = 1 << 62


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` documents, sampled uniformly by id hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts
    resolve to 1. The ids are sampled first and broadcast, so the corpus is scanned but never
    shuffled. Rows are deduplicated by id.
    """
    valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    doc_labels = materialize(
        matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    # Downsample first, otherwise every partition would send max_rows rows to the global limit.
    fraction = min(1.0, (2 * max_rows + 100) / max(doc_labels.count(), 1))
    id_hash = pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS))
    sampled = (
        doc_labels.filter(id_hash < int(fraction * _HASH_BUCKETS))
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` has ``kept`` set to false, preserving all columns of ``docs``.

    Rows are also deduplicated by id and text. Decisions cannot identify rows with a null id, so
    they do not apply to them. Distinct texts that share an id are all retained if any is kept.

    A Bloom filter selects the rejected and duplicate ids. All other rows pass straight from the
    scan to the output, so their texts are never shuffled.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(bool_or("kept").alias("kept"))
    rejected_ids = materialize(decisions_by_id.filter("NOT kept").select("doc_id"))
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    flagged_ids = rejected_ids.union(duplicate_ids)
    rows = docs.select("doc_id", struct("*").alias("row"))
    candidates, passthrough = (
        prefilter(rows, flagged_ids, "doc_id", how).select("row.*")
        for how in ("semi", "anti")
    )
    deduped = candidates.join(rejected_ids, "doc_id", "anti").dropDuplicates(
        ["doc_id", "text"]
    )
    return passthrough.union(deduped.to(docs.schema))
