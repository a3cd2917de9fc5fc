"""Exact deduplication by progressive refinement, using only built-in functions.

Documents are grouped by length. Groups with multiple documents are split by a prefix hash, and
the full text is hashed only for documents that still collide. Text is never shuffled: the second
scan filters for the candidates within their input partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from countersign.llm.corpus import apply_dedup_decisions
from countersign.operators.joins import join_summary, prefilter
from countersign.sources.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalized(text: Column | str) -> Column:
    """Normalize text for comparison: collapse ASCII whitespace runs and treat null as empty."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_SPACE, " ")


def text_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of the normalized text."""
    return sha2(normalized(text), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_length: int = 256, **extra_columns: Column
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    ``keep_id`` is the smallest id in the duplicate group, with null ids ranked last.
    ``extra_columns`` are additional output columns computed from ``text``. Null and empty texts
    form one group, and texts of any length are compared in full. Rows with the same id and equal
    text count as one document. Other columns are ignored; empty input gives empty output.
    """
    docs = docs.select("doc_id", "text")
    extra_exprs = [column.alias(name) for name, column in extra_columns.items()]
    text = col("normalized")
    blocking_keys = {
        "length": length(text),
        "prefix": xxhash64(substring(text, 1, prefix_length)),
    }

    def compute_signatures(df: DataFrame) -> DataFrame:
        normalized_text = normalized("text").alias("normalized")
        return df.select("doc_id", normalized_text, *extra_exprs).withColumns(
            blocking_keys
        )

    signatures = materialize(compute_signatures(docs).drop("normalized"))
    same_length = join_summary(
        signatures, _find_duplicate_keys(signatures, ["length"]), ["length"], "semi"
    )
    duplicate_keys = materialize(_find_duplicate_keys(same_length, list(blocking_keys)))
    unique_docs = join_summary(signatures, duplicate_keys, list(blocking_keys), "anti")
    candidates = join_summary(signatures, duplicate_keys, list(blocking_keys), "semi")

    rescanned = compute_signatures(prefilter(docs, candidates, "doc_id"))
    hashed = rescanned.withColumn("digest", unhex(sha2(text, 256))).drop("normalized")
    candidate_digests = materialize(
        join_summary(hashed, duplicate_keys, list(blocking_keys), "semi").distinct()
    )
    groups = candidate_digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique_docs.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    grouped = join_summary(candidate_digests, groups, ["digest"], "inner").drop(
        "digest"
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return grouped.unionByName(singletons).select(
        "doc_id", "keep_id", "group_size", is_kept, *extra_columns
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id for each text, preserving all columns.

    See ``apply_dedup_decisions`` for id edge cases.
    """
    return apply_dedup_decisions(docs, find_exact_duplicates(docs))


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
