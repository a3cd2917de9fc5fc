"""Corpus-wide removal of exact and near-duplicate lines.

Lines are trimmed before comparison. Exact duplicates are collapsed first, so even a very common
line enters the join only once. An edit distance join matches the distinct lines, matches are
clustered into connected components, and each cluster keeps its first line in document and line
order.

The join shuffles compact sketches. Text is re-read only to verify candidate matches. Lines that
share a template are verified within their bucket and emit one edge each instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from countersign.llm.arrays import let
from countersign.llm.batches import (
    offsets,
    run_indices,
    sanitize_text,
    get_row_sizes,
    iter_slices,
)
from countersign.llm.cells import CellSearch
from countersign.llm.edit_join import SKETCH_COLUMNS, EditDistanceJoin
from countersign.llm.shipping import with_shipped_package
from countersign.operators.graphs import connected_components
from countersign.operators.joins import join_summary, prefilter
from countersign.sources.scratch import materialize

# The text hash distinguishes different documents that share an id.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINE_KEYS = [*_DOCUMENT_KEYS, "line"]
_SPLIT_SLICE_SIZE = 1 << 20
_BLOCK_LINES, _BLOCK_CHARACTERS = 1 << 10, 1 << 19
_WHITE_SPACE = " \t\r\v\f"


def remove_repeated_lines(
    docs: DataFrame, join: EditDistanceJoin = EditDistanceJoin()
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, the remaining ``text`` and ``removed`` per row.

    Each entry in ``removed`` has the zero-based ``line`` number, plus the ``keep_doc_id`` and
    ``keep_line`` of the canonical line, which identify its cluster. Lines are split on line feeds
    and may be any length. Blank lines are always kept, so null and empty texts are unchanged. Rows
    with a null id are also unchanged and never cause removals elsewhere. Duplicate rows count as
    one document and get the same result. Other columns are ignored. Empty input gives empty output.
    """
    docs = docs.select("doc_id", F.hash("text").alias("text_hash"), "text")
    docs_with_id = docs.dropna(subset=["doc_id"])
    lines = materialize(_sketch_lines(docs_with_id, join))
    first_occurrence = F.min(struct(*_LINE_KEYS)).alias("first")
    distinct = materialize(
        lines.groupBy("digest", "parity", "segments", "shifted")
        .agg(first_occurrence, count("*").alias("copies"))
        .withColumn("id", monotonically_increasing_id())
    )

    hot_keys = materialize(join.crowded_keys(distinct))
    candidate_pairs = materialize(join.candidates(distinct, hot_keys))
    paired_ids = candidate_pairs.select(explode(array("src", "dst")).alias("id"))
    assignments = (
        None
        if hot_keys.isEmpty()
        else materialize(join.crowd_visits(distinct, hot_keys))
    )
    candidate_ids = (
        paired_ids.union(assignments.select("id")) if assignments else paired_ids
    )
    candidate_lines = materialize(
        _with_text(distinct, candidate_ids.distinct(), docs_with_id)
    )
    pairs = candidate_pairs
    for side in ("src", "dst"):
        pairs = pairs.join(
            candidate_lines.selectExpr(f"id AS {side}", f"text AS {side}_text"), side
        )
    pairs = pairs.filter(join.distance("src_text", "dst_text") <= join.max_edits)
    edges = pairs.select("src", "dst")
    if assignments:
        edges = edges.union(_find_hot_bucket_edges(assignments, candidate_lines, join))
    clusters = connected_components(materialize(edges))

    clustered = materialize(
        candidate_lines.drop("text").join(clusters, col("id") == col("node"))
    )
    canonical = _select_canonical_lines(distinct, clustered)
    occurrences = join_summary(
        lines.select(*_LINE_KEYS, "digest"), canonical, ["digest"], "inner"
    )
    removal = struct(
        "line",
        col("keep.doc_id").alias("keep_doc_id"),
        col("keep.line").alias("keep_line"),
    )
    removals = (
        occurrences.filter(struct(*_LINE_KEYS) != col("keep"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(removal)).alias("removed"))
    )
    return docs.join(removals, _DOCUMENT_KEYS, "left").select(
        "doc_id",
        _remove_lines(col("text"), col("removed.line")).alias("text"),
        coalesce("removed", array()).alias("removed"),
    )


def _sketch_lines(docs: DataFrame, join: EditDistanceJoin) -> DataFrame:
    """Return the location, digest and sketch of every non-blank line."""

    def sketch_batch(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        split = pc.split_pattern(rows["text"], "\n")
        lines = pc.ascii_trim(split.flatten(), _WHITE_SPACE)
        non_blank = np.flatnonzero(get_row_sizes(lines))
        doc_idx, lines = run_indices(get_row_sizes(split))[non_blank], lines.take(
            non_blank
        )
        sketches = [
            pa.record_batch(join.sketch(lines[part]))
            for part in iter_slices(get_row_sizes(lines))
        ]
        if sketches:
            columns = {name: rows[name].take(doc_idx) for name in _DOCUMENT_KEYS}
            columns["line"] = (
                non_blank - offsets(get_row_sizes(split))[doc_idx]
            ).astype(np.int32)
            columns["digest"] = _digests(lines)
            combined = pa.concat_batches(sketches)
            yield pa.record_batch(
                columns | dict(zip(combined.column_names, combined.columns))
            )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(get_row_sizes(batch["text"]), _SPLIT_SLICE_SIZE):
                yield from sketch_batch(batch[part])

    schema = f"{docs.select(_DOCUMENT_KEYS).schema.toDDL()}, line int, digest binary, {SKETCH_COLUMNS}"
    return docs.withColumn("text", sanitize_text("text")).mapInArrow(
        with_shipped_package(sketch_partition), schema
    )


def _digests(lines: pa.Array) -> pa.Array:
    return pa.array(
        map(xxhash.xxh3_128_digest, lines.cast(pa.binary()).to_pylist()), pa.binary()
    )


def _find_hot_bucket_edges(
    assignments: DataFrame, lines: DataFrame, join: EditDistanceJoin
) -> DataFrame:
    """Return one edge per matched line in a hot bucket, regardless of its number of matches."""
    items = lines.selectExpr("id", "text AS content", "length(text) AS size")
    sized = materialize(assignments.join(items.drop("content"), "id"))
    clusters = CellSearch(
        items, sized, join.links, _BLOCK_LINES, _BLOCK_CHARACTERS, 2
    ).classes()
    return clusters.selectExpr("node AS src", "group_id AS dst").filter("src != dst")


def _with_text(
    distinct: DataFrame, candidate_ids: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return the lines in ``candidate_ids``, each with the ``text`` of its first occurrence."""
    candidate_lines = distinct.select("id", "digest", "first").join(
        candidate_ids, "id", "semi"
    )
    by_document = materialize(
        candidate_lines.groupBy("first.doc_id", "first.text_hash").agg(
            collect_list(struct("id", "digest", "first")).alias("wanted")
        )
    )

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda entry: entry.withField("text", lines[entry["first"]["line"]]),
        )

    source_docs = prefilter(docs, by_document, "doc_id").join(
        by_document, _DOCUMENT_KEYS
    )
    extracted = source_docs.select(
        inline(let(F.split(sanitize_text("text"), "\n"), attach_text))
    ).distinct()
    return extracted.withColumn("text", btrim("text", lit(_WHITE_SPACE)))


def _select_canonical_lines(distinct: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return the occurrence to ``keep`` for each ``digest`` with exact or near duplicates."""
    first_per_cluster = clustered.groupBy("group_id").agg(F.min("first").alias("keep"))
    near_duplicates = join_summary(clustered, first_per_cluster, ["group_id"]).select(
        "digest", "keep"
    )
    exact_duplicates = distinct.filter("copies > 1").selectExpr(
        "digest", "first AS keep"
    )
    return (
        near_duplicates.union(exact_duplicates)
        .groupBy("digest")
        .agg(F.min("keep").alias("keep"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )
