"""Exact Jaccard similarity self-join on word shingles, prefix-filtered under several token orders.

1. Identical sets are deduplicated. With tokens unique to one set ordered first, most sets share no
   prefix token and are pruned. Counting a fraction of the token hashes is enough to prove this.
2. The remaining sets are sorted rarest token first. Each shared prefix token maps to a bucket, and
   a set is shuffled to each of its buckets once, no matter how many of its tokens map there.
3. Each bucket is split into cells of bounded size. Within a cell, the prefix filters for that order
   and additional orders are intersected, and only pairs that pass all of them are verified.

Candidate pairs are never shuffled, and only fixed-size Bloom filters are broadcast.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from countersign.llm.cells import CellSearch, with_class
from countersign.llm.shingle_sets import PrefixFilter, shingle_set
from countersign.operators.joins import join_summary, prefilter
from countersign.sources.scratch import materialize, materialized

# Number of tokens counted per set for pruning, as a multiple of the prefix length.
_COUNTED_PREFIX_MARGIN = Fraction(7, 4)
# Tokens in at most this many sets are treated as equally rare and ordered by hash.
_RARE_TOKEN_THRESHOLD = 2
# Near-duplicates are densely connected, so blocks one eighth the size are enough to merge them.
_FIRST_SPLIT = 8


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hash.
    The threshold is inclusive. Texts of any length are processed in full, one window at a time.
    Null texts and texts without words never match, not even each other.
    Only ``doc_id`` and ``text`` are read; empty input gives empty output.

    A cell holds two blocks, each limited to about ``block_sets`` sets or ``block_tokens`` tokens.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        num_orders: int = 3,
        block_sets: int = 1 << 10,
        block_tokens: int = 1 << 19,
    ):
        if not 0 < percent <= 100 or num_orders < 1:
            raise ValueError(
                "The join needs a percentage from 1 to 100 and at least one order."
            )
        prefix_filter = PrefixFilter(Fraction(percent, 100), num_orders)
        max_unmatched_tokens = expr(f"size * {100 - percent} DIV 100").cast("int")

        docs = docs.select("doc_id", "text")
        sample_fraction = min(
            _COUNTED_PREFIX_MARGIN * (1 - prefix_filter.threshold), Fraction(1)
        )
        sketches = _compute_shingle_sets(
            docs, shingle_set("text", shingle_words, sample_fraction)
        )
        numbered = sketches.withColumn("row", monotonically_increasing_id())
        with materialized(numbered, docs.sparkSession) as sketch_rows:
            self._rows = materialize(sketch_rows.select("doc_id", "digest"))
            self._sets = materialize(_deduplicate_sets(sketch_rows))

        candidates = self._sets.filter(
            (col("size") > 0) & (col("own") <= max_unmatched_tokens)
        )
        candidate_docs = prefilter(
            docs, candidates.selectExpr("first_id AS doc_id"), "doc_id"
        )
        full_sets = _compute_shingle_sets(
            candidate_docs, shingle_set("text", shingle_words)
        ).dropDuplicates(["digest"])
        candidate_sets = full_sets.join(candidates.select("digest", "id"), "digest")
        sorted_sets = _sort_tokens_by_frequency(
            materialize(candidate_sets.select("id", "size", "tokens"))
        )
        self._search = CellSearch(
            sorted_sets.selectExpr("id", "tokens AS content"),
            materialize(_assign_buckets(sorted_sets, max_unmatched_tokens + 1)),
            prefix_filter.links,
            block_sets,
            block_tokens,
            _FIRST_SPLIT,
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component, and is null only if the
        component has no non-null id. Duplicate input rows are preserved.
        """
        sets = materialize(with_class(self._sets, self._search.classes()))
        component_ids = sets.groupBy("class_id").agg(F.min("first_id").alias("name"))
        labeled_sets = join_summary(sets, component_ids, ["class_id"], "inner").select(
            "digest", "size", "name"
        )
        return self._rows.join(labeled_sets, "digest").selectExpr(
            "doc_id", "size AS n_shingles", "if(size = 0, doc_id, name) AS component_id"
        )

    def membership(self) -> DataFrame:
        """Map each row's ``doc_id`` to ``first_id``, the smallest id with the same non-empty set."""
        members = self._rows.join(self._sets, "digest")
        return members.selectExpr(
            "doc_id", "if(size = 0, doc_id, first_id) AS first_id"
        )

    def links(self) -> DataFrame:
        """Return one edge for each matching pair of distinct sets.

        ``src`` and ``dst`` are ``first_id`` values from ``membership``; ``shared`` and ``either``
        are the intersection and union sizes. A large near-duplicate cluster has very many edges;
        ``classes`` avoids enumerating them.
        """
        edges = self._search.links("shared", "either")
        for endpoint in ("src", "dst"):
            edges = edges.join(
                self._sets.selectExpr(f"id AS {endpoint}", "first_id"), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("first_id", endpoint)
        return edges.select("src", "dst", "shared", "either")

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches.

        Duplicates count as matches. No pairs are emitted, but unlike ``classes`` this verifies
        every pair in a near-duplicate cluster.
        """
        neighbor_weights = self._search.link_weights(
            self._sets.selectExpr("id", "copies AS weight")
        )
        counts = self._sets.join(neighbor_weights, "id", "left").selectExpr(
            "digest", "if(size = 0, 0, copies - 1 + zeroifnull(weight)) AS n_links"
        )
        return self._rows.join(counts, "digest").select("doc_id", "n_links")


def _compute_shingle_sets(docs: DataFrame, shingle_expr: Column) -> DataFrame:
    return docs.select("doc_id", shingle_expr.alias("set")).select("doc_id", "set.*")


def _deduplicate_sets(df: DataFrame) -> DataFrame:
    """Return each distinct set's ``id``, ``first_id`` and count of exclusive tokens (``own``).

    Only sampled tokens are counted. A token is exclusive to a set if it first occurs in the set's
    first row and occurs exactly as often as the set.
    """
    min_id_and_count = F.min("row").alias("id"), count("*").alias("copies")
    sets = df.groupBy("digest", "size").agg(
        *min_id_and_count, F.min("doc_id").alias("first_id")
    )
    token_stats = (
        df.select("row", explode("tokens")).groupBy("col").agg(*min_id_and_count)
    )
    exclusive_counts = token_stats.groupBy("id", "copies").agg(count("*").alias("own"))
    return sets.join(exclusive_counts, ["id", "copies"], "left").fillna(0, ["own"])


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's tokens by ascending frequency and add its rare-token ratio (``oddness``)."""
    postings = sets.select("id", explode("tokens").alias("token"))
    frequent = materialize(
        postings.groupBy("token").count().filter(col("count") > _RARE_TOKEN_THRESHOLD)
    )
    frequent_postings = prefilter(postings, frequent, "token").join(frequent, "token")
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    joined = sets.join(
        frequent_postings.groupBy("id").agg(sorted_tokens.alias("common")), "id", "left"
    )
    common_tokens = coalesce("common", array().cast("array<bigint>"))
    tokens = concat(array_except("tokens", common_tokens), common_tokens).alias(
        "tokens"
    )
    rare_ratio = (1 - size(common_tokens) / col("size")).alias("oddness")
    return materialize(joined.select("id", "size", tokens, rare_ratio))


def _assign_buckets(sets: DataFrame, prefix_length: Column) -> DataFrame:
    """Assign each set to the buckets (``place``) of its shared prefix tokens.

    A token's bucket is the id of the set with the lowest rare-token ratio in its posting list.
    Near-duplicates map nearly all tokens to one bucket, so they are compared once, not per token.
    """
    prefix = explode(F.slice("tokens", 1, prefix_length))
    postings = sets.select("id", "size", "oddness", prefix.alias("token"))
    bucket_id = min_by("id", struct("oddness", "id")).alias("place")
    buckets = postings.groupBy("token").agg(bucket_id, count("*").alias("holders"))
    assignments = join_summary(
        postings, buckets.filter(col("holders") > 1), ["token"], "inner"
    )
    return assignments.select("place", "id", "size").distinct()
