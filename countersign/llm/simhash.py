"""Near-duplicate detection using SimHash (Charikar, 2002) and a meet-in-the-middle join.

Two fingerprints within a given Hamming distance share a variant within half that distance of each.
Every distinct fingerprint is expanded into these variants, which serve as the join key, and the
candidate pairs are then verified. Fingerprints are deduplicated first, so the rows per join key are
bounded by the number of values within half the distance: 65 at a distance of 2, for any corpus.
"""

from __future__ import annotations

import json
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, from_json, lit

from countersign.llm.batches import apply_kernel
from countersign.llm.corpus import apply_dedup_decisions
from countersign.operators.graphs import connected_components
from countersign.operators.joins import join_summary
from countersign.sources.scratch import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Every shingle in the text counts,
    including duplicates. A text shorter than one shingle is treated as a single shingle. A null
    text or one with no words yields 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return apply_kernel(
        coalesce(text, lit("")).cast("binary"), "bigint", lambda: simhash_batch
    )


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the pairs ``src`` < ``dst`` of distinct fingerprints within ``max_distance`` bits."""
    src_variants, dst_variants = (
        _expand_bit_flips(fingerprints, radius)
        for radius in (max_distance // 2, (max_distance + 1) // 2)
    )
    # Force a sort-merge join: Spark estimates size before explode and would broadcast the variants.
    dst_df = dst_variants.toDF("variant", "dst_flips").hint("merge")
    candidates = src_variants.toDF("variant", "src_flips").join(dst_df, "variant")
    pairs = candidates.selectExpr(
        "variant ^ src_flips AS src", "variant ^ dst_flips AS dst"
    )
    return (
        pairs.filter("src < dst")
        .distinct()
        .filter(expr("bit_count(src ^ dst)") <= max_distance)
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest connected id) per row.

    Matches are transitive. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input produces empty output.
    """
    doc_fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    groups = connected_components(find_hamming_pairs(distinct, max_distance))
    members = materialize(distinct.join(groups, col("fingerprint") == col("node")))
    group_min_ids = members.groupBy("group_id").agg(
        F.min("first_id").alias("group_name")
    )
    member_min_ids = join_summary(members, group_min_ids, ["group_id"]).select(
        "fingerprint", "group_name"
    )
    components = distinct.join(member_min_ids, "fingerprint", "left").select(
        "fingerprint", coalesce("group_name", "first_id").alias("component_id")
    )
    return join_summary(doc_fingerprints, components, ["fingerprint"], "inner")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    See ``apply_dedup_decisions`` for how null and duplicate ids are handled.
    """
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return apply_dedup_decisions(
        docs, components.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def _expand_bit_flips(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return every variant within ``radius`` bits of each fingerprint, with its XOR mask.

    The mask is cheaper to shuffle than the original fingerprint.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(_BITS), count)
    ]
    masks_json = json.dumps(np.array(masks, np.uint64).view(np.int64).tolist())
    mask_col = explode(from_json(lit(masks_json), "array<bigint>")).alias("flips")
    return fingerprints.select("fingerprint", mask_col).selectExpr(
        "fingerprint ^ flips", "flips"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    remaining, words = text.lower(), []
    while new_words := remaining.split(None, _SHINGLE_BATCH_SIZE):
        remaining = new_words.pop() if len(new_words) > _SHINGLE_BATCH_SIZE else b""
        words = words[len(words) - shingle_words + 1 :] + new_words
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
