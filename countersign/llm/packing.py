"""Pack document pieces into training sequences using vector best-fit decreasing.

A sequence has three capacities: tokens, pieces and attention cost. With attention masked to each
piece, that cost is the sum of the squared piece lengths. Pieces are assigned longest first to the
open sequence that meets all three limits with the least residual capacity (Panigrahy et al., 2011).

Pieces are hash-partitioned into pools that are packed independently. Each pool has a similar length
distribution and ends with about one partially filled sequence. These tails are repacked together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from countersign.llm.shipping import with_shipped_package
from countersign.operators.joins import join_summary
from countersign.sources.scratch import materialize

_DUPLICATES_PER_POOL = 64
# Sentinel offset for a piece deferred to the next pass.
_UNPLACED = -1


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacities and the metric used to score residual capacity after adding a piece.

    A capacity of None is never reached before the token limit. Residuals are normalized by capacity
    and weighted by ``weights``, then scored by their squared ``norm`` or by their ``dot`` product
    with the piece's demand vector.
    """

    max_tokens: int = 2048
    max_pieces: int | None = None
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    measure: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.measure not in ("norm", "dot") or min(self.capacities) < 1:
            raise ValueError(
                "Capacities must be positive, and the measure 'norm' or 'dot'."
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        return (
            self.max_tokens,
            self.max_tokens if self.max_pieces is None else self.max_pieces,
            self.max_tokens**2 if self.max_attention is None else self.max_attention,
        )


def pack(
    pieces: DataFrame, rules: PackingRules = PackingRules(), pool_size: int = 8192
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` in tokens.

    Every row, including duplicates, is assigned exactly once. Input columns are preserved, except
    that existing ``sequence_id`` and ``offset`` columns are overwritten. A null length counts as 0.
    A piece that exhausts any capacity gets its own sequence. Length ties are broken by row hash and
    fit ties go to the older sequence, so the grouping is independent of input partitioning. Empty
    input gives empty output.
    """
    length = zeroifnull("length").cast("bigint")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            length.alias("length"),
            xxhash64("*").alias("lot"),
            monotonically_increasing_id().alias("sequence_id"),
            lit(0).cast("bigint").alias("offset"),
        )
    )
    fills_sequence = col("length") >= rules.max_tokens
    packed = _pack_in_pools(indexed.filter(~fills_sequence), rules, pool_size)
    return packed.union(indexed.filter(fills_sequence)).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id`` and collect ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_in_pools(
    pieces: DataFrame,
    rules: PackingRules,
    pool_size: int,
    prev_num_pools: float = math.inf,
) -> DataFrame:
    """Pack each pool, then repack the least-filled sequences while the pool count keeps halving."""
    num_pools = max(1, math.ceil(pieces.count() / pool_size))
    should_repack = 1 < num_pools <= prev_num_pools / 2

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("lot", "ascending")])
        lengths = pool["length"].to_numpy()
        bin_ids, offsets = _best_fit(lengths, rules)
        if should_repack:
            bin_tokens = np.bincount(bin_ids, lengths)[bin_ids]
            tail = np.flatnonzero(bin_ids == bin_ids[bin_tokens.argmin()])
            bin_ids[tail], offsets[tail] = tail, _UNPLACED
        sequence_ids = pool["sequence_id"].take(bin_ids)
        return pa.table(
            [*pool.columns[:-2], sequence_ids, offsets], names=pool.column_names
        )

    # Salt heavily duplicated rows, which would otherwise all hash to the same pool.
    hot_keys = pieces.groupBy("lot").count().filter(col("count") > _DUPLICATES_PER_POOL)
    pool_key = when(col("count").isNull(), col("lot")).otherwise(
        xxhash64("sequence_id")
    )
    salted = (
        join_summary(pieces, hot_keys, ["lot"])
        .withColumn("lot", pool_key)
        .drop("count")
    )
    pools = salted.groupBy(pmod("lot", lit(num_pools)))
    packed = pools.applyInArrow(with_shipped_package(pack_pool), pieces.schema)
    if not should_repack:
        return packed
    packed = materialize(packed)
    is_tail = col("offset") == _UNPLACED
    repacked = _pack_in_pools(packed.filter(is_tail), rules, pool_size, num_pools)
    return packed.filter(~is_tail).union(repacked)


def _best_fit(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id (the index of its sequence's first piece) and token offset."""
    capacities = np.array(rules.capacities)
    weights = np.array(rules.weights) / capacities.astype(float) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2])
    # Column i is the residual capacity of the sequence started by piece i, or -1 if there is none.
    residual = np.full_like(demands, -1)
    bin_ids = np.arange(len(lengths))
    offsets = np.zeros_like(lengths)
    for piece in range(len(lengths)):
        demand = demands[:, piece, None]
        candidates = np.flatnonzero(residual[0, :piece] >= lengths[piece])
        slack = residual[:, candidates] - demand
        fits = (slack >= 0).all(axis=0)
        if fits.any():
            waste = weights @ (
                slack.astype(float) * (slack if rules.measure == "norm" else demand)
            )
            bin_ids[piece] = candidates[np.where(fits, waste, np.inf).argmin()]
        else:
            residual[:, piece] = capacities
        offsets[piece] = rules.max_tokens - residual[0, bin_ids[piece]]
        residual[:, bin_ids[piece]] -= demand[:, 0]
    return bin_ids, offsets
