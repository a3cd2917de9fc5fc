"""Merkle manifests for datasets: a single root hash and an inclusion proof for each row.

Leaf positions come from rank queries on id bitmaps. Positions are grouped into tiles of a few
hundred slots. One shuffle collects each tile into an array, and several tree levels are computed
within that row. The tile roots become the nodes of the next tier. Proofs are extracted from the
tiles after the final join, so neither text nor per-document proofs are shuffled.

Digests are SHA-256 in lowercase hex. A parent is the hash of its children's concatenated digests.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    greatest,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
)

from countersign.functions.labels import first_matching_label, is_true
from countersign.llm.arrays import let
from countersign.llm.id_ranks import rank_by_id
from countersign.operators.aggregates import first_per_key
from countersign.operators.joins import join_summary
from countersign.operators.ordered import with_row_numbers
from countersign.sources.folders import escape_glob, read_text, write_text
from countersign.sources.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, holding the digests of the node's left and right siblings.
_PROOF_TYPE = "array<struct<left: string, right: string>>"
# Paths within a saved manifest's folder.
_LEAVES, _HEAD = "leaves", "manifest.json"


class RootMismatchError(ValueError):
    """The root recomputed from a saved manifest's leaves does not match the expected root."""


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in fields)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _digest(concat(*(coalesce(field, lit("-")) for field in encoded)))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _digest(concat(step["left"], node, step["right"])),
    )


def proof_digest(proof: Column) -> Column:
    """Hash a proof's sibling digests, ordered from leaf to root and left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return _digest(array_join(siblings, ""))


class Manifest:
    """Merkle trees built from a DataFrame of leaves.

    ``leaves`` has the columns ``doc_id``, ``group``, ``leaf``, ``position`` and ``width``. Use
    ``MerkleManifest`` to build a manifest from documents, or ``load_manifest`` to load a saved one.
    """

    def __init__(
        self, leaves: DataFrame, fields: Sequence[str], arity: int, tile_slots: int
    ):
        self._recipe = {
            "fields": list(fields),
            "arity": arity,
            "tile_slots": tile_slots,
        }
        self._leaf = leaf_digest(fields).alias("leaf")
        self._leaves = leaves

        nodes = leaves.selectExpr("group", "position", "width", "leaf AS node")
        self._trees = _MerkleForest(nodes, arity, tile_slots)
        subroots = with_row_numbers(self._trees.tops(), ["group"], "number")
        subroots = subroots.withColumnRenamed("group", "member").withColumns(
            {
                "group": lit(0),
                "position": col("number") - 1,
                "width": lit(subroots.count()),
            }
        )
        top_tree = _MerkleForest(subroots, arity, tile_slots)
        root_row = top_tree.tops().first()
        self.root: str | None = root_row and root_row.node

        empty_proof = top_tree.tops().select(
            "group", array().cast(_PROOF_TYPE).alias("proof")
        )
        proofs = top_tree.prove(subroots, empty_proof)
        self._onward = materialize(
            proofs.selectExpr("member AS group", "node AS subroot", "proof")
        )

    def proofs(self) -> DataFrame:
        """Return each row's id, group, position, leaf, subroot, root and inclusion proof."""
        return self._proven(self._leaves.select("doc_id", "group", "position", "leaf"))

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify current rows, returning the ``proofs`` columns, ``folded_root`` and ``verified``.

        The root is recomputed from each row's digest and the proof recorded for its id. If an id
        has several records, the first with a matching digest is used, falling back to the first
        overall. Unknown ids get nulls and fail verification.
        """
        leaf_keys = ["group", "position"]
        recorded = self._leaves.select(
            "doc_id", "leaf", struct(*leaf_keys, "leaf").alias("record")
        )
        by_digest = first_per_key(recorded.drop("doc_id"), ["leaf"], ["record"]).toDF(
            "leaf", "equal"
        )
        by_id = first_per_key(recorded.drop("leaf"), ["doc_id"], ["record"])
        current = materialize(docs.select("doc_id", self._leaf))
        matched = join_summary(
            join_summary(current, by_digest, ["leaf"]), by_id, ["doc_id"]
        )
        resolved = matched.withColumn("record", coalesce("equal", "record"))
        proofs = self._proven(
            resolved.selectExpr("doc_id", "record.*", "leaf AS offered")
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(col("offered"), col("proof"))
        )
        verified = is_true(col("folded_root") == col("root"))
        return recomputed.withColumn("verified", verified).drop("offered")

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` whose rows differ from the manifest, including deleted ids.

        Rows are compared as a multiset, so missing or extra duplicates are detected. Null ids are
        treated as one id. The result has ``rows_removed``, ``rows_added`` and ``change``, which is
        removed, added or, if both apply, changed.
        """
        recorded = self._leaves.select("doc_id", "leaf", lit(-1).alias("gain"))
        combined = recorded.union(docs.select("doc_id", self._leaf, lit(1)))
        deltas = (
            combined.groupBy("doc_id", "leaf")
            .agg(F.sum("gain").alias("gain"))
            .filter("gain != 0")
        )
        totals = deltas.groupBy("doc_id").agg(
            F.sum(greatest(-col("gain"), lit(0))).alias("rows_removed"),
            F.sum(greatest(col("gain"), lit(0))).alias("rows_added"),
        )
        conditions = {
            "removed": col("rows_added") == 0,
            "added": col("rows_removed") == 0,
        }
        return totals.withColumn(
            "change", first_matching_label(conditions, otherwise="changed")
        )

    def save(self, folder: str) -> None:
        """Write the leaves to a new folder, then the root metadata as a commit marker."""
        self._leaves.write.parquet(f"{folder}/{_LEAVES}")
        metadata = json.dumps({"root": self.root, "recipe": self._recipe})
        write_text(self._leaves.sparkSession, f"{folder}/{_HEAD}", metadata)

    def _proven(self, df: DataFrame) -> DataFrame:
        root = lit(self.root).cast("string").alias("root")
        return self._trees.prove(df, self._onward).select(
            *df.columns, "subroot", root, "proof"
        )


class MerkleManifest(Manifest):
    """One Merkle tree per ``group``, ordered by ``doc_id``, under a top tree ordered by group.

    Each level hashes nodes in chunks of ``arity``, including a shorter final chunk, until one node
    remains. Every row is a leaf, including duplicates. Null ids and a null group sort first, and
    ties on id are broken by digest. Null and empty fields hash differently, and long fields are not
    truncated. Other columns are ignored. For empty input there are no proofs and ``root`` is None.
    """

    def __init__(
        self,
        docs: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        group: str = "lang",
        arity: int = 2,
        tile_slots: int = 256,
    ):
        if not 2 <= arity <= tile_slots:
            raise ValueError(f"A run must have between 2 and {tile_slots} nodes.")
        leaf = leaf_digest(fields).alias("leaf")
        hashed = materialize(docs.select("doc_id", col(group).alias("group"), leaf))
        super().__init__(
            materialize(rank_by_id(hashed, "leaf")), fields, arity, tile_slots
        )


def load_manifest(
    spark: SparkSession, folder: str, trusted_root: str | None = None
) -> Manifest:
    """Load a saved manifest without reading its source documents.

    Rebuilds the trees and raises ``RootMismatchError`` if the root differs from the saved one.
    Anyone with write access to the folder can alter both the leaves and the saved root, so pass a
    ``trusted_root`` from an independent source.
    """
    metadata_json = read_text(spark, f"{folder}/{_HEAD}")
    if not metadata_json:
        raise FileNotFoundError(f"There is no finished manifest at {folder}.")
    metadata = json.loads(metadata_json)
    manifest = Manifest(
        spark.read.parquet(escape_glob(f"{folder}/{_LEAVES}")), **metadata["recipe"]
    )
    if manifest.root != (expected := trusted_root or metadata["root"]):
        raise RootMismatchError(
            f"The leaves at {folder} lead to {manifest.root}, not to {expected}."
        )
    return manifest


class _MerkleForest:
    """One Merkle tree per ``group``, given a ``node`` at every ``position`` in [0, ``width``)."""

    def __init__(self, nodes: DataFrame, arity: int, tile_slots: int):
        self._arity = arity
        self._height = max(
            h for h in range(1, tile_slots.bit_length()) if arity**h <= tile_slots
        )
        self._slots = arity**self._height
        max_width = nodes.agg(F.max("width")).first()[0] or 1
        self._tiers = [self._tiles(nodes)]
        while self._slots ** len(self._tiers) < max_width:
            self._tiers.append(self._tiles(self._tiers[-1]))

    def tops(self) -> DataFrame:
        """Return the root ``node`` of each ``group``."""
        return self._tiers[-1].select("group", "node")

    def prove(self, df: DataFrame, suffixes: DataFrame) -> DataFrame:
        """Add each row's ``proof``: the path to its group's root, then the proof in ``suffixes``.

        Proofs are propagated down tier by tier, along with the other columns of ``suffixes``.
        """
        suffix_cols = suffixes.drop("group").columns
        upper = join_summary(self._tiers[-1], suffixes, ["group"], "inner")
        for lower in [*reversed(self._tiers[:-1]), df]:
            tiles = upper.selectExpr(
                "group", "position AS tile", "levels AS around", *suffix_cols
            )
            with_tile = lower.withColumn(
                "tile", _quotient(col("position"), self._slots)
            )
            proof = concat(self._steps_through(col("around")), "proof")
            joined = join_summary(with_tile, tiles, ["group", "tile"])
            upper = joined.withColumn("proof", proof).drop("tile", "around")
        return upper

    def _tiles(self, nodes: DataFrame) -> DataFrame:
        """Build the next tier's nodes, each with its tile's ``levels`` in bottom-up order."""
        slot_entry = struct((col("position") % self._slots).cast("int"), "node")
        tiles = nodes.groupBy(
            "group",
            _quotient(col("position"), self._slots).alias("position"),
            _quotient(col("width") + self._slots - 1, self._slots).alias("width"),
        ).agg(map_from_entries(collect_list(slot_entry)).alias("by_slot"))
        by_slot = col("by_slot")
        slots = transform(
            sequence(lit(0), size(by_slot) - 1), lambda slot: by_slot[slot]
        )

        def add_level(levels: Column, _: Column) -> Column:
            last = element_at(levels, -1)
            # A single node is still hashed if its group has other tiles.
            is_root = (size(last) == 1) & (col("width") == 1)
            extended = array_append(levels, let(last, self._parents))
            return when(is_root, levels).otherwise(extended)

        initial = array(slots).cast("array<array<string>>")
        levels = aggregate(array_repeat(lit(0), self._height), initial, add_level)
        reduced = tiles.withColumn("levels", levels).drop("by_slot")
        return materialize(reduced.withColumn("node", element_at("levels", -1)[0]))

    def _parents(self, level: Column) -> Column:
        starts = sequence(lit(1), size(level), lit(self._arity))
        return transform(
            starts, lambda start: _digest(_concat_digests(level, start, self._arity))
        )

    def _steps_through(self, levels: Column) -> Column:
        steps = []
        for depth in range(self._height):
            index = _quotient(col("position") % self._slots, self._arity**depth).cast(
                "int"
            )
            level = get(levels, depth)
            left_count = index % self._arity
            left = _concat_digests(level, index - left_count + 1, left_count)
            right = _concat_digests(level, index + 2, self._arity - 1 - left_count)
            steps.append(struct(left.alias("left"), right.alias("right")))
        return F.slice(array(*steps), 1, array_size(levels) - 1)


def _concat_digests(digests: Column, start: Column, count: Column | int) -> Column:
    return array_join(F.slice(digests, start, count), "")


def _quotient(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _digest(text: Column) -> Column:
    return sha2(text, 256)
