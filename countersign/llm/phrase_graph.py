"""Phrase counting with a weighted de Bruijn graph of words.

Only maximum-length phrases are counted directly. Each n-word phrase is an edge from its (n-1)-word
prefix to its (n-1)-word suffix. Each task aggregates its own edges and compacts non-branching
paths, which are stored at one word per edge. Weights are additive, so the union of these paths is
the graph of the corpus.

Counts for shorter phrases are derived: the total count of a phrase's one-word extensions (its flow)
plus the number of text segments that end with it. Sums are keyed by the full phrase and partially
aggregated map-side, so even a word or bigram found in every text shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    sequence,
    split,
    substring_index,
    when,
    xxhash64,
)

from countersign.llm.batches import (
    as_lists,
    offsets,
    concat_ranges,
    sanitize_text,
    get_row_sizes,
    iter_slices,
)
from countersign.llm.shipping import with_shipped_package
from countersign.llm.words import Words, iter_word_windows
from countersign.operators.joins import prefilter
from countersign.sources.scratch import materialize

# Punctuation and line breaks that split text into segments. Phrases never span segments.
PIECE_BREAKS = ".,;:!?\n\v\f\r"

_WALK_SCHEMA = "lang string, phrase string, length int, weight bigint"
# Maximum edges per path, to bound row size.
_PATH_EDGES = 256


@dataclass(frozen=True)
class PhraseGraph:
    """A phrase graph per language, stored as ``walks`` of ``length`` words with a ``weight``.

    A walk of at least ``longest`` words is a path whose edges all have that weight. A shorter walk
    is a correction term that counts the segments ending with it. A negative weight cancels a
    spurious segment end where the segment continues in the next text window.
    """

    walks: DataFrame
    longest: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        lang: Column,
        max_length: int = 3,
        delimiters: str = PIECE_BREAKS,
        window_bytes: int = 1 << 20,
    ) -> PhraseGraph:
        """Build the graph in a single pass over each full ``text``. ``lang`` must not be null.

        Words are split on ASCII whitespace and ``delimiters``, and A-Z is lowercased. Each task
        processes ``window_bytes`` at a time and splits longer texts into overlapping windows of
        that size.
        """
        if max_length < 2:
            raise ValueError("An edge needs at least two words.")

        def generate_walks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                by_lang = pc.sort_indices(batch["lang"]).to_numpy()
                for part in iter_slices(
                    get_row_sizes(batch["text"])[by_lang], window_bytes
                ):
                    rows = batch.take(by_lang[part])
                    for window, overlap in iter_word_windows(
                        rows["text"], window_bytes, max_length - 1, delimiters
                    ):
                        yield _build_walks(
                            Words.of(window, delimiters), rows["lang"], max_length
                        )
                        if overlap is not None:
                            yield _build_walks(
                                Words.of(overlap, delimiters),
                                rows["lang"],
                                max_length,
                                sign=-1,
                            )

        texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))
        walks = texts.mapInArrow(with_shipped_package(generate_walks), _WALK_SCHEMA)
        return cls(materialize(walks, compression="zstd"), max_length)

    def word_totals(self) -> DataFrame:
        """Return the word count ``n`` per ``lang``. Each word starts one edge or one correction."""
        num_starts = greatest(col("length") - self.longest + 1, lit(1))
        return self.walks.groupBy("lang").agg(
            F.sum(num_starts * col("weight")).alias("n")
        )

    def frequent_phrases(self, min_count: int) -> DataFrame:
        """Return all phrases that occur at least ``min_count`` times.

        The result has ``lang``, ``phrase``, ``length`` and the exact count as ``weight``. An edge's
        weight cannot exceed the flow through either endpoint, so nodes are aggregated first and
        most edges with an infrequent endpoint are pruned before the shuffle.
        """
        is_frequent = col("weight") >= min_count
        node_length = self.longest - 1
        counts = _sum_walk_weights(
            self._along_paths(node_length).union(self._piece_ends(node_length))
        )
        for length in range(node_length, 1, -1):
            propagated = _propagate_prefix_counts(counts, length, is_frequent)
            counts = _sum_walk_weights(propagated.union(self._piece_ends(length - 1)))
        short_phrases = materialize(counts.filter(is_frequent))

        nodes = short_phrases.filter(col("length") == node_length)
        nodes = nodes.select(xxhash64("lang", "phrase").alias("node"))
        edges = self._along_paths(self.longest)
        for side in (node_length, -node_length):
            node = xxhash64("lang", substring_index("phrase", " ", side))
            edges = prefilter(edges.withColumn("node", node), nodes, "node").drop(
                "node"
            )
        return short_phrases.union(
            materialize(_sum_walk_weights(edges).filter(is_frequent))
        )

    def _along_paths(self, length: int) -> DataFrame:
        """Explode paths into the first ``length`` words of each edge, with the path's weight."""
        paths = self.walks.filter(col("length") >= self.longest)
        edge_index = explode(sequence(lit(0), col("length") - self.longest))
        edges = paths.withColumn("words", split("phrase", " ")).withColumn(
            "edge", edge_index
        )
        words = (col("words")[col("edge") + i] for i in range(length))
        phrase = concat_ws(" ", *words).alias("phrase")
        return edges.select("lang", phrase, lit(length).alias("length"), "weight")

    def _piece_ends(self, length: int) -> DataFrame:
        return self.walks.filter(col("length") == length)


def _sum_walk_weights(walks: DataFrame) -> DataFrame:
    return walks.groupBy("lang", "phrase", "length").agg(
        F.sum("weight").alias("weight")
    )


def _propagate_prefix_counts(
    counts: DataFrame, length: int, is_frequent: Column
) -> DataFrame:
    """Keep frequent phrases and propagate every ``length``-word phrase's weight to its prefix."""
    is_prefix = col("flows")
    exploded = counts.withColumn("flows", explode(lit([False, True])))
    filtered = exploded.filter(
        when(is_prefix, col("length") == length).otherwise(is_frequent)
    )
    prefix = substring_index("phrase", " ", length - 1)
    return filtered.select(
        "lang",
        when(is_prefix, prefix).otherwise(col("phrase")).alias("phrase"),
        (col("length") - is_prefix.cast("int")).alias("length"),
        "weight",
    )


def _build_walks(
    words: Words, langs: pa.Array, max_length: int, sign: int = 1
) -> pa.RecordBatch:
    """Build the compacted graph for a batch of texts, with weights multiplied by ``sign``."""
    encoded_langs = langs.dictionary_encode()
    lang_ids = np.repeat(
        encoded_langs.indices.to_numpy().astype(np.int64), words.per_text
    )
    remaining = np.repeat(offsets(words.per_piece)[1:], words.per_piece) - np.arange(
        len(lang_ids)
    )

    # Assign ids to the edge (or shorter segment end) starting at each word and to its source node.
    ngram_ids = lang_ids
    for shift in range(max_length):
        next_ids = np.where(remaining > shift, np.roll(words.ids, -shift) + 1, 0)
        node_ids = ngram_ids
        ngram_ids = _factorize(ngram_ids * (len(words.vocabulary) + 1) + next_ids)
    weights = np.bincount(ngram_ids)
    flows = np.bincount(node_ids)

    # A node is unary if one incoming and one outgoing edge carry all its flow. Those edges always
    # co-occur, so a path can be read from the text at its first occurrence.
    first = np.flatnonzero(np.diff(np.maximum.accumulate(ngram_ids), prepend=-1))
    flow = flows[node_ids[first]]
    is_unary = (
        (remaining[first - 1] > max_length)
        & (weights[ngram_ids[first - 1]] == flow)
        & (weights == flow)
    )
    path_heads = np.flatnonzero(~is_unary | (first % _PATH_EDGES == 0))
    starts = first[path_heads]
    lengths = (
        np.minimum(remaining[starts], max_length)
        + np.diff(path_heads, append=len(first))
        - 1
    )
    path_words = as_lists(
        words.vocabulary.take(words.ids[concat_ranges(starts, lengths)]), lengths
    )
    return pa.record_batch(
        {
            "lang": encoded_langs.dictionary.take(lang_ids[starts]),
            "phrase": pc.binary_join(path_words, " "),
            "length": lengths.astype(np.int32),
            "weight": sign * weights[path_heads],
        }
    )


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
