"""Mine collocations: frequent phrases whose parts rarely occur separately at any split point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from countersign.llm.phrase_graph import PhraseGraph
from countersign.operators.joins import join_summary
from countersign.operators.ordered import with_row_numbers
from countersign.sources.scratch import materialize

NO_LANGUAGE = "und"
# The score of a phrase whose parts occur only within that phrase.
MAX_SCORE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    per_language: int = 2000,
) -> DataFrame:
    """Return each language's top phrases of 2 to ``max_words`` words with count >= ``min_count``.

    Output columns are ``lang``, ``rank``, ``phrase``, the phrase count ``a``, the left and right
    counts ``l`` and ``r`` at its lowest-scoring split, the language's word count ``n``, and
    ``score``: ``MAX_SCORE`` * a * a / (l * r), rounded down. A phrase is excluded if a longer
    frequent phrase accounts for at least ``absorbed_percent`` percent of its occurrences. Tied
    splits resolve to the first; tied scores rank by descending count, then by phrase in byte order.

    Texts are never truncated, and null or empty texts are ignored. A null ``lang`` defaults to
    ``NO_LANGUAGE``. Duplicate rows are counted once per occurrence. Only ``text`` and ``lang`` are
    read, and empty input produces empty output.
    """
    graph = PhraseGraph.build(docs, coalesce("lang", lit(NO_LANGUAGE)), max_words)
    counts = graph.frequent_phrases(min_count)
    scored = materialize(
        _find_weakest_splits(_drop_subsumed_phrases(counts, absorbed_percent), counts)
    )
    ranked = with_row_numbers(
        scored, [desc("score"), desc("a"), "phrase"], "rank", ["lang"]
    )
    top_phrases = ranked.filter(col("rank") <= per_language)
    return join_summary(top_phrases, graph.word_totals(), ["lang"], "inner").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def split_score(joint: Column, left: Column, right: Column) -> Column:
    """Score a split from its joint, left and right counts. Exact for counts below 10**16."""
    joint, left, right = (
        count.cast("decimal(19, 0)") for count in (joint, left, right)
    )
    return call_function("div", joint * joint * MAX_SCORE, left * right)


def _drop_subsumed_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that occur within one longer phrase at least ``percent`` percent of the time.

    A phrase is never more frequent than its parts, so only one-word extensions need checking.
    """
    sub_length = col("length") - 1
    extensions = counts.filter(sub_length > 1).select(
        "lang",
        explode(array(_slice_words(sub_length), _slice_words(-sub_length))).alias(
            "phrase"
        ),
        "weight",
    )
    max_extensions = extensions.groupBy(_PHRASE_KEYS).agg(
        F.max("weight").alias("extended")
    )
    joined = join_summary(
        counts.filter(col("length") > 1), max_extensions, _PHRASE_KEYS
    )
    extension_count = col("extended")
    return joined.filter(
        extension_count.isNull() | (100 * extension_count < percent * col("weight"))
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    split_pos, length = col("cut"), col("length")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), length - 1))).select(
        *_PHRASE_KEYS,
        col("weight").alias("a"),
        split_pos,
        _slice_words(split_pos).alias("head"),
        _slice_words(split_pos - length).alias("tail"),
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        splits = splits.join(
            counts.select(*_PHRASE_KEYS, "weight").toDF("lang", part_col, count_col),
            ["lang", part_col],
        )
    score = split_score(col("a"), col("l"), col("r")).alias("score")
    weakest = F.min(struct(score, "cut", "l", "r")).alias("weakest")
    return (
        splits.groupBy(*_PHRASE_KEYS, "a")
        .agg(weakest)
        .select(*_PHRASE_KEYS, "a", "weakest.*")
        .drop("cut")
    )


def _slice_words(num_words: Column) -> Column:
    """Return the first ``num_words`` words of the phrase, or the last ones if negative."""
    return call_function("substring_index", col("phrase"), lit(" "), num_words)
