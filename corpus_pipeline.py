"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
checkpoint directory, so losing an executor recomputes at most one stage. All stages except the last
preserve their input columns, regardless of name, and empty input produces empty output. Texts are
never truncated.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from countersign.llm.corpus import read_table
from countersign.llm.exact_dedup import drop_exact_duplicates
from countersign.llm.jobs import packing_plan, training_sequences
from countersign.llm.language import LanguageProfiles
from countersign.llm.secret_scan import SecretScanner, build_training_samples
from countersign.llm.simhash import drop_near_duplicates
from countersign.session import set_defaults
from countersign.sources.scratch import materialize, materialized

# Alphabetic prose scores at least 0.6 against its language profile; random letters score about 0.3.
MIN_LANGUAGE_SCORE = 0.4

# Default Arrow batches hold tens of megabytes of text, copied several times off-heap and in Python,
# and idle workers retain that memory during later stages. Stages that run Python code apply these
# settings unless the session already overrides them.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that match none of the languages in the corpus's ``lang`` column.

    Drops null, empty, letterless and random-letter texts. The result does not depend on a row's own
    ``lang`` or id, even if null, and duplicate rows are treated identically.
    """
    set_defaults(spark, _SMALL_ARROW_BATCH_CONF)
    return LanguageProfiles.fit(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Null text is treated as empty. Duplicate rows are kept at most once, and rows with a null id are
    not dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster of SimHash fingerprints.

    Null and empty texts form one cluster. Duplicate rows and null ids are handled as in
    ``remove_exact_copies``.
    """
    set_defaults(spark, _SMALL_ARROW_BATCH_CONF)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update the ``n_chars`` column if present.

    Keeps all rows, including duplicates. Null, empty and secret-free texts are unchanged.
    """
    scanner = SecretScanner.fit(build_training_samples(docs))
    redacted_df = docs.select(
        struct("*").alias("row"), scanner.redact("text").alias("redacted")
    )
    row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        changed = col("redacted") != col("row.text")
        row = row.withField(
            "n_chars", when(changed, length("redacted")).otherwise(col("row.n_chars"))
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a training sequence.

    A null or empty text contributes only its end-of-document token. Duplicate rows are packed once
    per occurrence. Chunks of equal length are ordered by a hash of id and checksum.
    """
    set_defaults(spark, _SMALL_ARROW_BATCH_CONF)
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    If ``output_dir`` is set, writes three new tables: the cleaned ``documents``, the ``plan``, and
    the training ``sequences`` of token ids. Each stage's checkpoint is deleted once the next one is
    written, so no unredacted text is left behind.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with ExitStack() as checkpoints:
        for _, stage in cleaning_stages:
            with checkpoints.pop_all():
                docs = checkpoints.enter_context(
                    materialized(stage(spark, docs, sf_dir), spark)
                )
        plan = materialize(packing_stage(spark, docs, sf_dir))
        if output_dir:
            tables = {
                "documents": docs,
                "plan": plan,
                "sequences": training_sequences(docs, plan),
            }
            for name, df in tables.items():
                df.write.parquet(f"{output_dir}/{name}.parquet")
    return plan
