"""Jobs that run each operator on a full table with production parameters.

A job takes a Spark session and the directory containing ``documents``, ``labels`` and
``embeddings``. Classifier jobs hold out one fold of the documents from training and flag it in the
output, so that accuracy can be evaluated from the result.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    lit,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from countersign.llm.collocations import mine_collocations
from countersign.llm.corpus import in_fold, read_table
from countersign.llm.exact_dedup import find_exact_duplicates, text_digest
from countersign.llm.inner_product import top_inner_products
from countersign.llm.jaccard_join import JaccardJoin
from countersign.llm.language import LanguageProfiles
from countersign.llm.line_dedup import remove_repeated_lines
from countersign.llm.merkle import MerkleManifest
from countersign.llm.packing import PackingRules, assemble_sequences, pack
from countersign.llm.quality import QualityModel
from countersign.llm.secret_scan import (
    RANDOM_KIND,
    RULE_KINDS,
    SecretScanner,
    build_training_samples,
)
from countersign.llm.sentence_pieces import PieceModel
from countersign.llm.simhash import find_near_duplicates
from countersign.llm.token_pieces import tokenize_into_pieces
from countersign.llm.toxicity import ToxicityModel
from countersign.operators.joins import join_summary

SEQUENCE_TOKENS = 2048


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using profiles trained on 80% of the corpus."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(0, 5)
    profiles = LanguageProfiles.fit(docs.filter(~held_out))
    predictions = docs.select("doc_id", profiles.identify("text").alias("found"))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Find exact duplicates after whitespace normalization and mark which document to keep."""
    docs = read_table(spark, source, "documents")
    return find_exact_duplicates(docs, text_sha256=text_digest("text"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 other embeddings by quantized inner product for each id divisible by 20."""

    def quantize(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        return when(F.abs(scaled) < math.inf, floor(scaled))

    embeddings = read_table(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity using a model trained on two thirds of the corpus."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, _read_labels(spark, source, "toxic").filter(~held_out)
    )
    return _build_predictions(docs, held_out, model.score("text"), threshold=0.7)


def piece_encodings(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether the text round-trips."""
    model = PieceModel(model_file or _vocabulary_path("piece_bpe_32k.model"))
    docs = read_table(spark, source, "documents")
    encoded = docs.select("doc_id", "text", model.round_trip("text").alias("coded"))
    round_trips = (col("coded.decoded") == coalesce("text", lit(""))).alias(
        "round_trips"
    )
    return encoded.select(
        "doc_id", size("coded.ids").alias("n_ids"), "coded.ids", round_trips
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for quality using a model trained on 80% of the corpus."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(0, 5)
    model = QualityModel.fit(
        docs, _read_labels(spark, source, "quality").filter(~held_out)
    )
    return _build_predictions(docs, held_out, model.score("text"), threshold=0.3)


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the rule-based spans."""
    docs = read_table(spark, source, "documents")
    scanner = SecretScanner.fit(build_training_samples(docs))
    findings = docs.select("doc_id", scanner.spans("text").alias("spans"))
    return findings.select(
        "doc_id",
        *(
            size(_filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(_listed(_filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        _listed(col("spans")).alias("spans"),
        size(_filter_spans(RANDOM_KIND)).cast("bigint").alias("n_random"),
    )


def texts_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing two edits for 16+ character lines."""
    cleaned = remove_repeated_lines(read_table(spark, source, "documents"))
    return cleaned.withColumn("n_removed", size("removed"))


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Build the corpus packing plan, which assigns each document piece to a training sequence."""
    return packing_plan(read_table(spark, source, "documents"), tokenizer_file)


def packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to avoid shuffling them."""
    return pack(
        _build_checksummed_pieces(docs, tokenizer_file).drop("ids"),
        PackingRules(SEQUENCE_TOKENS),
    )


def training_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Build training sequences from the documents' ``packing_plan``; see ``assemble_sequences``.

    Evaluating the result fails if a planned piece is missing from ``docs`` or its checksum differs.
    """
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    pieces = (
        _build_checksummed_pieces(docs, tokenizer_file)
        .drop("start")
        .dropDuplicates(join_keys)
    )
    token_ids = coalesce("ids", raise_error("The plan was made from other documents."))
    return assemble_sequences(
        join_summary(plan, pieces, join_keys).withColumn("ids", token_ids)
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents connected by SimHash fingerprints within a Hamming distance of 2."""
    components = find_near_duplicates(read_table(spark, source, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def top_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Rank the top 2,000 bigram and trigram collocations for each language."""
    docs = read_table(spark, source, "documents")
    return mine_collocations(
        docs, max_words=3, min_count=10, absorbed_percent=50, per_language=2000
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 85% on four-word shingles."""
    docs = read_table(spark, source, "documents")
    return JaccardJoin(docs, shingle_words=4, percent=85).classes()


def corpus_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Build each document's Merkle inclusion proof, via its language root to the corpus root."""
    return MerkleManifest(read_table(spark, source, "documents")).proofs()


def _build_checksummed_pieces(docs: DataFrame, tokenizer_file: str | None) -> DataFrame:
    tokenizer_file = tokenizer_file or _vocabulary_path("word_bpe_49k.json")
    pieces = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _read_labels(spark: SparkSession, source: str, column: str) -> DataFrame:
    return read_table(spark, source, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _vocabulary_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
