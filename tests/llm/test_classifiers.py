"""Tests for the toxicity and quality models and their training data sampling."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from countersign.llm import jobs
from countersign.llm.corpus import in_fold, sample_labelled_docs, read_table
from countersign.llm.quality import QualityModel
from countersign.llm.text_features import FEATURES, describe, feature_matrix
from countersign.llm.toxicity import ToxicityModel, _hash_terms
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, collect_multiset, generate_text

MODELS = [ToxicityModel, QualityModel]
JOBS = [
    (jobs.toxicity_scores, "toxic", (1, 3)),
    (jobs.quality_scores, "quality", (0, 5)),
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def scores(model, docs) -> np.ndarray:
    return np.array([row[0] for row in docs.select(model.score("text")).collect()])


@pytest.mark.parametrize(("job", "label", "fold"), JOBS)
def test_classifies_held_out_documents_accurately(spark, sample_root, job, label, fold):
    data_dir = str(sample_root / "sf0.1")
    scored = job(spark, data_dir).join(read_table(spark, data_dir, "labels"), "doc_id")
    counts = collect_multiset(scored.filter("held_out"), label, "predicted")
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 0] > 0.9 * (counts[0, 0] + counts[0, 1])
    assert counts[0, 0] + counts[1, 1] > 0.97 * counts.total()


@pytest.mark.parametrize(("job", "label", "fold"), JOBS)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_root, tmp_path, job, label, fold
):
    data_dir = sample_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    labels = read_table(spark, str(data_dir), "labels")
    flipped = labels.withColumn(
        label, labels[label].bitwiseXOR(in_fold(*fold).cast("int"))
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_multiset(job(spark, str(tmp_path))) == collect_multiset(
        job(spark, str(data_dir))
    )


def test_factors_learn_pairwise_term_interactions(spark, documents):
    # Synthetic words: each insult is toxic with one group and harmless with the other.
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    texts = [
        f"{('glorp', 'zibb')[insult]} {generate_text(doc_id, 8)} {('venusians', 'plutonians')[group]}"
        for doc_id, (insult, group) in enumerate(pairs)
    ]
    toxic = np.array([insult == group for insult, group in pairs])
    labels = create_labels_df(spark, enumerate(map(int, toxic[:600])))
    model = ToxicityModel.fit(documents(texts), labels)
    held_out = documents(texts[600:])
    additive = replace(model, factors=0 * model.factors)
    assert ((scores(model, held_out) > 0.5) == toxic[600:]).mean() > 0.98
    assert ((scores(additive, held_out) > 0.5) == toxic[600:]).mean() < 0.8


@pytest.mark.parametrize("all_labelled", [False, True])
def test_learns_term_pairs_injected_into_real_texts(
    spark, sample_root, documents, all_labelled
):
    # Inject synthetic word pairs into a fifth of the texts; neither word is predictive alone.
    real_texts = pq.read_table(sample_root / "sf0.1" / "documents.parquet")["text"][
        :6000
    ].to_pylist()
    rng, labels, texts = random.Random(0), [], []
    for doc_id, text in enumerate(real_texts):
        insult = rng.randrange(2)
        group = rng.randrange(2)
        is_injected = doc_id % 5 == 0
        pair = ("glorp", "zibb")[insult], ("venusians", "plutonians")[group]
        texts.append(f"{pair[0]} {text} {pair[1]}" if is_injected else text)
        if is_injected or all_labelled:
            labels.append((doc_id, int(is_injected and insult == group)))
    labels_df = create_labels_df(spark, labels)
    model = ToxicityModel.fit(documents(texts), labels_df.filter("doc_id < 4500"))
    held_out = documents(texts).join(labels_df.filter("doc_id >= 4500"), "doc_id")
    counts = collect_multiset(held_out.select("label", model.score("text") >= 0.7))
    assert (
        counts[1, True] >= 9 * counts[1, False]
        and counts[0, False] >= 19 * counts[0, True]
    )


def test_toxicity_score_matches_explicit_sum_over_terms_and_pairs(documents):
    texts = [generate_text(1, 12), generate_text(2, 5) * 3, ""]
    rng = np.random.default_rng(0)
    term_hashes = _hash_terms(pa.array(texts)).to_pylist()
    terms = np.unique(term_hashes[0][::2] + term_hashes[1])
    weights = rng.normal(0, 0.1, len(terms))
    factors = rng.normal(0, 0.05, (len(terms), 3))
    expected = []
    for indices in (np.flatnonzero(np.isin(terms, hashes)) for hashes in term_hashes):
        pairwise_sum = sum(factors[a] @ factors[b] for a, b in combinations(indices, 2))
        expected.append(1 / (1 + np.exp(0.5 - weights[indices].sum() - pairwise_sum)))
    model = ToxicityModel(terms, -0.5, weights, factors)
    assert list(scores(model, documents(texts))) == pytest.approx(expected)


def test_distinguishes_repeated_word_from_single_occurrence(spark, documents):
    # "glorp" is a synthetic word that is toxic only when repeated.
    toxic = np.arange(600) % 4 == 0
    texts = [
        generate_text(doc_id, 20) + " glorp" * (1 + int(is_toxic))
        for doc_id, is_toxic in enumerate(toxic)
    ]
    model = ToxicityModel.fit(
        documents(texts), create_labels_df(spark, enumerate(map(int, toxic[:400])))
    )
    assert ((scores(model, documents(texts[400:])) >= 0.7) == toxic[400:]).all()


def test_detects_insult_at_end_of_long_text(spark, documents):
    # "glorp" is a synthetic insult.
    texts = [
        generate_text(doc_id, 10 + doc_id) + " Glorp!" * (doc_id % 4 == 0)
        for doc_id in range(300)
    ]
    labels = create_labels_df(
        spark, ((doc_id, int(doc_id % 4 == 0)) for doc_id in range(300))
    )
    model = ToxicityModel.fit(documents(texts), labels)
    clean_score, toxic_score = scores(
        model, documents([LONG_TEXT, LONG_TEXT + " glorping"])
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_pair_tables_learn_feature_interactions():
    matrix = np.random.default_rng(0).random((4000, len(FEATURES)))
    labels = ((matrix[:, 2] > 0.6) == (matrix[:, 7] > 0.45)).astype(int)
    pairwise, additive = (
        QualityModel.from_features(matrix[:3000], labels[:3000], n) for n in (1, 0)
    )
    assert pairwise.tables[-1].features == (FEATURES[2], FEATURES[7])
    assert ((pairwise.chances(matrix[3000:]) > 0.5) == labels[3000:]).mean() > 0.92
    assert ((additive.chances(matrix[3000:]) > 0.5) == labels[3000:]).mean() < 0.75


def test_quality_score_matches_sum_of_table_lookups():
    matrix = np.random.default_rng(1).random((300, len(FEATURES)))
    model = QualityModel.from_features(
        matrix, (matrix[:, 0] > matrix[:, 1]).astype(int), 2
    )
    for row, probability in zip(matrix[:20], model.chances(matrix)):
        values, log_odds = dict(zip(FEATURES, row)), model.intercept
        for table in model.tables:
            axes = zip(table.features, table.edges)
            bins = tuple(
                sum(edge < values[name] for edge in edges) for name, edges in axes
            )
            log_odds += table.log_odds[bins]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_extracts_features_from_short_and_empty_texts():
    features = describe("Go go GO 42!\n\nGo go GO 42!")
    assert (features.letters, features.capitals, features.digits) == (
        12 / 18,
        6 / 12,
        4 / 18,
    )
    assert (
        features.commonest_word,
        features.doubled_words,
        features.repeated_trigrams,
    ) == (0.75, 0.5, 0.25)
    assert (
        features.words_per_line,
        features.finished_lines,
        features.repeated_lines,
    ) == (4, 1, 0.5)
    assert not feature_matrix(pa.array([""])).any()


@pytest.mark.parametrize("model_type", MODELS)
def test_scores_all_edge_case_rows(spark, odd_documents, model_type):
    label_rows = [(1, 0), (2, 0), (5, 1), (5, 0), (6, 1), (7, None), (None, 1), (99, 1)]
    labels = create_labels_df(spark, label_rows)
    actual = scores(model_type.fit(odd_documents, labels), odd_documents)
    assert len(actual) == len(EDGE_CASE_ROWS) and ((0 < actual) & (actual < 1)).all()
    assert actual[0] == actual[1] and actual[4] == actual[5] > actual[0]


@pytest.mark.parametrize("model_type", MODELS)
def test_fits_with_no_labels_or_single_class(
    spark, documents, no_documents, model_type
):
    docs = documents([generate_text(1), generate_text(2), None])
    empty_model = model_type.fit(no_documents, create_labels_df(spark, []))
    assert (
        list(scores(empty_model, docs)) == [0.5] * 3
        and len(scores(empty_model, no_documents)) == 0
    )
    assert (
        scores(model_type.fit(docs, create_labels_df(spark, [(0, 1), (1, 1)])), docs)
        > 0.5
    ).all()


def test_sample_is_bounded_and_independent_of_partitioning(spark, documents):
    docs = documents(map(str, range(1000)))
    labels = create_labels_df(
        spark, ((doc_id, doc_id % 2) for doc_id in range(500, 3000))
    )
    first, second = (
        collect_multiset(sample_labelled_docs(docs.repartition(n), labels, 40))
        for n in (1, 7)
    )
    assert first == second and first.total() == 40
