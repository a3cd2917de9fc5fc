"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from countersign.llm import jobs
from countersign.llm.corpus import read_table
from countersign.llm.secret_scan import SecretScanner, build_training_samples
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import physical_plan

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        " = ",
        ":",
        "=",
        "'",
        '"',
        " ",
    ),
    *("AKIA", "0123456789abcdef", "QRSTUVWX", "abc", "12345", "😀", "é", "\n", "﻿"),
]


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def reference_redaction(text: str, spans: list) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        parts += [text[cursor:start], "#"] if start >= cursor else []
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


@pytest.fixture(scope="module")
def scanner(spark, sample_dir) -> SecretScanner:
    return SecretScanner.fit(
        build_training_samples(read_table(spark, sample_dir, "documents"))
    )


def test_job_reports_rule_matches_and_does_not_flag_clean_documents(
    spark, sample_dir, sample_texts
):
    findings_df = jobs.secret_findings(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(findings_df))
    rows = findings_df.collect()
    assert len(rows) == len(sample_texts) and any(row.n_random for row in rows)
    for row in rows:
        spans = reference_spans(sample_texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == rule[0] for span in spans) for rule in RULES
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )
        assert spans or not row.spans


def test_spans_and_redaction_match_reference_on_adversarial_texts(documents, scanner):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.choice([3, 60]))) for _ in range(500)]
    texts += [
        "secret: token = abcdefg",
        "AKIA" + "A" * 15,
        "AKIA" + "1" * 24,
        "f" * 100_000,
    ]
    texts += ["é token=abcdef " * 5000]
    result_df = documents(texts).select(
        "text", scanner.spans("text"), scanner.redact("text", "#")
    )
    for text, spans, redacted in result_df.collect():
        assert [span for span in spans if span.kind != "random"] == reference_spans(
            text
        )
        assert redacted == reference_redaction(text, spans)


def test_flags_generic_random_strings_but_not_identifiers(documents, scanner):
    rng = random.Random(1)
    digits = string.digits
    letters = string.ascii_letters
    alphabets = [digits + chars for chars in (letters, letters + "+/", "ABCDEF")]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    non_secrets = """
        getUserAccountBalanceById AbstractSingletonProxyFactoryBean MAX_CONNECTION_POOL_SIZE
        internationalization_settings Donaudampfschifffahrtsgesellschaft state-of-the-art-methods
        /usr/local/share/documentation org/licenses/LICENSE-2 ------------------------
    """.split()
    docs = documents(f"See {token} here." for token in keys + non_secrets)
    flagged = [
        row[0] > 0 for row in docs.select(F.size(scanner.spans("text"))).collect()
    ]
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys)
    assert [
        token
        for token, is_flagged in zip(non_secrets, flagged[len(keys) :])
        if is_flagged
    ] == []


@pytest.mark.parametrize(("every", "size"), [(1, 32), (50, 20_000)])
def test_recall_is_robust_to_keys_and_blobs_in_training_data(
    documents, sample_texts, every, size
):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    texts = [
        (
            f"{text} {''.join(rng.choices(alphabet + '+/', k=size))}"
            if doc_id % every == 0
            else text
        )
        for doc_id, text in sample_texts.items()
    ]
    scanner = SecretScanner.fit(build_training_samples(documents(texts)))
    assert documents(keys).where(
        F.size(scanner.spans("text")) > 0
    ).count() >= 0.95 * len(keys)


def test_log_likelihood_ratio_matches_reference_markov_model(spark, documents):
    samples = {True: ["xqxqzzxq", "qx" * 20], False: ["abba", "abxabqabab"]}

    def transition_prob(label: bool, prev_char: str, next_char: str) -> float:
        counts = Counter()
        for sample in samples[label]:
            for bigram in zip(f"^{sample}", sample):
                counts[bigram] += 16 / len(sample)
        class_total = sum(
            n for (a, _), n in counts.items() if (a == "^") == (prev_char == "^")
        )
        char_total = sum(n for (a, _), n in counts.items() if a == prev_char)
        backoff_prob = (class_total + 1) / (class_total + 5) / 26
        return (
            backoff_prob
            + (counts[prev_char, next_char] + 67 * backoff_prob) / (char_total + 67)
        ) / 2

    rows = [
        (sample, label)
        for label, label_samples in samples.items()
        for sample in label_samples
    ]
    scanner = SecretScanner.fit(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    bigrams = zip("^xqabz", "xqabz")
    expected = sum(
        math.log(transition_prob(True, *bigram) / transition_prob(False, *bigram))
        for bigram in bigrams
    )
    (actual,) = documents(["xqabz"]).select(scanner.randomness(col("text"))).first()
    assert actual == pytest.approx(expected, abs=0.005)


def test_randomness_scores_reflect_training_labels(spark, documents):
    rows = [
        ("xq" * 10, True),
        ("ab" * 10, False),
        (None, True),
        ("é", False),
        ("ab", None),
    ] * 20
    scanner = SecretScanner.fit(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    scores_df = documents(["xqxqxq", "ababab", ""]).select(
        scanner.randomness(col("text"))
    )
    random_score, non_random_score, empty_score = (
        row[0] for row in scores_df.collect()
    )
    assert random_score > 5 and non_random_score < -5 and empty_score == 0


def test_edge_case_rows_are_unchanged(odd_documents):
    scanner = SecretScanner.fit(build_training_samples(odd_documents))
    actual = odd_documents.select(
        scanner.spans("text"), scanner.redact("text")
    ).collect()
    assert actual == [([], row[1]) for row in EDGE_CASE_ROWS]


def test_very_long_word_is_sampled_and_scanned(documents):
    docs = documents(["z" * 1_000_000])
    assert (
        docs.select(
            SecretScanner.fit(build_training_samples(docs)).spans("text")
        ).first()[0]
        == []
    )


def test_regex_rules_apply_without_training_samples(documents, no_documents):
    scanner = SecretScanner.fit(build_training_samples(no_documents))
    docs = documents(["passwd:hunter22 Zk3PqL9xW2vB7nT5mR8cY4"])
    assert docs.select(scanner.spans("text")).first()[0] == [("assign", 0, 15)]
    assert no_documents.select(scanner.spans("text")).collect() == []
