"""Tests for rank-order n-gram language identification."""

from collections import Counter
from itertools import groupby

import pytest

from countersign.llm import jobs
from countersign.llm.corpus import read_table
from countersign.llm.language import LanguageProfiles
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, collect_multiset, generate_text


def reference_profile(texts: list[str], size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        for is_word, letters in groupby((text or "").lower(), str.isalpha):
            word = f" {''.join(letters)} " if is_word else ""
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(
    text: str, profiles: dict[str, list[str]]
) -> tuple[str, float]:
    ngrams = reference_profile([text], 300)
    penalty = max(300, *map(len, profiles.values()))
    if not ngrams:
        return "und", 0.0
    distances = {
        lang: sum(
            abs(profile.index(g) - i) if g in profile else penalty
            for i, g in enumerate(ngrams)
        )
        for lang, profile in profiles.items()
    }
    best_lang = min(sorted(distances), key=distances.get)
    return best_lang, 1 - distances[best_lang] / (penalty * len(ngrams))


def test_profiles_and_predictions_match_reference_on_edge_case_rows(odd_documents):
    expected = {
        lang: reference_profile(
            [row[1] for row in EDGE_CASE_ROWS if row[2] == lang], 1000
        )
        for lang in ("xa", "xb")
    }
    profiles = LanguageProfiles.fit(odd_documents)
    assert profiles.ngrams == expected
    for text, (lang, score) in odd_documents.select(
        "text", profiles.identify("text")
    ).collect():
        assert (lang, score) == pytest.approx(reference_prediction(text, expected))


def test_long_text_is_not_truncated(documents):
    profiles = LanguageProfiles(
        {
            lang: reference_profile([generate_text(0, 500, lang)], 1000)
            for lang in SYLLABLES
        }
    )
    docs = documents([generate_text(1, 30_000, "xa") + generate_text(2, 200_000, "xc")])
    assert docs.select(profiles.identify("text")["lang"]).first()[0] == "xc"


def test_ties_are_broken_alphabetically(documents):
    profiles = LanguageProfiles({"zz": ["a", " a"], "aa": ["a", " a"]})
    assert documents(["a"]).select(profiles.identify("text")["lang"]).first()[0] == "aa"


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(documents):
    profiles = LanguageProfiles(
        {"xa": reference_profile([generate_text(0, 500)], 1000)}
    )
    docs = documents(
        [generate_text(1), "Ka.", generate_text(2, lang="xc"), "1 2 3", "", None]
    )
    assert collect_multiset(profiles.keep_identified(docs), "doc_id") == Counter(
        [(0,), (1,)]
    )


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(
    documents, no_documents
):
    profiles = LanguageProfiles.fit(no_documents)
    docs = documents([generate_text(1), "?"])
    assert collect_multiset(docs.select(profiles.identify("text"))) == {
        (("und", 0.0),): 2
    }
    assert collect_multiset(profiles.keep_identified(docs), "doc_id") == {(0,): 1}
    assert no_documents.select(profiles.identify("text")).collect() == []


def test_held_out_sample_documents_are_identified(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = jobs.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)
