"""Test rank-order n-gram profiles against a pure Python reference and on held-out texts."""

from collections import Counter, defaultdict

import pytest

from taktline.llm import language_id
from taktline.llm.language_id import (
    identify_language,
    filter_by_language,
    fit_language_profiles,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text

LANGUAGES = ("de", "en", "fr")


def tie_break_key(ngram: str) -> int:
    """Encode an n-gram as a 64-bit integer. Up to three characters, keys sort by length, then lexicographically."""
    return (
        sum(
            ord(char) * 0x110017**position
            for position, char in enumerate(reversed(ngram))
        )
        % 2**64
    )


def build_ngram_profile(text: str, size: int, max_ngram_length: int) -> list[str]:
    counts = Counter()
    for word, frequency in Counter(
        "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ).items():
        for n in range(1, max_ngram_length + 1):
            for start in range(len(word) + 3 - n):
                counts[f" {word} "[start : start + n]] += frequency
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], tie_break_key(ngram)))[
        :size
    ]


@pytest.fixture(scope="module")
def profiles(session):
    return fit_language_profiles(
        documents(
            session, [Doc(0, generate_text(0, 2000, lang), lang) for lang in LANGUAGES]
        )
    )


@pytest.mark.parametrize("longest", [3, 4])
def test_edge_cases_match_reference(odd_docs, monkeypatch, longest):
    monkeypatch.setattr(language_id, "_WINDOW", 5000)
    text_by_language = defaultdict(str)
    for row in EDGE_CASE_DOCS:
        text_by_language[row.lang] += f" {row.text or ''}"
    ranks = {
        lang: {
            ngram: n
            for n, ngram in enumerate(
                build_ngram_profile(text_by_language[lang], 80, longest)
            )
        }
        for lang in LANGUAGES
    }
    expected = []
    for row in EDGE_CASE_DOCS:
        doc_profile = build_ngram_profile(row.text or "", 40, longest)
        distance, lang = min(
            (
                sum(
                    abs(lang_ranks[ngram] - n) if ngram in lang_ranks else 80
                    for n, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_ranks in ranks.items()
        )
        expected.append(
            (row.doc_id, lang, 1 - distance / (80 * len(doc_profile)))
            if doc_profile
            else (row.doc_id, "und", 0.0)
        )
    actual = identify_language(
        odd_docs,
        fit_language_profiles(odd_docs, size=80, longest_gram=longest),
        document_size=40,
    )
    assert_same_rows(actual.select("doc_id", "lang_pred", "score"), expected)


def test_classifies_held_out_documents_using_full_text(session, profiles):
    rows = [
        Doc(n, generate_text(n, 12, lang), lang)
        for n in range(1, 30)
        for lang in LANGUAGES
    ]
    rows.append(
        Doc(
            0, generate_text(1, 3000, "en") + " " + generate_text(1, 30_000, "de"), "de"
        )
    )
    assert (
        identify_language(documents(session, rows), profiles)
        .filter("lang != lang_pred")
        .count()
        == 0
    )


def test_filter_keeps_short_clean_texts_and_drops_unrecognized_texts(session, profiles):
    texts = [
        generate_text(5, 3),
        generate_text(6, 300, "fr"),
        None,
        "",
        "12 + 30",
        "это другой алфавит",
    ]
    filtered = filter_by_language(
        documents(session, [Doc(n, text, None) for n, text in enumerate(texts)]),
        profiles,
    )
    assert_same_rows(filtered, [Doc(0, texts[0], None), Doc(1, texts[1], None)])


def test_breaks_language_ties_alphabetically(session):
    docs = documents(session, [Doc(1, "same text", "b"), Doc(2, "same text", "a")])
    assert (
        identify_language(docs, fit_language_profiles(docs))
        .select("lang_pred", "score")
        .collect()
        == [("a", 1.0)] * 2
    )


def test_empty_profiles(odd_docs, no_docs):
    empty_profiles = fit_language_profiles(no_docs)
    assert identify_language(no_docs, empty_profiles).collect() == []
    assert identify_language(odd_docs, empty_profiles).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0.0)]
    assert filter_by_language(odd_docs, empty_profiles).count() == sum(
        any(map(str.isalpha, row.text or "")) for row in EDGE_CASE_DOCS
    )


def test_fit_ignores_und_label(session):
    assert list(
        fit_language_profiles(
            documents(session, [Doc(1, "some text", "und"), Doc(2, "more", "en")])
        ).ranked
    ) == ["en"]
