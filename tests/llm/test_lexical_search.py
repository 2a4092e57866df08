"""Test ranked search against brute-force scoring of every query-document pair. All texts are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from taktline.llm.lexical_search import rank_documents
from taktline.llm.postings import read_index, write_index
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    generate_text,
    with_colliding_columns,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs: list[Doc], items: list[Doc], k: int) -> list[tuple]:
    doc_term_counts = [
        (doc.doc_id, Counter(tokenize(doc.text))) for doc in docs if tokenize(doc.text)
    ]
    n_docs = len(doc_term_counts)
    total_tokens = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_item, rows = defaultdict(set), []
    for item in items:
        terms_by_item[item.doc_id].update(tokenize(item.text))

    def score(query_terms: set, counts: Counter) -> int:
        length_norm = 50 + 50 * counts.total() * n_docs // total_tokens
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term, weight in idf.items()
        )

    for item_id, query_terms in terms_by_item.items():
        scored = sorted(
            (-score(query_terms, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return rows


def make_items_df(session, rows: list[Doc]):
    return with_colliding_columns(
        documents(session, rows).withColumnRenamed("doc_id", "item_id")
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"owners": 1},
        {"owners": 4, "bundle_items": 4, "block_bytes": 20_000, "vocabulary_bytes": 0},
    ],
    ids=["default", "one owner", "many bundles and blocks"],
)
def test_ranking_matches_brute_force(session, options):
    languages = ["en", "de", "fr"]
    docs = [
        Doc(
            n * 7 % 601,
            f"Everywhere, {generate_text(n % 450, 5 + n % 75, languages[n % 3])}",
        )
        for n in range(600)
    ]
    items = [
        Doc(n, f"{generate_text(n, 12, languages[n % 3]).upper()}-everywhere")
        for n in range(12)
    ]
    actual = rank_documents(
        documents(session, docs), make_items_df(session, items), k=7, **options
    )
    assert actual.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(actual, brute_force_search(docs, items, 7))


def test_breaks_ties_across_blocks_by_smallest_id(session):
    docs = [Doc(n * 13 % 101, "same text" if n % 2 else "other") for n in range(100)]
    actual = rank_documents(
        documents(session, docs),
        make_items_df(session, [Doc(1, "same")]),
        k=3,
        block_bytes=100,
    )
    assert_same_rows(actual, brute_force_search(docs, [Doc(1, "same")], 3))


def test_edge_case_documents_and_queries_match_brute_force(session, odd_docs):
    assert_same_rows(
        rank_documents(odd_docs, make_items_df(session, EDGE_CASE_DOCS)),
        brute_force_search(EDGE_CASE_DOCS, EDGE_CASE_DOCS, 50),
    )


def test_saved_indexes_are_searched_as_one_corpus(session, tmp_path):
    crawls = {
        "odd": EDGE_CASE_DOCS,
        "later": [Doc(n, generate_text(n, 20)) for n in range(60)],
        "empty": [],
    }
    for name, rows in crawls.items():
        write_index(
            documents(session, rows).coalesce(2), str(tmp_path / name), block_bytes=2000
        )
    index = read_index(session, *(str(tmp_path / name) for name in crawls))
    items = EDGE_CASE_DOCS[:6]
    actual = rank_documents(index, make_items_df(session, items), k=9)
    assert_same_rows(
        actual, brute_force_search([*EDGE_CASE_DOCS, *crawls["later"]], items, 9)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_index(documents(session, []), str(tmp_path / "odd"))


def test_empty_corpus_or_queries_return_no_results(session, odd_docs, no_docs):
    items = make_items_df(session, EDGE_CASE_DOCS[:3])
    assert rank_documents(no_docs, items).collect() == []
    assert rank_documents(documents(session, [Doc(1, "?!")]), items).collect() == []
    assert rank_documents(odd_docs, make_items_df(session, [])).collect() == []
