"""Test the LSH forest against brute-force pairwise comparison. All texts are synthetic."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from taktline.llm.minhash import crowds, forest
from taktline.llm.minhash.dedup import drop_minhash_duplicates, find_minhash_duplicates
from taktline.llm.prefixes import ShingleConfig
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_clusters(docs: list[Doc], threshold_percent: int) -> list[tuple]:
    tokenized_docs = [(doc.text or "").encode().lower().split() for doc in docs]
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized_docs
    ]
    labels = list(range(len(docs)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            doc.doc_id
            for doc, doc_label in zip(docs, labels)
            if doc_label == label and doc.doc_id is not None
        ]
        for label in labels
    ]
    min_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (doc.doc_id, len(shingles), min_id, doc.doc_id == min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def make_docs(texts: list[str]) -> list[Doc]:
    return [Doc(index * 37 % 1009, text) for index, text in enumerate(texts)]


@pytest.fixture
def compared_in_tiles(monkeypatch) -> list[int]:
    """Record how many texts fall back from the LSH forest to tiled comparison on each call."""
    counts = []
    original_remaining_links = crowds.remaining_links
    monkeypatch.setattr(
        crowds,
        "remaining_links",
        lambda *args: counts.append(args[0].count()) or original_remaining_links(*args),
    )
    return counts


def test_finds_all_duplicates_in_sparse_regions(session, compared_in_tiles):
    texts = [
        apply_random_edits(generate_text(n // 4, 60 + n), n, n % 4) for n in range(240)
    ]
    words = [f"w{n}" for n in range(24)]
    docs = make_docs(
        [*texts, " ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    )
    actual = find_minhash_duplicates(documents(session, docs), threshold=0.85)
    expected = brute_force_clusters(docs, 85)
    assert (
        expected[-3][2] == expected[-2][2] != expected[-1][2]
    ), "17 of 20 shingles link, and 16 don't"
    assert_same_rows(actual.drop("text_sha256"), expected)
    assert compared_in_tiles == []


def test_finds_all_duplicates_in_dense_regions(strained, compared_in_tiles):
    base_text = generate_text(1, 90)
    docs = make_docs(
        [apply_random_edits(base_text, n, 1 + n % 3) for n in range(260)]
        + [apply_random_edits(base_text[:500], n, 1) for n in range(40)]
    )
    actual = find_minhash_duplicates(
        documents(strained, docs), threshold=0.85, tile_shingles=4000
    )
    assert_same_rows(actual.drop("text_sha256"), brute_force_clusters(docs, 85))
    assert compared_in_tiles


def test_near_duplicates_and_templated_pages_skip_tiled_comparison(
    session, compared_in_tiles
):
    pages = [
        generate_text(1, 178) + "".join(f" own{n}x{i}" for i in range(20 + n % 9))
        for n in range(300)
    ]
    docs = make_docs(
        pages + [apply_random_edits(generate_text(2, 400), n, 1) for n in range(300)]
    )
    actual = find_minhash_duplicates(documents(session, docs), threshold=0.85)
    assert actual.filter("kept").count() == 301
    assert compared_in_tiles == []


def test_region_collision_rate_matches_lsh_probability(session):
    texts = [" ".join(f"w{n}" for n in range(start, start + 90)) for start in (0, 10)]
    sketch = forest.Forest(trees=3000).sketch(
        col("text").cast("binary"), ShingleConfig(1, Fraction(1))
    )
    a, b = (
        row[0].regions
        for row in documents(session, make_docs(texts)).select(sketch).collect()
    )
    assert np.mean(np.equal(a, b)) == pytest.approx(0.8**forest.REGION_DIGITS, abs=0.03)


def test_depth_increases_in_dense_regions(session):
    suffixes = [n << 48 for n in range(1, 8)] + [(1 << 56) + n for n in range(3)]
    rows = [(node, 9, [0], [suffix]) for node, suffix in enumerate(suffixes)]
    sketches = session.createDataFrame(
        rows, "node long, size long, regions array<long>, tails array<long>"
    )
    actual = (
        forest.neighbour_pairs(forest.build_sorted_trees(sketches))
        .filter("b IN (2, 7, 9)")
        .select("b", "a", "depth")
    )
    assert_same_rows(actual, [(2, 1, 6), (2, 0, 6), (7, 6, 5), (9, 8, 12), (9, 7, 12)])


def test_edge_cases_and_empty_table(odd_docs, no_docs):
    assert_same_rows(
        find_minhash_duplicates(odd_docs).drop("text_sha256"),
        brute_force_clusters(EDGE_CASE_DOCS, 80),
    )
    deduplicated = drop_minhash_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes and deduplicated.count() == sum(
        row[3] for row in brute_force_clusters(EDGE_CASE_DOCS, 80)
    )
    assert find_minhash_duplicates(no_docs).collect() == []
