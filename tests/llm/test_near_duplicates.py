"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from taktline.llm import near_duplicates as joining
from taktline.llm.components import connected_components
from taktline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from taktline.llm.prefixes import ShingleConfig
from taktline.plans.scratch import Scratch
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    apply_random_edits,
    generate_text,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def brute_force_clusters(
    rows: list[Doc], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    tokenized_docs = [(row.text or "").encode().lower().split() for row in rows]
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in tokenized_docs
    ]
    edges = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    )
    components = reference_components(range(len(rows)), edges)
    min_ids = (
        min({rows[member].doc_id for member in components[n]} - {None}, default=None)
        for n in range(len(rows))
    )
    return [
        (row.doc_id, len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_edge_cases_match_brute_force(odd_docs):
    assert_same_rows(
        find_near_duplicates(odd_docs).select(*RESULT_COLUMNS),
        brute_force_clusters(EDGE_CASE_DOCS, 5, 80),
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 70)])
def test_dense_clusters_chains_and_shared_passages_near_threshold(
    session, monkeypatch, width, percent
):
    monkeypatch.setattr(joining, "_LANE_TEXTS", 25)
    rng, texts = Random(width), [generate_text(0, 90)]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 1 + step % 2))
    texts += [
        apply_random_edits(generate_text(1, 100), n, n % 6)
        + f" {generate_text(n % 3 + 2, 30)}" * (n % 2)
        for n in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(10 + n // 4, 20 + n // 4 * 3), n, n % 4)
        for n in range(160)
    ]
    texts += [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 8)))
        for _ in range(150)
    ]
    rows = [
        Doc(doc_id, text)
        for doc_id, text in zip(rng.sample(range(10**6), len(texts)), texts)
    ]
    actual = find_near_duplicates(
        documents(session, rows),
        words=width,
        threshold=percent / 100,
        chunk_bytes=20_000,
    )
    assert_same_rows(
        actual.select(*RESULT_COLUMNS), brute_force_clusters(rows, width, percent)
    )


def test_similarity_threshold_is_inclusive(session):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in [("a", 20), ("a", 17), ("b", 20), ("b", 16)]
    ]
    actual = find_near_duplicates(
        documents(session, map(Doc, range(4), texts)), words=1, threshold=0.85
    )
    assert dict(actual.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_large_cluster_requires_few_pair_verifications(session, monkeypatch):
    original_verified = joining._verified
    pair_counts = []
    monkeypatch.setattr(
        joining,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verified(*args),
    )
    rows = [Doc(n, f"{generate_text(0, 100)} own{n % 600}") for n in range(900)]
    assert find_near_duplicates(documents(session, rows)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(pair_counts) < 20 * 600


def test_prefix_is_extended_only_while_cost_is_low():
    config = ShingleConfig(5, Fraction(4, 5), 8)
    assert config.matches_needed(np.array([3] * 100)) > 3
    assert config.matches_needed(np.array([3] * 22 + [10_000] * 78)) == 2


def test_drop_duplicates_keeps_one_full_row_per_component(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(n,) for n in (-5, 1, None, None, 2, 3, 4, 5, 7, 8, 9, 10)],
    )


def test_connected_components_of_path_star_and_random_graphs(session):
    rng = Random(1)
    nodes = rng.sample(range(10**9), 1000)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:600]),
    ]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(250)]
    with Scratch(session) as scratch:
        actual = connected_components(
            session.createDataFrame(edges, "a long, b long"), scratch
        ).collect()
    roots = {
        node: min(component)
        for node, component in reference_components(nodes, edges).items()
    }
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_empty_table(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_templated_pages_generate_no_candidates(session, monkeypatch):
    candidate_counts = []
    find_candidates = joining.meetings
    monkeypatch.setattr(
        joining,
        "meetings",
        lambda *args: candidate_counts.append(find_candidates(*args).count())
        or find_candidates(*args),
    )
    unique_word_counts = [12] * 30 + [*range(22, 30)] * 30
    rows = [
        Doc(n, generate_text(1, 178) + "".join(f" own{n}x{i}" for i in range(n_unique)))
        for n, n_unique in enumerate(unique_word_counts)
    ]
    actual = find_near_duplicates(
        documents(session, rows), words=4, threshold=0.85
    ).select(*RESULT_COLUMNS)
    assert_same_rows(actual, brute_force_clusters(rows, 4, 85))
    assert candidate_counts == [0]
