"""Test exact deduplication against a reference implementation that groups by text in a dict."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from taktline.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text


def reference_exact_duplicates(rows: list[Doc]) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id), reverse=True
    ):
        groups[row.text or ""].append(row.doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_edge_cases_match_reference(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs), reference_exact_duplicates(EDGE_CASE_DOCS)
    )


@pytest.mark.parametrize(
    "options",
    [{"bucket_bytes": 4000}, {"hash_of": lambda text: length(text).cast("long")}],
    ids=["split buckets", "colliding hashes"],
)
def test_skewed_duplicate_groups_match_reference(session, options):
    rows = [Doc(n, generate_text(n % 150 if n % 3 else -1, 4)) for n in range(900)] + [
        Doc(900, "alone in its length" * 9)
    ]
    assert_same_rows(
        find_exact_duplicates(documents(session, rows), **options),
        reference_exact_duplicates(rows),
    )


def test_index_chains_hash_collisions(session, tmp_path):
    docs = documents(session, map(Doc, range(4), ["ab", "cd", "ab", "e"]))
    find_exact_duplicates(
        docs, hash_of=lambda text: length(text).cast("long"), index_path=str(tmp_path)
    )
    entries = session.read.parquet(str(tmp_path / "entries")).select(
        "hash", "link", "text", "keep_id", "group_size"
    )
    assert_same_rows(
        entries, [(1, 1, None, 3, 1), (2, 1, "ab", 2, 2), (2, 2, "cd", 1, 1)]
    )


def test_drop_duplicates_keeps_one_full_row_per_text(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    expected = [
        (doc_id, digest, "mine")
        for doc_id, _, _, is_kept, digest in reference_exact_duplicates(EDGE_CASE_DOCS)
        if is_kept
    ]
    assert_same_rows(
        deduplicated.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)", "key"),
        expected,
    )


def test_empty_table(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
