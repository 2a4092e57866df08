"""Test PII detection against reference regexes and hand-written cases. All addresses and numbers are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from taktline.llm.pii.boosting import Forest
from taktline.llm.pii.detector import (
    _resolve_overlaps,
    detect_pii,
    redact,
    train_detector,
)
from taktline.llm.pii.examples import generate_labelled_examples
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

REDACTION_CASES = {
    "😀 é ann@example.org.": "😀 é <EMAIL>.",
    "Write to ann [at] example [dot] org today": "Write to <EMAIL> today",
    "Reach me on (212) 555-0147, please": "Reach me on <PHONE>, please",
    "phone: 2125550147": "phone: <PHONE>",
    "from 2001:db8::8a2e:7334 and 192[.]0[.]2[.]17": "from <IP> and <IP>",
    "paid with 4111.1111.1111.1111 then": "paid with <CARD> then",
    "+1 (212) 555-0147 4111111111111111 192.0.2.1": "<PHONE> <CARD> <IP>",
    "+4 111 1111 1117": "<PHONE>",
}
NON_PII_TEXTS = [
    "Order 2125550147 left on 2024-03-15 at 10:15:30.",
    "Apache License, Version 2.0, 1999-2024, ISBN 978-3-161-48410-0",
    "It cost $12 345 678, or 3.14159265 apiece, says @someone at noon.",
]


def reference_strict_spans(text: str) -> list[tuple]:
    spans = []
    for pattern_index, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in reversed(match[0]) if c.isdigit()]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((match.start(), pattern_index, kind, match.end()))
    return [(start, kind, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def detector(session):
    return train_detector(generate_labelled_examples(session))


@pytest.fixture
def find(session, detector):
    return lambda texts: detect_pii(
        documents(session, (Doc(0, text) for text in texts)), detector
    )


def test_strict_spans_match_reference_patterns(find):
    fragments = [
        *"a_@@...+ -()😀\n0",
        "b.c",
        "255",
        "256",
        "007",
        "1.2.3",
        "4111111111111111",
        "+49 30",
        "123456",
    ]
    rng = Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ] + ["a@b.c_d@e.f"]
    rows = find(texts).collect()
    assert all(
        [span[:3] for span in row.spans if span.strict]
        == reference_strict_spans(row.text)
        for row in rows
    )
    assert {span.kind for row in rows for span in row.spans if span.strict} == set(
        REFERENCE_PATTERNS
    )


def test_redacts_alternative_formats_and_preserves_non_pii(find):
    actual = find([*REDACTION_CASES, *NON_PII_TEXTS, None]).select(
        "text", redact(col("text"), col("spans"))
    )
    assert dict(actual.collect()) == REDACTION_CASES | {
        text: text for text in [*NON_PII_TEXTS, None]
    }


def test_recall_and_precision_on_held_out_examples(session, detector):
    held_out = generate_labelled_examples(session, 1000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(held_out, detector).collect()
    expected = {
        (n, s.kind, s.start, s.end) for n, row in enumerate(rows) for s in row.truth
    }
    predicted = {
        (n, s.kind, s.start, s.end): s.strict
        for n, row in enumerate(rows)
        for s in row.spans
    }
    non_strict = {span for span, is_strict in predicted.items() if not is_strict}
    assert (
        len(expected & set(predicted)) / len(expected) >= 0.9
        and len(expected & non_strict) / len(non_strict) >= 0.95
    )


def test_scales_to_long_repetitive_texts_and_many_spans(find):
    texts = [
        "1" * 200_000,
        "1 " * 50_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "a@b.org " * 3000,
    ]
    assert [len(row.spans) for row in find(texts).collect()] == [0, 0, 0, 1, 3000]


def test_edge_cases_have_no_pii_and_plan_has_no_python_udf_or_shuffle(
    odd_docs, no_docs, detector, capsys
):
    actual = detect_pii(odd_docs, detector)
    assert actual.select("spans", "strict").collect() == [([], "mine")] * len(
        EDGE_CASE_DOCS
    )
    actual.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    assert detect_pii(no_docs, detector).collect() == []


def test_forest_is_calibrated_and_sql_predictions_match_python(session):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (6000, 3))
    true_probabilities = np.where((features[:, 0] > 1) ^ (features[:, 1] > 0), 0.9, 0.2)
    labels = rng.random(6000) < true_probabilities
    forest = Forest.fit(features[:3000], labels[:3000], 10).calibrated(
        features[3000:], labels[3000:]
    )
    assert abs(forest.probabilities(features) - true_probabilities).mean() < 0.04
    features_df = session.createDataFrame(
        [(row,) for row in features[:50].tolist()], "f array<int>"
    )
    sql_probabilities = [
        probability
        for (probability,) in features_df.selectExpr(forest.sql("f")).collect()
    ]
    assert sql_probabilities == pytest.approx(forest.probabilities(features[:50]))


def test_spans_do_not_depend_on_unrelated_text(session, detector):
    # These addresses are synthetic.
    texts = [
        "write to ann [At] example [Dot] org",
        "mail bob (aT) example {Dot} com now",
        "see it at example.org",
    ]
    rows = [
        Doc(n, text + suffix)
        for n, text in enumerate(texts)
        for suffix in ("", " and so on. A polka dot dress.")
    ]
    spans = [
        row.spans for row in detect_pii(documents(session, rows), detector).collect()
    ]
    assert (
        spans[0::2] == spans[1::2]
        and [span.kind for span in spans[0] + spans[2]] == ["email"] * 2
    )


def test_overlap_resolution_breaks_ties_by_longest_then_latest_span(session):
    spans_type = "array<struct<start: int, kind: int, end: int, strict: boolean, probability: double>>"
    clusters = [([(0, 3, 9, False, 0.9), (2, 2, end, False, 0.9)],) for end in (10, 11)]
    resolved_starts = session.createDataFrame(clusters, f"spans {spans_type}").select(
        _resolve_overlaps(col("spans"))["start"]
    )
    assert resolved_starts.collect() == [([0],), ([2],)]
