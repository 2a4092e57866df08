"""Detect PII in documents by classifying candidate spans with gradient-boosted trees.

High-recall patterns generate overlapping candidate spans. The trees score each one on its format and context, and a
calibrated threshold per kind selects those to redact. Spans that match a strict pattern are always selected. The model
runs as one SQL expression, so a corpus is processed in a single scan without a shuffle or a Python worker.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from taktline.llm.documents import (
    unwrap_input_columns,
    text_or_empty,
    wrap_input_columns,
)
from taktline.llm.pii.boosting import Forest
from taktline.llm.pii.examples import generate_labelled_examples
from taktline.llm.pii.patterns import PII_KINDS, find_candidate_spans, find_strict_spans
from taktline.llm.pii.spans import group_overlapping_spans, bind_once

_THRESHOLDS = np.linspace(0.5, 1, 51)


@dataclass(frozen=True)
class PiiDetector:
    """A trained model and, for each of ``PII_KINDS``, the probability threshold that a candidate must exceed."""

    forest: Forest
    thresholds: tuple[float, ...]


def train_detector(
    labelled_df: DataFrame, *, precision: float = 0.98, max_candidates: int = 50_000
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, ``start`` and ``end``.

    At most ``max_candidates`` candidate spans are used, sampled by a hash of their source text. Candidates from two
    thirds of the texts are used to fit the trees. The rest are held out to calibrate the model and to choose the
    lowest threshold for each kind that meets ``precision``.
    """
    texts_df = labelled_df.select(text_or_empty().alias("text"), "spans").repartition(
        "text"
    )
    candidates_df = texts_df.select(
        "spans",
        xxhash64("text").alias("draw"),
        inline(find_candidate_spans(col("text"), lit(True))),
    )
    candidate = struct(_kind_name(col("kind")).alias("kind"), "start", "end")
    is_match = exists(
        "spans",
        lambda span: struct(span["kind"], span["start"], span["end"]) == candidate,
    )
    examples_df = candidates_df.select(
        "draw", "kind", coalesce(is_match, lit(False)).alias("hit"), "features"
    )
    rows = examples_df.orderBy(*examples_df.columns).limit(max_candidates).collect()
    if len({row.draw % 3 == 0 for row in rows}) < 2:
        raise ValueError("There are too few labelled texts with candidates.")
    text_hashes, kinds, labels, features = map(np.array, zip(*rows))
    is_holdout = text_hashes % 3 == 0
    forest = Forest.fit(features[~is_holdout], labels[~is_holdout]).calibrated(
        features[is_holdout], labels[is_holdout]
    )

    def select_threshold(kind: int) -> float:
        eval_mask = is_holdout & (kinds == kind)
        predictions = forest.probabilities(features[eval_mask]) > _THRESHOLDS[:, None]
        return float(
            _THRESHOLDS[
                (predictions & labels[eval_mask]).sum(axis=1)
                >= precision * predictions.sum(axis=1)
            ][0]
        )

    return PiiDetector(forest, tuple(map(select_threshold, range(len(PII_KINDS)))))


def detect_pii(docs: DataFrame, detector: PiiDetector | None = None) -> DataFrame:
    """Add the detected PII ``spans`` to every row, replacing any column of that name.

    A span has ``kind``, ``start``, ``end`` (in code points, exclusive), ``strict`` and a ``probability``, which is 1
    for strict spans. Spans are sorted by start, then by kind in ``PII_KINDS`` order. Strict spans of different kinds
    may overlap; any other span is dropped if it overlaps a strict or more probable one. Ties go to the longer span,
    then the later one. Only ``text`` is read, without truncation, and a null or empty text has no spans. The default
    detector is trained on :mod:`examples`.
    """
    detector = detector or train_detector(generate_labelled_examples(docs.sparkSession))
    text = col("text")
    has_digit = col("has_digit")
    df = wrap_input_columns(
        docs, text=text_or_empty(), has_digit=text_or_empty().rlike("[0-9]")
    )
    df = df.withColumns(
        {
            "strict": find_strict_spans(text, has_digit),
            "proposed": find_candidate_spans(text, has_digit),
        }
    )

    def to_scored_spans(column: str, strict_sql: str, probability_sql: str) -> Column:
        fields = f"'start', x.start, 'kind', x.kind, 'end', x.end, 'strict', {strict_sql}, 'probability', {probability_sql}"
        return expr(f"transform({column}, x -> named_struct({fields}))")

    scored_spans = to_scored_spans(
        "proposed", "false", detector.forest.sql("x.features")
    )
    above_threshold = F.filter(
        scored_spans,
        lambda span: span["probability"] > lit(list(detector.thresholds))[span["kind"]],
    )
    sorted_spans = sort_array(
        concat(to_scored_spans("strict", "true", "1D"), above_threshold)
    )
    resolved_spans = flatten(
        transform(group_overlapping_spans(sorted_spans), _resolve_overlaps)
    )
    named_spans = transform(
        resolved_spans, lambda span: span.withField("kind", _kind_name(span["kind"]))
    )
    return unwrap_input_columns(df.withColumn("spans", named_spans), "spans")


def redact(text: Column, spans: Column) -> Column:
    """Replace each cluster of overlapping spans with a tag for the kind of its first span, such as ``<EMAIL>``."""

    def replace_clusters(characters: Column, clusters: Column) -> Column:
        def gap_before(i: Column, end: Column) -> Column:
            begin = coalesce(array_max(get(clusters, i - 1)["end"]), lit(0))
            return array_join(F.slice(characters, begin + 1, end - begin), "")

        def render_gap_and_tag(cluster: Column, i: Column) -> Column:
            return concat(
                gap_before(i, cluster[0]["start"]),
                lit("<"),
                upper(cluster[0]["kind"]),
                lit(">"),
            )

        return concat(
            array_join(transform(clusters, render_gap_and_tag), ""),
            gap_before(size(clusters), size(characters)),
        )

    def redact_if_any(clusters: Column) -> Column:
        redacted = bind_once(
            split(text, ""), lambda characters: replace_clusters(characters, clusters)
        )
        return when(size(clusters) > 0, redacted).otherwise(text)

    return bind_once(group_overlapping_spans(spans), redact_if_any)


def _kind_name(kind: Column) -> Column:
    return lit(list(PII_KINDS))[kind]


def _resolve_overlaps(cluster: Column) -> Column:
    """Greedily select spans by strictness, probability and length, skipping non-strict ones that overlap a selected span."""

    def with_sort_keys(span: Column) -> Column:
        sort_keys = span["strict"], span["probability"], span["end"] - span["start"]
        return struct(
            *(key.alias(f"merit_{i}") for i, key in enumerate(sort_keys)),
            span.alias("span"),
        )

    def add_if_allowed(selected: Column, span: Column) -> Column:
        has_overlap = exists(
            selected,
            lambda other: (other["start"] < span["end"])
            & (span["start"] < other["end"]),
        )
        return when(
            span["strict"] | ~has_overlap, concat(selected, array(span))
        ).otherwise(selected)

    ranked_spans = sort_array(transform(cluster, with_sort_keys), asc=False)["span"]
    return sort_array(aggregate(ranked_spans, F.slice(cluster, 1, 0), add_if_allowed))
