"""Array expressions for text spans. Offsets are in code points, and the end is exclusive.

All expressions operate within a row, so they need no shuffle, and none is quadratic in the number of spans per text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

# Number of context characters kept on each side of a match.
CONTEXT_CHARS = 32


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers with a Hillis-Steele scan (strides 1, 2, 4, ...)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return bind_once(
        values,
        lambda xs: aggregate(
            sequence(lit(0), log2(size(xs) + 1).cast("int")), xs, scan_step
        ),
    )


def find_matches(text: Column, pattern: str, kind: int) -> Column:
    """Return the leftmost, non-overlapping matches of a pattern, or null if there are none.

    Each match has a ``kind``, ``start``, ``end`` and ``value``, and the context ``before`` and ``after`` it.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                lit(kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def build_spans_if_any(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind_once(split(text, pattern), lambda gaps: build_spans(values, gaps)),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), build_spans_if_any)


def concat_non_null(arrays: list[Column]) -> Column:
    """Concatenate the arrays, skipping any that are null."""
    return flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))


def group_overlapping_spans(spans: Column) -> Column:
    """Group spans into clusters of transitively overlapping spans. The input must be sorted by ``start``."""

    def split_clusters(sorted_spans: Column, max_ends: Column) -> Column:
        boundaries = transform(
            sorted_spans,
            lambda span, i: when((i == 0) | (span["start"] >= get(max_ends, i - 1)), i),
        )
        return bind_once(
            F.filter(boundaries, lambda i: i.isNotNull()),
            lambda start_indices: transform(
                start_indices,
                lambda start, i: F.slice(
                    sorted_spans,
                    start + 1,
                    coalesce(get(start_indices, i + 1), size(sorted_spans)) - start,
                ),
            ),
        )

    return bind_once(
        spans,
        lambda sorted_spans: bind_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: split_clusters(sorted_spans, max_ends),
        ),
    )
