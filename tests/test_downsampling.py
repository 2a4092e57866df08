"""Tests for control chart downsampling against a pure Python reference implementation."""

import math
from random import Random
from statistics import fmean, pstdev

import pytest

from taktline.operators.downsampling import downsample_chart
from taktline.queries.spc import (
    SPC_CHART_DOWNSAMPLED_SQL,
    spc_chart_downsampled,
    spc_violation_count,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_df, make_temperature_readings

TARGET_POINTS = 12


def make_sample_series() -> dict[str, list[float]]:
    rng = Random(0)
    return {
        "noisy": [
            round(rng.gauss(60, 1) + 9 * (rng.random() < 0.02), 1) for _ in range(700)
        ],
        "smooth": [60 + math.sin(n / 40) for n in range(433)],
        "constant": [62.1] * 300,
        "rising by less than the tolerance": [60 + 1e-12 * n * n for n in range(300)],
        "one too many": [rng.random() for _ in range(TARGET_POINTS + 1)],
        "just enough": [rng.random() for _ in range(TARGET_POINTS)],
        "single": [60.0],
    }


def downsample_reference(values: list[float]) -> list[tuple]:
    """Return each bucket's index, selected position and violation count using Largest-Triangle-Three-Buckets."""
    n, selected = len(values), []
    boundaries = (
        range(n + 1)
        if n <= TARGET_POINTS
        else [
            0,
            *(1 + b * (n - 2) // (TARGET_POINTS - 2) for b in range(TARGET_POINTS - 1)),
            n,
        ]
    )
    buckets = [range(*bounds) for bounds in zip(boundaries, boundaries[1:])]
    for bucket, next_bucket in zip(buckets, [*buckets[1:], None]):
        areas = [0.0]
        if len(bucket) > 1:
            prev, (avg_x, avg_y) = selected[-1], (
                fmean(next_bucket),
                fmean(values[p] for p in next_bucket),
            )
            areas = [
                abs(
                    (prev - avg_x) * (values[p] - values[prev])
                    - (prev - p) * (avg_y - values[prev])
                )
                / 2
                for p in bucket
            ]
        selected.append(
            next(p for p, area in zip(bucket, areas) if area >= max(areas) - 1e-6)
        )
    center, sigma = fmean(values), pstdev(values)
    violations = [
        sum(sigma > 0 and abs(values[p] - center) > 3 * sigma for p in bucket)
        for bucket in buckets
    ]
    return list(zip(range(n), selected, violations))


@pytest.mark.parametrize(
    "bucket_points", [128, 8], ids=["whole buckets", "extremes of pieces"]
)
def test_chart_matches_reference_implementation(spark, bucket_points):
    rows = [
        row
        for name, values in make_sample_series().items()
        for row in make_temperature_readings(name, [None, *values, math.nan])
    ]
    chart_df = downsample_chart(
        make_df(spark, rows), points=TARGET_POINTS, bucket_points=bucket_points
    )
    expected = [
        (name, *point)
        for name, values in make_sample_series().items()
        for point in downsample_reference(values)
    ]
    assert sum(row[3] for row in expected) > TARGET_POINTS / 2
    assert_same_rows(
        chart_df.select("machine_id", "bucket", "position", "violations"), expected
    )


def test_sample_chart_preserves_violation_count(spark, sample_dir):
    chart_df = spc_chart_downsampled(spark, sample_dir)
    assert_matches_sql(chart_df, sample_dir, SPC_CHART_DOWNSAMPLED_SQL)
    assert (
        chart_df.groupBy().sum("violations").first()[0]
        == spc_violation_count(spark, sample_dir).first()[0]
    )


def test_rejects_too_few_target_points(spark):
    with pytest.raises(ValueError):
        downsample_chart(make_df(spark, []), points=2)
