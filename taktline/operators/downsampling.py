"""Downsample control charts to a fixed number of points, preserving their shape and violation counts.

Uses Largest-Triangle-Three-Buckets (LTTB): a machine's points are split into equal buckets and, from left to right,
each bucket selects the point that forms the largest triangle with the previously selected point and the mean of the
next bucket (Steinarsson, "Downsampling Time Series for Visual Representation", 2013).

LTTB is sequential, so it must not process every point of a long series. Such a series is pruned to the min and max of
each short segment. All buckets are then checked in parallel for a better point than the one selected, and LTTB is
rerun with those points added until none remain. The result is therefore identical to running LTTB over all points.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from taktline.operators import spc
from taktline.operators.readings import plan_running_slices, select_running_values
from taktline.plans.lookup import LookupTable
from taktline.plans.running import running_count, with_running_aggregates
from taktline.plans.scratch import Scratch, checkpoint_result
from taktline.rules import CHART_POINTS

# Approximate maximum number of candidate points per bucket in an LTTB pass.
BUCKET_POINTS = 128

# Triangle areas within this tolerance of the maximum are tied, and the earliest point is selected.
_AREA_TOLERANCE = 1e-6

_BUCKET_KEYS = ("machine_id", "bucket")
_POINT_TYPE = "struct<position: bigint, value: double, id: bigint, ts: timestamp_ntz, out_of_control: int>"
_SELECTION_TYPE = (
    f"struct<bucket: int, violations: bigint, kept: {_POINT_TYPE}, behind: {_POINT_TYPE}, "
    "ahead: struct<position: double, value: double>, largest: double>"
)


def downsample_chart(
    readings: DataFrame,
    sensor: str = "temperature",
    points: int = CHART_POINTS,
    bucket_points: int = BUCKET_POINTS,
) -> DataFrame:
    """Return up to ``points`` control chart rows per machine, each with the count of ``violations`` in its ``bucket``.

    ``position`` indexes the RUNNING readings with a non-null value, ordered by time and then id. The first and last get
    their own buckets, as does every reading of a short enough series. ``bucket_points`` affects only performance.
    """
    if points < 3 or bucket_points < 2:
        raise ValueError(
            "A chart needs at least three points, and a walk at least two of each bucket"
        )
    chart_lines = LookupTable(
        spc.build_chart_lines(spc.control_limits(readings, sensor), "n"), "machine_id"
    )
    flagged = spc.flag_out_of_control(
        chart_lines.join(
            select_running_values(readings, [sensor]).dropna(subset=sensor)
        ),
        sensor,
    )
    numbered = with_running_aggregates(
        flagged,
        ["machine_id"],
        ["ts", "id"],
        {"_nth": running_count()},
        plan_running_slices(readings),
    )
    position = col("_nth") - 1
    point = (
        struct(position, sensor, "id", "ts", "out_of_control")
        .cast(_POINT_TYPE)
        .alias("point")
    )
    series = numbered.select(
        "machine_id", "n", _bucket_index(position, points).alias("bucket"), point
    )

    is_long = col("n") > points * bucket_points
    if chart_lines.rows.filter(is_long).isEmpty():
        selections = _run_lttb(_to_single_point_segments(series))
    else:
        with Scratch(readings.sparkSession) as scratch:
            series = scratch.stage(series)
            selections = checkpoint_result(
                _run_lttb(_to_single_point_segments(series.filter(~is_long)))
            )
            selections = selections.unionByName(
                _run_lttb_with_pruning(
                    series.filter(is_long), points * bucket_points // 2, scratch
                )
            )
    downsampled = chart_lines.join(
        selections.select(*_BUCKET_KEYS, "kept.*", "violations")
    ).withColumnRenamed("value", sensor)
    return downsampled.select(
        *_BUCKET_KEYS,
        "position",
        "id",
        "ts",
        sensor,
        *spc.CONTROL_LINE_COLUMNS,
        "out_of_control",
        "violations",
    )


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend + divisor - 1, divisor)


def _bucket_index(position: Column, points: int) -> Column:
    n = col("n")
    interior_bucket = _ceil_div(position * (points - 2), greatest(n - 2, lit(1)))
    return (
        when(n <= points, position)
        .when(position == n - 1, points - 1)
        .otherwise(interior_bucket)
        .cast("int")
    )


def _triangle_area(prev_point: Column, point: Column, next_mean: Column) -> Column:
    """Return the triangle's area, or 0 at either end of a series, where a vertex is null."""
    left_term = (prev_point["position"] - next_mean["position"]) * (
        point["value"] - prev_point["value"]
    )
    right_term = (prev_point["position"] - point["position"]) * (
        next_mean["value"] - prev_point["value"]
    )
    return coalesce(F.abs(left_term - right_term) / 2, lit(0.0))


def _to_single_point_segments(series: DataFrame) -> DataFrame:
    """Convert each point to its own segment for :func:`_run_lttb`."""
    return series.select(
        *_BUCKET_KEYS,
        array("point").alias("candidates"),
        *(col("point.position").alias(name) for name in ("first", "last")),
        col("point.value").alias("total"),
        col("point.out_of_control").alias("violations"),
    )


def _run_lttb(segments: DataFrame) -> DataFrame:
    """Select each bucket's ``kept`` point, with the vertices ``behind`` and ``ahead`` and the ``largest`` area found.

    A segment has ``candidates``, and the ``first`` and ``last`` position, ``total`` and ``violations`` of all its points.
    """
    first, last = F.min("first"), F.max("last")
    mean = struct(
        ((first + last) / 2).alias("position"),
        (F.sum("total") / (last - first + 1)).alias("value"),
    )
    buckets = (
        segments.repartition("machine_id")
        .groupBy(*_BUCKET_KEYS)
        .agg(
            sort_array(flatten(collect_list("candidates"))).alias("candidates"),
            F.sum("violations").alias("violations"),
            mean.alias("mean"),
        )
    )
    buckets = buckets.withColumn(
        "ahead", lead("mean").over(Window.partitionBy("machine_id").orderBy("bucket"))
    )

    def append_selection(selections: Column, bucket: Column) -> Column:
        prev_point = try_element_at(selections, lit(-1))["kept"]
        points = bucket["candidates"]
        next_mean = bucket["ahead"]

        def select_point(max_area: Column) -> Column:
            selected = get(
                F.filter(
                    points,
                    lambda point: _triangle_area(prev_point, point, next_mean)
                    >= max_area - _AREA_TOLERANCE,
                ),
                0,
            )
            return struct(
                bucket["bucket"],
                bucket["violations"],
                selected,
                prev_point,
                next_mean,
                max_area,
            ).cast(_SELECTION_TYPE)

        areas = transform(
            points, lambda point: _triangle_area(prev_point, point, next_mean)
        )
        return concat(selections, transform(array(array_max(areas)), select_point))

    sorted_buckets = sort_array(
        collect_list(struct("bucket", "candidates", "violations", "ahead"))
    )
    machine_buckets = buckets.groupBy("machine_id").agg(sorted_buckets.alias("buckets"))
    return machine_buckets.select(
        "machine_id",
        inline(
            aggregate(
                "buckets", array().cast(f"array<{_SELECTION_TYPE}>"), append_selection
            )
        ),
    )


def _run_lttb_with_pruning(
    series: DataFrame, n_segments: int, scratch: Scratch
) -> DataFrame:
    """Run :func:`_run_lttb` on the extremes of ``n_segments`` segments per machine, adding better points until none remain."""
    position = col("point.position")
    value = col("point.value")
    extremes = (min_by("point", struct(sign * value, position)) for sign in (1, -1))
    segments = series.groupBy(
        *_BUCKET_KEYS, _ceil_div(position * n_segments, col("n")).alias("piece")
    ).agg(
        array(*extremes).alias("candidates"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        F.sum(value).alias("total"),
        F.sum("point.out_of_control").alias("violations"),
    )
    segments = scratch.stage(segments)
    area = _triangle_area(col("behind"), col("point"), col("ahead"))
    max_area = col("largest")
    improves_selection = (area > max_area) | (
        (area >= max_area - _AREA_TOLERANCE) & (position < col("kept.position"))
    )
    new_candidates = array(
        max_by("point", struct(area, -position)), F.min("point")
    ).alias("candidates")
    while True:
        selections = LookupTable(_run_lttb(segments), *_BUCKET_KEYS)
        missed_candidates = checkpoint_result(
            selections.join(series)
            .filter(improves_selection)
            .groupBy(*_BUCKET_KEYS)
            .agg(new_candidates)
        )
        if missed_candidates.isEmpty():
            return selections.rows
        segments = segments.unionByName(missed_candidates, allowMissingColumns=True)
