"""Resample irregular telemetry to the grid that the metrics assume: one row per machine and minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from taktline.functions.clock import DAY, MINUTE, period_index, period_start
from taktline.functions.columns import named
from taktline.functions.numeric import indicator, nan_to_null
from taktline.plans.lookup import LookupTable
from taktline.plans.slices import get_min_slice_rows, repartition_by_keys
from taktline.schema import SENSORS


def resample(readings: DataFrame, max_gap_min: int = 10) -> DataFrame:
    """Resample to one row per machine and minute, filling gaps between observed minutes at most ``max_gap_min`` apart.

    Each row has the mean of each sensor and the forward-filled status of the latest reading. A missing mean is linearly
    interpolated between the nearest two, if they are at most ``max_gap_min`` apart and both match the row's status.

    The data is partitioned by machine and day, and each day overlaps the adjacent days by ``max_gap_min`` minutes.
    """
    if max_gap_min < 1:
        raise ValueError("The reach must be at least one minute")
    measured_minute = col("measured")
    minute = col("minute")
    block_window = Window.partitionBy("machine_id", "block").orderBy(measured_minute)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_measured = lead(measured_minute).over(block_window)
    fill_until = when(
        next_measured - measured_minute <= max_gap_min, next_measured - 1
    ).otherwise(measured_minute)

    def find_anchors(sensor: str) -> Column:
        """Return the surrounding non-null means, if this minute or the gap after it needs interpolation."""
        anchor_sql = f"IF({sensor} IS NULL, NULL, struct(measured AS minute, status, {sensor} AS value))"
        before = last(expr(anchor_sql), ignorenulls=True).over(cumulative_window)
        after = expr(f"lead({anchor_sql}) IGNORE NULLS").over(block_window)
        needs_fill = col(sensor).isNull() | (fill_until > measured_minute)
        return when(needs_fill, struct(before.alias("before"), after.alias("after")))

    def interpolate(sensor: str) -> Column:
        before = col(f"{sensor}_anchors.before")
        after = col(f"{sensor}_anchors.after")
        gap = after["minute"] - before["minute"]
        same_status = (before["status"] == col("status")) & (
            after["status"] == col("status")
        )
        can_fill = (before["minute"] < minute) & (gap <= max_gap_min) & same_status
        return when(
            can_fill,
            before["value"]
            + (after["value"] - before["value"]) * (minute - before["minute"]) / gap,
        )

    grid = (
        _aggregate_minutes_by_block(readings, max_gap_min)
        .withColumns(
            {
                "until": fill_until,
                **{f"{sensor}_anchors": find_anchors(sensor) for sensor in SENSORS},
            }
        )
        .withColumn("minute", explode(sequence(measured_minute, "until")))
        .filter(_block_index(minute, max_gap_min) == col("block"))
        .withColumns({f"{sensor}_filled": interpolate(sensor) for sensor in SENSORS})
    )
    is_measured = minute == measured_minute
    return grid.select(
        "machine_id",
        period_start(minute, MINUTE).alias("minute_start"),
        when(is_measured, col("readings")).otherwise(0).alias("readings"),
        "status",
        *named(
            {
                sensor: coalesce(when(is_measured, col(sensor)), f"{sensor}_filled")
                for sensor in SENSORS
            }
        ),
        sum(indicator(col(f"{sensor}_filled").isNotNull()) for sensor in SENSORS).alias(
            "interpolated"
        ),
    )


def _block_index(minute: Column, max_gap_min: int) -> Column:
    return floor(minute / max(DAY // MINUTE, max_gap_min))


def _aggregate_minutes_by_block(readings: DataFrame, max_gap_min: int) -> DataFrame:
    """Aggregate each ``measured`` minute in every ``block`` within ``max_gap_min``, partitioned by machine and block.

    Most minutes have one reading, so partial aggregation saves nothing and rows are aggregated after the shuffle. Only
    blocks whose row count shows skew are pre-aggregated, which reduces them to one row per minute too.
    """
    measured_minute = period_index("ts", MINUTE)
    rows = readings.select(
        "machine_id", "ts", "id", "status", *SENSORS, lit(1).alias("readings")
    )
    rows = rows.withColumn(
        "place", xxhash64("machine_id", _block_index(measured_minute, max_gap_min))
    )
    agg_exprs = (
        F.sum("readings").alias("readings"),
        max_by("status", struct("ts", "id")).alias("status"),
        *(avg(nan_to_null(sensor)).alias(sensor) for sensor in SENSORS),
    )
    is_skewed = col("count") > get_min_slice_rows(readings.sparkSession)
    skewed_blocks = LookupTable(
        rows.groupBy("place").count().filter(is_skewed).select("place"), "place"
    )
    if not skewed_blocks.is_empty():
        by_minute = skewed_blocks.join(rows, "semi").groupBy(
            "machine_id", period_start(measured_minute, MINUTE).alias("ts")
        )
        rows = skewed_blocks.join(rows, "anti").unionByName(
            by_minute.agg(*agg_exprs), allowMissingColumns=True
        )
    blocks = sequence(
        _block_index(measured_minute - max_gap_min, max_gap_min),
        _block_index(measured_minute + max_gap_min, max_gap_min),
    )
    repartitioned = repartition_by_keys(
        rows.withColumn("block", explode(blocks)),
        ["machine_id", "block"],
        readings.count(),
    )
    return repartitioned.groupBy(
        "machine_id", "block", measured_minute.alias("measured")
    ).agg(*agg_exprs)
