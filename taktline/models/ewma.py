"""Exponentially weighted moving average (EWMA) control charts that detect slow drift from a sensor's nominal level.

The EWMA is recursive, but a long series doesn't need to run in a single task: the value at the end of a slice is
its initial state times a decay factor, plus a weighted sum of the slice's values. A prefix scan over these terms
gives every slice its exact initial state, and the slices are then smoothed in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, struct, when

from taktline.functions.numeric import null_to_zero
from taktline.functions.readings import per_sensor_structs
from taktline.operators.readings import plan_running_slices, select_running_values
from taktline.operators.sensors import pivot_nominal_levels
from taktline.plans.lookup import LookupTable
from taktline.plans.running import prefix_scan_slices
from taktline.plans.slices import SLICE_COL, join_carry_over
from taktline.rules import CONTROL_SIGMAS
from taktline.schema import SENSORS

# Floating-point tolerance, so that an EWMA exactly on the control limit doesn't signal.
_TOLERANCE = 1e-9

_OFFSET_COLUMNS = [f"{sensor}_offset" for sensor in SENSORS]
_INITIAL_STATE_COLUMNS = [f"{sensor}_start" for sensor in SENSORS]


def ewma_signals(
    readings: DataFrame,
    profiles: DataFrame,
    weight: float = 0.2,
    sigmas: float = CONTROL_SIGMAS,
) -> DataFrame:
    """Return one row per RUNNING reading and sensor whose ``ewma`` is outside the control limits.

    The EWMA starts at the nominal mean, uses ``weight`` as its smoothing factor and is never reset.
    """
    slices = plan_running_slices(readings)
    joined = LookupTable(pivot_nominal_levels(profiles), "machine_id").join(
        select_running_values(readings)
    )
    offsets = {
        offset: col(sensor) - col(f"{sensor}_mean")
        for sensor, offset in zip(SENSORS, _OFFSET_COLUMNS)
    }
    initial_states = _slice_initial_states(
        slices.near_cuts(joined, ["machine_id"]).withColumns(offsets),
        weight,
        len(slices.cuts),
    )
    sliced = (
        slices.label(joined).repartition(SLICE_COL, "machine_id").withColumns(offsets)
    )
    with_state = join_carry_over(sliced, initial_states, ["machine_id"])
    smoothed = _apply_ewma(
        with_state.sortWithinPartitions(SLICE_COL, "machine_id", "ts", "id"), weight
    )

    def build_chart_fields(sensor: str) -> dict[str, Column]:
        limit = sigmas * (weight / (2 - weight)) ** 0.5 * col(f"{sensor}_std")
        offset = col(f"{sensor}_offset")
        return {
            "value": col(sensor),
            "ewma": col(f"{sensor}_mean") + offset,
            "direction": when(offset > limit + _TOLERANCE, "UP").when(
                offset < -limit - _TOLERANCE, "DOWN"
            ),
        }

    return (
        smoothed.select(
            "id", "machine_id", "ts", inline(per_sensor_structs(build_chart_fields))
        )
        .where(col("direction").isNotNull() & col("value").isNotNull())
        .select("id", "sensor", "machine_id", "ts", "value", "ewma", "direction")
    )


def _slice_initial_states(df: DataFrame, weight: float, num_cuts: int) -> DataFrame:
    """Compute each machine's smoothed offsets at the start of every slice after its first."""
    later_rows = Window.partitionBy(SLICE_COL, "machine_id").orderBy(
        desc("ts"), desc("id")
    )
    later_rows = later_rows.rowsBetween(Window.unboundedPreceding, -1)
    weighted = {
        name: weight * col(name) * F.pow(1 - weight, count(name).over(later_rows))
        for name in _OFFSET_COLUMNS
    }

    def aggregate_transform(offset_col: str) -> Column:
        decay = F.pow(1 - weight, count(offset_col))
        return struct(
            decay.alias("kept"), null_to_zero(F.sum(offset_col)).alias("added")
        ).alias(offset_col)

    def compose(first: Column, second: Column) -> Column:
        weighted_sum = first["added"] * second["kept"] + second["added"]
        return struct(
            (first["kept"] * second["kept"]).alias("kept"), weighted_sum.alias("added")
        )

    transforms = (
        df.withColumns(weighted)
        .groupBy(SLICE_COL, "machine_id")
        .agg(*map(aggregate_transform, _OFFSET_COLUMNS))
    )
    cumulative = prefix_scan_slices(
        transforms,
        Window.partitionBy("machine_id").orderBy(SLICE_COL),
        _OFFSET_COLUMNS,
        compose,
        num_cuts,
    )
    state_cols = (
        col(offset)["added"].alias(name)
        for offset, name in zip(_OFFSET_COLUMNS, _INITIAL_STATE_COLUMNS)
    )
    return cumulative.select(SLICE_COL, "machine_id", *state_cols).dropna(
        how="all", subset=_INITIAL_STATE_COLUMNS
    )


def _apply_ewma(sorted_df: DataFrame, weight: float) -> DataFrame:
    """Replace the offset columns of sorted rows with their EWMA, holding one Arrow batch in memory at a time."""
    key_cols = [SLICE_COL, "machine_id"]
    offset_cols = _OFFSET_COLUMNS
    state_cols = _INITIAL_STATE_COLUMNS

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_levels = None, None
        for batch in batches:
            keys = batch.select(key_cols).to_pandas()
            values = batch.select(offset_cols).to_pandas()
            series_ids = keys.ne(keys.shift()).any(axis="columns").cumsum().to_numpy()
            initial_state = np.nan_to_num(
                batch.select(state_cols).to_pandas().to_numpy(float)
            )
            if tuple(keys.iloc[0]) == last_key:
                initial_state[series_ids == 1] = last_levels
            decay = (1 - weight) ** values.notna().groupby(
                series_ids
            ).cumsum().to_numpy()
            means = values.groupby(series_ids).ewm(alpha=weight, ignore_na=True).mean()
            levels = decay * initial_state + (1 - decay) * np.nan_to_num(
                means.to_numpy()
            )
            last_key = tuple(keys.iloc[-1])
            last_levels = levels[-1]
            for name, level in zip(offset_cols, levels.T):
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(level)
                )
            yield batch.drop_columns(state_cols)

    return sorted_df.mapInArrow(smooth_partition, sorted_df.drop(*state_cols).schema)
