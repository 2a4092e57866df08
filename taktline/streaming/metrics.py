"""Metrics maintained as streaming aggregations. Each micro-batch writes only the groups it changed.

Uploads can arrive days late and must still be counted, so there is no watermark and the state store keeps one small
row per group. Large plants need Spark's RocksDB state store, which ``build_session`` configures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, struct, window

from taktline.functions.numeric import null_to_zero
from taktline.functions.readings import per_sensor_structs
from taktline.jobs.warehouse import Warehouse
from taktline.operators import cycle_time, oee, spc
from taktline.operators.sensors import pivot_nominal_levels, nominal_z_score
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import checkpoint_result
from taktline.schema import SENSORS, Schema
from taktline.streaming.live import StreamingTable

DRIFT_WARNINGS: Schema = {
    "machine_id": "string",
    "sensor": "string",
    "window_start": "timestamp_ntz",
    "n": "bigint",
    "mean_value": "double",
    "shift_sigmas": "double",
}

# Prevent floating-point error from triggering a warning when a mean is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


def _create_upsert_table(
    warehouse: Warehouse,
    name: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    delete_if: Column | None = None,
) -> StreamingTable:
    table = warehouse.table(name, dict(updates_df.dtypes), keys)
    return StreamingTable(
        table,
        updates_df,
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, delete_if),
    )


def live_oee_daily(warehouse: Warehouse, readings: DataFrame) -> StreamingTable:
    """Maintain daily OEE over all readings received so far. Late readings update the day they belong to."""
    return _create_upsert_table(
        warehouse, "live_oee_daily", oee.oee_daily(readings), ["machine_id", "day"]
    )


def live_cycle_time(warehouse: Warehouse, readings: DataFrame) -> StreamingTable:
    """Maintain hourly cycle times, deleting hours whose unit count drops to zero or below."""
    hourly_df = cycle_time.cycle_time_of_all_hours(readings)
    return _create_upsert_table(
        warehouse,
        "live_cycle_time",
        hourly_df,
        ["machine_id", "hour"],
        null_to_zero("units") <= 0,
    )


def live_control_limits(warehouse: Warehouse, readings: DataFrame) -> StreamingTable:
    """Maintain each machine's temperature control limits from running moments, without rescanning its history."""
    return _create_upsert_table(
        warehouse, "live_control_limits", spc.control_limits(readings), ["machine_id"]
    )


def live_drift_warnings(
    warehouse: Warehouse,
    readings: DataFrame,
    profiles: DataFrame,
    length: str = "30 minutes",
    slide: str = "10 minutes",
    min_values: int = 10,
    sigmas: float = 2.0,
) -> StreamingTable:
    """Flag sliding windows where a sensor's mean is over ``sigmas`` standard deviations from its nominal level.

    Nominal levels are per machine. A warning is retracted if late readings bring the mean back within the threshold.
    """
    keys = ["machine_id", "sensor", "window_start"]
    table = warehouse.table("live_drift_warnings", DRIFT_WARNINGS, keys)
    nominal_levels = LookupTable(pivot_nominal_levels(profiles), "machine_id")
    windowed_df = (
        spc.select_running_values(readings)
        .groupBy("machine_id", window("ts", length, slide))
        .agg(
            *(
                struct(count(s).alias("n"), avg(s).alias("mean")).alias(s)
                for s in SENSORS
            )
        )
    )

    def build_drift_columns(sensor: str) -> dict[str, Column]:
        n = col(sensor)["n"]
        mean = col(sensor)["mean"]
        return {
            "n": n,
            "mean_value": mean,
            "shift_sigmas": nominal_z_score(sensor, mean),
        }

    def upsert_warnings(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = (
            nominal_levels.join(checkpoint_result(batch_df))
            .select(
                "machine_id",
                col("window.start").alias("window_start"),
                inline(per_sensor_structs(build_drift_columns)),
            )
            .filter(col("n") >= min_values)
        )
        within_threshold = F.abs("shift_sigmas") <= sigmas + _FLOAT_TOLERANCE
        retracted_df = scored_df.filter(within_threshold).join(
            table.read(), keys, "semi"
        )
        table.upsert(
            scored_df.filter(~within_threshold).unionByName(retracted_df),
            batch_id,
            delete_if=within_threshold,
        )

    return StreamingTable(table, windowed_df, upsert_warnings)
