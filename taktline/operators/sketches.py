"""Single-pass approximate statistics for very large tables, using sketches of bounded size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from taktline.functions.clock import MINUTE, calendar_day, period_index
from taktline.functions.numeric import nan_to_null
from taktline.functions.readings import is_running, per_sensor_structs
from taktline.operators.readings import select_running_values

_SENSOR_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
_LOSS_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}

# Each HyperLogLog sketch has 2^16 registers, which gives a standard error of 0.4 percent.
_SKETCH_LG_CONFIG_K = 16


def _unpack_quantiles(quantiles: Mapping[str, float]) -> list[Column]:
    return [col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)]


def _period_label() -> Column:
    return coalesce(col("day").cast("string"), lit("ALL")).alias("period")


def estimate_sensor_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per machine and sensor, giving bands that are robust to outliers."""

    def build_percentile_aggregates(sensor: str) -> dict[str, Column]:
        quantiles = percentile_approx(
            sensor, list(_SENSOR_QUANTILES.values()), round(1 / rank_error)
        )
        return {"n": count(sensor), "quantiles": quantiles}

    return (
        select_running_values(readings)
        .groupBy("machine_id")
        .agg(per_sensor_structs(build_percentile_aggregates).alias("_sensors"))
        .select("machine_id", inline("_sensors"))
        .filter(col("n") > 0)
        .select("machine_id", "sensor", "n", *_unpack_quantiles(_SENSOR_QUANTILES))
    )


def estimate_cycle_loss_percentiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate percentiles of the seconds lost per unit in each running minute, per day and overall (``ALL``)."""
    loss = 60 / col("units_produced") - col("ideal_cycle_time_sec")
    quantiles = percentile_approx(
        "loss", list(_LOSS_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        readings.filter(
            is_running()
            & (col("units_produced") > 0)
            & nan_to_null("ideal_cycle_time_sec").isNotNull()
        )
        .select(calendar_day().alias("day"), loss.alias("loss"))
        .rollup("day")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .select(_period_label(), "n", *_unpack_quantiles(_LOSS_QUANTILES))
    )


def estimate_coverage(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct machines and machine-minutes, per day and overall (``ALL``)."""
    sketch_keys = {
        "n_machines": xxhash64("machine_id"),
        "machine_minutes": xxhash64("machine_id", period_index("ts", MINUTE)),
    }
    daily = readings.groupBy(calendar_day().alias("day")).agg(
        count("*").alias("readings"),
        *(
            hll_sketch_agg(key, _SKETCH_LG_CONFIG_K).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    return (
        daily.rollup("day")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
        .select(_period_label(), "readings", *sketch_keys)
    )
