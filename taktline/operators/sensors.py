"""Sensor trends, process capability, correlations and energy use per machine."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    get,
    inline,
    least,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from taktline.functions.clock import HOUR, calendar_day, period_index, period_start
from taktline.functions.numeric import (
    clamp,
    null_to_zero,
    nan_to_null,
    stable_stddev,
    varies,
)
from taktline.functions.readings import (
    is_running,
    is_outside_range,
    per_sensor_structs,
    sensor_values,
    spec_bounds,
)
from taktline.operators.readings import select_running_values
from taktline.rules import SPEC_LIMITS, SpecLimits
from taktline.schema import SENSORS


def sensor_trend_hourly(readings: DataFrame, moving_hours: int = 8) -> DataFrame:
    """Compute each sensor's hourly count, mean, min and max, and the mean of all values in the last ``moving_hours``."""
    agg_funcs = {"n": count, "total": F.sum, "low": F.min, "high": F.max}
    hourly = (
        select_running_values(readings)
        .groupBy("machine_id", period_index("ts", HOUR).alias("hour_no"))
        .agg(
            *(
                struct(
                    *(func(s).alias(name) for name, func in agg_funcs.items())
                ).alias(s)
                for s in SENSORS
            )
        )
    )
    moving_window = (
        Window.partitionBy("machine_id")
        .orderBy("hour_no")
        .rangeBetween(1 - moving_hours, 0)
    )

    def build_trend_columns(sensor: str) -> dict[str, Column]:
        stats = col(sensor)
        return {
            "n": stats["n"],
            "mean_value": try_divide(stats["total"], stats["n"]),
            "min_value": stats["low"],
            "max_value": stats["high"],
            "moving_mean": try_divide(
                F.sum(stats["total"]).over(moving_window),
                F.sum(stats["n"]).over(moving_window),
            ),
        }

    return (
        hourly.withColumn("_sensors", per_sensor_structs(build_trend_columns))
        .select(
            "machine_id",
            period_start("hour_no", HOUR).alias("hour_start"),
            inline("_sensors"),
        )
        .filter(col("n") > 0)
        .select(
            "machine_id",
            "sensor",
            "hour_start",
            "n",
            "mean_value",
            "min_value",
            "max_value",
            "moving_mean",
        )
    )


def process_capability(
    readings: DataFrame, limits: SpecLimits = SPEC_LIMITS
) -> DataFrame:
    """Compute Cp, Cpk and spec limit breaches per million values for each machine and sensor."""

    def build_capability_aggregates(sensor: str) -> dict[str, Column]:
        lsl, usl = spec_bounds(sensor, limits)
        n = count(sensor)
        mean = avg(sensor)
        sigma = stable_stddev(sensor)
        return {
            "n": n,
            "cp": try_divide(usl - lsl, 6 * sigma),
            "cpk": try_divide(least(usl - mean, mean - lsl), 3 * sigma),
            "breach_ppm": try_divide(
                count_if(is_outside_range(col(sensor), lsl, usl)) * 1e6, n
            ),
        }

    return (
        select_running_values(readings)
        .groupBy("machine_id")
        .agg(per_sensor_structs(build_capability_aggregates).alias("_sensors"))
        .select("machine_id", inline("_sensors"))
        .filter((col("n") > 0) & col("sensor").isin(list(limits)))
    )


def sensor_correlations(readings: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among a running machine's five sensors and its output.

    Each pair uses the rows where both signals have a value. The correlation is null if either is constant in those rows.
    """
    signals = readings.filter(is_running()).select(
        "machine_id",
        *sensor_values(),
        col("units_produced").cast("double").alias("units_produced"),
    )
    pairs = list(combinations(sorted([*SENSORS, "units_produced"]), 2))
    pair_values = array(
        *(struct(col(a).alias("a"), col(b).alias("b")) for a, b in pairs)
    )
    a, b = col("values.a"), col("values.b")
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return (
        signals.select("machine_id", posexplode(pair_values).alias("pair", "values"))
        .withColumn("values", when(a.isNotNull() & b.isNotNull(), col("values")))
        .groupBy("machine_id", "pair")
        .agg(
            count(a).alias("n"),
            when(varies(a) & varies(b), clamp(correlation, -1.0, 1.0)).alias(
                "correlation"
            ),
        )
        .select(
            "machine_id",
            get(lit([first for first, _ in pairs]), "pair").alias("signal_a"),
            get(lit([second for _, second in pairs]), "pair").alias("signal_b"),
            "n",
            "correlation",
        )
    )


def energy_per_unit(readings: DataFrame) -> DataFrame:
    """Compute daily energy use per machine: in total, while stopped, and per good unit produced in metered minutes."""
    energy = nan_to_null("energy")
    good_units = col("good_units")
    return (
        readings.groupBy("machine_id", calendar_day().alias("day"))
        .agg(
            count(energy).alias("metered_min"),
            null_to_zero(F.sum(energy)).alias("total_energy"),
            null_to_zero(F.sum(when(~is_running(), energy))).alias("stopped_energy"),
            null_to_zero(F.sum(when(energy.isNotNull(), good_units))).alias(
                "good_units"
            ),
        )
        .withColumn(
            "energy_per_good_unit",
            when(good_units > 0, col("total_energy") / good_units),
        )
    )


def pivot_nominal_levels(profiles: DataFrame) -> DataFrame:
    """Pivot profiles to one row per machine with the ``<sensor>_mean`` and ``<sensor>_std`` of healthy operation.

    Both are null for a sensor whose profile lacks a mean or a positive standard deviation.
    """
    valid_profiles = profiles.filter(
        nan_to_null("nominal_mean").isNotNull() & (nan_to_null("nominal_std") > 0)
    )
    return valid_profiles.groupBy("machine_id").agg(
        *(
            F.max(when(col("sensor") == sensor, col(f"nominal_{stat}"))).alias(
                f"{sensor}_{stat}"
            )
            for sensor in SENSORS
            for stat in ("mean", "std")
        )
    )


def nominal_z_score(sensor: str, value: Column) -> Column:
    """Return the z-score of ``value`` against the sensor's baseline from :func:`pivot_nominal_levels`."""
    return try_divide(value - col(f"{sensor}_mean"), f"{sensor}_std")
