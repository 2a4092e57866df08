"""Per-machine least-squares regressions, solved in closed form from covariances computed in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    inline,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from taktline.functions.clock import DAY, seconds_between
from taktline.functions.numeric import indicator, stable_mean, varies
from taktline.functions.readings import (
    is_running,
    is_outside_range,
    per_sensor_structs,
    sensor_values,
    spec_bounds,
)
from taktline.operators.readings import select_running_values
from taktline.rules import SPEC_LIMITS, SpecLimits

# Above this squared correlation, two predictors are treated as collinear.
_COLLINEARITY_THRESHOLD = 0.999999


def fit_energy_baseline(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit ``energy = intercept + per_current * motor_current + per_unit * units_produced`` for each machine.

    The fit is null where a predictor is constant or the two predictors are collinear.
    """
    x = "motor_current"
    u = "units_produced"
    y = "energy"
    moments = (
        readings.filter(is_running() & (col(u) >= 0))
        .select("machine_id", *sensor_values([x, y]), col(u).cast("double"))
        .dropna()
        .groupBy("machine_id")
        .agg(
            count("*").alias("n"),
            (varies(x) & varies(u)).alias("both_vary"),
            *(avg(name).alias(name) for name in (x, u, y)),
            *(
                covar_pop(a, b).alias(name)
                for name, (a, b) in dict(
                    xx=(x, x), uu=(u, u), yy=(y, y), xu=(x, u), xy=(x, y), uy=(u, y)
                ).items()
            ),
        )
        .filter(col("n") >= min_readings)
    )
    xx, uu, yy, xu, xy, uy = map(col, ("xx", "uu", "yy", "xu", "xy", "uy"))
    determinant = when(
        col("both_vary") & (xu * xu <= _COLLINEARITY_THRESHOLD * xx * uu),
        xx * uu - xu * xu,
    )
    per_current = try_divide(xy * uu - uy * xu, determinant)
    per_unit = try_divide(uy * xx - xy * xu, determinant)
    residual_variance = yy - per_current * xy - per_unit * uy
    return moments.select(
        "machine_id",
        "n",
        (col(y) - per_current * col(x) - per_unit * col(u)).alias("intercept"),
        per_current.alias("per_current"),
        per_unit.alias("per_unit"),
        when(residual_variance < 0, 0.0)
        .otherwise(sqrt(residual_variance))
        .alias("rmse"),
    )


def fit_wear_trend(
    readings: DataFrame, limits: SpecLimits = SPEC_LIMITS, min_values: int = 30
) -> DataFrame:
    """Fit a linear trend per machine and sensor, and flag those whose one-week forecast is out of spec.

    A sensor needs at least ``min_values`` values spanning at least a day.
    """
    days = seconds_between(expr("TIMESTAMP_NTZ '2020-01-01 00:00:00'"), "ts") / DAY

    def build_trend_aggregates(sensor: str) -> dict[str, Column]:
        ts, day = (
            when(col(sensor).isNotNull(), col(time_col)) for time_col in ("ts", "_day")
        )
        low, high = spec_bounds(sensor, limits)
        slope = when(
            varies(sensor), try_divide(covar_pop(day, sensor), var_pop(day))
        ).otherwise(0.0)
        return {
            "n": count(sensor),
            "slope_per_day": slope,
            "level_now": stable_mean(sensor) + slope * (F.max(day) - avg(day)),
            "spanned_sec": seconds_between(F.min(ts), F.max(ts)),
            "low": low,
            "high": high,
        }

    return (
        select_running_values(readings)
        .withColumn("_day", days)
        .groupBy("machine_id")
        .agg(per_sensor_structs(build_trend_aggregates).alias("_sensors"))
        .select("machine_id", inline("_sensors"))
        .filter((col("n") >= min_values) & (col("spanned_sec") >= DAY))
        .withColumn("level_in_week", col("level_now") + 7 * col("slope_per_day"))
        .withColumn(
            "at_risk",
            indicator(is_outside_range(col("level_in_week"), col("low"), col("high"))),
        )
        .drop("spanned_sec", "low", "high")
    )
