"""Score each running minute for sensor drift and for the risk of an imminent stoppage.

Both models train on the earlier days and score the last two. Each reading is compared with its machine's baseline
from the preceding hours, in nominal standard deviations, so wear or a permanent level shift isn't flagged as drift
indefinitely. Features use only the current and earlier readings.

Scores are monotonic: a larger deviation never lowers them. Spikes are distinguished from drift by their short
duration, and broken probes by their sentinel value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    percentile,
    stddev_pop,
    when,
)

from taktline.functions.clock import (
    HOUR,
    MINUTE,
    calendar_day,
    period_index,
    interval_seconds,
)
from taktline.functions.columns import named
from taktline.functions.numeric import clamp, indicator, null_to_zero, nan_to_null
from taktline.functions.readings import has_valid_defect_count, is_down, is_running
from taktline.models.logistic import fit_logistic
from taktline.operators.readings import plan_running_slices
from taktline.operators.sensors import pivot_nominal_levels, nominal_z_score
from taktline.plans.lookup import LookupTable
from taktline.plans.running import (
    running_max,
    with_running_aggregates,
    with_trailing_window,
)
from taktline.plans.scratch import stage_to_parquet
from taktline.plans.slices import Slices
from taktline.rules import BROKEN_PROBE_SENTINEL
from taktline.schema import SENSORS

HOLDOUT_DAYS = 2

_READING_COLUMNS = ("id", "machine_id", "ts")
_BASELINE_HOURS = 7
_RECENT_READINGS = 5

# Cap z-scores so that a single spike can't look like several anomalous minutes.
_SATURATION_SIGMAS = 6.0

# Prior for a machine without history: it goes down in one of this many hours.
_PRIOR_HOURS = 8


def drift_scores(
    readings: DataFrame, labels: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Predict the drift probability of each holdout reading, using technician reports as training labels."""
    deviations = _baseline_deviations(readings, profiles)
    slices = plan_running_slices(readings)
    reports = labels.groupBy("machine_id", col("start_ts").alias("ts")).agg(
        F.max("end_ts").alias("end_ts")
    )
    # Reports have a null id, so they sort before readings with the same timestamp.
    timeline = deviations.unionByName(reports, allowMissingColumns=True)
    latest_report_end = {"_until": running_max(col("end_ts"))}
    labelled = (
        with_running_aggregates(
            timeline, ["machine_id"], ["ts", "id"], latest_report_end, slices
        )
        .filter(col("id").isNotNull())
        .select(
            *deviations.columns, indicator(col("ts") <= col("_until")).alias("label")
        )
    )
    return _train_and_score(readings, labelled, slices, "score", look_ahead_sec=0)


def stoppage_risk(
    readings: DataFrame, profiles: DataFrame, horizon_min: int = 15
) -> DataFrame:
    """Predict the probability that a DOWN reading follows each holdout reading within ``horizon_min`` minutes."""
    horizon_sec = horizon_min * MINUTE
    deviations = _baseline_deviations(readings, profiles)
    period = period_index("ts", horizon_sec)
    # Periods are one horizon long, so a reading's horizon covers only the rest of its period and the start of the next.
    down_times = (
        readings.filter(is_down())
        .withColumn("_ahead", explode(lit([0, 1])))
        .groupBy("machine_id", (period - col("_ahead")).alias("_period"))
        .agg(
            F.max(when(col("_ahead") == 0, col("ts"))).alias("_last_in_own"),
            F.min(when(col("_ahead") == 1, col("ts"))).alias("_first_in_next"),
        )
    )
    goes_down = (col("_last_in_own") > col("ts")) | (
        col("_first_in_next") <= col("ts") + interval_seconds(horizon_sec)
    )
    labelled = (
        LookupTable(down_times, "machine_id", "_period")
        .join(deviations.withColumn("_period", period), "left")
        .select(*deviations.columns, indicator(goes_down).alias("label"))
    )
    return _train_and_score(
        readings,
        labelled,
        plan_running_slices(readings),
        "risk",
        look_ahead_sec=horizon_sec,
    )


def _holdout_start(readings: DataFrame) -> Column:
    start_date = readings.agg(
        date_sub(calendar_day(F.max("ts")), HOLDOUT_DAYS - 1)
    ).first()[0]
    return lit(start_date).cast("timestamp_ntz")


def _valid_sensor_value(sensor: str) -> Column:
    return when(nan_to_null(sensor) != BROKEN_PROBE_SENTINEL, col(sensor))


def _machine_baselines(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each machine's baseline as of the start of each running hour.

    The baseline holds each sensor's level and standard deviation, and the fraction of earlier hours with downtime. The
    level falls back to the profile when there is no history; the standard deviation comes from the profile if set.
    """
    values = {
        sensor: when(is_running(), _valid_sensor_value(sensor)) for sensor in SENSORS
    }
    hourly = (
        readings.groupBy("machine_id", period_index("ts", HOUR).alias("hour_no"))
        .agg(
            F.max(is_running()).alias("ran"),
            F.max(is_down()).alias("went_down"),
            *(avg(value).alias(f"{sensor}_level") for sensor, value in values.items()),
            *(
                stddev_pop(value).alias(f"{sensor}_spread")
                for sensor, value in values.items()
            ),
        )
        .filter("ran")
        .join(pivot_nominal_levels(profiles), "machine_id", "left")
    )
    window = Window.partitionBy("machine_id").orderBy("hour_no")
    trailing = window.rowsBetween(-_BASELINE_HOURS, -1)
    expanding = window.rowsBetween(Window.unboundedPreceding, -1)
    baseline_cols = {
        "down_share": (count_if("went_down").over(expanding) + 1)
        / (count("*").over(expanding) + _PRIOR_HOURS)
    }
    for sensor in SENSORS:
        level, spread = (
            percentile(f"{sensor}_{stat}", 0.5).over(trailing)
            for stat in ("level", "spread")
        )
        baseline_cols[f"{sensor}_mean"] = coalesce(level, f"{sensor}_mean")
        baseline_cols[f"{sensor}_std"] = coalesce(f"{sensor}_std", spread)
    return hourly.select("machine_id", "hour_no", *named(baseline_cols))


def _baseline_deviations(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return RUNNING readings with each sensor as a clipped z-score against its baseline, plus defect and down rates."""
    running = readings.filter(is_running()).withColumn(
        "hour_no", period_index("ts", HOUR)
    )
    z_scores = {
        sensor: nominal_z_score(sensor, _valid_sensor_value(sensor))
        for sensor in SENSORS
    }
    metrics = {
        **{
            sensor: clamp(z_score, -_SATURATION_SIGMAS, _SATURATION_SIGMAS)
            for sensor, z_score in z_scores.items()
        },
        "defect_share": when(
            has_valid_defect_count(), col("defective_units") / col("units_produced")
        ),
        "down_share": col("down_share"),
    }
    joined = LookupTable(
        _machine_baselines(readings, profiles), "machine_id", "hour_no"
    ).join(running)
    return joined.select(
        *_READING_COLUMNS,
        *(metric.cast("float").alias(name) for name, metric in metrics.items()),
    )


def _train_and_score(
    readings: DataFrame,
    labelled: DataFrame,
    slices: Slices,
    output_col: str,
    look_ahead_sec: int,
) -> DataFrame:
    """Train on rows whose label is known before the holdout period starts, then score the holdout rows."""
    cutoff = _holdout_start(readings)
    features = _clipped_features()
    signals = with_trailing_window(
        labelled,
        ["machine_id"],
        ["ts", "id"],
        _RECENT_READINGS - 1,
        _window_signals,
        slices,
    )
    examples = stage_to_parquet(
        signals.select(*_READING_COLUMNS, "label", *named(features))
    )
    training = examples.filter(col("ts") < cutoff - interval_seconds(look_ahead_sec))
    model = fit_logistic(
        training, list(features), col("label"), lit(1), tolerance=1e-4, rising=True
    )
    return examples.filter(col("ts") >= cutoff).select(
        *_READING_COLUMNS, "label", model.probability().alias(output_col)
    )


def _window_signals(along: WindowSpec) -> dict[str, Column]:
    """Build the trailing-window signals: the rolling defect rate and the largest absolute z-score across sensors.

    ``now`` uses the current reading, ``held`` the smaller of the last two, and ``lately`` the rolling mean.
    """
    trailing = along.rowsBetween(1 - _RECENT_READINGS, 0)

    def max_across_sensors(deviation_fn: Callable[[str], Column]) -> Column:
        return null_to_zero(greatest(*map(deviation_fn, SENSORS)))

    return {
        "now": max_across_sensors(F.abs),
        "held": max_across_sensors(
            lambda sensor: least(
                null_to_zero(F.abs(sensor)),
                null_to_zero(F.abs(lag(sensor).over(along))),
            )
        ),
        "lately": max_across_sensors(lambda sensor: F.abs(avg(sensor).over(trailing))),
        "defects": null_to_zero(
            avg(clamp(col("defect_share"), 0.0, 0.2)).over(trailing)
        ),
    }


def _clipped_features() -> dict[str, Column]:
    """Build model features, clipping each deviation to its useful range: lower is noise, higher adds no signal."""
    return {
        "drift_begun": clamp(col("lately"), 1.0, 2.5) - 1,
        "drift_advanced": clamp(col("lately"), 3.0, _SATURATION_SIGMAS) - 3,
        "away_now": clamp(col("now"), 2.0, 4.0) - 2,
        "away_twice": clamp(col("held"), 1.5, 3.0) - 1.5,
        "defects_in_ten": col("defects") * 10,
        "log_down_share": log("down_share"),
    }
