"""Queries that fit statistical and ML models and return their results."""

from pyspark.sql import DataFrame, SparkSession

from taktline.models import (
    clusters,
    defects,
    drift_discovery,
    early_warning,
    ewma,
    forecast,
    healthy_limits,
    level_shifts,
    multivariate,
    regression,
    survival,
)
from taktline.queries.oee import oee_daily
from taktline.queries.sensors import RUNNING_VALUES_SQL
from taktline.sources.tables import read_readings, read_spec_limits, read_table


def _read_sensor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_profiles")


def spc_healthy_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature control limits by sigma clipping: iteratively drop outliers until none remain."""
    return healthy_limits.sigma_clipped_limits(read_readings(spark, data_dir))


def ewma_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings where a sensor's exponentially weighted moving average (EWMA) has drifted from nominal."""
    return ewma.ewma_signals(
        read_readings(spark, data_dir), _read_sensor_profiles(spark, data_dir)
    )


def temperature_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each machine's temperature series at change points into segments with a stable mean."""
    return level_shifts.detect_level_shifts(read_readings(spark, data_dir))


def multivariate_spc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose sensor values are multivariate outliers for their machine."""
    return multivariate.detect_multivariate_outliers(read_readings(spark, data_dir))


def defect_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the defect odds ratio for each sensor's deviation from its nominal level."""
    return defects.defect_odds_ratios(
        read_readings(spark, data_dir), _read_sensor_profiles(spark, data_dir)
    )


def energy_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each machine's baseline energy use as a function of motor current and output."""
    return regression.fit_energy_baseline(read_readings(spark, data_dir))


SENSOR_WEAR_TREND_SQL = f"""
SELECT machine_id, sensor, count(*) AS n, if(min(value) < max(value), regr_slope(value, day), 0) AS slope_per_day,
    if(min(value) < max(value), regr_intercept(value, day), min(value)) AS level_now,
    level_now + 7 * slope_per_day AS level_in_week,
    if(level_in_week NOT BETWEEN limit_low AND limit_high, 1, 0) AS at_risk
FROM (
    SELECT *, (epoch_us(ts) - max(epoch_us(ts)) OVER (PARTITION BY machine_id, sensor)) / 864e8 AS day
    FROM ({RUNNING_VALUES_SQL})
) LEFT JOIN spec_limits USING (sensor)
GROUP BY machine_id, sensor, limit_low, limit_high HAVING n >= 30 AND min(day) <= -1
"""


def sensor_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's linear trend and extrapolate it one week to detect wear before a spec breach."""
    return regression.fit_wear_trend(
        read_readings(spark, data_dir), read_spec_limits(spark, data_dir)
    )


def drift_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a machine is drifting, for each running minute of the last two days."""
    labels = read_table(spark, data_dir, "drift_labels")
    return early_warning.drift_scores(
        read_readings(spark, data_dir), labels, _read_sensor_profiles(spark, data_dir)
    )


def stoppage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a stoppage within 15 minutes, for each running minute of the last two days."""
    return early_warning.stoppage_risk(
        read_readings(spark, data_dir), _read_sensor_profiles(spark, data_dir)
    )


def drift_episode_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the start and end of each sensor drift episode without labels or nominal levels."""
    return drift_discovery.detect_drift_episodes(read_readings(spark, data_dir))


def machine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into six clusters by operating point."""
    return clusters.machine_clusters(read_readings(spark, data_dir))


def oee_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each machine's OEE for the latest day from prior days, and return it alongside the actual value."""
    return forecast.forecast_oee(oee_daily(spark, data_dir))


UPTIME_SURVIVAL_SQL = """
WITH spells AS (
    SELECT count(*) FILTER (status = 'RUNNING') AS running_min, bool_or(status = 'DOWN') AS failed
    FROM (
        SELECT *, sum((status = 'DOWN')::INT) OVER (PARTITION BY machine_id ORDER BY ts DESC, id DESC) AS spell
        FROM sensor_data
    ) GROUP BY machine_id, spell HAVING running_min > 0
), steps AS (
    SELECT running_min, (SELECT count(*) FROM spells s WHERE s.running_min >= f.running_min) AS at_risk,
        count(*) AS failures
    FROM spells f WHERE failed GROUP BY running_min
)
SELECT *, product(1 - failures / at_risk) OVER (ORDER BY running_min) AS survival FROM steps
"""


def uptime_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a machine runs a given number of minutes without a failure (Kaplan-Meier)."""
    return survival.uptime_survival(read_readings(spark, data_dir))
