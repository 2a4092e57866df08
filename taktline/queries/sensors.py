"""Trend and statistics queries for the five sensors."""

from pyspark.sql import DataFrame, SparkSession

from taktline.operators import sensors, sketches
from taktline.sources.tables import read_readings, read_spec_limits

RUNNING_VALUES_SQL = """
SELECT id, machine_id, ts, sensor, value
FROM sensor_data UNPIVOT (value FOR sensor IN (temperature, pressure, motor_current, flow_rate, energy))
WHERE status = 'RUNNING' AND NOT isnan(value)
"""

PROFILED_VALUES_SQL = f"""
SELECT * FROM ({RUNNING_VALUES_SQL}) JOIN sensor_profiles USING (machine_id, sensor)
WHERE nominal_std > 0 AND NOT isnan(nominal_mean + nominal_std)
"""

SENSOR_TREND_HOURLY_SQL = f"""
SELECT machine_id, sensor, hour_start, count(*) AS n, avg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value, sum(sum(value)) OVER recent / sum(count(*)) OVER recent AS moving_mean
FROM (SELECT *, date_trunc('hour', ts) AS hour_start FROM ({RUNNING_VALUES_SQL}))
GROUP BY machine_id, sensor, hour_start
WINDOW recent AS (PARTITION BY machine_id, sensor ORDER BY hour_start RANGE INTERVAL 7 HOUR PRECEDING)
"""


def sensor_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean, min, max and eight-hour moving average per machine and sensor."""
    return sensors.sensor_trend_hourly(read_readings(spark, data_dir))


PROCESS_CAPABILITY_SQL = f"""
SELECT machine_id, sensor, n, (limit_high - limit_low) / (6 * sigma) AS cp,
    least(limit_high - mean, mean - limit_low) / (3 * sigma) AS cpk, 1e6 * breaches / n AS breach_ppm
FROM (
    SELECT machine_id, sensor, limit_low, limit_high, count(*) AS n, avg(value) AS mean,
        if(min(value) < max(value), stddev_pop(value), NULL) AS sigma,
        count(*) FILTER (value NOT BETWEEN limit_low AND limit_high) AS breaches
    FROM ({RUNNING_VALUES_SQL}) JOIN spec_limits USING (sensor) GROUP BY ALL
)
"""


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute process capability (Cp, Cpk) and the spec breach rate per machine and sensor."""
    return sensors.process_capability(
        read_readings(spark, data_dir), read_spec_limits(spark, data_dir)
    )


SENSOR_CORRELATIONS_SQL = """
WITH signals AS (
    SELECT id, machine_id, signal, if(isnan(value), NULL, value) AS value
    FROM (SELECT * REPLACE (units_produced::DOUBLE AS units_produced) FROM sensor_data WHERE status = 'RUNNING')
    UNPIVOT INCLUDE NULLS (
        value FOR signal IN (temperature, pressure, motor_current, flow_rate, energy, units_produced)
    )
)
SELECT a.machine_id, a.signal AS signal_a, b.signal AS signal_b, count(a.value + b.value) AS n,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1 THEN corr(a.value, b.value) END AS correlation
FROM signals a JOIN signals b ON a.id = b.id AND a.signal < b.signal GROUP BY ALL
"""


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among sensor values and units produced for each machine."""
    return sensors.sensor_correlations(read_readings(spark, data_dir))


ENERGY_PER_UNIT_SQL = """
SELECT *, if(good_units > 0, total_energy / good_units, NULL) AS energy_per_good_unit
FROM (
    SELECT machine_id, ts::DATE AS day, count(*) FILTER (NOT isnan(energy)) AS metered_min,
        coalesce(sum(energy) FILTER (NOT isnan(energy)), 0) AS total_energy,
        coalesce(sum(energy) FILTER (NOT isnan(energy) AND status <> 'RUNNING'), 0) AS stopped_energy,
        coalesce(sum(good_units) FILTER (NOT isnan(energy)), 0)::BIGINT AS good_units
    FROM sensor_data GROUP BY ALL
)
"""


def energy_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy use per machine: in total, while not running and per good unit."""
    return sensors.energy_per_unit(read_readings(spark, data_dir))


def sensor_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles per machine and sensor."""
    return sketches.estimate_sensor_percentiles(read_readings(spark, data_dir))


def cycle_loss_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate plant-wide percentiles of per-minute cycle time loss, by day and overall."""
    return sketches.estimate_cycle_loss_percentiles(read_readings(spark, data_dir))
