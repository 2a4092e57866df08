"""Overall equipment effectiveness (OEE) and cycle time queries."""

from pyspark.sql import DataFrame, SparkSession

from taktline.operators import cycle_time, oee
from taktline.sources.tables import read_readings, read_table

_PRODUCTION_COLUMNS = """
    nullif(count(*) FILTER (status = 'RUNNING'), 0) AS running_min,
    sum(planned)::BIGINT AS planned_min,
    sum(units_produced)::BIGINT AS total_units,
    sum(good_units)::BIGINT AS good_units,
    max(ideal_cycle_time_sec) FILTER (NOT isnan(ideal_cycle_time_sec)) AS ideal_cycle_sec,
    count(*) FILTER (status = 'DOWN') AS down_min,
    count(*) FILTER (status = 'DOWN' AND planned = 1) AS breakdown_min,
    count(*) AS readings"""

_FACTOR_COLUMNS = """
    running_min / nullif(planned_min, 0) AS availability,
    ideal_cycle_sec * total_units / (running_min * 60) AS performance,
    good_units / nullif(total_units, 0) AS quality,
    availability * performance * quality AS oee"""

PRODUCTION_HOURLY_SQL = f"""
SELECT machine_id, date_trunc('hour', ts) AS hour_start, {_PRODUCTION_COLUMNS} FROM sensor_data GROUP BY ALL
"""

PRODUCTION_DAILY_SQL = f"""
SELECT machine_id, ts::DATE AS day, {_PRODUCTION_COLUMNS} FROM sensor_data GROUP BY ALL
"""


def production_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate running, planned and down minutes, units and ideal cycle time per machine and day."""
    return oee.aggregate_production_daily(read_readings(spark, data_dir))


OEE_DAILY_SQL = f"""
SELECT machine_id, day, running_min, planned_min, total_units, good_units,
    round(COLUMNS(['availability', 'performance', 'quality', 'oee']) * 1e4) / 1e4
FROM (SELECT *, {_FACTOR_COLUMNS} FROM ({PRODUCTION_DAILY_SQL}))
"""

DAILY_FIGURES_SQL = f"""
SELECT * FROM ({OEE_DAILY_SQL}) JOIN (
    SELECT machine_id, ts::DATE AS day, count(*) AS readings, count(*) FILTER (status = 'DOWN') AS down_min
    FROM sensor_data GROUP BY ALL
) USING (machine_id, day)
"""


def oee_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, performance, quality and their product, OEE, per machine and day."""
    return oee.oee_daily(read_readings(spark, data_dir))


OEE_BY_SHIFT_SQL = f"""
SELECT machine_id, day, shift, running_min, planned_min, total_units, good_units, {_FACTOR_COLUMNS}
FROM (
    SELECT machine_id, ts::DATE AS day, {_PRODUCTION_COLUMNS},
        if(hour(ts) BETWEEN 6 AND 13, 'EARLY', if(hour(ts) BETWEEN 14 AND 21, 'LATE', 'OFF')) AS shift
    FROM sensor_data GROUP BY ALL
)
"""


def oee_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OEE and its factors per machine, day and shift."""
    return oee.compute_oee_by_shift(read_readings(spark, data_dir))


OEE_LOSSES_SQL = f"""
SELECT machine_id, day, planned_min, breakdown_min,
    planned_min - coalesce(running_min, 0) - breakdown_min AS other_stop_min,
    coalesce(running_min, 0) - ideal_cycle_sec * total_units / 60 AS speed_loss_min,
    ideal_cycle_sec * (total_units - good_units) / 60 AS quality_loss_min,
    ideal_cycle_sec * good_units / 60 AS productive_min
FROM ({PRODUCTION_DAILY_SQL})
"""


def oee_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split planned minutes per machine-day into productive time, breakdowns, other stops, speed and quality loss."""
    return oee.compute_oee_losses(read_readings(spark, data_dir))


OEE_ROLLUP_SQL = f"""
SELECT ['LINE_DAY', 'LINE', 'PLANT_DAY', 'PLANT'][grouping(line_id, day) + 1] AS level, line_id, day,
    count(*) AS machine_days,
    sum(coalesce(running_min, 0)) / nullif(sum(planned_min), 0) AS availability,
    sum(ideal_cycle_sec * total_units) / (60 * sum(running_min)) AS performance,
    sum(ideal_cycle_sec * good_units) / nullif(sum(ideal_cycle_sec * total_units), 0) AS quality,
    sum(ideal_cycle_sec * good_units) / nullif(60 * sum(planned_min), 0) AS oee
FROM ({PRODUCTION_DAILY_SQL}) LEFT JOIN machines USING (machine_id)
WHERE planned_min + total_units + good_units + ideal_cycle_sec IS NOT NULL
GROUP BY CUBE (line_id, day) HAVING count(*) > 0
"""


def oee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up time-weighted OEE to line and plant level, by day and overall."""
    return oee.oee_rollup(
        read_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


OEE_BY_MACHINE_SQL = f"""
SELECT machine_id,
    round_even(avg(round(COLUMNS(['availability', 'performance', 'quality', 'oee']) * 1e4)) / 10, 0) / 1e3
FROM ({OEE_DAILY_SQL}) GROUP BY machine_id
"""


def oee_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily OEE and its factors per machine, rounded to three decimals."""
    return oee.compute_oee_by_machine(oee_daily(spark, data_dir))


OEE_COMPONENTS_SQL = f"""
SELECT machine_id, 100 * avg(availability) AS availability_pct, 100 * avg(performance) AS performance_pct,
    100 * avg(quality) AS quality_pct
FROM ({OEE_DAILY_SQL}) GROUP BY machine_id
"""


def oee_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's mean availability, performance and quality as percentages."""
    return oee.oee_components(oee_daily(spark, data_dir))


OEE_TREND_SQL = f"SELECT machine_id, day, 100 * oee AS oee_pct, 85e0 AS target_pct FROM ({OEE_DAILY_SQL})"


def oee_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's daily OEE and the target as percentages."""
    return oee.oee_trend(oee_daily(spark, data_dir))


OEE_MOVING_TREND_SQL = f"""
WITH daily AS ({OEE_DAILY_SQL}), pairs AS (
    SELECT d.machine_id, d.day, d.oee, d.day - e.day AS age, e.oee AS earlier,
        min(if(e.oee < 0.85, NULL, d.day - e.day)) OVER (PARTITION BY d.machine_id, d.day) AS age_of_break
    FROM daily d JOIN daily e ON e.machine_id = d.machine_id AND e.day <= d.day
)
SELECT machine_id, day, oee, max(earlier) FILTER (age = 1) AS previous_oee,
    avg(earlier) FILTER (age <= 2) AS moving_oee,
    count(*) FILTER (age_of_break IS NULL OR age < age_of_break) AS days_below_target
FROM pairs GROUP BY ALL
"""


def oee_moving_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OEE with the previous day's value, a three-day moving average and consecutive days below target."""
    return oee.compute_oee_moving_trend(oee_daily(spark, data_dir))


OEE_WORST_MACHINES_SQL = f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY oee, machine_id))::INT AS position, machine_id, oee,
    CASE least(availability, performance, quality)
        WHEN availability THEN 'availability' WHEN performance THEN 'performance' ELSE 'quality' END AS weakest,
    least(availability, performance, quality) AS weakest_value
FROM ({OEE_DAILY_SQL}) WHERE oee IS NOT NULL QUALIFY position <= 5
"""


def oee_worst_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five machines with the lowest OEE per day, each with its lowest factor."""
    return oee.find_lowest_oee_machines(oee_daily(spark, data_dir))


CYCLE_TIME_HOURLY_SQL = f"""
SELECT machine_id, strftime(hour_start, '%Y-%m-%d %H:00') AS hour, total_units AS units, ideal_cycle_sec,
    round(running_min * 60 / total_units * 100) / 100 AS actual_cycle_sec,
    round((running_min * 60 / total_units - ideal_cycle_sec) * 100) / 100 AS cycle_loss_sec
FROM ({PRODUCTION_HOURLY_SQL}) WHERE total_units > 0
"""


def cycle_time_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and ideal cycle time (seconds per unit) per machine and hour."""
    return cycle_time.cycle_time_hourly(read_readings(spark, data_dir))


SLOW_RUNNING_SPELLS_SQL = f"""
WITH slow AS (
    SELECT * FROM ({PRODUCTION_HOURLY_SQL})
    WHERE total_units > 0 AND ideal_cycle_sec * total_units < 51 * running_min
), firsts AS (
    SELECT s.machine_id, s.hour_start AS first_hour FROM slow s
    ANTI JOIN slow p ON p.machine_id = s.machine_id AND p.hour_start = s.hour_start - INTERVAL 1 HOUR
)
SELECT s.machine_id, first_hour, max(hour_start) AS last_hour, count(*) AS hours,
    sum(total_units)::BIGINT AS units, 60 * sum(running_min) / sum(total_units) AS actual_cycle_sec,
    sum(running_min - ideal_cycle_sec * total_units / 60) AS lost_min
FROM slow s ASOF JOIN firsts f ON s.machine_id = f.machine_id AND s.hour_start >= f.first_hour
GROUP BY ALL
"""


def slow_running_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive hours in which a machine ran below 85% of its ideal speed."""
    return cycle_time.slow_running_spells(read_readings(spark, data_dir))
